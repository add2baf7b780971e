"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lotwise.sources.files import Location
from lotwise.sources.outputs import COMMIT_MARKER, DailyTable
from lotwise.sources.schemas import SCHEMAS

DAY = date(2026, 3, 2)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Jobs whose query plan depends on whether each group fits in a single task.
JOBS_ON_GROUPS = """
    alert_blocks alert_criteria_lines alert_follow_up alert_history_replay
    approx_comparable_medians broadcast_digest calibrate_score_weights comparable_evidence
    comparable_medians daily_run delisting_risk digest_blocks digest_messages digest_statistics
    distinct_opportunities exports_to_alerts_stream extended_keyword_signals fee_benchmark
    find_opportunities impute_fees listing_valuation locality_value_trend lost_state_entries
    mark_alerts_sent market_funnel market_summary merge_portal_exports mine_discount_phrases
    missed_listings neighbourhood_ranking opportunities_by_setting opportunity_alerts_stream
    opportunity_report prepare_alerts relisted_flats restate_lots resume_delivery
    same_flat_clusters score_backtest score_listings state_revision_changes subscription_service
    threshold_sweep top_opportunities_by_locality trailing_comparables trimmed_value_bounds
    unsent_listings
""".split()


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def sample_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def load(folder: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def flat(link: str, value: float = 5_000_000, area: float = 70, **fields) -> dict:
    """Build a listing in Usaquén with the given price per square metre."""
    return {
        "run_date": DAY,
        "link": link,
        "title": "Apartamento en venta",
        "ubicacion": "Cedritos, Usaquén",
        "precio": int(value * area),
        "area_m2": area,
        "valor_m2": value,
        **fields,
    }


def make_raw_listings(
    day_offset: int, prices_in_millions: dict, portal: int = 2, **fields
) -> list[dict]:
    """Build raw rows for 70 m² flats in Usaquén from a map of link to price in millions."""
    common_fields = dict(
        run_date=day(day_offset),
        portal=portal,
        ubicacion="Cedritos, Usaquén",
        area="70 m2",
    )
    return [
        dict(
            common_fields,
            row_id=zlib.crc32(f"{day_offset} {portal} {link}".encode()),
            link=link,
            **fields,
        )
        | {"precio": f"{price}000000"}
        for link, price in prices_in_millions.items()
    ]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in result]


def collect_records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert rows are equal as multisets, allowing floating-point error from summation order."""

    def sort_key(row: Sequence) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return repr(a) == repr(b) or math.isclose(
                a, b, rel_tol=tolerance, abs_tol=1e-14
            )
        return a == b and type(a) is type(b)

    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_day(spark, table: Path, run_date: date) -> str:
    """Read the current committed files of one date partition as a single string."""
    folder = Path(DailyTable(spark, str(table)).folders()[run_date])
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(folder.glob("[a-z]*"))
    )


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Inject and expect a failure after a job writes a table's rows but before it commits them."""
    original_touch = Location.touch

    def fail_on_commit(location: Location, name: str) -> None:
        if name == COMMIT_MARKER and f"/{table}/" in location.path:
            raise InterruptedError("stopped by the test")
        original_touch(location, name)

    with patch.object(Location, "touch", fail_on_commit), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def physical_plan(frame: DataFrame) -> str:
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), "formatted")


def get_node_input_columns(node_type: str, plan: str) -> list[set[str]]:
    """Return the input column names for each plan node of the given type."""
    inputs = re.findall(
        rf"^\(\d+\) {node_type}\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the ``with`` block."""
    written_dfs = []

    def wrap_write(write):
        def record_and_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return write(writer, *args, **kwargs)

        return record_and_write

    method_names = ("parquet", "save", "saveAsTable")
    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in method_names
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield written_dfs
