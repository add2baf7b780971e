"""Tests for reading inputs, overwriting outputs, and resolving the shared checkpoint directory."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwise.cli import main
from lotwise.jobs.cleaning import clean_listings, merge_portal_exports
from lotwise.jobs.opportunities import find_opportunities
from lotwise.jobs.valuation import market_listings
from lotwise.runtime import (
    materialize,
    materialize_phase,
    shared_folder,
    literal_frame,
    spread,
)
from lotwise.sources.files import Location
from lotwise.sources.outputs import DailyTable, Log, Table
from lotwise.sources.schemas import RAW_FIELDS
from lotwise.sources.tables import read_table
from tests.support import (
    DAY,
    assert_same_rows,
    day,
    flat,
    read_day,
    collect_records,
    to_tuples,
    stop_before_commit,
    write_tables,
)

SCHEMA = "run_date date, n int"


def test_interrupted_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/state")
    assert to_tuples(table.read("id bigint")) == []
    table.replace(spark.range(1))
    with stop_before_commit("state"):
        table.replace(spark.range(5, 6))
    assert to_tuples(table.read("id bigint")) == [(0,)]
    assert to_tuples(
        table.replace(table.read("id bigint").selectExpr("id + 1 AS id"))
    ) == [(1,)]
    assert to_tuples(table.read("id bigint", before=1)) == [(0,)]
    assert table.superseded() == [table.versions()[0]]


def test_append_is_idempotent_by_batch_id(spark, tmp_path):
    log = Log(spark, f"{tmp_path}/log")
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(to_tuples(log.read("id bigint"))) == [(0,), (1,)]


def test_append_is_idempotent_by_label_with_interleaved_writes(spark, tmp_path):
    for i, label in enumerate(["batch1", "", "batch11", "", "batch1", "batch11"]):
        Log(spark, str(tmp_path)).append(spark.range(i, i + 1), label=label)
    assert_same_rows(
        Log(spark, str(tmp_path)).read("id bigint", since=1), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize("form", ["parquet", "csv", "json"])
def test_daily_table_overwrites_only_target_partitions(spark, tmp_path, form):
    table = DailyTable(spark, f"{tmp_path}/daily", form)
    table.replace(literal_frame(spark, [(day(0), 1), (day(1), 1), (day(2), 1)], SCHEMA))
    table.replace(literal_frame(spark, [(day(1), 2)], SCHEMA), days=[day(1), day(2)])
    assert sorted(to_tuples(table.read(SCHEMA))) == [(day(0), 1), (day(1), 2)]
    assert to_tuples(table.read(SCHEMA, days=[day(1), day(9)])) == [(day(1), 2)]
    assert table.superseded() == []


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(5)
    # Synthetic text covering CSV edge cases.
    tokens = [*"\"',\\\n\r \t#\0", "\r\n", "007", "ñ🏠", "null", "link"]
    rows = [
        {
            "row_id": row_id,
            "run_date": DAY,
            "portal": 1,
            **{
                field: "".join(rng.choices(tokens, k=rng.randint(0, 4)))
                for field in RAW_FIELDS
            },
        }
        for row_id in range(400)
    ]
    rows[0].update(dict.fromkeys(RAW_FIELDS))
    rows[1].update({field: field for field in RAW_FIELDS}, title="largo " * 200_000)
    expected = [
        (
            row["row_id"],
            DAY,
            1,
            row["row_id"] + 1,
            *(row[field] or "" for field in RAW_FIELDS),
        )
        for row in rows
    ]
    folder = write_tables(tmp_path, raw_listings=rows)
    assert_same_rows(merge_portal_exports(spark, folder), expected)


def test_standalone_raw_csv_is_cleaned_in_file_order_and_usable_downstream(
    spark, tmp_path
):
    path = tmp_path / "export.csv"
    out = tmp_path / "out"
    path.write_text(
        "link,precio,habitaciones,banos,area,ubicacion\n"
        "a,350000000,2,,70 m2,Suba\n"
        ",100000000,1,1,30 m2,sin enlace\n"
        "a,999000000,3,2,70 m2,Suba\n"
    )
    [row] = collect_records(clean_listings(spark, str(path), str(out)))
    assert (row["precio"], row["banos"], row["title"], row["piso"]) == (
        350_000_000,
        None,
        "",
        None,
    )
    assert "sin enlace" in read_day(spark, out / "linkless_rows", row["run_date"])
    market_df = market_listings(spark, str(out)).drop("run_date")
    assert to_tuples(market_df) == [("a", "suba", 35e7, 70, 5e6)]


def test_export_without_run_date_uses_given_day(spark, tmp_path):
    path = tmp_path / "export.csv"
    rows = (
        f"{n},Usaquén,{70 * value},70,{value}\n"
        for n, value in enumerate([3e6] + [6e6] * 5)
    )
    path.write_text(
        "link,title,precio,area_m2,valor_m2\n" + "".join(rows), encoding="utf-8"
    )
    result = find_opportunities(spark, str(path), day=DAY)
    assert to_tuples(result.select("run_date", "link")) == [(DAY, "0")]


def test_missing_state_is_empty_but_missing_listings_and_corrupt_state_raise(
    spark, tmp_path
):
    assert read_table(spark, str(tmp_path), "sent_links").count() == 0
    with pytest.raises(FileNotFoundError, match="listings"):
        read_table(spark, str(tmp_path), "listings")
    # Simulate a corrupt Parquet file.
    (tmp_path / "sent_links.parquet").write_text("not a table")
    with pytest.raises(Exception, match="sent_links"):
        read_table(spark, str(tmp_path), "sent_links").count()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_materialize_phase_deletes_only_its_own_intermediate_tables(spark, tmp_path):
    upstream_df = materialize(spark.range(3))
    files = []

    def run_phase():
        intermediate_df = materialize(upstream_df.filter("id > 0"))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert materialize_phase(run_phase).count() == 2 and upstream_df.count() == 3
    assert files and not any(Location(spark, file).exists() for file in files)
    Location(spark, str(tmp_path)).release()
    assert tmp_path.exists()


@pytest.mark.parametrize("row_groups", [1, 8])
def test_scan_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, row_groups
):
    rng = random.Random(12)
    path = str(tmp_path / "pages.parquet")
    pages = pa.table(
        {"n": range(160), "body": [rng.randbytes(100_000) for _ in range(160)]}
    )
    pq.write_table(pages, path, row_group_size=160 // row_groups)
    df = spark.read.parquet(path)
    assert (spread(df, "n") is df) == (row_groups == 8)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_forwards_options_and_reports_failed_delivery(spark, tmp_path):
    attempt = dict(
        attempt_id=1, run_date=DAY, chat_id=1, message_no=1, http_status=None
    )
    crawl = dict(crawl_id=1, run_date=DAY, start_url="https://x.example/a//?b=1?c/")
    folder = write_tables(
        tmp_path, listings=[flat("a")], send_log=[attempt], crawls=[crawl]
    )
    assert (
        main(["delivery_outcomes", folder]) == main(["broadcast_digest", folder]) == 2
    )
    assert (
        main(["page_urls", folder, "--max-pages", "1", "--save", f"{folder}/urls"]) == 0
    )
    [row] = collect_records(spark.read.parquet(f"{folder}/urls"))
    assert row["url"] == "https://x.example/a/pagina1?b=1?c/"
