"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from lotwise.runtime import empty_frame, underutilizes_cores
from lotwise.sources.feed import INSERTED, LotFeed
from lotwise.sources.files import EXTERNAL_CSV_OPTIONS, Location, stream_options
from lotwise.sources.outputs import DailyTable
from lotwise.sources.schemas import (
    LOCAL_TIME_ZONE,
    OPTIONAL_TABLES,
    PHRASE_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    to_ddl,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, day: date | None = None
) -> DataFrame:
    """Read an input table with its declared schema.

    The table may be stored as ``<name>.parquet`` or ``<name>.csv`` (a file or a directory), or as
    the daily output of an upstream job. For jobs that read only listings, ``data_dir`` may also be
    the path of a single CSV or Parquet export. An export without dates is assigned to ``day``.

    A missing state table is read as empty. An unreadable one fails the job, because continuing
    without it would resend everything and overwrite the existing state.
    """
    schema = to_ddl(SCHEMAS[name])
    path = find_table(spark, data_dir, name)
    if path and path.endswith(".csv"):
        return conform_to_schema(
            spark.read.options(**EXTERNAL_CSV_OPTIONS).csv(path), name, day
        )
    if path and name in REQUIRED_COLUMNS:
        return conform_to_schema(spark.read.parquet(path), name, day)
    if path:
        return spark.read.schema(schema).parquet(path)
    daily_table = DailyTable(spark, f"{data_dir}/{name}", "csv").held()
    feed = find_feed(spark, data_dir) if name == "listings" else None
    if feed and (feed.has_upserts or not daily_table.versions()):
        return feed.current()
    if daily_table.versions():
        return daily_table.read(schema)
    if name in OPTIONAL_TABLES:
        return empty_frame(spark, schema)
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a table's Parquet or CSV files, or None if there are none."""
    paths = [f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"]
    if name in REQUIRED_COLUMNS and data_dir.endswith((".parquet", ".csv")):
        paths.append(data_dir)
    return next((path for path in paths if Location(spark, path).exists()), None)


def find_feed(spark: SparkSession, data_dir: str) -> LotFeed | None:
    """The feed of the lots that earlier jobs built in a folder without a ``listings.parquet``."""
    feed = LotFeed(spark, data_dir)
    parquet_location = Location(spark, f"{data_dir}/listings.parquet")
    return feed if feed.exists() and not parquet_location.exists() else None


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_phrases(spark: SparkSession, path: str) -> DataFrame:
    """Read phrases and weights from CSV or Parquet. ``place`` defaults to file order."""
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = spark.read.options(**EXTERNAL_CSV_OPTIONS).csv(path)
    if "place" not in df.columns:
        df = df.withColumn("place", monotonically_increasing_id())
    return df.select([col(name).cast(dtype) for name, dtype in PHRASE_COLUMNS.items()])


def conform_to_schema(df: DataFrame, name: str, day: date | None = None) -> DataFrame:
    """Select and cast a table's declared columns, raising if required ones are missing.

    Missing optional columns and values that cannot be cast become null. An export without metadata
    columns is treated as a single portal's lot for ``day`` (default: today), in file order.
    """
    missing = sorted(set(REQUIRED_COLUMNS.get(name, SCHEMAS[name])) - set(df.columns))
    if missing:
        raise ValueError(
            f"Required columns are missing from {name}: {', '.join(missing)}"
        )
    source_types = dict(df.dtypes)
    day = day or datetime.now(ZoneInfo(LOCAL_TIME_ZONE)).date()
    return df.select(
        [
            _cast_column(column, source_types.get(column), dtype, day)
            for column, dtype in SCHEMAS[name].items()
        ]
    )


def _cast_column(
    column: str, source_type: str | None, target_type: str, day: date
) -> Column:
    if source_type == target_type:
        return col(column)
    if source_type == "string" and target_type in ("int", "bigint"):
        # Spreadsheets export integers as decimals (2.0) when the column has missing values.
        value = col(column).try_cast("decimal(38,6)")
    elif source_type:
        value = col(column)
    elif column == "row_id":
        value = monotonically_increasing_id()
    else:
        value = lit({"run_date": day, "portal": 1}.get(column))
    return value.try_cast(target_type).alias(column)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, oldest file first, with its declared schema.

    Jobs with expensive per-row work can set ``spread_by`` to repartition a small input by that
    column, so that all cores are used.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = to_ddl(SCHEMAS[name])
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    stream = spark.readStream.load(
        path, "parquet", schema, **stream_options(files_per_batch)
    )
    if spread_by and underutilizes_cores(spark.read.schema(schema).parquet(path)):
        return stream.repartition(spark.sparkContext.defaultParallelism, spread_by)
    return stream


def stream_changes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """The changes to the lots as a stream. The rows of a ``listings.parquet`` are all inserts."""
    if feed := find_feed(spark, data_dir):
        return feed.stream(files_per_batch)
    listings = stream_table(spark, data_dir, "listings", files_per_batch)
    return listings.withColumns({"change": lit(INSERTED), "revision": lit(0)})
