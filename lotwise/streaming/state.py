"""Keyed state built on streaming aggregates, with change detection and state store reads.

In update mode, Spark keeps the aggregate in its state store and emits the keys present in each
batch. Partial aggregation before the shuffle avoids hot keys. To detect which values actually
changed, rows are tagged with the batch timestamp, which is constant within a micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct, xxhash64

from lotwise.runtime import empty_frame
from lotwise.sources.files import Location
from lotwise.streaming.runner import get_checkpoint_path


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add an ``arrived`` column with the timestamp of the row's micro-batch."""
    return stream.withColumn("arrived", current_timestamp())


def is_current_batch(timestamp: Column) -> Column:
    """Check whether a batch timestamp matches the current micro-batch."""
    return timestamp == current_timestamp()


def aggregate_first_per_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Aggregate each key to its ``first`` row by ``order_by`` and its row count, ``n_seen``."""
    value_columns = [name for name in stream.columns if name not in (*keys, *order_by)]
    return (
        with_batch_timestamp(stream)
        .groupBy(xxhash64(*keys).alias("key_hash"), *keys)
        .agg(
            F.min(struct(*order_by, "arrived", *value_columns)).alias("first"),
            count("*").alias("n_seen"),
            F.min("arrived").alias("earliest_arrival"),
            F.max("arrived").alias("latest_arrival"),
        )
    )


def filter_changed_first_rows(first_rows: DataFrame) -> DataFrame:
    """Return the first rows from :func:`aggregate_first_per_key` that changed in this batch.

    ``is_new`` flags keys seen for the first time.
    """
    is_new = col("earliest_arrival") == col("latest_arrival")
    changed = first_rows.filter(is_current_batch(col("first.arrived")))
    internal_columns = (
        "key_hash",
        "first",
        "arrived",
        "earliest_arrival",
        "latest_arrival",
    )
    return changed.select("*", "first.*", is_new.alias("is_new")).drop(
        *internal_columns
    )


def read_state_store(aggregate: DataFrame, table_path: str) -> DataFrame:
    """Read all rows of a streaming aggregate as of its last batch, using Spark's state data source.

    Supports ``min``, ``max`` and ``count``, whose state equals their result. The query must use
    every aggregated column, or the optimizer prunes it from the state.
    """
    spark = aggregate.sparkSession
    checkpoint = get_checkpoint_path(table_path)
    if not Location(spark, f"{checkpoint}/commits").names():
        return empty_frame(spark, aggregate.schema.toNullable().toDDL())
    state = spark.read.format("statestore").load(checkpoint)
    value_schema = aggregate.schema.toNullable()[len(state.schema["key"].dataType) :]
    return state.withColumn("value", col("value").cast(value_schema)).select(
        "key.*", "value.*"
    )
