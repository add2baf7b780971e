"""Row numbers and running aggregates for groups of any size.

A window function sorts an entire group in one task. Large groups are instead range-partitioned
evenly; each partition processes its own rows and applies the carry-over from preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from lotwise.operators.groups import GroupSpec, join_lookup
from lotwise.runtime import materialize

Order = Sequence[Column | str]


def number_rows(
    frame: DataFrame,
    by: GroupSpec,
    order: Order,
    name: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group and, optionally, the group size as ``size_col``."""
    if by.fit_one_task:
        window = by.window.orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        size_exprs = {size_col: count("*").over(full_window)} if size_col else {}
        return frame.withColumns(
            {name: F.row_number().over(window).cast("bigint"), **size_exprs}
        )

    # These IDs are consecutive within a partition, which avoids a second shuffle for a window.
    partitioned = materialize(
        _with_range_partition(frame, by, order)
        .sortWithinPartitions(*by.keys, *order)
        .withColumn("_id", monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy(*by.keys, "_range").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    offsets = range_stats.select(
        *by.keys,
        "_range",
        (
            F.sum("_rows").over(_cumulative_window(by.window, ["_range"]))
            - col("_last_id")
        ).alias("_shift"),
        F.sum("_rows").over(by.window).alias("_group_rows"),
    )
    return join_lookup(partitioned, offsets, [*by.keys, "_range"]).select(
        *frame.columns,
        (col("_id") + col("_shift")).alias(name),
        *([col("_group_rows").alias(size_col)] if size_col else []),
    )


def running_sum(
    frame: DataFrame, by: GroupSpec, order: Order, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group. The column must not contain nulls."""
    return _with_running_aggregate(
        frame,
        by,
        order,
        value,
        name,
        F.sum,
        lambda local, carry: local + zeroifnull(carry),
    )


def running_min(
    frame: DataFrame, by: GroupSpec, order: Order, value: str, name: str
) -> DataFrame:
    """Add the cumulative minimum of ``value`` within each group, ignoring nulls."""
    return _with_running_aggregate(frame, by, order, value, name, F.min, least)


def running_max(
    frame: DataFrame, by: GroupSpec, order: Order, value: str, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``value`` within each group, ignoring nulls."""
    return _with_running_aggregate(frame, by, order, value, name, F.max, greatest)


def with_previous(
    frame: DataFrame, by: GroupSpec, order: Order, *columns: str
) -> DataFrame:
    """Add each column lagged by one row as ``previous_<column>``; null on a group's first row."""
    if by.fit_one_task:
        window = by.window.orderBy(*order)
        return frame.withColumns(
            {f"previous_{c}": lag(c).over(window) for c in columns}
        )
    numbered = number_rows(frame, by, order, "_place")
    lagged = numbered.select(
        *by.keys,
        (col("_place") + 1).alias("_place"),
        *(col(column).alias(f"previous_{column}") for column in columns),
    )
    return numbered.join(lagged, [*by.keys, "_place"], "left").drop("_place")


def top_per_key(
    frame: DataFrame, keys: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based row number.

    Below the window group limit threshold, Spark keeps only each task's top ``k`` rows before the
    shuffle. For larger ``k``, ranking within salted buckets of each key first has the same effect.
    """
    conf = frame.sparkSession.conf
    if k >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = frame.sparkSession.sparkContext.defaultParallelism
        salted_window = Window.partitionBy(
            *keys, pmod(xxhash64(*frame.columns), lit(n_salts))
        )
        frame = frame.withColumn(
            name, F.row_number().over(salted_window.orderBy(*order))
        )
        frame = frame.filter(col(name) <= k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(name, row_number).filter(col(name) <= k)


def _with_running_aggregate(
    frame: DataFrame,
    by: GroupSpec,
    order: Order,
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    if by.fit_one_task:
        return frame.withColumn(
            name, aggregate(value).over(_cumulative_window(by.window, order))
        )
    partitioned = materialize(_with_range_partition(frame, by, order))
    by_range = by.split_by("_range")
    preceding_ranges = by.window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over = (
        partitioned.groupBy(*by_range.keys)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_ranges))
    )
    local_agg = aggregate(value).over(_cumulative_window(by_range.window, order))
    return join_lookup(partitioned, carry_over, by_range.keys).select(
        *frame.columns, combine(local_agg, col("_carried")).alias(name)
    )


def _with_range_partition(frame: DataFrame, by: GroupSpec, order: Order) -> DataFrame:
    """Add a range partition ID. Boundaries are sampled, so materialize the result before reuse."""
    return frame.repartitionByRange(*by.keys, *order).withColumn(
        "_range", spark_partition_id()
    )


def _cumulative_window(window: WindowSpec, order: Order) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
