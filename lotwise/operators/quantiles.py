"""Exact, linearly interpolated quantiles for groups of any size, without sorting.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. However, a
quantile is unchanged when values are clamped to bounds that enclose it. For large groups, a
quantile sketch first finds tight bounds, so ``percentile`` sees only a few distinct values. Every
pass is partially aggregated before its shuffle.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nullifzero,
    percentile,
    percentile_approx,
    raise_error,
    rint,
    split,
    struct,
    try_divide,
    when,
)

from lotwise.operators.groups import GroupSpec, join_lookup

# Each pass splits the in-bounds values into this many equal-frequency steps and keeps about five.
# The sketch's rank error is at most a tenth of a step, regardless of the data distribution.
STEPS, SKETCH_ACCURACY = 1000, 10_000
NARROWING_PER_PASS = STEPS // 8


class Quantile(NamedTuple):
    """The value at position ``share * (n - 1)`` among a column's sorted finite values.

    Nulls are ignored.
    """

    column: str
    share: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def summarize(
    frame: DataFrame, by: GroupSpec, **measures: Column | Quantile
) -> DataFrame:
    """Compute the named aggregates and exact quantiles, returning one row per group.

    Call ``by.settle`` first if the input is expensive to recompute.
    """
    quantiles = {name: m for name, m in measures.items() if isinstance(m, Quantile)}
    exact_aggs = {name: percentile(*quantile) for name, quantile in quantiles.items()}
    bounds = dict.fromkeys(quantiles, (lit(-math.inf), lit(math.inf)))
    rows, max_rows_in_bounds = frame, by.largest
    while max_rows_in_bounds > by.task_rows:
        bound_aggs = (
            _narrow_bounds(q, *bounds[name]).alias(f"_{name}")
            for name, q in quantiles.items()
        )
        rows = join_lookup(frame, rows.groupBy(*by.keys).agg(*bound_aggs), by.keys)
        bounds = {
            name: (col(f"_{name}.low"), col(f"_{name}.high")) for name in quantiles
        }
        exact_aggs = {
            name: _exact_quantile_in_bounds(q, *bounds[name])
            for name, q in quantiles.items()
        }
        max_rows_in_bounds //= NARROWING_PER_PASS
    return rows.groupBy(*by.keys).agg(
        *(m.alias(name) for name, m in (measures | exact_aggs).items())
    )


def with_group_median(
    frame: DataFrame, by: GroupSpec, column: str, name: str
) -> DataFrame:
    """Add the group's exact median of ``column`` to every row, ignoring nulls.

    Call ``by.settle`` first if the input is expensive to recompute.
    """
    if by.fit_one_task:
        return frame.withColumn(name, F.median(column).over(by.window))
    return join_lookup(frame, summarize(frame, by, **{name: median(column)}), by.keys)


def _narrow_bounds(quantile: Quantile, low: Column, high: Column) -> Column:
    """Build an aggregate for tighter bounds that enclose both values adjacent to the quantile."""
    value = col(quantile.column).cast("double")
    interior_value = when((value > low) & (value < high), value)
    percentages_csv = ",".join(str(step / STEPS) for step in range(STEPS + 1))
    percentages = split(lit(percentages_csv), ",").cast("array<double>")
    cut_points = percentile_approx(interior_value, percentages, SKETCH_ACCURACY)
    position = quantile.share * (count(value) - 1) - count_if(value <= low)

    def get_cut_point(direction: int) -> Column:
        """Return the cut point two ranks plus two steps from the position; null if out of range."""
        step = rint(try_divide(position + 2 * direction, count(interior_value)) * STEPS)
        return get(cut_points, (step + 2 * direction).try_cast("int"))

    # If the quantile falls among values tied at one bound, move the other bound towards it.
    new_low = when(position > count(interior_value), F.max(interior_value)).otherwise(
        get_cut_point(-1)
    )
    new_high = when(position < -1, F.min(interior_value)).otherwise(get_cut_point(+1))
    return struct(
        coalesce(new_low, F.max(low)).alias("low"),
        coalesce(new_high, F.min(high)).alias("high"),
    )


def _exact_quantile_in_bounds(quantile: Quantile, low: Column, high: Column) -> Column:
    """Build an aggregate for the exact quantile, validating the bounds against exact counts."""
    value = col(quantile.column).cast("double")
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    position = quantile.share * (nullifzero(count(value)) - 1)
    out_of_bounds = (count_if(value < low) > position) | (
        count_if(value <= high) - 1 < position
    )
    return when(
        out_of_bounds, raise_error("A quantile lies outside its sketched limits")
    ).otherwise(percentile(clamped, quantile.share))
