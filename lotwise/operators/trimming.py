"""Iterative outlier removal using Tukey's fences, repeated until no outliers remain."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit, when

from lotwise.operators.groups import GroupSpec, join_lookup
from lotwise.operators.ordering import running_sum
from lotwise.runtime import materialize

# The fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def trim_outliers(frame: DataFrame, by: GroupSpec, column: str) -> DataFrame:
    """Iteratively remove outliers from each group's finite values and summarize the rest.

    Returns the keys, ``n_start``, ``n_kept``, ``n_passes`` (passes that removed values), and the
    ``low``, ``median`` and ``high`` of the retained values. These always form a contiguous slice of
    the sorted values, so each group is sorted once and a pass only adjusts the slice bounds.
    """
    frame, by = by.settle(frame.select(*by.keys, column))
    return (_trim_whole_groups if by.fit_one_task else _trim_split_groups)(
        frame, by, column
    )


def _fences(q1, q3):
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def _quantile(values: np.ndarray, probability: float) -> float:
    """Return a quantile of a sorted array, using the same interpolation as ``_value_at``."""
    position = probability * (len(values) - 1)
    lower = values[int(position)]
    upper = values[int(np.ceil(position))]
    fraction = position % 1
    return lower if lower == upper else (1 - fraction) * lower + fraction * upper


def _trim_whole_groups(frame: DataFrame, by: GroupSpec, column: str) -> DataFrame:
    def trim_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows[column].to_numpy())
        n_passes = 0
        while True:
            lower_fence, upper_fence = _fences(
                _quantile(values, 0.25), _quantile(values, 0.75)
            )
            if lower_fence <= values[0] and values[-1] <= upper_fence:
                stats = (values[0], _quantile(values, 0.5), values[-1])
                return pd.DataFrame([(*key, len(rows), len(values), n_passes, *stats)])
            values = values[
                np.searchsorted(values, lower_fence, "left") : np.searchsorted(
                    values, upper_fence, "right"
                )
            ]
            n_passes += 1

    schema = (
        f"{frame.drop(column).schema.toDDL()}, n_start bigint, n_kept bigint, n_passes int, "
        "low double, median double, high double"
    )
    return frame.groupBy(*by.keys).applyInPandas(trim_group, schema)


def _trim_split_groups(frame: DataFrame, by: GroupSpec, column: str) -> DataFrame:
    runs = materialize(_sorted_runs(frame, by, column))
    slice_aggs = [
        F.min("start").alias("_skipped"),
        F.sum(col("stop") - col("start")).alias("n_kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    slices = runs.groupBy(*by.keys).agg(*slice_aggs)
    slices = slices.withColumns({"n_start": col("n_kept"), "n_passes": lit(0)})
    quartiles = [
        _value_at(col("_skipped") + probability * (col("n_kept") - 1)).alias(name)
        for name, probability in (("_first", 0.25), ("median", 0.5), ("_third", 0.75))
    ]
    lower_fence, upper_fence = _fences(col("_first"), col("_third"))
    converged = (lower_fence <= col("low")) & (col("high") <= upper_fence)
    result = None
    while True:
        stats = materialize(
            join_lookup(runs, slices, by.keys, "inner")
            .groupBy(*slices.columns)
            .agg(*quartiles)
        )
        result = (
            result.union(stats.where(converged)) if result else stats.where(converged)
        )
        if stats.where(~converged).isEmpty():
            return result.select(
                *by.keys, "n_start", "n_kept", "n_passes", "low", "median", "high"
            )
        slices = (
            runs.join(stats.where(~converged), list(by.keys))
            .where(
                col("value").between(
                    greatest(lower_fence, "low"), least(upper_fence, "high")
                )
            )
            .groupBy(*by.keys, "n_start", (col("n_passes") + 1).alias("n_passes"))
            .agg(*slice_aggs)
            .select(slices.columns)
        )


def _sorted_runs(frame: DataFrame, by: GroupSpec, column: str) -> DataFrame:
    """Run-length encode each group's sorted values as ``value``, ``start``, exclusive ``stop``."""
    counts = frame.groupBy(*by.keys, col(column).alias("value")).count()
    runs = running_sum(counts, by, ["value"], "count", "stop")
    return runs.select(
        *by.keys, "value", (col("stop") - col("count")).alias("start"), "stop"
    )


def _value_at(position: Column) -> Column:
    """Build an aggregate over sorted runs that interpolates the value at a fractional position."""

    def get_value(index: Column) -> Column:
        return F.max(
            when((col("start") <= index) & (index < col("stop")), col("value"))
        )

    lower = get_value(floor(position))
    upper = get_value(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
