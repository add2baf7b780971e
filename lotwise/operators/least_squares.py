"""Exact per-group least squares that supports constant and collinear features.

Each task reduces its rows to one small triangular R factor per group, and the factors are stacked
and reduced again (tall-and-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012). Input rows are
never shuffled, and unlike the normal equations this does not square the condition number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# Singular values below this fraction of the largest are treated as zero (exact collinearity).
RANK_TOLERANCE = 1e-11


def fit_least_squares(
    frame: DataFrame, key: str, features: Sequence[Column], target: Column
) -> DataFrame:
    """Fit a linear model per ``key``, returning one row of ``coefficients`` in feature order."""
    numeric_cols = (
        column.cast("double").alias(f"x{i}")
        for i, column in enumerate([*features, target])
    )
    rows = frame.select(key, *numeric_cols)

    def compute_r_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Reduce each group's rows to their R factor, which has the same least-squares solution."""
        factors: dict[object, pd.DataFrame] = {}
        for batch in batches:
            for group_key, group_rows in batch.groupby(key):
                stacked = pd.concat(
                    [factors.get(group_key), group_rows.drop(columns=key)]
                )
                factors[group_key] = pd.DataFrame(
                    np.linalg.qr(stacked, "r"), columns=stacked.columns
                )
        return (
            factor.assign(**{key: group_key}) for group_key, factor in factors.items()
        )

    def solve(group_key: tuple, factors: pd.DataFrame) -> pd.DataFrame:
        stacked = factors.drop(columns=key).to_numpy()
        scale = np.linalg.norm(stacked[:, :-1], axis=0)
        scale[scale == 0] = 1
        scaled_coefs = np.linalg.lstsq(
            stacked[:, :-1] / scale, stacked[:, -1], rcond=RANK_TOLERANCE
        )[0]
        return pd.DataFrame([(*group_key, scaled_coefs / scale)])

    # An intermediate reduce stage keeps a single task from receiving every upstream task's factors.
    n_reducers = math.isqrt(frame.sparkSession.sparkContext.defaultParallelism)
    return (
        rows.mapInPandas(compute_r_factors, rows.schema)
        .repartition(n_reducers)
        .mapInPandas(compute_r_factors, rows.schema)
        .groupBy(key)
        .applyInPandas(
            solve, f"{frame.select(key).schema.toDDL()}, coefficients array<double>"
        )
    )


def linear_prediction(features: Sequence[Column], coefficients: Column) -> Column:
    """Return the dot product of the features and an array of coefficients."""
    return sum(
        (coefficients[i] * feature for i, feature in enumerate(features)), lit(0.0)
    )
