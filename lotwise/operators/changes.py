"""Changelog outputs: a ``sign`` of 1 inserts a row and a ``sign`` of -1 retracts it.

A changelog is append-only, so the cost of a correction is proportional to the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, concat, lit, transform

SIGN = "sign"


def changelog_schema(schema: str) -> str:
    """Return the changelog schema for a table with the given DDL schema."""
    return f"{schema}, {SIGN} int"


def get_active_rows(changelog: DataFrame) -> DataFrame:
    """Return the rows that were inserted and not retracted."""
    return _sum_signs(changelog).filter(col(SIGN) > 0).drop(SIGN)


def diff_rows(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the changelog that transforms ``previous`` into ``current``."""
    signed = current.withColumn(SIGN, lit(1)).unionByName(
        previous.withColumn(SIGN, lit(-1))
    )
    return _sum_signs(signed).filter(col(SIGN) != 0)


def diff_arrays(current: Column, previous: Column) -> Column:
    """Like :func:`diff_rows`, but for two arrays of structs."""

    def signed_except(left: Column, right: Column, sign: int) -> Column:
        return transform(
            array_except(left, right), lambda r: r.withField(SIGN, lit(sign))
        )

    return concat(
        signed_except(current, previous, 1), signed_except(previous, current, -1)
    )


def _sum_signs(changelog: DataFrame) -> DataFrame:
    value_cols = [name for name in changelog.columns if name != SIGN]
    return changelog.groupBy(value_cols).agg(F.sum(SIGN).cast("int").alias(SIGN))
