"""Helpers for train/test splitting and reporting holdout metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, datediff, when

from lotwise.plans.lots import WEEK_DAYS, Lots
from lotwise.runtime import literal_frame
from lotwise.sources.outputs import Table

log = logging.getLogger(__name__)


def has_role(role: str) -> Column:
    return col("row_role") == role


def split_by_last_week(lots: Lots, has_label: Column, unlabelled_role: str) -> Column:
    """Assign labelled rows from the last seven days to 'test' and earlier ones to 'train'."""
    is_recent = datediff(lots.last_day, "run_date") < WEEK_DAYS
    return (
        when(has_label & is_recent, "test")
        .when(has_label, "train")
        .otherwise(unlabelled_role)
    )


def report(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log model metrics and write them as a single JSON record."""
    log.info("%s: %s", path, metrics)
    schema = ", ".join(f"{name} double" for name in metrics)
    Table(spark, path, "json").replace(
        literal_frame(spark, [list(metrics.values())], schema)
    )
