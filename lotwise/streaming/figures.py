"""Market statistics per day and locality, updated incrementally from the lot change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from lotwise.plans import market
from lotwise.plans.lots import WEEK_DAYS, count_rows_by_day
from lotwise.runtime import materialize, literal_frame
from lotwise.sources.feed import LotFeed, get_post_images, get_pre_images
from lotwise.sources.outputs import DailyTable

_DAY_KEY = ["run_date", "localidad"]
_TOTAL_TYPE = "decimal(28,8)"
_RECOUNT_SCHEMA = "run_date date, recounted_at int"
_STORED_SCHEMA = (
    f"{_RECOUNT_SCHEMA}, localidad string, n_listings bigint, n_in_budget bigint, "
    f"total_m2 {_TOTAL_TYPE}, min_m2 double, max_m2 double"
)


def compute_daily_stats(listings: DataFrame) -> DataFrame:
    """Compute counts and the sum, min and max price per square metre by day and locality."""
    return (
        market.filter_market_rows(listings)
        .groupBy("run_date", "localidad")
        .agg(
            count("*").alias("n_listings"),
            count_if(col("precio") <= market.MAX_PRICE).alias("n_in_budget"),
            # Sum as decimals so that the result does not depend on row order.
            F.sum(col("valor_m2").cast("decimal(18,8)")).alias("total_m2"),
            F.min("valor_m2").alias("min_m2"),
            F.max("valor_m2").alias("max_m2"),
        )
    )


def into_windows(days: DataFrame) -> DataFrame:
    """Roll up daily statistics into every sliding seven-day window containing one of the days."""
    window_starts = explode(sequence(date_sub("run_date", WEEK_DAYS - 1), "run_date"))
    windows = _merge_stats(
        days.withColumn("window_start", window_starts), ["window_start", "localidad"]
    )
    mean = col("total_m2").cast("double") / col("n_listings")
    return windows.withColumn("total_m2", mean).withColumnRenamed("total_m2", "mean_m2")


class DailyStats:
    """Persisted :func:`compute_daily_stats` results for the lots in a change feed.

    Each change adds its post-image to the day's statistics and subtracts its pre-image, without
    reading the lot. The day is recomputed from the full feed only if the pre-image held its
    locality's min or max. A row with a null locality stores the revision of that recomputation in
    ``recounted_at``; changes up to that revision are already included, whenever they arrive.
    """

    def __init__(self, feed: LotFeed, path: str):
        self._spark, self._feed = feed.log.spark, feed
        self._table = DailyTable(self._spark, path).held()

    def read(self) -> DataFrame:
        return self._table.read(_STORED_SCHEMA).filter(col("localidad").isNotNull())

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes from the feed. Idempotent if the batch is replayed."""
        days = count_rows_by_day(changes)
        stored = self._table.read(_STORED_SCHEMA, days)
        recounted_at = dict(
            stored.select("run_date", "recounted_at").dropna().collect()
        )
        joined = changes.join(
            broadcast(self._recounts(recounted_at)), "run_date", "left"
        )
        unapplied = joined.filter(col("revision") > coalesce("recounted_at", lit(-1)))
        existing_stats = stored.filter(col("localidad").isNotNull()).drop(
            "recounted_at"
        )
        gross_stats = _merge_stats(
            compute_daily_stats(get_post_images(unapplied)).unionByName(existing_stats),
            _DAY_KEY,
        )
        net_stats = materialize(
            _subtract_stats(gross_stats, compute_daily_stats(get_pre_images(unapplied)))
        )

        stale_days = list(count_rows_by_day(net_stats.filter(~col("extremes_stand"))))
        recounted_at |= dict.fromkeys(stale_days, self._feed.revision)
        valid_stats = net_stats.filter(~col("run_date").isin(stale_days)).drop(
            "extremes_stand"
        )
        stats = _merge_stats(
            valid_stats.union(compute_daily_stats(self._feed.current(stale_days))),
            _DAY_KEY,
        )
        rows = stats.unionByName(self._recounts(recounted_at), allowMissingColumns=True)
        self._table.write(rows, days, version=batch_id)

    def _recounts(self, revisions: dict[date, int]) -> DataFrame:
        return literal_frame(self._spark, revisions.items(), _RECOUNT_SCHEMA)


def _subtract_stats(stats: DataFrame, removed_stats: DataFrame) -> DataFrame:
    """Subtract removed rows' statistics. ``extremes_stand`` is true if min and max remain valid."""
    joined = stats.join(
        removed_stats.select(*_DAY_KEY, struct("*").alias("gone")), _DAY_KEY, "full"
    )
    sum_columns = ("n_listings", "n_in_budget", "total_m2")
    net_stats = joined.withColumns(
        {name: col(name) - zeroifnull(f"gone.{name}") for name in sum_columns}
    )
    within_bounds = (col("gone.min_m2") > col("min_m2")) & (
        col("gone.max_m2") < col("max_m2")
    )
    # A delete may arrive before its insert; this must not leave a locality with no rows.
    min_max_valid = col("gone").isNull() | (
        within_bounds & (col("n_listings") > 0)
    ).eqNullSafe(True)
    return net_stats.withColumn("extremes_stand", min_max_valid).drop("gone")


def _merge_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stats.groupBy(*keys).agg(
        F.sum("n_listings").alias("n_listings"),
        F.sum("n_in_budget").alias("n_in_budget"),
        F.sum("total_m2").cast(_TOTAL_TYPE).alias("total_m2"),
        F.min("min_m2").alias("min_m2"),
        F.max("max_m2").alias("max_m2"),
    )
