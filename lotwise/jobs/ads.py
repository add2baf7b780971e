"""Jobs that track listings across daily snapshots (lots) and detect duplicate listings."""

from __future__ import annotations

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from lotwise.plans import duplicates, timeline
from lotwise.plans.lots import Lots
from lotwise.sources.outputs import Log, Table, resolve_output_folder
from lotwise.sources.tables import read_table


def upsert_listing_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increments: int = 2,
    rewrite_after: int = 30,
) -> DataFrame:
    """Upsert daily snapshots into ``listing_master`` and return the current row for each listing.

    Snapshots are appended in up to ``increments`` batches of whole days, each committed atomically
    with one row per link. An interruption loses at most one batch, and merging a snapshot is
    idempotent. After every ``rewrite_after`` batches, the log is compacted into
    ``listing_master_merged`` so that earlier batches need not be read again.
    """
    lots = Lots.read(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/listing_master"
    log = Log(spark, path).held()
    compacted = Table(spark, f"{path}_merged").held()

    def read_master_rows() -> DataFrame:
        uncompacted_df = log.read(
            timeline.MASTER_SCHEMA, since=compacted.next_version()
        )
        return compacted.read(timeline.MASTER_SCHEMA).union(uncompacted_df)

    for days in batched(lots.days, max(math.ceil(len(lots.days) / increments), 1)):
        batch_df = lots.rows.filter(col("run_date").between(days[0], days[-1]))
        log.append(timeline.merge_master(timeline.to_master_rows(batch_df)))
    if log.next_version() - compacted.next_version() >= max(rewrite_after, 1):
        compacted.replace(
            timeline.merge_master(read_master_rows()), log.next_version() - 1
        )
    latest_date = read_master_rows().agg(F.max("last_seen")).first()[0]
    derived_cols = {"days": size("days"), "active": col("last_seen") == latest_date}
    return (
        timeline.merge_master(read_master_rows())
        .withColumns(derived_cols)
        .withColumnRenamed("days", "n_days")
    )


def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each listing's price validity periods and write them to ``price_history``."""
    periods_df = timeline.build_price_periods(read_table(spark, data_dir, "listings"))
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/price_history"
    ).replace(periods_df)


def lot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, returned, removed and repriced listings between consecutive daily snapshots."""
    return timeline.changes(Lots.read(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on market per locality, treating active listings as right-censored."""
    return timeline.survival(Lots.read(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether high-scoring listings leave the market sooner or cut their price less."""
    return timeline.backtest(Lots.read(spark, data_dir))


def same_flat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate listings that deduplication by link misses."""
    return duplicates.find_duplicate_pairs(read_table(spark, data_dir, "listings"))


def same_flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster links that list the same apartment and identify the cheapest in each cluster."""
    return duplicates.cluster_duplicates(read_table(spark, data_dir, "listings"))


def relisted_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apartments relisted under a new link, which hides their true time on market."""
    return duplicates.find_relistings(read_table(spark, data_dir, "listings"))
