"""The scheduled pipeline from stored pages to delivery plan, and send history backfills."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from lotwise.jobs.alerts import write_pending
from lotwise.jobs.cleaning import build_listings
from lotwise.jobs.digest import FIXED_CHAT, write_delivery_plan
from lotwise.jobs.opportunities import publish_candidates
from lotwise.plans import delivery, digest, market, replay
from lotwise.plans.history import HISTORY_SIZE
from lotwise.plans.lots import Lots
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.outputs import Table, resolve_output_folder
from lotwise.sources.state import State
from lotwise.sources.tables import conform_to_schema, read_table, read_tables


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    fixed_chat: int | None = FIXED_CHAT,
) -> DataFrame:
    """Run the full pipeline for one day or all days and return daily row counts per stage.

    Writes the raw and clean lots, the candidates, the pending alerts, both report types, the
    digest messages and the delivery plan. Each output overwrites only this run's date partitions,
    so an interrupted run is safe to retry.
    """
    state = State(spark, data_dir, out_dir)
    recipients = delivery.recipients(state.subscribers(), fixed_chat)
    listings = conform_to_schema(
        build_listings(spark, data_dir, state.out, day), "listings"
    )
    lots = Lots(materialize(listings), state.built_lots.latest_days())
    digest_sends = state.digest_sends(lots.rows)

    def run_alert_stages() -> tuple[DataFrame, DataFrame, DataFrame]:
        market_rows = materialize(market.filter_market_rows(lots.rows))
        ranked = materialize(market.rank_candidates(lots.subset(market_rows)))
        _, pending = run_concurrently(
            spark,
            lambda: publish_candidates(ranked, lots.days, state),
            lambda: write_pending(lots.subset(ranked), state),
        )
        return market_rows, ranked, pending

    def run_digest_stages() -> tuple[DataFrame, DataFrame]:
        flagged = digest.materialize_sent_flags(lots, digest_sends)
        return digest.filter_unsent(flagged), write_delivery_plan(
            flagged, recipients, state
        )

    (market_rows, ranked, pending), (new_listings, send_plan) = run_concurrently(
        spark, run_alert_stages, run_digest_stages
    )
    stages = {
        "n_listings": lots.rows.select("run_date"),
        "n_market": market_rows.select("run_date"),
        "n_candidates": ranked.select("run_date", "link", "rank_no"),
        "n_pending": pending.select("run_date"),
        "n_new": new_listings.select("run_date", "link", "valor_m2"),
        "n_messages": send_plan.filter(col("recipient_no") == 1).select("run_date"),
        "n_sends": send_plan.select("run_date"),
    }
    return _summarize_stages(stages)


def _summarize_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """Return daily row counts per stage, with the top candidate and cheapest new listing."""

    def min_link_by(column: str) -> Column:
        return F.min(when(col(column).isNotNull(), struct(column, "link")))["link"]

    stage_rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("stage", lit(name)) for name, df in stages.items()),
    )
    return stage_rows.groupBy("run_date").agg(
        *(count_if(col("stage") == name).alias(name) for name in stages),
        min_link_by("rank_no").alias("top_link"),
        min_link_by("valor_m2").alias("cheapest_new_link"),
    )


def digest_history_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_size: int = HISTORY_SIZE,
) -> DataFrame:
    """Backfill the digest in date order to measure resends caused by the history size limit.

    Writes the final history to ``replayed_digest_history``.
    """
    sent_links, send_log = read_tables(spark, data_dir, "sent_links", "send_log")
    results, history = replay.digest(
        Lots.read(spark, data_dir), sent_links, send_log, history_size
    )
    Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/replayed_digest_history"
    ).replace(history)
    return results


def alert_history_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_size: int = HISTORY_SIZE,
) -> DataFrame:
    """Backfill alerts in date order, marking each day's as sent before preparing the next.

    Writes the final history to ``replayed_alert_history``.
    """
    sent_links = read_table(spark, data_dir, "sent_links")
    results, history = replay.replay_alerts(
        Lots.read(spark, data_dir), sent_links, history_size
    )
    Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/replayed_alert_history"
    ).replace(history)
    return results
