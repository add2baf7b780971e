"""End-to-end pipeline from scraped rows to notices: two streams linked by the lot change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from lotwise.operators.changes import changelog_schema, get_active_rows
from lotwise.plans import notices
from lotwise.plans.lots import Lots
from lotwise.sources.buckets import LinkLog
from lotwise.sources.feed import LotFeed
from lotwise.sources.schemas import to_ddl
from lotwise.sources.state import State
from lotwise.streaming.listings import clean_listings_stream
from lotwise.streaming.notices import AlertCandidateStore, track_link_sightings
from lotwise.streaming.runner import for_each_batch

_LINK_RULES = {notices.NEW: notices.first_unsent, notices.PRICE_CUT: notices.price_cuts}


def exports_to_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    lots_per_batch: int | None = None,
    finished: bool = True,
) -> DataFrame:
    """Clean scraped rows and emit each complete lot's new listings, opportunities and price cuts.

    The first stage is ``clean_listings_stream`` and the second is ``announce_lots_stream``, each
    with its own checkpoint. A lot is complete once a later day has data or the input is
    ``finished``, so pass ``finished=False`` while the scrapers are still running.
    """
    state = State(spark, data_dir, out_dir)
    clean_listings_stream(spark, data_dir, state.out, files_per_batch)
    return _run_notice_stream(
        LotFeed(spark, state.out), state, lots_per_batch, finished
    )


def announce_lots_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    lots_per_batch: int | None = None,
    finished: bool = True,
) -> DataFrame:
    """Append stored lots' new listings, opportunities and price cuts to ``notices`` exactly once.

    Streams the lot change feed that ``daily_run`` or a cleaning job wrote to ``out_dir``. The
    latest lot is deferred unless ``finished`` is true. If a lot is rebuilt after it was announced,
    or arrives out of order, the affected notices are retracted and reissued.
    """
    state = State(spark, data_dir, out_dir)
    feed = LotFeed(spark, state.out)
    if not feed.exists():
        raise FileNotFoundError(f"No job has built lots in {out_dir}")
    return _run_notice_stream(feed, state, lots_per_batch, finished)


def _run_notice_stream(
    feed: LotFeed, state: State, lots_per_batch: int | None, finished: bool
) -> DataFrame:
    schema = changelog_schema(to_ddl(notices.NOTICE_SCHEMA))
    sent_links = state.bucketed_sends()
    log = LinkLog(state.spark, f"{state.out}/notices", schema=schema).held()
    candidates = AlertCandidateStore(log, sent_links)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        impact_by_day = (
            batch_df.select(inline("recent"))
            .groupBy("run_date")
            .agg(F.max("moves_market"))
        )
        analysed_days = candidates.table.folders()
        if days := [
            day
            for day, has_impact in impact_by_day.collect()
            if has_impact or day not in analysed_days
        ]:
            candidates.analyse(Lots(feed.current(days), days), batch_id)
        changes_by_kind = {
            kind: batch_df.select("link", inline(kind)) for kind in _LINK_RULES
        }
        alerts = log.read(schema).filter(col("kind") == notices.OPPORTUNITY)
        if alert_changes := candidates.changes_to(
            get_active_rows(alerts.drop("kind", "previous_precio"))
        ):
            changes_by_kind[notices.OPPORTUNITY] = alert_changes
        notice_dfs = (
            df.withColumn("kind", lit(kind)) for kind, df in changes_by_kind.items()
        )
        log.append(reduce(_union_by_name, notice_dfs, alerts.limit(0)), batch_id)

    complete_days = feed.days[: None if finished else -1]
    pending_days = sorted(set(complete_days) - candidates.table.folders().keys())
    # A file limit would split lots across batches, so limit the days the stream reads instead.
    cutoff_days = (
        pending_days[lots_per_batch - 1 :: lots_per_batch] if lots_per_batch else []
    )
    for cutoff in sorted({*cutoff_days, *complete_days[-1:]}):
        changes = notices.with_market_impact_flag(
            feed.stream(days=(d for d in complete_days if d <= cutoff))
        )
        links = track_link_sightings(
            changes, sent_links, "precio", "valor_m2", "moves_market", **_LINK_RULES
        )
        for_each_batch(links, log.path, process_batch, "update")
    return get_active_rows(log.read(schema))


def _union_by_name(some: DataFrame, more: DataFrame) -> DataFrame:
    return some.unionByName(more, allowMissingColumns=True)
