"""Streaming jobs over scraped rows and daily lots.

Lot streams read ``listings.parquet``. If it is absent they fall back to ``lot_feed``, picking up
the lots that other jobs build in that directory, including rebuilt days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, struct

from lotwise.operators.changes import changelog_schema, get_active_rows
from lotwise.plans import cleaning, digest, market, notices
from lotwise.plans.cleaning import EXPORT_ORDER
from lotwise.plans.lots import Lots, count_rows_by_day
from lotwise.runtime import scratch_scope, run_concurrently
from lotwise.sources.buckets import LinkLog
from lotwise.sources.feed import LISTING_VALUE_COLUMNS, LotFeed
from lotwise.sources.outputs import Log, Table, resolve_output_folder
from lotwise.sources.schemas import LOT_KEY
from lotwise.sources.state import State
from lotwise.sources.tables import find_feed, stream_changes, stream_table
from lotwise.streaming.figures import DailyStats, compute_daily_stats, into_windows
from lotwise.streaming.notices import AlertCandidateStore, track_link_sightings
from lotwise.streaming.runner import (
    append_to_log,
    for_each_batch,
    for_complete_lots,
    materialize_aggregate,
)
from lotwise.streaming.state import (
    filter_changed_first_rows,
    aggregate_first_per_key,
    read_state_store,
)

ANNOUNCEMENT_SCHEMA = "link string, run_date date, precio bigint, valor_m2 double"
ALERT_SCHEMA = (
    "link string, run_date date, alert_no bigint, puntaje int, descuento_mercado double"
)
PRICE_CUT_SCHEMA = (
    "run_date date, link string, precio bigint, previous_date date, previous_precio bigint, "
    "cut_share double, already_sent boolean"
)


def clean_listings_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally clean and deduplicate scraped rows into lots, regardless of arrival order.

    The state store holds one deduplicated row per day and link. Each batch upserts its own keys and
    appends only the rows it changed to ``lot_feed``, even for days already built by a batch job.
    Rows without a link are quarantined in ``linkless_log``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    feed = LotFeed(spark, output_root)
    path = f"{output_root}/clean_lots"
    quarantine = Log(spark, f"{output_root}/linkless_log").held()
    is_missing_link = col("linkless").isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: feed.upsert(
                batch_df.filter(~is_missing_link),
                count_rows_by_day(batch_df),
                f"batch{batch_id}",
            ),
            lambda: quarantine.append(
                batch_df.filter(is_missing_link).select("linkless.*"), batch_id
            ),
        )

    raw = stream_table(spark, data_dir, "raw_listings", files_per_batch)
    parsed = cleaning.parse_listings(raw.filter(cleaning.has_link()), *EXPORT_ORDER)
    deduplicated = aggregate_first_per_key(parsed, LOT_KEY, EXPORT_ORDER)
    invalid_rows = cleaning.get_rows_without_link(raw).select(
        "run_date", struct("*").alias("linkless")
    )
    combined = filter_changed_first_rows(deduplicated).unionByName(
        invalid_rows, allowMissingColumns=True
    )
    for_each_batch(combined, path, write_batch, "update")
    value_columns = (f"first.{name}" for name in (*LISTING_VALUE_COLUMNS, "row_id"))
    return read_state_store(deduplicated, path).select(
        *LOT_KEY, *value_columns, "n_seen"
    )


def new_listings_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each listing not yet sent in the digest to ``announcements`` once, on arrival.

    Link state never expires, so late rows are accepted and announcements are never repeated or
    retracted. Within a batch, a link's earliest day is announced, using its latest revision with a
    price per square metre. A stream that lags behind the builds therefore skips superseded prices.
    """
    state = State(spark, data_dir, out_dir)
    log = Log(spark, f"{state.out}/announcements")
    output_columns = ("link", "run_date", "precio", "valor_m2")
    changes = stream_changes(spark, data_dir, files_per_batch)
    rows = changes.select(*output_columns, (-col("revision")).alias("staleness"))
    unsent = digest.get_new_listings(rows, state.bucketed_sends())
    first_rows = filter_changed_first_rows(
        aggregate_first_per_key(unsent, ["link"], ["run_date", "staleness"])
    )
    append_to_log(first_rows.filter("is_new").select(*output_columns), log, "update")
    return log.read(ANNOUNCEMENT_SCHEMA)


def opportunity_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Analyse each lot on arrival and append each opportunity to ``alert_log`` exactly once.

    A listing is valued against its entire lot, even if the lot spans several files or batches. A
    lot that changes later is reanalysed, and alerts that are no longer valid are retracted. Changes
    that a build makes outside the target localities' markets do not trigger an analysis.
    """
    state = State(spark, data_dir, out_dir)
    feed = find_feed(spark, data_dir)
    log = LinkLog(
        spark, f"{state.out}/alert_log", schema=changelog_schema(ALERT_SCHEMA)
    ).held()
    candidates = AlertCandidateStore(log, state.bucketed_sends())

    def update_log() -> None:
        if changes := candidates.changes_to(get_active_rows(log.read(log.schema))):
            log.append(changes, candidates.table.next_version() - 1)

    def process_lots(lots: Lots, version: int) -> None:
        candidates.analyse(lots, version)
        update_log()

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if days := count_rows_by_day(changes.filter("moves_market")):
            process_lots(Lots(feed.current(days), days), batch_id)

    # A previous run may have stopped after writing candidates but before updating the log.
    with scratch_scope():
        update_log()
    if feed:
        changes = notices.with_market_impact_flag(feed.stream(files_per_batch))
        for_each_batch(
            changes.select("run_date", "moves_market"), log.path, process_batch
        )
    else:
        listings = stream_table(spark, data_dir, "listings", files_per_batch)
        for_complete_lots(
            market.filter_plausible_rows(listings), candidates.table, process_lots
        )
    return get_active_rows(log.read(log.schema))


def price_cuts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every price drop to ``price_cuts``, including for listings excluded from the digest.

    The state store holds each link's price history, and a batch reads and writes only its own
    links. Price cuts invalidated by a late or updated row are retracted.
    """
    state = State(spark, data_dir, out_dir)
    log = Log(spark, f"{state.out}/price_cuts")
    changes = stream_changes(spark, data_dir, files_per_batch)
    links = track_link_sightings(
        changes, state.bucketed_sends(), "precio", cuts=notices.price_cuts
    )
    cuts = links.select("link", inline("cuts"))
    previous_price = col("previous_precio")
    cut_share = (previous_price - col("precio")) / previous_price
    append_to_log(cuts.withColumn("cut_share", cut_share), log, "update")
    return get_active_rows(log.read(changelog_schema(PRICE_CUT_SCHEMA)))


def market_stats_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sliding seven-day statistics per locality in ``market_figures``.

    The streaming state has one row per day and locality. Windows are rolled up from these rows, so
    a listing is aggregated once rather than seven times. Changes to a built lot are applied
    incrementally; the lot is reread only if a locality's min or max row is removed.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/market_figures"
    if not (feed := find_feed(spark, data_dir)):
        listings = stream_table(
            spark, data_dir, "listings", files_per_batch, spread_by="link"
        )
        return materialize_aggregate(compute_daily_stats(listings), path, into_windows)

    window_table = Table(spark, path).held()
    daily_stats = DailyStats(feed, f"{path}_days")

    def update_stats(changes: DataFrame, batch_id: int) -> None:
        daily_stats.apply(changes, batch_id)
        window_table.replace(into_windows(daily_stats.read()), batch_id)

    for_each_batch(feed.stream(files_per_batch), path, update_stats)
    return window_table.read(
        into_windows(daily_stats.read()).schema.toNullable().toDDL()
    )
