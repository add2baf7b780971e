"""Alerts: select unsent opportunities, build daily reports and track alerted listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    struct,
    when,
)

from lotwise.functions.messages import SENDER, alert_block, render_alert_report
from lotwise.operators.groups import GroupSpec
from lotwise.operators.ordering import number_rows
from lotwise.plans.history import get_history_entries, exclude_already_sent
from lotwise.plans.lots import Lots, count_rows_by_day
from lotwise.plans.market import CANDIDATE_SCHEMA
from lotwise.plans.opportunities import assign_funnel_stages
from lotwise.plans.timeline import is_delisted
from lotwise.runtime import materialize
from lotwise.sources.schemas import ALERT

REPORT_SIZE = 5
PENDING_SCHEMA = {**CANDIDATE_SCHEMA, "source_rank": "bigint", "n_pending": "bigint"}


def get_pending_alerts(
    ranked: DataFrame, by_day: GroupSpec, sent_links: DataFrame
) -> DataFrame:
    """Exclude candidates already alerted before their run date and re-rank the rest."""
    unsent = exclude_already_sent(ranked, sent_links, ALERT).withColumnRenamed(
        "rank_no", "source_rank"
    )
    reranked = number_rows(
        *by_day.settle(unsent), ["source_rank"], "rank_no", "n_pending"
    )
    return reranked.select(*PENDING_SCHEMA)


def build_reports(
    ranked: DataFrame, top_n: int = REPORT_SIZE, sender: str = SENDER
) -> DataFrame:
    """Return ``n_candidates`` and a ``report`` on the ``top_n`` for each day with candidates."""
    report_entry = when(
        col("rank_no") <= top_n, struct("rank_no", alert_block().alias("block"))
    )
    grouped = ranked.withColumn("shown", report_entry).groupBy("run_date")
    daily_summary = grouped.agg(
        count("*").alias("n_candidates"), collect_list("shown").alias("shown")
    )
    report = render_alert_report(sort_array("shown")["block"], sender)
    return daily_summary.select("run_date", "n_candidates", report.alias("report"))


def track_alerted_links(lots: Lots, sent_links: DataFrame) -> DataFrame:
    """Return each alerted link's price at alert time, latest price and latest listing ``status``.

    A link has at most one row per day, so there are no hot keys. Only lots in which an alerted
    listing was last seen are analysed, each in full.
    """
    run_date = col("run_date")
    price = col("precio")
    alerts = get_history_entries(sent_links, ALERT)
    priced_date_as_of_alert = when(
        (run_date <= col("alerted_on")) & (price > 0), run_date
    )
    listings = materialize(
        alerts.groupBy("link")
        .agg(F.min("sent_on").alias("alerted_on"))
        .join(lots.rows.select("link", run_date, price), "link", "left")
        .groupBy("link", "alerted_on")
        .agg(
            max_by(price, priced_date_as_of_alert).alias("alert_precio"),
            F.max(run_date).alias("last_seen"),
            max_by(price, run_date).alias("precio"),
        )
    )
    was_listed = col("last_seen").isNotNull()
    last_seen_dates = list(count_rows_by_day(listings.filter(was_listed), "last_seen"))
    stages = assign_funnel_stages(
        lots.subset(lots.rows.filter(run_date.isin(last_seen_dates))),
        "run_date",
        "link",
    )
    status = (
        when(~was_listed, "never_listed")
        .when(is_delisted("last_seen", lots), "gone")
        .otherwise(col("stage"))
    )
    latest_stages = stages.withColumnRenamed("run_date", "last_seen")
    return listings.join(latest_stages, ["link", "last_seen"], "left").select(
        *listings.columns, status.alias("status"), "descuento_mercado", "puntaje"
    )
