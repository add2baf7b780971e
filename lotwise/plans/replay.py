"""Backfills that deduplicate each day against the previous day's bounded send history.

Only a few links per day can end up in a bounded history, so only those are processed sequentially.
All rows are then evaluated in parallel against the history as of the start of their day.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lotwise.functions.numbers import is_finite
from lotwise.operators.carry import fold_links_by_day
from lotwise.operators.ordering import number_rows, top_per_key
from lotwise.plans import delivery, market
from lotwise.plans.history import get_history_entries
from lotwise.plans.lots import Lots, link_window
from lotwise.runtime import materialize
from lotwise.sources.schemas import ALERT, DIGEST


class ReplayResult(NamedTuple):
    """The output rows and final history of a backfill."""

    rows: DataFrame
    history: DataFrame


def _initial_history(lots: Lots, sent_links: DataFrame, channel: str) -> DataFrame:
    """Return the links sent on the channel before the first lot, dated the day before that lot."""
    prior_entries = get_history_entries(sent_links, channel).filter(
        col("sent_on") < lots.first_day
    )
    return prior_entries.select((lots.first_day - 1).alias("run_date"), "link", "seq")


def _running_top_links(lots: Lots, entries: DataFrame, history_size: int) -> DataFrame:
    """Return each day's running top links, in lexicographic order, as the array ``after``."""
    daily_links = (
        top_per_key(entries, ["run_date"], [desc("link")], history_size, "place")
        .groupBy("run_date")
        .agg(collect_list("link").alias("links"))
    )
    days = lots.calendar().join(daily_links, "run_date", "full")
    return fold_links_by_day(
        days, lambda history, links: sorted({*history, *links}), history_size
    )


def _history_by_day(lots: Lots, entries: DataFrame, top_links: DataFrame) -> DataFrame:
    """Return the history's size and lowest link after each day, and its lowest link before it.

    The initial history may exceed the size limit; it is not truncated until a link is added.
    """
    in_backfill = col("run_date") >= lots.first_day
    aggregations = [count("*").alias("n"), F.min("link").alias("least")]
    daily_stats = entries.groupBy("run_date").agg(*aggregations)
    # An unpartitioned window is safe here because there is only one row per day.
    window = Window.orderBy("run_date")
    is_truncated = count(when(in_backfill, col("n"))).over(window) > 0
    size = when(is_truncated, col("n_kept")).otherwise(
        zeroifnull(F.sum("n").over(window))
    )
    min_link = when(is_truncated, col("least_kept")).otherwise(
        F.min("least").over(window)
    )
    return (
        top_links.selectExpr(
            "run_date", "size(after) AS n_kept", "get(after, 0) AS least_kept"
        )
        .join(daily_stats, "run_date", "left")
        .select("run_date", size.alias("history_size"), min_link.alias("lowest_link"))
        .withColumn("lowest_before", lag("lowest_link").over(window))
        .filter(in_backfill)
    )


def digest(
    lots: Lots, sent_links: DataFrame, send_log: DataFrame, history_size: int
) -> ReplayResult:
    """Count new and resent listings per day, retaining the top ``history_size`` links by sort order.

    A link is added on the first day that it is listed and a delivery succeeds. It stays in the
    history until it sorts below the history's lowest link. An evicted link that reappears is
    immediately evicted again.
    """
    day = col("run_date")
    priced = lots.rows.filter(is_finite("valor_m2")).select("run_date", "link")
    delivery_days = delivery.get_delivery_days(send_log)
    initial_history = _initial_history(lots, sent_links, DIGEST).drop("seq")
    candidates = initial_history.union(priced.join(delivery_days, "run_date"))
    entries = materialize(candidates.groupBy("link").agg(F.min(day).alias("run_date")))
    top_links = materialize(
        _running_top_links(lots, entries, history_size).drop("before")
    )
    histories = materialize(_history_by_day(lots, entries, top_links))

    was_sent = (col("entered") < day).eqNullSafe(True)
    was_evicted = was_sent & (col("link") < col("lowest_before"))
    counts = (
        priced.join(entries.withColumnRenamed("run_date", "entered"), "link", "left")
        .join(histories, "run_date")
        .groupBy(day)
        .agg(
            count_if(~was_sent | was_evicted).alias("n_new"),
            count_if(was_evicted).alias("n_resent"),
        )
    )
    rows = (
        histories.join(counts, "run_date", "left")
        .join(delivery_days.withColumn("reached", lit(True)), "run_date", "left")
        .fillna({"n_new": 0, "n_resent": 0, "reached": False})
        .withColumn("committed", col("reached") & (col("n_new") > 0))
        .select(
            "run_date", "n_new", "n_resent", "committed", "history_size", "lowest_link"
        )
    )
    if entries.filter(day >= lots.first_day).isEmpty():
        return ReplayResult(rows, entries.select("link"))
    final_state = top_links.filter(day == lots.last_day)
    return ReplayResult(rows, final_state.select(explode("after").alias("link")))


def replay_alerts(lots: Lots, sent_links: DataFrame, history_size: int) -> ReplayResult:
    """Replay each day's alerts, suppressing the last ``history_size`` links alerted.

    At most ``history_size`` candidates are suppressed, so a day's last ``2 * history_size``
    determine the next history. Only the initial history may exceed the limit, so it is applied
    first with an anti join.
    """
    initial_history = _initial_history(lots, sent_links, ALERT)
    initial_links = initial_history.select(
        lots.first_day.alias("run_date"), "link"
    ).distinct()
    ranked = market.rank_candidates(lots).selectExpr(
        "run_date", "link", "rank_no AS seq"
    )
    candidates = materialize(
        ranked.join(initial_links, ["run_date", "link"], "left_anti")
    )

    def append_new_links(history: list[str], links: list[str]) -> list[str]:
        seen = set(history)
        return history + [link for link in links if link not in seen]

    daily_tails = (
        top_per_key(
            initial_history.union(candidates),
            ["run_date"],
            [desc("seq")],
            2 * history_size,
            "place",
        )
        .groupBy("run_date")
        .agg(sort_array(collect_list(struct("seq", "link")))["link"].alias("links"))
    )
    histories = materialize(
        fold_links_by_day(daily_tails, append_new_links, history_size)
    )
    suppressed = histories.select("run_date", explode("before").alias("link"))
    alerts = candidates.join(suppressed, ["run_date", "link"], "left_anti")
    rows = number_rows(*lots.by_day().settle(alerts), ["seq"], "alert_no").select(
        "run_date",
        "link",
        "alert_no",
        row_number().over(link_window()).alias("times_alerted"),
    )
    final_state = histories.agg(max_by("after", "run_date").alias("links"))
    history = final_state.select(posexplode("links").alias("pos", "link"))
    return ReplayResult(rows, history.withColumn("pos", col("pos") + 1))
