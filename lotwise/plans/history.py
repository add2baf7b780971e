"""Check links against the send history and maintain the size-limited history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, row_number

from lotwise.operators.groups import first_per_key
from lotwise.plans.cleaning import has_link

HISTORY_SIZE = 2000
# Sort columns for each retention policy. A full digest history keeps the links that sort last.
RETENTION = {"greatest": ("link",), "latest": ("last_sent_on", "link")}

# One or more tables of recorded sends, kept separate because a union would lose any bucketing.
Sends = DataFrame | list[DataFrame]


def filter_by_channel(sent_links: DataFrame, channel: str) -> DataFrame:
    """Return the recorded sends for one channel, excluding null links."""
    return sent_links.filter((col("channel") == channel) & col("link").isNotNull())


def get_history_entries(sent_links: DataFrame, channel: str) -> DataFrame:
    """Return the channel's sends that are eligible for its size-limited history."""
    return filter_by_channel(sent_links, channel).filter(has_link())


def with_already_sent(df: DataFrame, sent_links: Sends, channel: str) -> DataFrame:
    """Add ``already_sent``: whether the channel sent the link before the row's ``run_date``.

    The history is first aggregated to each link's earliest send, so duplicates add no join cost.
    """
    flagged = df.withColumn("already_sent", lit(False))
    was_sent = col("already_sent") | (col("sent_on") < col("run_date")).eqNullSafe(True)
    for sends in sent_links if isinstance(sent_links, list) else [sent_links]:
        sends_by_link = filter_by_channel(sends, channel).groupBy("link")
        joined = flagged.join(
            sends_by_link.agg(F.min("sent_on").alias("sent_on")), "link", "left"
        )
        flagged = joined.select(*df.columns, was_sent.alias("already_sent"))
    return flagged


def exclude_already_sent(df: DataFrame, sent_links: Sends, channel: str) -> DataFrame:
    """Drop rows whose link the channel sent before their ``run_date``."""
    flagged = with_already_sent(df, sent_links, channel)
    return flagged.filter(~col("already_sent")).drop("already_sent")


def _last_entries(entries: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the last ``size`` entries with a 1-based ``pos``. Only these rows reach the window."""
    retained = entries.orderBy(*map(desc, order_by)).limit(size)
    return retained.withColumn("pos", row_number().over(Window.orderBy(*order_by)))


def merge_digest_links(
    stored: DataFrame, committed: DataFrame, size: int, retention: str
) -> DataFrame:
    """Upsert the committed listings' links into the digest history and apply the retention policy.

    ``sent_on`` is a link's first send date, used to check whether it was sent before a given day.
    ``last_sent_on`` is its latest send date, used to determine recency.
    """
    if retention not in RETENTION:
        raise ValueError(
            f"A history keeps the {' or the '.join(RETENTION)} links, not {retention!r}"
        )
    sends = stored.withColumn("added", lit(False)).unionByName(
        committed.select(
            "link", lit(True).alias("added"), col("run_date").alias("sent_on")
        ),
        allowMissingColumns=True,
    )
    links = sends.groupBy("link").agg(
        F.min("added").alias("added"),
        F.min("sent_on").alias("sent_on"),
        F.max(greatest("sent_on", "last_sent_on")).alias("last_sent_on"),
    )
    retained = _last_entries(links, RETENTION[retention], size)
    return retained.select("link", "pos", "added", "sent_on", "last_sent_on")


def append_alert_links(stored: DataFrame, pending: DataFrame, size: int) -> DataFrame:
    """Append new pending links to the ``seq``-ordered alert history and keep the last ``size``."""
    order_by = ["run_date", "rank_no"]
    new_links = first_per_key(
        pending.filter(has_link()).select("link", *order_by), ["link"], order_by
    ).join(stored.select("link").distinct(), "link", "left_anti")
    entries = stored.select("link", "seq", lit(False).alias("appended")).unionByName(
        new_links.withColumn("appended", lit(True)), allowMissingColumns=True
    )
    retained = _last_entries(entries, ["appended", "seq", *order_by], size)
    return retained.select("pos", "link", "appended")
