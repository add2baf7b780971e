"""State persisted between runs: subscribers and sent-link histories."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotwise.operators.groups import first_per_key, last_per_key
from lotwise.sources.buckets import SendHistory
from lotwise.sources.feed import LotFeed
from lotwise.sources.outputs import DailyTable, Log, Table, resolve_output_folder
from lotwise.sources.schemas import ALERT, DIGEST, SCHEMAS, to_ddl
from lotwise.sources.tables import find_table, read_table

DIGEST_HISTORY_SCHEMA = (
    "link string, pos int, added boolean, sent_on date, last_sent_on date"
)
ALERT_HISTORY_SCHEMA = "pos int, link string, appended boolean"
DECISION_SCHEMA = (
    "chat_id bigint, update_id bigint, first_name string, kind string, receipt_id bigint, "
    "received_at timestamp_ntz"
)
MIGRATED_LISTS_SCHEMA = (
    "store_id bigint, file_kind string, pos int, entry string, confirmed boolean"
)
# Placeholder send date: migrated histories list links that must not be resent, but have no dates.
EPOCH_DATE = date(1970, 1, 1)
_INSTALLATION_FOLDER_PATTERN = re.compile(
    r"(?P<out>.*)/installations/(?P<store_id>-?\d+)"
)


def as_decisions(subscribers: DataFrame) -> DataFrame:
    """Convert subscribers to start decisions.

    Their IDs and timestamps are null, so they sort before every real command.
    """
    return subscribers.select(
        "chat_id",
        lit(None).cast("bigint").alias("update_id"),
        lit(None).cast("string").alias("first_name"),
        lit("start").alias("kind"),
        lit(None).cast("bigint").alias("receipt_id"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest start or stop decision for each chat."""
    return last_per_key(decisions, ["chat_id"], ["update_id"])


def _deduplicate_decisions(decisions: DataFrame) -> DataFrame:
    """Keep the first receipt of each command and one row per initial subscriber."""
    keyed = decisions.withColumn(
        "listed", when(col("update_id").isNull(), col("chat_id"))
    )
    return first_per_key(keyed, ["update_id", "listed"], ["receipt_id"]).select(
        decisions.columns
    )


def get_migrated_lists(spark: SparkSession, out_dir: str) -> Table:
    """Return the table of subscribers and histories for installations migrated to ``out_dir``."""
    return Table(spark, f"{out_dir}/installation_lists")


def _read_migrated_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return a migrated installation's lists as input tables, or ``{}`` for any other path."""
    match = _INSTALLATION_FOLDER_PATTERN.fullmatch(path)
    if not match or not (table := get_migrated_lists(spark, match["out"])).versions():
        return {}
    df = table.read(MIGRATED_LISTS_SCHEMA).filter(
        col("store_id") == int(match["store_id"])
    )
    kind = col("file_kind")
    entry = col("entry")
    position = col("pos").cast("bigint")
    chats = df.filter(kind == "subscribers").select(position, entry.try_cast("bigint"))
    channel = when(kind == "alert_history", ALERT).otherwise(DIGEST)
    sends = df.filter(kind != "subscribers").select(
        position, channel, entry, lit(EPOCH_DATE)
    )
    return {
        "subscribers": chats.toDF(*SCHEMAS["subscribers"]).dropna(),
        "sent_links": sends.toDF(*SCHEMAS["sent_links"]),
    }


class State:
    """Pipeline state: the initial input tables in ``data_dir`` plus job outputs in ``out_dir``.

    If ``day`` is set, tables with a ``run_date`` column are filtered to that day. A migrated
    installation's directory is seeded with that installation's subscribers and histories.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        day: date | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.day = day
        self.out = resolve_output_folder(spark, out_dir)
        self.built_lots = DailyTable(spark, f"{self.out}/listings", "csv")
        self.send_history = SendHistory(spark, self.out)
        self.decision_log = Log(spark, f"{self.out}/decisions")
        self.subscriber_list = Table(spark, f"{self.out}/subscriber_list")
        self.digest_history = Table(spark, f"{self.out}/digest_history")
        self.alert_history = Table(spark, f"{self.out}/alert_history")
        self.pending_alerts = DailyTable(spark, f"{self.out}/pending_alerts", "json")
        self.delivery_plan = DailyTable(spark, f"{self.out}/delivery_plan")
        self.digest_messages = DailyTable(spark, f"{self.out}/digest_messages")
        self.recipients = DailyTable(spark, f"{self.out}/recipients")
        self.delivery_status = DailyTable(spark, f"{self.out}/delivery_status", "json")
        self.candidates = DailyTable(spark, f"{self.out}/candidates_json", "json")
        self._inherited = _read_migrated_tables(spark, self.out)

    def read(self, table: str) -> DataFrame:
        if table in self._inherited:
            return self._inherited[table]
        df = read_table(self.spark, self.data_dir, table, self.day)
        if self.day and "run_date" in df.columns:
            return df.filter(col("run_date") == self.day)
        return df

    def listings(self) -> DataFrame:
        """Read the input listings, falling back to the lots built for ``day`` or the latest run."""
        if (
            find_table(self.spark, self.data_dir, "listings")
            or not self.built_lots.versions()
        ):
            return self.read("listings")
        days = [self.day] if self.day else self.built_lots.latest_days()
        if (feed := LotFeed(self.spark, self.out)).has_upserts:
            return feed.current(days)
        return self.built_lots.read(to_ddl(SCHEMAS["listings"]), days)

    def store_lots(self, lots: DataFrame, days: Collection[date]) -> DataFrame:
        """Publish changes for ``days`` to ``lot_feed`` and overwrite those days in ``listings``."""
        feed = LotFeed(self.spark, self.out)
        feed.publish(lots, days)
        return self.built_lots.replace(feed.current(days), days)

    def subscribers(self) -> DataFrame:
        """Return chats whose latest decision is a start, or the initial list if none is logged."""
        if self.decision_log.versions():
            chats = get_latest_decisions(self.decisions()).filter(
                col("kind") == "start"
            )
        elif self.subscriber_list.versions():
            chats = self.subscriber_list.read("chat_id bigint")
        else:
            return self.read("subscribers")
        return chats.select(col("chat_id").alias("list_pos"), "chat_id")

    def decisions(self) -> DataFrame:
        """Return all logged start and stop decisions, deduplicated to their first receipt."""
        return _deduplicate_decisions(self.decision_log.read(DECISION_SCHEMA))

    def open_decisions(self) -> Log:
        """Open the decision log for appending, seeding a new log with the initial subscribers.

        All jobs share this log and the highest ``update_id`` takes precedence, so the order in
        which they run does not matter.
        """
        log = self.decision_log.held()
        if not log.versions():
            log.append(as_decisions(self.subscribers()))
        return log

    def bucketed_sends(self) -> DataFrame:
        """Update the bucketed ``send_history`` from ``sent_links`` and return its rows."""
        return self.send_history.catch_up(self.read("sent_links"))

    @cached_property
    def sends(self) -> DataFrame:
        """Recorded sends, from the bucketed history if it exists, otherwise from ``sent_links``."""
        if self.send_history.log.versions():
            return self.bucketed_sends()
        return self.read("sent_links").select("channel", "link", "sent_on")

    def digest_sends(self, listings: DataFrame) -> list[DataFrame]:
        """Return :attr:`sends` and digest links committed for days before those in ``listings``.

        Links committed by a run on the same lots are excluded, so those lots can be reprocessed.
        """
        if not self.digest_history.versions():
            return [self.sends]
        first_day = listings.agg(F.min("run_date")).first()[0]
        committed_sends = self.digest_history.read(DIGEST_HISTORY_SCHEMA)
        prior_sends = committed_sends.filter(col("sent_on") < first_day)
        return [self.sends, prior_sends.withColumn("channel", lit(DIGEST))]
