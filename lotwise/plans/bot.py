"""Parse chat bot updates, build command replies, and derive subscription state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    greatest,
    is_variant_null,
    lag,
    lead,
    lit,
    make_dt_interval,
    max_by,
    sequence,
    size,
    struct,
    try_variant_get,
    when,
    zeroifnull,
)

from lotwise.functions import json
from lotwise.functions.messages import REPLIES, SENDER, render_reply
from lotwise.functions.text import null_to_empty, strip
from lotwise.operators.groups import first_per_key
from lotwise.runtime import materialize, spread, with_pushdown_barrier
from lotwise.sources.schemas import LOCAL_TIME_ZONE
from lotwise.sources.state import as_decisions

COMMANDS = tuple(REPLIES)
SUBSCRIPTION_COMMANDS = ("start", "stop")
INVALID_KINDS = ("unreadable", "failed")
SENDING_HOUR_UTC = 14
UPDATE_COLUMNS = ("receipt_id", "update_id", "chat_id", "first_name", "kind")
POLL_SCHEMA = (
    "poll_date date, offset_before bigint, n_received bigint, n_unreadable bigint, "
    "n_stale bigint, n_handled bigint, n_commands bigint, next_offset bigint"
)


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def classify(updates: DataFrame) -> DataFrame:
    """Add ``update_id``, ``chat_id``, ``first_name`` and ``kind`` to each raw update.

    ``kind`` is a command name, 'other', 'no_message', 'failed' (a message without a chat ID),
    or 'unreadable'.
    """

    def get_non_empty_field(name: str) -> Column:
        value = json.get_field(col("body"), name)
        is_empty = is_variant_null(value) | (
            size(json.as_object(value)) == 0
        ).eqNullSafe(True)
        return when(~is_empty, value)

    message = col("message")
    has_update_id = col("update_id").isNotNull()
    has_chat = col("chat_id").isNotNull()
    text = strip(try_variant_get(message, "$.text", "string"))
    kind = (
        when(~has_update_id, "unreadable")
        .when(message.isNull(), "no_message")
        .when(~has_chat, "failed")
        .otherwise(
            coalesce(
                *(when(text.startswith(f"/{c}"), c) for c in COMMANDS), lit("other")
            )
        )
    )
    first_name = null_to_empty(try_variant_get(message, "$.from.first_name", "string"))
    body = json.parse_document(updates.sparkSession, col("payload"))
    return (
        with_pushdown_barrier(spread(updates, "receipt_id"), "body", body)
        .withColumn(
            "update_id", json.as_integer(json.get_field(col("body"), "update_id"))
        )
        .withColumn(
            "message",
            coalesce(
                get_non_empty_field("message"), get_non_empty_field("edited_message")
            ),
        )
        .withColumn(
            "chat_id",
            when(has_update_id, json.as_integer(json.get_field(message, "chat.id"))),
        )
        .withColumns({"first_name": when(has_chat, first_name), "kind": kind})
        .drop("body", "message")
    )


def with_first_delivery(classified: DataFrame) -> DataFrame:
    """Flag each update's first receipt. Joins on ``receipt_id`` to avoid skew from duplicates."""
    updates = materialize(classified.select(*UPDATE_COLUMNS))
    first_receipts = updates.groupBy("update_id").agg(
        F.min("receipt_id").alias("receipt_id")
    )
    flagged = updates.join(
        first_receipts.select("receipt_id", lit(1).alias("mark")), "receipt_id", "left"
    )
    first_delivery = when(col("update_id").isNotNull(), col("mark").isNotNull())
    return flagged.select(*UPDATE_COLUMNS, first_delivery.alias("first_delivery"))


def deduplicate_updates(classified: DataFrame) -> DataFrame:
    """Keep the earliest receipt for each ``update_id``, dropping unreadable updates."""
    readable = classified.filter(col("update_id").isNotNull())
    return first_per_key(readable.drop("payload"), ["update_id"], ["receipt_id"])


def build_replies(updates: DataFrame, sender: str = SENDER) -> DataFrame:
    """Build a reply to each command. Free text is ignored because the bot is broadcast-only."""
    return updates.filter(is_kind(*COMMANDS)).select(
        "update_id",
        "chat_id",
        "kind",
        when(~is_kind("stop"), "HTML").alias("parse_mode"),
        render_reply(col("kind"), sender).alias("reply_text"),
    )


def decisions(updates: DataFrame) -> DataFrame:
    """Return the start and stop commands in the subscriber table's schema."""
    return updates.filter(is_kind(*SUBSCRIPTION_COMMANDS)).select(
        *UPDATE_COLUMNS, "received_at"
    )


def merge_commands(commands: DataFrame, subscriber_state: DataFrame) -> DataFrame:
    """Return the final status and merge outcome of each chat that is subscribed or has a command.

    ``subscriber_state`` is the subscriber table. Its rows take precedence over older commands.
    """
    is_command = col("is_command")
    chats = (
        commands.withColumn("is_command", lit(True))
        .unionByName(subscriber_state.withColumn("is_command", lit(False)))
        .groupBy("chat_id")
        .agg(
            max_by(is_kind("start"), struct("update_id")).alias("subscribed"),
            F.max(~is_command & is_kind("start")).alias("stored"),
            count_if(is_command & is_kind("start")).alias("n_starts"),
            count_if(is_command & is_kind("stop")).alias("n_stops"),
            F.max(when(is_command, col("update_id"))).alias("last_update_id"),
        )
        .filter(col("stored") | col("last_update_id").isNotNull())
    )
    stored = col("stored")
    subscribed = col("subscribed")
    outcome = (
        when(stored & subscribed, "kept")
        .when(stored, "removed")
        .when(subscribed, "added")
        .otherwise("absent")
    )
    return chats.select(
        "chat_id",
        "subscribed",
        outcome.alias("outcome"),
        "n_starts",
        "n_stops",
        "last_update_id",
    )


def _chat_window() -> WindowSpec:
    return Window.partitionBy("chat_id").orderBy("send_date")


def _effective_commands(subscriber_state: DataFrame) -> DataFrame:
    """Return the ``update_id`` and ``kind`` in effect for each chat as of each ``send_date``.

    A command takes effect at the first send time after it is received. The stored subscriber list
    has null dates, so it sorts first. Rows are pre-aggregated by chat and day before the window.
    """
    effective_at = col("received_at") + make_dt_interval(
        hours=lit(24 - SENDING_HOUR_UTC)
    )
    return (
        subscriber_state.groupBy(
            "chat_id", effective_at.cast("date").alias("send_date")
        )
        .agg(F.max(struct("update_id", "kind")).alias("latest"))
        .withColumn("latest", F.max("latest").over(_chat_window()))
        .select("chat_id", "send_date", "latest.*")
    )


def get_active_subscribers(
    subscriber_state: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the chats subscribed at send time on each ``run_date``, with the effective start's ID.

    ``subscriber_state`` is the subscriber table. Each subscription is exploded into only the
    dates it covers.
    """
    valid_from = col("send_date")
    valid_to = col("until")
    active_dates = F.filter(
        lit(list(run_dates)).cast("array<date>"),
        lambda day: (valid_from.isNull() | (valid_from <= day))
        & (valid_to.isNull() | (day < valid_to)),
    )
    return (
        _effective_commands(subscriber_state)
        .withColumn("until", lead(valid_from).over(_chat_window()))
        .filter(is_kind("start"))
        .select(explode(active_dates).alias("run_date"), "chat_id", "update_id")
    )


def build_daily_audience(updates: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count subscribers at each day's send time, and those added or removed since the previous day.

    Totals are running sums of each chat's subscription changes, which avoids a cross join of
    chats and dates.
    """
    subscriber_state = decisions(deduplicate_updates(classify(updates))).unionByName(
        as_decisions(subscribers)
    )
    is_active = is_kind("start").cast("int")
    change = col("change")
    changes = _effective_commands(subscriber_state).select(
        "send_date",
        "chat_id",
        (is_active - lag(is_active, 1, 0).over(_chat_window())).alias("change"),
    )
    received_date = col("received_at").cast("date")
    date_range = updates.agg(
        sequence(F.min(received_date), F.max(received_date)).alias("days")
    )
    calendar = date_range.select(
        explode("days").alias("send_date"), lit(True).alias("shown")
    )
    # An unpartitioned window is safe here: its input has only one row per day.
    running_window = Window.orderBy("send_date")
    return (
        changes.unionByName(calendar, allowMissingColumns=True)
        .groupBy("send_date")
        .agg(
            F.max("shown").alias("shown"),
            F.sum(change).alias("n_subscribers"),
            F.sum(when(col("chat_id") < 0, change)).alias("n_groups"),
            count_if(change > 0).alias("n_joined"),
            count_if(change < 0).alias("n_left"),
        )
        .withColumn(
            "n_subscribers", zeroifnull(F.sum("n_subscribers").over(running_window))
        )
        .withColumn("n_groups", zeroifnull(F.sum("n_groups").over(running_window)))
        .filter("shown")
        .drop("shown")
    )


def with_poll_date(updates: DataFrame) -> DataFrame:
    """Add ``poll_date``, the local date on which an update was received."""
    local_time = convert_timezone(lit("UTC"), lit(LOCAL_TIME_ZONE), "received_at")
    return updates.withColumn("poll_date", local_time.cast("date"))


def with_poll_offsets(classified: DataFrame, stored_offset: int | None) -> DataFrame:
    """Add each poll's ``offset_before`` and ``next_offset``, and flag ``stale`` updates.

    Offsets are a running maximum, so all polls are computed in one pass. The offsets table has
    only one row per day.
    """
    poll_window = Window.orderBy("poll_date")

    def running_offset(frame_end: int) -> Column:
        max_update_id = F.max("highest").over(
            poll_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return greatest(max_update_id + 1, lit(stored_offset).cast("bigint"))

    offsets = (
        classified.groupBy("poll_date")
        .agg(F.max("update_id").alias("highest"))
        .select(
            "poll_date",
            running_offset(-1).alias("offset_before"),
            running_offset(0).alias("next_offset"),
        )
    )
    is_stale = (col("update_id") < col("offset_before")).eqNullSafe(True)
    return classified.join(broadcast(offsets), "poll_date").withColumn(
        "stale", is_stale
    )


def get_handled_updates(polled: DataFrame) -> DataFrame:
    """Return the deduplicated updates each poll processes. Duplicates in later polls are stale."""
    current = polled.filter(~col("stale")).select("poll_date", *UPDATE_COLUMNS)
    return deduplicate_updates(current)


def summarize_polls(polled: DataFrame) -> DataFrame:
    """Return one summary row per poll, matching ``POLL_SCHEMA``."""
    received = polled.groupBy("poll_date", "offset_before", "next_offset").agg(
        count("*").alias("n_received"),
        count_if(is_kind("unreadable")).alias("n_unreadable"),
        count_if("stale").alias("n_stale"),
    )
    handled = (
        get_handled_updates(polled)
        .groupBy("poll_date")
        .agg(
            count("*").alias("n_handled"),
            count_if(is_kind(*COMMANDS)).alias("n_commands"),
        )
    )
    count_cols = ["n_received", "n_unreadable", "n_stale", "n_handled", "n_commands"]
    polls = received.join(handled, "poll_date", "left").fillna(0, count_cols)
    return polls.select("poll_date", "offset_before", *count_cols, "next_offset")
