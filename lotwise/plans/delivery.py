"""Plan digest delivery per recipient and reconcile it against the send log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    least,
    length,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lotwise.functions.text import count_occurrences, redact
from lotwise.operators.groups import GroupSpec
from lotwise.operators.ordering import number_rows
from lotwise.runtime import materialize, literal_frame

SEND_KEY = ["run_date", "chat_id", "message_no"]
PLAN_SCHEMA = (
    "run_date date, chat_id bigint, message_no int, recipient_no int, send_no bigint, "
    "n_listings int, text_length int"
)
# Fan out each message in batches of this size to distribute large recipient lists across tasks.
RECIPIENTS_PER_BATCH = 1000
UNREACHABLE_AFTER_DAYS = 3
EXIT_OK = 0
EXIT_NOTHING_PLANNED = 1
EXIT_FAILED_SENDS = 2


class Recipients(NamedTuple):
    """Distinct ``chat_id`` values with ``recipient_no`` from 1 to ``count``."""

    rows: DataFrame
    count: int


def send_succeeded() -> Column:
    """Check whether a send attempt succeeded. Timeouts have a null status and count as failures."""
    return (col("http_status") < 400).eqNullSafe(True)


def recipients(subscribers: DataFrame, fixed_chat_id: int | None = None) -> Recipients:
    """Number subscribers in list order, then the fixed chat. Duplicates keep their first position."""
    entries = subscribers.select("chat_id", lit(False).alias("is_fixed"), "list_pos")
    if fixed_chat_id is not None:
        fixed_row = literal_frame(
            entries.sparkSession, [(fixed_chat_id, True, 0)], entries.schema.toDDL()
        )
        entries = entries.union(fixed_row)
    chats = entries.groupBy("chat_id").agg(
        F.min(struct("is_fixed", "list_pos")).alias("place")
    )
    global_group = GroupSpec.measure(chats)
    if not global_group.largest:
        raise ValueError("There is nobody to send to: no subscriber and no fixed chat")
    numbered = number_rows(chats, global_group, ["place"], "recipient_no")
    rows = numbered.select("chat_id", col("recipient_no").cast("int"))
    return Recipients(rows, global_group.largest)


def get_daily_recipients(
    subscribers: DataFrame, run_dates: DataFrame, fixed_chat_id: int | None
) -> DataFrame:
    """Number each day's subscribers by chat ID, appending the fixed chat if it is not subscribed."""
    chats = subscribers.withColumn("is_added", lit(False))
    if fixed_chat_id is not None:
        fixed_rows = run_dates.withColumns(
            {"chat_id": lit(fixed_chat_id), "is_added": lit(True)}
        )
        chats = (
            chats.unionByName(fixed_rows, allowMissingColumns=True)
            .groupBy("run_date", "chat_id")
            .agg(
                F.max("update_id").alias("update_id"),
                F.min("is_added").alias("is_added"),
            )
        )
    chats = materialize(chats)
    by_day = GroupSpec.measure(chats, "run_date")
    numbered = number_rows(chats, by_day, ["is_added", "chat_id"], "recipient_no")
    return numbered.select("run_date", "chat_id", "recipient_no", "update_id")


def with_send_counts(
    daily_recipients: DataFrame, messages: DataFrame, send_log: DataFrame
) -> DataFrame:
    """Add ``n_messages``, ``n_delivered`` and ``n_failed`` to each day's recipients.

    Message numbers are contiguous, so a range filter matches the log to messages without generating
    a row per recipient and message. Messages that were never attempted do not count as failed.
    """
    # Safe to broadcast: only one row per day.
    message_counts = broadcast(
        messages.groupBy("run_date").agg(F.count("*").alias("n_messages"))
    )
    join_keys = ["run_date", "chat_id"]
    delivered = col("delivered")
    send_counts = (
        send_log.join(message_counts, "run_date")
        .filter(col("message_no").between(1, col("n_messages")))
        .groupBy(*SEND_KEY)
        .agg(F.max(send_succeeded()).alias("delivered"))
        .groupBy(*join_keys)
        .agg(
            count_if(delivered).alias("n_delivered"),
            count_if(~delivered).alias("n_failed"),
        )
    )
    joined = daily_recipients.join(message_counts, "run_date").join(
        send_counts, join_keys, "left"
    )
    return joined.fillna(0, ["n_delivered", "n_failed"])


def get_exit_status(send_counts: DataFrame, messages: DataFrame) -> int:
    """How a run ends, given :func:`with_send_counts`. A failed notice of no news does not count."""
    if send_counts.isEmpty():
        return EXIT_NOTHING_PLANNED
    # Safe to broadcast: only one row per day.
    days_with_listings = broadcast(
        messages.filter(col("n_listings") > 0).select("run_date").distinct()
    )
    failures = send_counts.filter(col("n_failed") > 0).join(
        days_with_listings, "run_date", "left_semi"
    )
    return EXIT_OK if failures.isEmpty() else EXIT_FAILED_SENDS


def build_send_plan(messages: DataFrame, audience: Recipients) -> DataFrame:
    """Return one row per message and recipient, with ``send_no`` giving the daily send order.

    Recipient numbers are contiguous, so each message is exploded over them and equi-joined to the
    chats without skew. The send order is then computed arithmetically.
    """
    # Safe to broadcast: only one row per day.
    message_counts = broadcast(
        messages.groupBy("run_date").agg(F.count("*").alias("n_messages"))
    )
    batch_starts = sequence(lit(1), lit(audience.count), lit(RECIPIENTS_PER_BATCH))
    batches = (
        messages.withColumn("text_length", length("message_text"))
        .drop("message_text")
        .join(message_counts, "run_date")
        .withColumn("first", explode(batch_starts))
    )
    if audience.count > RECIPIENTS_PER_BATCH:
        num_partitions = messages.sparkSession.sparkContext.defaultParallelism
        batches = batches.repartition(num_partitions, "run_date", "message_no", "first")
    batch_end = least(col("first") + (RECIPIENTS_PER_BATCH - 1), lit(audience.count))
    send_no = (col("recipient_no") - 1) * col("n_messages") + col("message_no")
    return (
        batches.withColumn("recipient_no", explode(sequence("first", batch_end)))
        .join(audience.rows, "recipient_no")
        .select(
            *SEND_KEY,
            "recipient_no",
            send_no.alias("send_no"),
            "n_listings",
            "text_length",
        )
    )


def sends(send_log: DataFrame) -> DataFrame:
    """Return one row per logged send, with ``n_attempts``, ``delivered`` and ``last_status``."""
    attempts = send_log.select(
        *SEND_KEY, "attempt_id", "attempted_at", "http_status"
    ).distinct()
    return attempts.groupBy(*SEND_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.max(send_succeeded()).alias("delivered"),
        max_by("http_status", struct("attempted_at", "attempt_id")).alias(
            "last_status"
        ),
    )


def with_delivered(send_plan: DataFrame, send_log: DataFrame) -> DataFrame:
    """Add a ``delivered`` flag to planned sends."""
    successful = (
        send_log.filter(send_succeeded())
        .select(*SEND_KEY, lit(True).alias("delivered"))
        .distinct()
    )
    return send_plan.join(successful, SEND_KEY, "left").fillna({"delivered": False})


def get_undelivered_sends(
    send_plan: DataFrame, by_day: GroupSpec, send_log: DataFrame
) -> DataFrame:
    """Return the planned sends that were never delivered, numbered in resume order."""
    with_status = send_plan.join(sends(send_log), SEND_KEY, "left")
    undelivered = with_status.fillna({"delivered": False, "n_attempts": 0}).filter(
        ~col("delivered")
    )
    numbered = number_rows(*by_day.settle(undelivered), ["send_no"], "resume_no")
    return numbered.select(*SEND_KEY, "resume_no", "n_attempts", "last_status")


def get_delivery_days(send_log: DataFrame) -> DataFrame:
    """Return the days with a successful send. Safe to broadcast: only one row per day."""
    return broadcast(send_log.filter(send_succeeded()).select("run_date").distinct())


def count_missed_listings(send_plan: DataFrame, send_log: DataFrame) -> DataFrame:
    """Count undelivered listings per chat and day, for days with at least one successful send."""
    missed_count = when(col("delivered"), 0).otherwise(col("n_listings"))
    return (
        with_delivered(
            send_plan.join(get_delivery_days(send_log), "run_date"), send_log
        )
        .groupBy("run_date", "chat_id")
        .agg(
            F.sum("n_listings").alias("n_listings"),
            F.sum(missed_count).alias("n_missed"),
        )
        .filter(col("n_missed") > 0)
    )


def summarize_outcomes(send_log: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Return each logged day's counts, exit code, and whether to commit its links to history."""
    per_chat = (
        sends(send_log)
        .groupBy("run_date", "chat_id")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.count("*").alias("n_sends"),
            count_if(~col("delivered")).alias("n_failed"),
        )
    )
    per_day = per_chat.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in ("n_attempts", "n_sends", "n_failed")),
        F.count("*").alias("n_recipients"),
        count_if(col("n_failed") == 0).alias("n_complete"),
    )
    days_with_listings = new_listings.select(
        "run_date", lit(True).alias("has_news")
    ).distinct()
    has_new_listings = col("has_news")
    n_failed = col("n_failed")
    exit_code = when(has_new_listings & (n_failed > 0), EXIT_FAILED_SENDS).otherwise(
        EXIT_OK
    )
    return (
        per_day.join(days_with_listings, "run_date", "left")
        .fillna({"has_news": False})
        .withColumn("commit_history", has_new_listings & (n_failed < col("n_sends")))
        .withColumn("exit_code", exit_code)
    )


def get_redacted_errors(send_log: DataFrame, secret: str) -> DataFrame:
    """Return distinct failed attempts, with ``secret`` redacted from the error text."""
    error_text = col("error_text")
    failures = send_log.filter(~send_succeeded()).select(
        "attempt_id",
        "run_date",
        "chat_id",
        "http_status",
        redact(error_text, secret).alias("safe_text"),
        count_occurrences(error_text, secret).alias("n_redacted"),
    )
    return failures.distinct()


def find_failure_streaks(send_log: DataFrame) -> DataFrame:
    """For each chat, count the days on which all sends failed and the longest and current streaks."""
    daily_status = send_log.groupBy("chat_id", "run_date").agg(
        F.max(send_succeeded()).alias("reached")
    )
    chat_window = Window.partitionBy("chat_id").orderBy("run_date")
    reached = col("reached")
    day_no = col("day_no")
    streak = day_no - zeroifnull(F.max(when(reached, day_no)).over(chat_window))
    return (
        daily_status.withColumn("day_no", row_number().over(chat_window))
        .withColumn("streak", streak)
        .groupBy("chat_id")
        .agg(
            F.max(day_no).alias("n_days"),
            count_if(~reached).cast("int").alias("n_lost_days"),
            F.max("streak").alias("longest_streak"),
            max_by("streak", day_no).alias("current_streak"),
            F.max(when(reached, col("run_date"))).alias("last_reached"),
        )
        .withColumn("unreachable", col("current_streak") >= UNREACHABLE_AFTER_DAYS)
    )
