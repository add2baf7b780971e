"""The bot, implemented as two stateful streams backed by Spark's state store.

The first is keyed by update: it replies to each once and logs start and stop commands to
``decisions``. The second is keyed by chat and reads that log, which batch jobs also append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from lotwise.plans import bot
from lotwise.runtime import run_concurrently
from lotwise.sources.outputs import Log
from lotwise.sources.state import DECISION_SCHEMA, State
from lotwise.sources.tables import stream_table
from lotwise.streaming.runner import append_to_log, for_each_batch
from lotwise.streaming.state import (
    filter_changed_first_rows,
    aggregate_first_per_key,
    is_current_batch,
    with_batch_timestamp,
    read_state_store,
)


def bot_webhook_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process bot updates, maintaining the subscriber table and writing replies to ``outbox``.

    The highest ``update_id`` per chat takes precedence, so late older commands have no effect. Each
    batch updates only its own chats and logs their upserts and deletes to ``subscriber_changes``.
    Duplicate deliveries get no second reply. Malformed updates go to ``unusable_updates``.
    """
    state = State(spark, data_dir, out_dir)
    _answer_updates(state, files_per_batch)
    chats = _aggregate_decisions(state)
    return chats.filter("subscribed").select("chat_id", "update_id", "first_name")


def handled_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reply to pending updates and return all updates in the stream's state store.

    Each row has the update's first receipt and its delivery count. Frequent redeliveries indicate
    that the webhook is too slow to acknowledge.
    """
    updates = read_state_store(
        *_answer_updates(State(spark, data_dir, out_dir), files_per_batch)
    )
    receipt_columns = (f"first.{name}" for name in ("receipt_id", "chat_id", "kind"))
    return updates.select(
        "update_id", *receipt_columns, col("n_seen").alias("n_deliveries")
    )


def _answer_updates(state: State, files_per_batch: int | None) -> tuple[DataFrame, str]:
    """Run the stream that replies to updates, and return its aggregate and output path."""
    spark = state.spark
    decisions = state.open_decisions()
    outbox = Log(spark, f"{state.out}/outbox").held()
    quarantine = Log(spark, f"{state.out}/unusable_updates").held()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_rows = batch_df.filter(col("unusable").isNotNull()).select("unusable.*")
        # A first receipt processed after its duplicate is not new, but still records when the
        # command was received.
        run_concurrently(
            spark,
            lambda: decisions.append(bot.decisions(batch_df), label=f"batch{batch_id}"),
            lambda: outbox.append(
                bot.build_replies(batch_df.filter("is_new")), batch_id
            ),
            lambda: quarantine.append(invalid_rows, batch_id),
        )

    raw_updates = stream_table(
        spark, state.data_dir, "bot_updates", files_per_batch, "receipt_id"
    )
    updates = bot.classify(raw_updates)
    parsed_updates = updates.filter(col("update_id").isNotNull()).drop("payload")
    deliveries = aggregate_first_per_key(parsed_updates, ["update_id"], ["receipt_id"])
    invalid_updates = updates.filter(bot.is_kind(*bot.INVALID_KINDS)).select(
        struct("*").alias("unusable")
    )
    combined = filter_changed_first_rows(deliveries).unionByName(
        invalid_updates, allowMissingColumns=True
    )
    for_each_batch(combined, outbox.path, process_batch, "update")
    return deliveries, outbox.path


def _aggregate_decisions(state: State) -> DataFrame:
    changelog = Log(state.spark, f"{state.out}/subscriber_changes")
    # Break ties between receipts of the same command by taking the earliest.
    sort_keys = ("update_id", bitwise_not("receipt_id").alias("earliness"))
    decision = struct(
        *sort_keys, bot.is_kind("start").alias("subscribed"), "first_name", "arrived"
    )
    decisions = with_batch_timestamp(state.decision_log.stream(DECISION_SCHEMA))
    chats = decisions.groupBy("chat_id").agg(F.max(decision).alias("latest"))
    output_columns = [
        "chat_id",
        "latest.subscribed",
        "latest.update_id",
        "latest.first_name",
    ]
    changed_chats = chats.filter(is_current_batch(col("latest.arrived")))
    append_to_log(changed_chats.select(output_columns), changelog, "update")
    return read_state_store(chats, changelog.path).select(output_columns)
