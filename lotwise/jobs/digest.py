"""Jobs that build the daily digest, plan its delivery and track the outcome.

These jobs never call a chat service. An external sender executes the plan and writes the send log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotwise.functions.messages import SENDER
from lotwise.operators.groups import GroupSpec
from lotwise.plans import delivery, digest, history
from lotwise.plans.lots import Lots
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.buckets import COMPACTION_THRESHOLD
from lotwise.sources.outputs import DailyTable, Table, resolve_output_folder
from lotwise.sources.schemas import DIGEST
from lotwise.sources.state import DIGEST_HISTORY_SCHEMA, State
from lotwise.sources.tables import read_table

# The group chat that gets every digest, and the bot key. Both are placeholders; pass your own.
FIXED_CHAT = -1009000000042
EXAMPLE_BOT_KEY = "4242:made.up+token"


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Lots, DataFrame]:
    return Lots.read(spark, data_dir), read_table(spark, data_dir, "sent_links")


def unsent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's listings not yet sent in a digest by ascending price per square metre."""
    ranked = digest.rank_new_listings(digest.flag_sent(*_read_inputs(spark, data_dir)))
    return ranked.select("run_date", "link", "rank_no", "valor_m2")


def index_sent_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rewrite_after: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Update the bucketed ``send_history`` and return the first send date per channel and link.

    Subsequent digest and alert jobs in ``out_dir`` maintain this table and join it instead of
    ``sent_links``, avoiding a full shuffle of that table every day. Streaming jobs always use it.
    After ``rewrite_after`` appends, the history is compacted to one file per bucket.
    """
    state = State(spark, data_dir, out_dir)
    sends = state.send_history.catch_up(state.read("sent_links"), rewrite_after)
    grouped_sends = sends.filter(col("link").isNotNull()).groupBy("channel", "link")
    return grouped_sends.agg(F.min("sent_on").alias("first_sent_on"))


def digest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new and skipped listings, with price statistics for new listings."""
    return digest.compute_daily_stats(digest.flag_sent(*_read_inputs(spark, data_dir)))


def digest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each new listing as a four-line text block for the digest."""
    return digest.blocks(digest.flag_sent(*_read_inputs(spark, data_dir)))


def digest_messages(
    spark: SparkSession,
    data_dir: str,
    limit: int = digest.MESSAGE_LIMIT,
    sender: str = SENDER,
) -> DataFrame:
    """Split each day's digest into ordered messages within the chat service's size limit."""
    return digest.build_messages(
        digest.materialize_sent_flags(*_read_inputs(spark, data_dir)), limit, sender
    )


def broadcast_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    fixed_chat: int | None = FIXED_CHAT,
    history_size: int = history.HISTORY_SIZE,
    keep: str = "greatest",
) -> DataFrame:
    """Return one row per digest message and recipient, with its send order and delivery status.

    Writes ``digest_messages``, ``delivery_plan``, ``delivery_status`` and ``digest_history``.
    Fails before writing anything if there are no lots or no recipients.
    """
    state = State(spark, data_dir, out_dir, day)
    lots = Lots(state.listings())
    recipients, flagged = run_concurrently(
        spark,
        lambda: delivery.recipients(state.subscribers(), fixed_chat),
        lambda: digest.materialize_sent_flags(lots, state.digest_sends(lots.rows)),
    )
    new_listings = digest.filter_unsent(flagged)
    send_log = state.read("send_log")
    send_plan, _, _ = run_concurrently(
        spark,
        lambda: write_delivery_plan(flagged, recipients, state),
        lambda: state.delivery_status.write(
            delivery.summarize_outcomes(send_log, new_listings)
        ),
        lambda: _commit_links(new_listings, state, history_size, keep),
    )
    return delivery.with_delivered(send_plan, send_log)


def write_delivery_plan(
    flagged: Lots, recipients: delivery.Recipients, state: State
) -> DataFrame:
    """Write each message once to ``digest_messages`` and its sends to ``delivery_plan``."""
    messages = state.digest_messages.replace(
        digest.build_messages(flagged), flagged.days, ["message_no"]
    )
    return state.delivery_plan.replace(
        delivery.build_send_plan(messages, recipients), flagged.days, ["send_no"]
    )


def resume_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    fixed_chat: int | None = FIXED_CHAT,
) -> DataFrame:
    """Return the undelivered sends from an interrupted or partially failed broadcast.

    Writes them to ``remaining_plan``.
    """
    state = State(spark, data_dir, out_dir, day)
    lots = Lots(state.listings())
    send_plan = _get_or_create_plan(lots, state, fixed_chat)
    undelivered = delivery.get_undelivered_sends(
        send_plan, GroupSpec.measure(send_plan, "run_date"), state.read("send_log")
    )
    return DailyTable(spark, f"{state.out}/remaining_plan").replace(
        undelivered, lots.days, ["resume_no"]
    )


def missed_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    fixed_chat: int | None = FIXED_CHAT,
) -> DataFrame:
    """Count the listings that each chat did not receive on days marked as sent.

    One delivered message commits all of a day's links, so these listings will not be resent.
    """
    state = State(spark, data_dir, out_dir, day)
    send_plan = _get_or_create_plan(Lots(state.listings()), state, fixed_chat)
    return delivery.count_missed_listings(send_plan, state.read("send_log"))


def _get_or_create_plan(lots: Lots, state: State, fixed_chat: int | None) -> DataFrame:
    """Return the stored plan if it covers all requested days; otherwise build a new one.

    The stored plan takes precedence because the sender used it, even if inputs have since changed.
    """
    stored_days = state.delivery_plan.folders().keys()
    if stored_days and stored_days >= set(lots.days):
        return state.delivery_plan.read(delivery.PLAN_SCHEMA, lots.days)
    flagged = digest.materialize_sent_flags(lots, state.digest_sends(lots.rows))
    messages, recipients = run_concurrently(
        state.spark,
        lambda: materialize(digest.build_messages(flagged)),
        lambda: delivery.recipients(state.subscribers(), fixed_chat),
    )
    return delivery.build_send_plan(messages, recipients)


def delivery_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Summarize the send log by day: failures, exit code and whether the day counts as sent."""
    state = State(spark, data_dir, out_dir, day)
    return delivery.summarize_outcomes(state.read("send_log"), _get_new_listings(state))


def merge_digest_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    history_size: int = history.HISTORY_SIZE,
    keep: str = "greatest",
) -> DataFrame:
    """Merge links from digests with at least one successful delivery into the bounded history.

    Overwrites ``digest_history``. At the size limit, it retains either the 'greatest' links in
    code-point order, as existing installations do, or the 'latest' sent, which reduces resends.
    """
    state = State(spark, data_dir, out_dir, day)
    updated_history = _commit_links(_get_new_listings(state), state, history_size, keep)
    return updated_history.select("link", "pos", "added")


def _get_new_listings(state: State) -> DataFrame:
    listings = state.listings()
    return digest.get_new_listings(listings, state.digest_sends(listings))


def _commit_links(
    new_listings: DataFrame, state: State, history_size: int, keep: str
) -> DataFrame:
    stored = history.get_history_entries(state.read("sent_links"), DIGEST).unionByName(
        state.digest_history.read(DIGEST_HISTORY_SCHEMA), allowMissingColumns=True
    )
    delivered = new_listings.join(
        delivery.get_delivery_days(state.read("send_log")), "run_date"
    )
    return state.digest_history.replace(
        history.merge_digest_links(stored, delivered, history_size, keep)
    )


def redact_send_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str = EXAMPLE_BOT_KEY,
) -> DataFrame:
    """Return the failed sends with the bot key redacted, so that the log is safe to publish.

    Writes them to ``send_errors``. The key appears in the query plan, so if plans are logged,
    set ``spark.sql.redaction.string.regex`` to match it.
    """
    errors = delivery.get_redacted_errors(
        read_table(spark, data_dir, "send_log"), secret
    )
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/send_errors", "json"
    ).replace(errors)


def unreachable_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recipient's consecutive days without a delivery, to detect who blocked the bot."""
    return delivery.find_failure_streaks(read_table(spark, data_dir, "send_log"))
