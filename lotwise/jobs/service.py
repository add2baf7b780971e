"""Subscription service that combines bot command processing with the daily digest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.digest import FIXED_CHAT
from lotwise.jobs.subscribers import merge_subscribers
from lotwise.plans import bot, delivery, digest
from lotwise.plans.lots import Lots
from lotwise.runtime import run_concurrently
from lotwise.sources.state import State
from lotwise.streaming.bot import bot_webhook_stream

COMMAND_SOURCES = ("stream", "log", "both", "stored")


def subscription_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    day: date | None = None,
    fixed_chat: int | None = FIXED_CHAT,
    commands: str = "stream",
) -> DataFrame:
    """Build the digest and resolve its subscribers as of send time, for one day or all days.

    ``commands`` controls how ``bot_updates`` is first ingested into ``decisions``: by 'stream',
    by batch merge ('log'), by 'both', or not at all ('stored'). Decisions are timestamped, so past
    days get point-in-time recipients, each with planned, delivered and failed message counts.

    Overwrites the run's date partitions in ``digest_messages`` and ``recipients``, so an
    interrupted run is safe to retry. The exit status is 1 if there are no lots or no recipients,
    and 2 if a send failed on a day with new listings.
    """
    if commands not in COMMAND_SOURCES:
        raise ValueError(
            f"commands must be one of {', '.join(COMMAND_SOURCES)}, not {commands!r}"
        )
    state = State(spark, data_dir, out_dir, day)
    lots = Lots(state.listings())
    days = lots.days

    def resolve_recipients() -> DataFrame:
        if commands in ("stream", "both"):
            bot_webhook_stream(spark, data_dir, state.out, files_per_batch)
        if commands in ("log", "both"):
            merge_subscribers(spark, data_dir, state.out)
        state.open_decisions()
        subscribers = bot.get_active_subscribers(state.decisions(), days)
        return delivery.get_daily_recipients(subscribers, lots.calendar(), fixed_chat)

    def write_messages() -> DataFrame:
        flagged = digest.materialize_sent_flags(lots, state.digest_sends(lots.rows))
        return state.digest_messages.replace(
            digest.build_messages(flagged), days, ["message_no"]
        )

    recipients, messages = run_concurrently(spark, resolve_recipients, write_messages)
    send_counts = delivery.with_send_counts(
        recipients, messages, state.read("send_log")
    )
    return state.recipients.replace(send_counts, days, ["recipient_no"])


def exit_status(state: State) -> int:
    """Return the exit status of the latest :func:`subscription_service` run on this state."""
    days = state.recipients.latest_days()
    return delivery.get_exit_status(
        state.recipients.read("run_date date, n_failed bigint", days),
        state.digest_messages.read("run_date date, n_listings int", days),
    )
