"""Jobs that process bot updates, the subscriber list, and saved state documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from lotwise.functions.messages import SENDER
from lotwise.plans import bot, state_files
from lotwise.plans.history import HISTORY_SIZE
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.outputs import DailyTable, Table, resolve_output_folder
from lotwise.sources.state import (
    MIGRATED_LISTS_SCHEMA,
    State,
    as_decisions,
    get_latest_decisions,
    get_migrated_lists,
)
from lotwise.sources.tables import read_table, read_tables


def classify_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each update as a command, other text or invalid, and flag duplicate deliveries."""
    return bot.with_first_delivery(
        bot.classify(read_table(spark, data_dir, "bot_updates"))
    )


def bot_replies(spark: SparkSession, data_dir: str, sender: str = SENDER) -> DataFrame:
    """Build one bot reply per command, ignoring duplicate deliveries."""
    updates = bot.classify(read_table(spark, data_dir, "bot_updates"))
    return bot.build_replies(bot.deduplicate_updates(updates), sender)


def merge_subscribers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the full command log into the subscriber list and return the change for each chat.

    Appends new commands to ``decisions``, which the bot's stream also writes to, and overwrites
    ``subscriber_list`` with the subscribed chats, sorted and deduplicated.
    """
    state = State(spark, data_dir, out_dir)
    updates = bot.deduplicate_updates(bot.classify(state.read("bot_updates")))
    commands, decision_log = run_concurrently(
        spark, lambda: materialize(bot.decisions(updates)), state.open_decisions
    )
    existing = state.decisions()
    merged = materialize(bot.merge_commands(commands, get_latest_decisions(existing)))
    decision_log.append(
        commands.join(existing, ["update_id", "receipt_id"], "left_anti")
    )
    state.subscriber_list.replace(
        merged.filter("subscribed").select("chat_id").sort("chat_id")
    )
    return merged


def audience_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribed chats at each daily digest's send time, and how many joined or left."""
    return bot.build_daily_audience(
        *read_tables(spark, data_dir, "bot_updates", "subscribers")
    )


def bot_poll_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process updates in daily polls, each resuming from the previous poll's offset.

    Writes ``command_log`` and ``failing_updates``, then commits the offsets to ``polls``. The last
    stored poll may be incomplete, so a later run reprocesses it from its starting offset.
    """
    output_path = resolve_output_folder(spark, out_dir)
    polls = Table(spark, f"{output_path}/polls")
    completed_polls = polls.read(bot.POLL_SCHEMA)
    updates = bot.with_poll_date(read_table(spark, data_dir, "bot_updates"))
    offset = None
    if last_poll := completed_polls.orderBy(desc("poll_date")).first():
        is_pending = col("poll_date") >= last_poll.poll_date
        offset = last_poll.offset_before
        updates = updates.filter(is_pending)
        completed_polls = completed_polls.filter(~is_pending)

    polled = bot.with_poll_offsets(materialize(bot.classify(updates)), offset)
    commands = bot.get_handled_updates(polled).filter(bot.is_kind(*bot.COMMANDS))
    output_columns = ["poll_date", *bot.UPDATE_COLUMNS, "payload"]
    invalid = polled.filter(bot.is_kind(*bot.INVALID_KINDS)).select(output_columns)
    run_concurrently(
        spark,
        lambda: DailyTable(
            spark, f"{output_path}/command_log", "json", "poll_date"
        ).write(commands),
        lambda: DailyTable(
            spark, f"{output_path}/failing_updates", "json", "poll_date"
        ).write(invalid),
    )
    return polls.replace(completed_polls.union(bot.summarize_polls(polled)))


def import_state_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the entries of all saved subscriber lists, histories and pending alerts into one table.

    Writes the entries to ``state_entries`` and malformed documents to ``malformed_state``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    files = read_table(spark, data_dir, "state_files")
    exploded = state_files.explode_entries(state_files.parse_documents(files))
    entries = Table(spark, f"{output_path}/state_entries").replace(exploded)
    malformed = entries.filter(col("read_status") == "malformed")
    Table(spark, f"{output_path}/malformed_state").replace(
        files.join(malformed, "file_id", "left_semi")
    )
    return entries


def current_state_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each installation's latest readable state documents."""
    return state_files.get_current_entries(read_table(spark, data_dir, "state_files"))


def adopt_state(
    spark: SparkSession, data_dir: str, out_dir: str, store_id: int
) -> DataFrame:
    """Migrate one installation's state so that its subscribers are not sent duplicates.

    Initializes ``subscriber_list``, ``digest_history``, ``alert_history`` and ``pending_alerts``
    from its latest documents. Tables that already exist in ``out_dir`` are left unchanged. Its
    chats are added as subscribers unless they have already unsubscribed here. If its pending alerts
    were already sent, confirm them with ``mark_alerts_sent``.
    """
    state = State(spark, data_dir, out_dir)
    files = state.read("state_files").filter(col("store_id") == store_id)
    entries = materialize(state_files.get_current_entries(files))
    if entries.isEmpty():
        raise ValueError(f"Installation {store_id} has no readable entries")
    by_kind = {
        kind: entries.filter(col("file_kind") == kind)
        for kind in (*state_files.LIST_KEYS, *state_files.LIST_KINDS)
    }
    chats = by_kind["subscribers"].select(
        col("entry").try_cast("bigint").alias("chat_id")
    )
    initial_data = {
        state.subscriber_list: chats.dropna().distinct().sort("chat_id"),
        state.digest_history: by_kind["sent_history"].selectExpr(
            "entry AS link",
            "entry_no AS pos",
            "false AS added",
            "date(saved_at) AS sent_on",
        ),
        state.alert_history: by_kind["alert_history"].selectExpr(
            "entry_no AS pos", "entry AS link", "false AS appended"
        ),
    }
    for table, df in initial_data.items():
        table.replace(df, version=0)
    state.open_decisions().append(as_decisions(chats.dropna()))
    pending = by_kind["alert_pending"].selectExpr(
        "date(saved_at) AS run_date", "entry AS link", "entry_no AS rank_no"
    )
    state.pending_alerts.write(pending, order=["rank_no"], version=0)
    return entries


def take_over_installations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_size: int = HISTORY_SIZE,
) -> DataFrame:
    """Migrate all installations at once, treating their pending alerts as sent.

    Upserts each installation's subscribers and both histories, from its latest readable documents,
    into ``installation_lists`` and returns that table. Previously migrated installations are kept
    unchanged if they now have no readable document. ``installation_pending`` stages the pending
    links until the histories are written, and malformed documents go to ``malformed_state``.

    To resume processing for an installation, run the bot, digest and alert jobs in the folder
    ``<out_dir>/installations/<store_id>``. There they start from its migrated lists instead of
    ``subscribers`` and ``sent_links``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    lists = get_migrated_lists(spark, output_path)
    pending = Table(spark, f"{output_path}/installation_pending")
    files = read_table(spark, data_dir, "state_files")
    documents = state_files.parse_documents(files)
    malformed = documents.filter(col("read_status") == "malformed").select(
        files.columns
    )
    stores, _ = run_concurrently(
        spark,
        lambda: materialize(state_files.pivot_latest_by_store(documents)),
        lambda: Table(spark, f"{output_path}/malformed_state").replace(malformed),
    )
    links = pending.replace(
        stores.select("store_id", explode("alert_pending").alias("link"))
    )
    unchanged = lists.read(MIGRATED_LISTS_SCHEMA).join(stores, "store_id", "left_anti")
    # Sort by store_id for data skipping: a job that reads one installation scans very little.
    migrated = state_files.commit_pending_alerts(stores.sort("store_id"), history_size)
    written = lists.replace(migrated.unionByName(unchanged))
    pending.replace(links.limit(0))
    return written


def state_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report additions and removals per state document revision, to detect wiped lists."""
    return state_files.diff_revisions(read_table(spark, data_dir, "state_files"))


def lost_state_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers and links still missing after a list was wiped, so they can be restored."""
    return state_files.find_lost_entries(read_table(spark, data_dir, "state_files"))
