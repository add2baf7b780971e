"""Jobs that format opportunities as alerts and deduplicate them against the send history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.functions.messages import SENDER, alert_block, checklist
from lotwise.jobs.opportunities import write_reports
from lotwise.plans import alerts, history, market
from lotwise.plans.lots import Lots, count_rows_by_day
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.outputs import resolve_output_folder
from lotwise.sources.schemas import ALERT, LOT_KEY, to_ddl
from lotwise.sources.state import ALERT_HISTORY_SCHEMA, State
from lotwise.sources.tables import read_table


def alert_criteria_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a checklist for each market row, marking each criterion met, failed or pending."""
    scored = market.score_market(Lots.read(spark, data_dir))
    return scored.select(*LOT_KEY, checklist().alias("criteria"))


def alert_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each opportunity as a text block for the report."""
    ranked = market.rank_candidates(Lots.read(spark, data_dir))
    return ranked.select(*LOT_KEY, "rank_no", alert_block().alias("block_text"))


def opportunity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top: int = alerts.REPORT_SIZE,
    sender: str = SENDER,
) -> DataFrame:
    """Build a daily report of the top opportunities, or an empty string for days with none.

    Writes one text document per day to ``opportunity_reports``.
    """
    lots = Lots.read(spark, data_dir)
    reports = materialize(
        alerts.build_reports(market.rank_candidates(lots), top, sender)
    )
    write_reports(
        reports,
        lots.days,
        f"{resolve_output_folder(spark, out_dir)}/opportunity_reports",
    )
    daily_reports = lots.calendar().join(reports, "run_date", "left")
    return daily_reports.fillna({"n_candidates": 0, "report": ""})


def prepare_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Analyse the lots and return the opportunities that have not been alerted yet.

    Writes ``candidates_json``, then derives ``pending_alerts`` and ``pending_reports`` from it.
    """
    state = State(spark, data_dir, out_dir, day)
    lots = Lots(state.listings())
    candidates = state.candidates.replace(
        market.rank_candidates(lots), lots.days, ["rank_no"]
    )
    return write_pending(lots.subset(candidates), state)


def mark_alerts_sent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_size: int = history.HISTORY_SIZE,
) -> DataFrame:
    """Append the pending alerts to ``alert_history`` and return the updated history.

    A missing pending list is treated as empty. Without an ``out_dir`` there is no previous run to
    confirm, so the alerts are first prepared in a new folder.
    """
    state = State(spark, data_dir, out_dir)
    if not out_dir:
        prepare_alerts(spark, data_dir, state.out)
    return _confirm_pending(state, history_size)


def deliver_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    action: str,
    history_size: int = history.HISTORY_SIZE,
) -> DataFrame:
    """Run the pre-send or post-send step for the latest candidates in ``out_dir``.

    'prepare' writes the pending list and its reports without modifying the history. 'mark-sent',
    run after the reports are sent, moves the pending links into the history. Missing candidate,
    pending or history tables are treated as empty.
    """
    state = State(spark, data_dir, out_dir)
    if action == "prepare":
        days = state.candidates.latest_days()
        candidates = state.candidates.read(to_ddl(market.CANDIDATE_SCHEMA), days)
        return write_pending(Lots(candidates, days), state)
    if action == "mark-sent":
        return _confirm_pending(state, history_size)
    raise ValueError(f"The action must be 'prepare' or 'mark-sent', not {action!r}")


def alert_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each previously alerted ad is still listed and still an opportunity.

    ``status`` is 'candidate' if so. Otherwise it is 'never_listed', 'gone', or the first rule that
    the ad's latest listing fails within its own lot, as in ``market_funnel``.
    """
    return alerts.track_alerted_links(
        Lots.read(spark, data_dir), read_table(spark, data_dir, "sent_links")
    )


def write_pending(candidates: Lots, state: State) -> DataFrame:
    """Write pending alerts and reports, excluding links already sent or in ``alert_history``."""
    confirmed = state.alert_history.read(ALERT_HISTORY_SCHEMA)
    unconfirmed = candidates.rows.join(confirmed, "link", "left_anti")
    days = candidates.days
    pending = materialize(
        alerts.get_pending_alerts(unconfirmed, candidates.by_day(), state.sends)
    )
    run_concurrently(
        state.spark,
        lambda: state.pending_alerts.write(pending, days, ["rank_no"]),
        lambda: write_reports(
            alerts.build_reports(pending), days, f"{state.out}/pending_reports"
        ),
    )
    in_report = (col("rank_no") <= alerts.REPORT_SIZE).alias("in_report")
    return pending.select(
        *LOT_KEY, "rank_no", "source_rank", "puntaje", "n_pending", in_report
    )


def _confirm_pending(state: State, history_size: int) -> DataFrame:
    history_table = state.alert_history
    pending = state.pending_alerts.read(to_ddl(alerts.PENDING_SCHEMA))
    if history_table.versions():
        current = history_table.read(ALERT_HISTORY_SCHEMA).withColumnRenamed(
            "pos", "seq"
        )
    else:
        current = history.get_history_entries(state.read("sent_links"), ALERT)
    # Derive the history version from the pending list so that retries are idempotent. If a run
    # fails between the two writes, the retry finds that version and only clears the list.
    version = state.pending_alerts.next_version()
    written = history_table.replace(
        history.append_alert_links(current, pending, history_size), version
    )
    state.pending_alerts.write(pending.limit(0), count_rows_by_day(pending))
    return written
