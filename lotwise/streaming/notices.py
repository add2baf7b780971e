"""Streaming state for notices. Accepts rows in any order and emits the resulting notice changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct, transform

from lotwise.operators.changes import diff_arrays
from lotwise.plans import history, notices
from lotwise.plans.lots import Lots
from lotwise.sources.buckets import LinkLog
from lotwise.sources.outputs import DailyTable
from lotwise.sources.schemas import DIGEST, to_ddl
from lotwise.streaming.state import is_current_batch, with_batch_timestamp

# Ingestion metadata of a sighting. Dropped before the rules run, so it cannot change a notice.
_ARRIVAL_COLUMNS = ("revision", "arrived", "moves_market")


def track_link_sightings(
    changes: DataFrame,
    sent_links: DataFrame,
    *shown: str,
    **rules: Callable[[Column], Column],
) -> DataFrame:
    """Return each ``link`` updated by a batch, with that batch's sightings in ``recent``.

    For use in update mode. The state store keeps one sighting per link, day and revision, with the
    ``shown`` columns and ``already_sent``. Each rule maps sightings to notices and adds a column
    with the batch's changes to those notices, so a late or updated row affects only its own link.
    """
    rows = changes.select("link", "run_date", "revision", *shown)
    flagged = with_batch_timestamp(history.with_already_sent(rows, sent_links, DIGEST))
    sighting_struct = struct("run_date", "revision", "arrived", *shown, "already_sent")

    def in_current_batch(sighting: Column) -> Column:
        return is_current_batch(sighting["arrived"])

    def get_latest_sightings(sightings: Column) -> Column:
        latest = notices.latest_daily_revisions(sightings)
        return transform(latest, lambda x: x.dropFields(*_ARRIVAL_COLUMNS))

    links = flagged.groupBy("link").agg(
        sort_array(collect_set(sighting_struct)).alias("sightings")
    )
    snapshots = links.select(
        "link",
        F.filter("sightings", in_current_batch).alias("recent"),
        get_latest_sightings(col("sightings")).alias("now"),
        get_latest_sightings(
            F.filter("sightings", lambda x: ~in_current_batch(x))
        ).alias("before"),
    )
    current, previous = col("now"), col("before")
    diffs = {
        name: diff_arrays(rule(current), rule(previous)) for name, rule in rules.items()
    }
    return snapshots.withColumns(diffs).drop("now", "before")


class AlertCandidateStore:
    """Stores each day's unsent opportunities next to the alert log derived from them.

    When a lot changes, only that lot is reanalysed, although alerts for later days may also change.
    Candidates and the resulting log changes are written with the same version.
    """

    def __init__(self, log: LinkLog, sent_links: DataFrame):
        self.table = DailyTable(log.spark, f"{log.path}_candidates").held()
        self._log, self._sent_links = log, sent_links

    def analyse(self, lots: Lots, version: int) -> None:
        candidates = notices.get_unsent_candidates(lots, self._sent_links)
        self.table.write(candidates, lots.days, version=version)

    def changes_to(self, alerts: DataFrame) -> DataFrame | None:
        """Return alert changes from analyses not yet logged, or None if the log is up to date."""
        versions = self.table.history()
        next_log_version = self._log.next_version()
        start_day = min(
            (day for day in versions if max(versions[day]) >= next_log_version),
            default=None,
        )
        if not start_day:
            return None
        candidates = self.table.read(
            to_ddl(notices.UNSENT_SCHEMA), (day for day in versions if day >= start_day)
        )
        return notices.compute_alert_changes(Lots(candidates), alerts, start_day)
