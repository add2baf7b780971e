"""Restatement of daily lots to include late-arriving scraped rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotwise.jobs.opportunities import publish_candidates
from lotwise.plans.builds import Builds
from lotwise.plans.cleaning import get_rows_without_link
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.outputs import DailyTable
from lotwise.sources.state import State


def restate_lots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_date: date | None = None,
) -> DataFrame:
    """Rebuild lots and return each build's changed rows and added or withdrawn opportunities.

    Rebuilds the days with rows scraped on ``build_date`` (UTC), or runs all builds if omitted.
    Late-arriving rows also affect other links' comparables, so a candidate can change even if its
    own row has not. Overwrites these date partitions in ``listings``, ``linkless_rows`` and the
    outputs of ``find_opportunities``, and publishes changed rows to the streams via ``lot_feed``.

    The result is written to ``restatements`` last, partitioned by build date, so an interrupted
    run is safe to retry and rerunning an old build does not overwrite a newer one.
    """
    state = State(spark, data_dir, out_dir)
    builds = Builds(state.read("raw_listings"), build_date)
    restatements = DailyTable(
        spark, f"{state.out}/restatements", day_column="build_date"
    )
    completed_builds = restatements.read("run_date date, build_date date")
    last_build_dates = dict(
        completed_builds.groupBy("run_date").agg(F.max("build_date")).collect()
    )
    days = [
        day
        for day in builds.dates
        if builds.dates[day][-1] >= last_build_dates.get(day, date.min)
    ]
    changes = builds.changes()
    needs_rebuild = col("run_date").isin(days)
    if days:
        ranked = materialize(builds.latest_candidates().filter(needs_rebuild))
        quarantine = DailyTable(spark, f"{state.out}/linkless_rows", "csv")
        run_concurrently(
            spark,
            lambda: state.store_lots(builds.latest_lots().filter(needs_rebuild), days),
            lambda: publish_candidates(ranked, days, state),
            lambda: quarantine.write(
                get_rows_without_link(builds.raw.filter(needs_rebuild)), days
            ),
        )
    return restatements.replace(changes, [build_date] if build_date else [])
