"""Compute successive builds of each daily lot and the row and candidate changes between them.

A lot has one build for each UTC date on which any of its rows were scraped, covering all its rows
up to that ``build_date``. All builds are computed together: each row is parsed and analysed once,
however many builds select it, and only its scoring inputs are replicated per build.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    explode,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from lotwise.operators.groups import GroupSpec, first_per_key, hash_prefixed_keys
from lotwise.plans import cleaning, market
from lotwise.plans.cleaning import EXPORT_ORDER
from lotwise.runtime import materialize, literal_frame
from lotwise.sources.feed import INSERTED, REPLACED
from lotwise.sources.schemas import LOT_KEY, SCHEMAS

UNCHANGED = "unchanged"
RAISED = "raised"
WITHDRAWN = "withdrawn"
BUILD_KEY = ["run_date", "build_date", "link"]


def _scraped_on() -> Column:
    return col("scraped_at").cast("date")


class Builds:
    """Builds derived from raw rows, optionally restricted to a single build date.

    ``dates`` maps each run date to its build dates. When a build date is given, the previous build
    is included for comparison. The mapping's size is bounded by the number of dates, so it is safe
    to collect and broadcast.
    """

    def __init__(self, raw: DataFrame, build_date: date | None = None):
        self._on, spark = build_date, raw.sparkSession
        if build_date:
            raw = raw.filter(_scraped_on() <= build_date)
        dates, row_counts = defaultdict(list), Counter()
        for day, scrape_date, row_count in sorted(
            raw.groupBy("run_date", _scraped_on()).count().collect()
        ):
            dates[day].append(scrape_date)
            row_counts[day] += row_count
        if build_date:
            dates = {
                day: builds[-2:]
                for day, builds in dates.items()
                if builds[-1] == build_date
            }
        self.dates: dict[date, list[date]] = dict(dates)
        self._by_day = GroupSpec.bounded(
            spark, ["run_date"], max(map(row_counts.get, dates), default=0)
        )
        calendar = literal_frame(
            spark, dates.items(), "run_date date, builds array<date>"
        )
        self.raw = raw.filter(col("run_date").isin(list(dates)))
        self._with_builds = self.raw.join(broadcast(calendar), "run_date")

    @cached_property
    def winners(self) -> DataFrame:
        """Parsed rows kept by deduplication, with their ``builds`` and a first-version flag."""
        eligible_builds = F.filter("builds", lambda build: build >= _scraped_on())
        eligible_rows = self._with_builds.filter(cleaning.has_link()).withColumn(
            "builds", eligible_builds
        )
        with_first_build = eligible_rows.withColumn("since", col("builds")[0])
        link_window = Window.partitionBy(*hash_prefixed_keys(*LOT_KEY)).orderBy("since")
        sort_key = struct(*EXPORT_ORDER)
        valid_to = col("until")
        versions = (
            first_per_key(with_first_build, [*LOT_KEY, "since"], EXPORT_ORDER)
            .withColumn("best", F.min(sort_key).over(link_window))
            .filter(sort_key == col("best"))
            .withColumn("until", lead("since").over(link_window))
            .withColumn("is_first", row_number().over(link_window) == 1)
            .withColumn(
                "builds",
                F.filter(
                    "builds", lambda build: valid_to.isNull() | (build < valid_to)
                ),
            )
        )
        return materialize(
            cleaning.parse_listings(versions, "row_id", "builds", "until", "is_first")
        )

    @cached_property
    def scored(self) -> DataFrame:
        """Market rows for every build, with scores and an ``is_candidate`` flag."""
        market_rows = market.with_criteria(market.filter_market_rows(self.winners))
        per_build = market_rows.select(
            *market.SCORE_INPUTS, explode("builds").alias("build_date")
        )
        appraised = market.with_appraisal(
            per_build, self._by_day.split_by("build_date", "localidad")
        )
        is_candidate = market.passes_checks(
            market.value_checks(market.MAX_PRICE, market.MIN_DISCOUNT),
            market.quality_checks(market.MIN_SCORE),
        )
        scored = market.with_score(appraised)
        return materialize(
            scored.withColumn("is_candidate", is_candidate.eqNullSafe(True))
        )

    def latest_lots(self) -> DataFrame:
        """Return each daily lot as of its latest ``build_date``."""
        current_rows = self.winners.filter(col("until").isNull())
        return current_rows.select(
            *SCHEMAS["listings"], array_max("builds").alias("build_date")
        )

    def latest_candidates(self) -> DataFrame:
        """Return the ranked candidates in :meth:`latest_lots`, reusing the existing scores."""
        lots = self.latest_lots()
        candidates = self.scored.filter("is_candidate")
        missing_cols = [name for name in lots.columns if name not in candidates.columns]
        enriched = market.with_keywords(
            candidates.join(lots.select(*BUILD_KEY, *missing_cols), BUILD_KEY)
        )
        return market.with_rank(enriched, self._by_day).select(*market.CANDIDATE_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the links whose row or candidate status changed since the previous build."""
        row_change = (
            when(col("build_date") > col("builds")[0], UNCHANGED)
            .when(col("is_first"), INSERTED)
            .otherwise(REPLACED)
        )
        # Once a link appears it is in every later build, so lag() always reads the previous build.
        link_window = Window.partitionBy(*hash_prefixed_keys(*LOT_KEY)).orderBy(
            "build_date"
        )
        is_candidate = col("is_candidate").eqNullSafe(True)
        was_candidate = lag(is_candidate, 1, False).over(link_window)
        candidate_change = (
            when(is_candidate == was_candidate, UNCHANGED)
            .when(is_candidate, RAISED)
            .otherwise(WITHDRAWN)
        )
        changed_rows = (
            self.winners.withColumn("build_date", explode("builds"))
            .join(
                self.scored.select(*BUILD_KEY, "puntaje", "is_candidate"),
                BUILD_KEY,
                "left",
            )
            .withColumns(
                {"row_change": row_change, "candidate_change": candidate_change}
            )
            .filter(
                (col("row_change") != UNCHANGED)
                | (col("candidate_change") != UNCHANGED)
            )
        )
        if self._on:
            changed_rows = changed_rows.filter(col("build_date") == self._on)
        output_cols = (
            "row_change",
            "candidate_change",
            "row_id",
            "precio",
            "valor_m2",
            "puntaje",
        )
        return changed_rows.select(*BUILD_KEY, *output_cols)
