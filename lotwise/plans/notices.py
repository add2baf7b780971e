"""Detect notification events: new listings, price cuts and opportunities.

The first two depend only on a link's *sightings*: an array with one struct per row, whose first
fields are ``run_date`` and ``revision``. Opportunities depend on entire lots.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct, transform

from lotwise.functions.numbers import is_finite
from lotwise.operators.changes import diff_rows
from lotwise.operators.groups import first_per_key
from lotwise.plans import history, market
from lotwise.plans.lots import Lots
from lotwise.sources.schemas import ALERT

NEW = "new"
OPPORTUNITY = "opportunity"
PRICE_CUT = "price_cut"
NOTICE_SCHEMA = {
    "run_date": "date",
    "link": "string",
    "kind": "string",
    "precio": "bigint",
    "valor_m2": "double",
    "alert_no": "bigint",
    "puntaje": "int",
    "previous_precio": "bigint",
}
_RANKING_COLUMNS = ("puntaje", "descuento_mercado", "margen_bruto_preliminar")
UNSENT_SCHEMA = {
    name: market.CANDIDATE_SCHEMA[name]
    for name in ("run_date", "link", "precio", "valor_m2", *_RANKING_COLUMNS)
}


def latest_daily_revisions(sightings: Column) -> Column:
    """Keep the latest revision for each day. ``sightings`` must be sorted."""
    return F.filter(
        sightings,
        lambda x, i: ~x["run_date"].eqNullSafe(get(sightings, i + 1)["run_date"]),
    )


def first_unsent(sightings: Column) -> Column:
    """Return the earliest sighting eligible for a digest, as an array of at most one element."""
    unsent = F.filter(
        sightings, lambda x: is_finite(x["valor_m2"]) & ~x["already_sent"]
    )
    return F.slice(unsent, 1, 1)


def price_cuts(sightings: Column) -> Column:
    """Return sightings whose positive price fell, with ``previous_precio`` and ``previous_date``."""

    def find_cuts(priced: Column) -> Column:
        def with_previous(sighting: Column, i: Column) -> Column:
            previous = get(priced, i - 1)
            enriched = sighting.withField("previous_date", previous["run_date"])
            return enriched.withField("previous_precio", previous["precio"])

        lagged = transform(priced, with_previous)
        return F.filter(lagged, lambda x: x["precio"] < x["previous_precio"])

    return transform(array(F.filter(sightings, lambda x: x["precio"] > 0)), find_cuts)[
        0
    ]


def with_market_impact_flag(changes: DataFrame) -> DataFrame:
    """Add ``moves_market``: whether a change to a lot can create, update or remove an opportunity.

    Flats are compared within their locality, so a change matters only if the new row or the row it
    overwrites is a market row in a target locality.
    """
    in_market = (
        market.passes_checks(market.plausibility_checks()) & market.in_target_locality()
    )
    impact_flag = (col("moves_market") | in_market.eqNullSafe(True)).alias(
        "moves_market"
    )
    flagged = changes.select(struct("*").alias("row"), lit(False).alias("moves_market"))
    for row_fields in ("row.*", "row.previous.*"):
        flagged = market.with_locality(flagged.select("*", row_fields)).select(
            "row", impact_flag
        )
    return flagged.select("row.*", "moves_market")


def get_unsent_candidates(lots: Lots, sent_links: DataFrame) -> DataFrame:
    """Return each day's opportunities that were not sent as alerts on an earlier day."""
    candidates = market.candidates(lots).select(*UNSENT_SCHEMA)
    return history.exclude_already_sent(candidates, sent_links, ALERT)


def compute_alert_changes(
    candidates: Lots, alerts: DataFrame, since: date
) -> DataFrame:
    """Return the changes needed to reconcile ``alerts`` with the candidates from ``since`` onward.

    A link is alerted on the first day it is a candidate, and ``alert_no`` is its rank on that day.
    """
    is_finalized = col("run_date") < since
    first_occurrences = first_per_key(candidates.rows, ["link"], ["run_date"])
    expected_alerts = first_occurrences.join(
        alerts.filter(is_finalized), "link", "left_anti"
    )
    ranked = market.with_rank(expected_alerts, candidates.by_day(), "alert_no")
    return diff_rows(ranked.select(alerts.columns), alerts.filter(~is_finalized))
