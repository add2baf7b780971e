"""Market analysis: filter plausible listings, appraise them against comparables, score and rank.

Each ``with_...`` step adds columns to its input DataFrame, so steps can be composed freely. Steps
that compare rows take a :class:`GroupSpec` defining the groups, usually by day and locality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, rint, substring_index

from lotwise.functions import criteria
from lotwise.functions.scoring import (
    TARGET_LOCALITIES,
    confidence,
    score_parts,
    total_score,
)
from lotwise.functions.text import normalize, normalize_term, empty_to_null
from lotwise.operators.band_median import Band, with_peer_median
from lotwise.operators.groups import GroupSpec
from lotwise.operators.ordering import number_rows
from lotwise.operators.quantiles import with_group_median
from lotwise.plans.lots import Lots
from lotwise.runtime import spread, with_pushdown_barrier
from lotwise.sources.schemas import SCHEMAS

# Default search criteria.
MAX_PRICE = 500_000_000
LOCALITIES = ("usaquen", "suba", "chapinero")
MIN_DISCOUNT = 0.12
MIN_SCORE = 60
MIN_COMPARABLES = 5
# Values outside these ranges indicate a typo, a rental or a property that is not a flat.
AREA_RANGE = (25, 250)
VALUE_RANGE = (2_000_000, 30_000_000)
# A listing's comparables are the flats within 30% of its area.
COMPARABLES = Band(size="area_m2", value="valor_m2", low=0.70, high=1.30)
# Maps each free-text amenity column to the flag derived from it.
AMENITY_FLAGS = {
    "ascensor": "ascensor_confirmado",
    "exterior": "exterior_confirmado",
    "vista": "vista_confirmada",
}
CRITERIA = ("alcobas_adecuadas", "antiguedad_adecuada", *AMENITY_FLAGS.values())

CORE_COLUMNS = ("run_date", "link", "localidad", "precio", "area_m2", "valor_m2")
SCORE_INPUTS = (*CORE_COLUMNS, "administracion", "parqueaderos", "piso", *CRITERIA)
CANDIDATE_SCHEMA = {
    **SCHEMAS["listings"],
    "rank_no": "bigint",
    "localidad": "string",
    "mediana_comparables_m2": "double",
    "numero_comparables": "bigint",
    "descuento_mercado": "double",
    "arv_preliminar": "double",
    "margen_bruto_preliminar": "double",
    "margen_sobre_compra": "double",
    "puntaje_palabras": "int",
    "senales_texto": "string",
    "administracion_m2": "double",
    "mediana_administracion_m2": "double",
    **dict.fromkeys(
        ("administracion_baja", *CRITERIA, "ubicacion_objetivo"), "boolean"
    ),
    "puntaje": "int",
    "confianza": "string",
}


@dataclass(frozen=True)
class SearchCriteria:
    """A buyer's search criteria. ``localities`` may be a list or a comma-separated string."""

    max_price: int = MAX_PRICE
    localities: str | Sequence[str] = LOCALITIES
    min_discount: float = MIN_DISCOUNT
    min_score: int = MIN_SCORE
    missing_parking_points: float = 0.0


def normalize_localities(localities: str | Sequence[str]) -> list[str]:
    """Return the normalised, non-empty locality names in input order."""
    names = localities.split(",") if isinstance(localities, str) else localities
    return [name for name in map(normalize_term, names) if name]


def neighbourhood() -> Column:
    """Return the normalised part of ``ubicacion`` before its first comma."""
    return normalize(substring_index("ubicacion", ",", 1))


@cache
def _normalized(name: str) -> Column:
    return normalize(name)


def with_normalized(listings: DataFrame, *names: str) -> DataFrame:
    """Add ``<name>_norm`` for each given text column, unless it already exists."""
    missing = [name for name in names if f"{name}_norm" not in listings.columns]
    return listings.withColumns({f"{name}_norm": _normalized(name) for name in missing})


def wording(*names: str) -> Column:
    """Concatenate normalised text columns so that a phrase can match across them."""
    return concat_ws(" ", *(empty_to_null(f"{name}_norm") for name in names))


def with_locality(
    listings: DataFrame, localities: str | Sequence[str] = LOCALITIES
) -> DataFrame:
    """Add ``localidad``: the first of ``localities`` that appears in the location or title."""
    locality = criteria.first_mention(
        wording("ubicacion", "title"), normalize_localities(localities)
    )
    return with_normalized(listings, "ubicacion", "title").withColumn(
        "localidad", locality
    )


@cache
def _keyword_columns() -> dict[str, Column]:
    return {
        "puntaje_palabras": criteria.keyword_score(wording("title", "ubicacion")),
        "senales_texto": criteria.keywords_found(wording("title", "ubicacion")),
    }


def with_keywords(listings: DataFrame) -> DataFrame:
    """Add matched bargain keywords (``senales_texto``) and their score (``puntaje_palabras``)."""
    return with_normalized(listings, "title", "ubicacion").withColumns(
        _keyword_columns()
    )


@cache
def _criteria_columns() -> dict[str, Column]:
    text = wording("title", "ubicacion")
    return {
        "alcobas_adecuadas": criteria.has_preferred_bedroom_count(
            col("habitaciones"), text
        ),
        "antiguedad_adecuada": criteria.is_recent(col("antiguedad_norm")),
        **{
            flag: criteria.yes_or_no(col(f"{name}_norm"))
            for name, flag in AMENITY_FLAGS.items()
        },
    }


def with_criteria(listings: DataFrame) -> DataFrame:
    """Add the nullable boolean ``CRITERIA`` columns, which depend only on the listing itself."""
    normalized = with_normalized(
        listings, "title", "ubicacion", "antiguedad", *AMENITY_FLAGS
    )
    return normalized.withColumns(_criteria_columns())


def plausibility_checks() -> dict[str, Column]:
    """Return the range checks a market row must pass, keyed by failure reason."""
    return {
        "bad_price": col("precio") > 0,
        "bad_area": col("area_m2").between(*AREA_RANGE),
        "bad_value": col("valor_m2").between(*VALUE_RANGE),
    }


def filter_plausible_rows(listings: DataFrame) -> DataFrame:
    """Apply the range checks, which are pushed down to the scan ahead of any text processing."""
    return spread(listings.filter(reduce(and_, plausibility_checks().values())), "link")


def filter_market_rows(
    listings: DataFrame, localities: str | Sequence[str] = LOCALITIES
) -> DataFrame:
    """Return the plausible listings in any of ``localities``, regardless of budget."""
    return with_locality(filter_plausible_rows(listings), localities).filter(
        col("localidad").isNotNull()
    )


def with_comparables(market_df: DataFrame, group_spec: GroupSpec) -> DataFrame:
    """Add the comparables' count and median, and the implied discount, resale value and margin.

    All input columns pass through the median operator, so prune unneeded columns first.
    """
    median = col("mediana_comparables_m2")
    resale_value = rint(median * col("area_m2"))
    margin = resale_value - col("precio")
    return with_peer_median(
        market_df,
        group_spec,
        COMPARABLES,
        "numero_comparables",
        "mediana_comparables_m2",
    ).withColumns(
        {
            "confianza": confidence(col("numero_comparables")),
            "descuento_mercado": 1 - col("valor_m2") / median,
            "arv_preliminar": resale_value,
            "margen_bruto_preliminar": margin,
            "margen_sobre_compra": margin / col("precio"),
        }
    )


def with_fee_benchmark(market_df: DataFrame, group_spec: GroupSpec) -> DataFrame:
    """Add the monthly fee per square metre, its group median, and an at-or-below-median flag."""
    fees = market_df.withColumn(
        "administracion_m2", col("administracion") / col("area_m2")
    )
    return with_group_median(
        fees, group_spec, "administracion_m2", "mediana_administracion_m2"
    ).withColumn(
        "administracion_baja",
        col("administracion_m2") <= col("mediana_administracion_m2"),
    )


def with_appraisal(market_df: DataFrame, group_spec: GroupSpec) -> DataFrame:
    """Add the fee benchmark and comparables metrics, sharing one pass over the listings."""
    market_df, group_spec = group_spec.settle(market_df)
    return with_comparables(with_fee_benchmark(market_df, group_spec), group_spec)


def in_target_locality() -> Column:
    return col("localidad").isin(*TARGET_LOCALITIES)


def with_score(appraised: DataFrame, missing_parking_points: float = 0.0) -> DataFrame:
    """Add the score components and their sum ``puntaje``. Needs appraisal and criteria columns."""
    flagged = appraised.withColumn("ubicacion_objetivo", in_target_locality())
    components_df = flagged.withColumns(score_parts(missing_parking_points))
    return with_pushdown_barrier(components_df, "puntaje", total_score())


def score_market(lots: Lots, *extra_cols: str) -> DataFrame:
    """Score every market row, keeping any extra listing or keyword columns requested."""
    enriched = with_keywords(with_criteria(filter_market_rows(lots.rows))).select(
        *SCORE_INPUTS, *extra_cols
    )
    return with_score(with_appraisal(enriched, lots.by_day("localidad")))


def value_checks(
    max_price: Column | int, min_discount: Column | float
) -> dict[str, Column]:
    """Return the appraisal checks a candidate must pass, keyed by failure reason."""
    return {
        "over_budget": col("precio") <= max_price,
        "few_comparables": col("numero_comparables") >= MIN_COMPARABLES,
        "small_discount": col("descuento_mercado") >= min_discount,
        "outside_target": in_target_locality(),
    }


def quality_checks(min_score: Column | int) -> dict[str, Column]:
    """Return the quality checks a candidate must pass. A null lift flag counts as passing."""
    return {
        "no_lift": ~col("ascensor_confirmado").eqNullSafe(False),
        "low_score": col("puntaje") >= min_score,
    }


def passes_checks(*check_sets: dict[str, Column]) -> Column:
    return reduce(and_, (check for checks in check_sets for check in checks.values()))


def with_rank(
    candidates_df: DataFrame, group_spec: GroupSpec, name: str = "rank_no"
) -> DataFrame:
    """Rank candidates best first, breaking ties by link so that ranks are deterministic."""
    ranking_cols = ("puntaje", "descuento_mercado", "margen_bruto_preliminar")
    return number_rows(
        *group_spec.settle(candidates_df), [*map(desc, ranking_cols), "link"], name
    )


def candidates(lots: Lots, search: SearchCriteria = SearchCriteria()) -> DataFrame:
    """Return each day's opportunities with all their metrics, unranked.

    Comparables always share a locality, so non-target localities are dropped before the shuffle,
    and the appraisal uses only key and numeric columns. The few listings that qualify on price are
    then joined back to their full rows to evaluate criteria and keywords.
    """
    market_df = filter_market_rows(lots.rows, search.localities).filter(
        in_target_locality()
    )
    appraised = with_appraisal(
        market_df.select(*CORE_COLUMNS, "administracion"), lots.by_day("localidad")
    )
    join_keys = ["run_date", "link"]
    remaining_cols = [
        name for name in SCHEMAS["listings"] if name not in appraised.columns
    ]
    checks = value_checks(search.max_price, search.min_discount)
    affordable = lots.rows.filter(
        passes_checks(plausibility_checks()) & checks["over_budget"]
    )
    underpriced = appraised.filter(passes_checks(checks)).join(
        affordable.select(*join_keys, *remaining_cols), join_keys
    )
    scored = with_score(
        with_criteria(with_keywords(underpriced)), search.missing_parking_points
    )
    return scored.filter(passes_checks(quality_checks(search.min_score))).select(
        [name for name in CANDIDATE_SCHEMA if name != "rank_no"]
    )


def rank_candidates(lots: Lots, search: SearchCriteria = SearchCriteria()) -> DataFrame:
    """Return the opportunities with their daily ``rank_no``, conforming to ``CANDIDATE_SCHEMA``."""
    return with_rank(candidates(lots, search), lots.by_day()).select(*CANDIDATE_SCHEMA)
