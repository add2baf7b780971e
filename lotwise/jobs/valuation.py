"""Market analysis steps exposed as standalone jobs, so that each can be inspected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.criteria import count_mentions
from lotwise.functions.scoring import SCORE_PARTS
from lotwise.plans import market, opportunities
from lotwise.plans.lots import Lots
from lotwise.plans.phrases import with_signals
from lotwise.runtime import spread
from lotwise.sources.schemas import LOT_KEY
from lotwise.sources.tables import read_phrases


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Lots.read(spark, data_dir).rows, "link")


def _read_market_with_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    lots = Lots.read(spark, data_dir)
    listings = market.filter_market_rows(lots.rows).select(*market.CORE_COLUMNS)
    return market.with_comparables(*lots.by_day("localidad").settle(listings))


def normalize_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, accents and whitespace in the title, location and age for matching."""
    text_columns = ("title", "ubicacion", "antiguedad")
    normalized = market.with_normalized(_read_listings(spark, data_dir), *text_columns)
    return normalized.select(*LOT_KEY, *(f"{name}_norm" for name in text_columns))


def infer_locality(
    spark: SparkSession,
    data_dir: str,
    localities: str | Sequence[str] = market.LOCALITIES,
) -> DataFrame:
    """Infer each listing's locality and count its ``localities`` matches; over 1 is ambiguous."""
    n_matches = count_mentions(
        market.wording("ubicacion", "title"), market.normalize_localities(localities)
    )
    listings = market.with_locality(_read_listings(spark, data_dir), localities)
    return listings.select(*LOT_KEY, "localidad", n_matches.alias("n_matches"))


def keyword_signals(
    spark: SparkSession, data_dir: str, phrases: str | None = None
) -> DataFrame:
    """Find the phrases in each listing that suggest a motivated seller or a flat to renovate.

    ``phrases`` is the path to a custom table of any size with ``phrase`` and ``weight`` columns.
    """
    listings = _read_listings(spark, data_dir).select(*LOT_KEY, "title", "ubicacion")
    if phrases:
        signals = with_signals(listings, read_phrases(spark, phrases))
    else:
        signals = market.with_keywords(listings)
    return signals.select(*LOT_KEY, "puntaje_palabras", "senales_texto")


def listing_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bedroom, age, lift, street-facing and view criteria as true, false or unknown."""
    return market.with_criteria(_read_listings(spark, data_dir)).select(
        *LOT_KEY, *market.CRITERIA
    )


def market_listings(
    spark: SparkSession,
    data_dir: str,
    localities: str | Sequence[str] = market.LOCALITIES,
) -> DataFrame:
    """Return the market listings: those in the given localities with a plausible price and size."""
    listings = market.filter_market_rows(Lots.read(spark, data_dir).rows, localities)
    return listings.select(*market.CORE_COLUMNS)


def comparable_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per square metre of same-day comparables per market listing."""
    return _read_market_with_comparables(spark, data_dir).select(
        *LOT_KEY,
        "localidad",
        "numero_comparables",
        "mediana_comparables_m2",
        "confianza",
    )


def listing_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market listing's discount, resale value and gross margin before costs."""
    return _read_market_with_comparables(spark, data_dir).select(
        *LOT_KEY,
        "mediana_comparables_m2",
        "descuento_mercado",
        "arv_preliminar",
        "margen_bruto_preliminar",
        "margen_sobre_compra",
    )


def trailing_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each market listing against a trailing week of comparables to smooth sparse days."""
    return opportunities.appraise_against_trailing_week(
        Lots.read(spark, data_dir)
    ).select(
        *LOT_KEY, "numero_comparables", "mediana_comparables_m2", "descuento_mercado"
    )


def fee_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market listing's monthly fee per square metre to its locality's daily median."""
    lots = Lots.read(spark, data_dir)
    listings = market.filter_market_rows(lots.rows).select(
        *LOT_KEY, "localidad", "administracion", "area_m2"
    )
    group_spec = lots.by_day("localidad")
    fee_columns = (
        "administracion_m2",
        "mediana_administracion_m2",
        "administracion_baja",
    )
    return market.with_fee_benchmark(*group_spec.settle(listings)).select(
        *LOT_KEY, "localidad", *fee_columns
    )


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each market listing from 0 to 100, with a breakdown by component."""
    scored = market.score_market(Lots.read(spark, data_dir))
    return scored.select(*LOT_KEY, "ubicacion_objetivo", *SCORE_PARTS, "puntaje")
