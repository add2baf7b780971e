"""Jobs that find flats with resale potential and help buyers evaluate and tune search criteria."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import alerts, market, opportunities
from lotwise.plans.lots import Lots
from lotwise.plans.phrases import with_signals
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.outputs import DailyTable
from lotwise.sources.state import State
from lotwise.sources.tables import read_phrases, read_table

OPPORTUNITY_COLUMNS = (
    "run_date",
    "link",
    "rank_no",
    "title",
    "localidad",
    "precio",
    "area_m2",
    "valor_m2",
    "mediana_comparables_m2",
    "numero_comparables",
    "descuento_mercado",
    "arv_preliminar",
    "margen_bruto_preliminar",
    "margen_sobre_compra",
    "puntaje_palabras",
    "senales_texto",
    "ascensor_confirmado",
    "administracion_baja",
    "puntaje",
    "confianza",
)


def write_reports(reports: DataFrame, days: Iterable[date], path: str) -> None:
    """Write one text document per day; an empty document means there is nothing to publish."""
    DailyTable(reports.sparkSession, path, "text").write(
        reports.select("run_date", "report"), days
    )


def publish_candidates(ranked: DataFrame, days: Sequence[date], state: State) -> None:
    """Write the outputs of :func:`find_opportunities`."""
    export = DailyTable(state.spark, f"{state.out}/candidates_csv", "csv")
    run_concurrently(
        state.spark,
        lambda: export.write(ranked, days, ["rank_no"]),
        lambda: state.candidates.write(ranked, days, ["rank_no"]),
        lambda: write_reports(
            alerts.build_reports(ranked), days, f"{state.out}/opportunity_reports"
        ),
    )


def find_opportunities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    max_price: int = market.MAX_PRICE,
    localities: str | Sequence[str] = market.LOCALITIES,
    min_discount: float = market.MIN_DISCOUNT,
    min_score: int = market.MIN_SCORE,
    missing_parking_points: float = 0.0,
    phrases: str | None = None,
) -> DataFrame:
    """Rank the flats in each daily lot that are priced well below comparables and suit resale.

    Writes them with all metrics to ``candidates_csv`` and ``candidates_json``, and each day's
    report to ``opportunity_reports``. See ``keyword_signals`` for the ``phrases`` parameter.
    """
    state = State(spark, data_dir, out_dir, day)
    lots = Lots(state.listings())
    criteria = market.SearchCriteria(
        max_price, localities, min_discount, min_score, missing_parking_points
    )
    ranked = materialize(market.rank_candidates(lots, criteria))
    if phrases:
        ranked = materialize(with_signals(ranked, read_phrases(spark, phrases)))
    publish_candidates(ranked, lots.days, state)
    return ranked.select(*OPPORTUNITY_COLUMNS)


def opportunities_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank opportunities for each user's budget, localities and thresholds in a single run."""
    settings = read_table(spark, data_dir, "analysis_settings")
    return opportunities.rank_candidates_by_setting(
        Lots.read(spark, data_dir), settings
    )


def top_opportunities_by_locality(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top opportunities per day and locality, so that no single locality dominates."""
    return opportunities.get_top_per_locality(Lots.read(spark, data_dir), top)


def distinct_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each day's opportunities across ads for the same flat."""
    return opportunities.deduplicate_by_flat(Lots.read(spark, data_dir))


def comparable_evidence(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the comparables closest in area to each opportunity, for auditing its estimate."""
    return opportunities.find_nearest_comparables(Lots.read(spark, data_dir), top)


def market_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's listings by the first opportunity rule that they fail."""
    return opportunities.build_funnel(Lots.read(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative budgets and thresholds would raise, to help tune them."""
    return opportunities.sweep_thresholds(Lots.read(spark, data_dir))


def neighbourhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the neighbourhoods within each locality by opportunity count."""
    return opportunities.rank_neighbourhoods(Lots.read(spark, data_dir))
