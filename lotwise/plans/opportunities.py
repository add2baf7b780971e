"""Opportunity analysis: alternative search settings, supporting evidence and rejection reasons."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    countDistinct,
    count_if,
    desc,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from lotwise.functions.scoring import TARGET_LOCALITIES
from lotwise.functions.text import normalize
from lotwise.operators.groups import first_per_key, join_evenly, join_lookup
from lotwise.operators.ordering import number_rows, top_per_key
from lotwise.operators.quantiles import median, summarize
from lotwise.plans import duplicates, market
from lotwise.plans.lots import WEEK_DAYS, Lots, link_window
from lotwise.runtime import materialize, literal_frame, spread
from lotwise.sources.schemas import LOT_KEY

# Parameter grid for the threshold sweep.
SWEEP_GRID = {
    "max_price": (300_000_000, 400_000_000, 500_000_000, 700_000_000, 1_000_000_000),
    "discount_percent": (8, 12, 16, 20),
    "min_score": (50, 60, 70, 80),
}


def _default_checks() -> dict[str, Column]:
    return {
        **market.value_checks(market.MAX_PRICE, market.MIN_DISCOUNT),
        **market.quality_checks(market.MIN_SCORE),
    }


def _target_markets(settings: DataFrame) -> DataFrame:
    """Return one row per setting and listed target locality, with defaults for null thresholds.

    A listing belongs to a locality if it mentions it and none listed earlier (``rivals``). The
    locality and ``rivals`` therefore define a market; identical definitions share a ``market_id``.
    """
    defaults = {
        "max_price": market.MAX_PRICE,
        "localities": ",".join(market.LOCALITIES),
        "min_discount": market.MIN_DISCOUNT,
        "min_score": market.MIN_SCORE,
    }
    keys = ["setting_id", "max_price", "min_discount", "min_score"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        settings.withColumns(
            {name: coalesce(name, lit(v)) for name, v in defaults.items()}
        )
        .select(*keys, posexplode(split("localities", ",")).alias("place", "name"))
        .withColumn("localidad", normalize("name"))
        .filter(col("localidad") != "")
        .groupBy(*keys, "localidad")
        .agg(F.min("place").alias("place"))
        .withColumn(
            "rivals", array_sort(collect_list("localidad").over(preceding_window))
        )
        .filter(market.in_target_locality())
        .withColumn("market_id", to_json(array_prepend("rivals", col("localidad"))))
    )


def find_candidates_by_setting(lots: Lots, settings: DataFrame) -> DataFrame:
    """Return the opportunities for each setting.

    Listings are read once, and each distinct market is appraised once however many settings share
    it. Only rows that pass a market's loosest thresholds are joined to its settings. Both joins
    have low-cardinality keys and high fan-out, so rows are spread evenly over tasks to avoid skew.
    """
    market_settings = materialize(_target_markets(settings))
    loosest_aggs = {"max_price": F.max, "min_discount": F.min, "min_score": F.min}
    markets = market_settings.groupBy("market_id", "localidad", "rivals").agg(
        *(agg_func(name).alias(name) for name, agg_func in loosest_aggs.items())
    )
    text = col("text")
    mentions = materialize(
        market.with_criteria(market.filter_plausible_rows(lots.rows))
        .withColumn("text", market.wording("ubicacion", "title"))
        .withColumn("localidad", explode(lit(list(TARGET_LOCALITIES))))
        .filter(text.contains(col("localidad")))
        .select(*market.SCORE_INPUTS, text)
    )
    market_df = (
        join_evenly(mentions, markets, ["localidad"], LOT_KEY, fans_out=True)
        .filter(~exists("rivals", lambda locality: text.contains(locality)))
        .select("market_id", *loosest_aggs, *market.SCORE_INPUTS)
    )
    scored = market.with_score(
        market.with_appraisal(market_df, lots.by_day("market_id"))
    )
    meets_thresholds = market.passes_checks(
        market.value_checks(col("max_price"), col("min_discount")),
        market.quality_checks(col("min_score")),
    )
    output_cols = [
        *LOT_KEY,
        "localidad",
        "numero_comparables",
        "descuento_mercado",
        "puntaje",
    ]
    prefiltered = materialize(
        scored.filter(meets_thresholds).select(
            "market_id",
            *output_cols,
            "margen_bruto_preliminar",
            "precio",
            "ascensor_confirmado",
        )
    )
    thresholds = market_settings.select("market_id", "setting_id", *loosest_aggs)
    return (
        join_evenly(prefiltered, thresholds, ["market_id"], LOT_KEY, fans_out=True)
        .filter(meets_thresholds)
        .select("setting_id", *output_cols, "margen_bruto_preliminar")
    )


def rank_candidates_by_setting(lots: Lots, settings: DataFrame) -> DataFrame:
    """Rank the opportunities within each setting and day."""
    candidates = find_candidates_by_setting(lots, settings)
    return market.with_rank(candidates, lots.by_day("setting_id")).drop(
        "margen_bruto_preliminar"
    )


def get_top_per_locality(lots: Lots, top_n: int) -> DataFrame:
    """Return the ``top_n`` opportunities per day and locality, with each group's total count."""
    output_cols = ["link", "rank_no", "puntaje", "descuento_mercado"]
    ranked = market.rank_candidates(lots).select("run_date", "localidad", *output_cols)
    group_spec = lots.by_day("localidad")
    ranked_by_locality = number_rows(
        *group_spec.settle(ranked), ["rank_no"], "place_no", "n_candidates"
    )
    return ranked_by_locality.filter(col("place_no") <= top_n).select(
        "run_date",
        "localidad",
        col("place_no").cast("int"),
        *output_cols,
        "n_candidates",
    )


def deduplicate_by_flat(lots: Lots) -> DataFrame:
    """Keep the top-ranked opportunity per flat and day, add its listing count, and re-rank."""
    output_cols = ["link", "localidad", "precio", "puntaje", "descuento_mercado"]
    ranked = market.rank_candidates(lots).withColumnRenamed("rank_no", "source_rank")
    clusters = duplicates.cluster_duplicates(lots.rows).select("link", "flat_link")
    candidates = ranked.select("run_date", "source_rank", *output_cols).join(
        clusters, "link"
    )
    deduplicated = first_per_key(
        candidates, ["run_date", "flat_link"], ["source_rank"], n_ads=count("*")
    )
    return number_rows(
        *lots.by_day().settle(deduplicated), ["source_rank"], "rank_no"
    ).select("run_date", "rank_no", *output_cols, "flat_link", "n_ads")


def assign_funnel_stages(lots: Lots, *keys: str) -> DataFrame:
    """Assign each listing a ``stage``: the first check it fails, or 'candidate'.

    Market rows also get their discount and score. Only the listing columns in ``keys`` are kept.
    """

    def get_first_failure(checks: dict[str, Column]) -> Column:
        return coalesce(
            *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
        )

    eligibility_checks = {
        "no_locality": col("localidad").isNotNull(),
        **market.plausibility_checks(),
    }
    enriched = market.with_criteria(market.with_locality(spread(lots.rows, "link")))
    required_cols = [
        name for name in market.SCORE_INPUTS if name != "link" or name in keys
    ]
    checked = materialize(
        enriched.select(
            *required_cols, get_first_failure(eligibility_checks).alias("stage")
        )
    )
    is_eligible = col("stage").isNull()
    appraised = market.with_appraisal(
        checked.filter(is_eligible), lots.by_day("localidad")
    )
    stage = coalesce(get_first_failure(_default_checks()), lit("candidate"))
    return (
        market.with_score(appraised)
        .select(*keys, stage.alias("stage"), "descuento_mercado", "puntaje")
        .unionByName(
            checked.filter(~is_eligible).select(*keys, "stage"),
            allowMissingColumns=True,
        )
    )


def build_funnel(lots: Lots) -> DataFrame:
    """Count each day's listings by the first check they fail."""
    by_stage = assign_funnel_stages(lots, "run_date").groupBy("run_date", "stage")
    counts = by_stage.agg(count("*").alias("n_listings"))
    lot_size = F.sum("n_listings").over(Window.partitionBy("run_date"))
    return counts.withColumn("lot_share", col("n_listings") / lot_size)


def find_nearest_comparables(lots: Lots, top_n: int) -> DataFrame:
    """Return the ``top_n`` comparables closest in area to each opportunity.

    They must be among the first links of the ``top_n`` distinct areas on either side. Each area's
    short list is therefore joined to only that many neighbours, regardless of market size. The
    lists keep one extra entry in case they include the candidate itself.
    """
    group_spec = lots.by_day("localidad")
    area = col("area_m2")
    area_keys = [*group_spec.keys, "area_m2"]
    is_candidate = market.passes_checks(_default_checks()).alias("is_candidate")
    market_df = materialize(
        market.score_market(lots).select(*market.CORE_COLUMNS, is_candidate)
    )
    candidates = market_df.filter("is_candidate").select(*area_keys, "link")

    peer_cols = ["link", "area_m2", "precio", "valor_m2"]
    peers_by_area = (
        top_per_key(market_df, area_keys, ["link"], top_n + 1, "place_no")
        .groupBy(*area_keys)
        .agg(collect_list(struct(*peer_cols)).alias("peers"))
    )
    areas = materialize(number_rows(peers_by_area, group_spec, ["area_m2"], "area_no"))
    nearby_area_no = explode(sequence(col("area_no") - top_n, col("area_no") + top_n))
    band = market.COMPARABLES
    nearest = (
        areas.join(candidates.select(area_keys).distinct(), area_keys)
        .select(*area_keys, nearby_area_no.alias("area_no"))
        .join(areas.drop("area_m2"), [*group_spec.keys, "area_no"])
        .select(*area_keys, explode("peers").alias("peer"))
        .filter(col("peer.area_m2").between(area * band.low, area * band.high))
        .groupBy(*area_keys)
        .agg(
            collect_list(struct(F.abs(col("peer.area_m2") - area), "peer")).alias(
                "found"
            )
        )
        .select(
            *area_keys,
            F.slice(sort_array("found")["peer"], 1, top_n + 1).alias("peers"),
        )
    )
    other_peers = F.slice(
        F.filter("peers", lambda peer: peer["link"] != col("link")), 1, top_n
    )
    return (
        join_lookup(candidates, nearest, area_keys)
        .select("run_date", "link", posexplode(other_peers).alias("index", "peer"))
        .select(
            "run_date",
            "link",
            (col("index") + 1).alias("place_no"),
            *(col(f"peer.{name}").alias(f"comparable_{name}") for name in peer_cols),
        )
    )


def sweep_thresholds(lots: Lots) -> DataFrame:
    """Count the opportunities for each combination of thresholds in ``SWEEP_GRID``.

    The analysis runs once, at the loosest thresholds. Each candidate is mapped to the strictest
    combination it passes, and the results are pre-aggregated before matching against the full grid.
    """
    prices, percents, scores = SWEEP_GRID.values()
    loosest = market.SearchCriteria(
        max(prices), market.LOCALITIES, min(percents) / 100, min(scores)
    )
    strictest = struct(
        least(*(when(col("precio") <= p, p) for p in prices)).alias("max_price"),
        greatest(
            *(when(col("descuento_mercado") >= p / 100, p) for p in percents)
        ).alias("discount_percent"),
        greatest(*(when(col("puntaje") >= s, s) for s in scores)).alias("min_score"),
    )
    candidates = materialize(
        market.candidates(lots, loosest).select(
            "run_date", "link", "margen_bruto_preliminar", strictest.alias("limit")
        )
    )
    grid = list(product(prices, percents, scores))
    schema = "max_price bigint, discount_percent int, min_score int"
    combinations = expr(f"array({', '.join(map(str, grid))})").cast(
        f"array<struct<{schema}>>"
    )

    def meets_thresholds(thresholds: Column) -> Column:
        return exists(
            "limits",
            lambda limit: (thresholds["max_price"] >= limit["max_price"])
            & (thresholds["discount_percent"] <= limit["discount_percent"])
            & (thresholds["min_score"] <= limit["min_score"]),
        )

    matching_combinations = inline(F.filter(combinations, meets_thresholds))
    candidate_stats = (
        candidates.groupBy("run_date", array("limit").alias("limits"))
        .agg(count("*").alias("n"), F.sum("margen_bruto_preliminar").alias("margin"))
        .select("*", matching_combinations)
        .groupBy(*SWEEP_GRID)
        .agg(
            F.sum("n").alias("n_candidates"),
            countDistinct("run_date").alias("n_days"),
            (F.sum("margin") / F.sum("n")).alias("mean_margin"),
        )
    )
    link_counts = (
        candidates.groupBy("link")
        .agg(sort_array(collect_set("limit")).alias("limits"))
        .groupBy("limits")
        .count()
        .select("count", matching_combinations)
        .groupBy(*SWEEP_GRID)
        .agg(F.sum("count").alias("n_links"))
    )
    count_cols = ["n_candidates", "n_links", "n_days"]
    return (
        literal_frame(lots.spark, grid, schema)
        .join(candidate_stats, list(SWEEP_GRID), "left")
        .join(link_counts, list(SWEEP_GRID), "left")
        .fillna(0, count_cols)
        .select(*SWEEP_GRID, *count_cols, "mean_margin")
    )


def appraise_against_trailing_week(lots: Lots) -> DataFrame:
    """Appraise market rows against each link's latest market row in the trailing seven days."""
    run_date = col("run_date")
    valid_to = least(
        run_date + (WEEK_DAYS - 1),
        lead(run_date).over(link_window()) - 1,
        lots.last_day,
    )
    pools = (
        market.filter_market_rows(lots.rows)
        .select(*market.CORE_COLUMNS, valid_to.alias("last_use"))
        .select(
            *market.CORE_COLUMNS,
            explode(sequence(run_date, "last_use")).alias("pool_date"),
        )
    )
    group_spec = lots.by_week("pool_date", "localidad")
    return market.with_comparables(*group_spec.settle(pools)).filter(
        col("pool_date") == run_date
    )


def rank_neighbourhoods(lots: Lots) -> DataFrame:
    """Rank the neighbourhoods in each locality by their number of distinct opportunities."""
    enriched = market.with_criteria(market.filter_market_rows(lots.rows))
    market_df = enriched.select(
        *market.SCORE_INPUTS, market.neighbourhood().alias("neighbourhood")
    )
    scored = market.with_score(
        market.with_appraisal(market_df, lots.by_day("localidad"))
    )
    group_spec = lots.across_days("localidad", "neighbourhood")
    # Flag one representative row per neighbourhood and link, preferring a candidate row.
    dedup_window = Window.partitionBy(*group_spec.keys, "link").orderBy(
        desc("is_candidate")
    )
    flagged = (
        scored.filter(col("neighbourhood") != "")
        .select(
            *group_spec.keys,
            "link",
            "valor_m2",
            market.passes_checks(_default_checks()).alias("is_candidate"),
        )
        .withColumn("stands_for_link", row_number().over(dedup_window) == 1)
    )
    summary = summarize(
        *group_spec.settle(flagged.drop("link")),
        n_rows=count("*"),
        n_links=count_if("stands_for_link"),
        n_candidate_links=count_if(col("stands_for_link") & col("is_candidate")),
        median_m2=median("valor_m2"),
    )
    order_by = [desc("n_candidate_links"), "neighbourhood"]
    ranked = number_rows(
        *lots.across_days("localidad").settle(summary), order_by, "rank_no"
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))
