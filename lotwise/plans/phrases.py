"""Score seller signals against a phrase table of any size, and mine new phrases for that table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    regexp_extract_all,
    try_divide,
)

from lotwise.functions.criteria import KEYWORD_WEIGHTS, MAX_KEYWORD_SCORE
from lotwise.functions.text import normalize
from lotwise.operators.groups import first_per_key, join_lookup
from lotwise.operators.phrases import with_matches
from lotwise.plans import market
from lotwise.plans.lots import Lots
from lotwise.runtime import materialize, literal_frame
from lotwise.sources.schemas import LOT_KEY, PHRASE_COLUMNS, to_ddl

MIN_ADS = 5
MAX_WORDS = 3
MIN_LIFT = 1.5
# Weight given to a mined phrase per unit of lift above 1.
POINTS_PER_LIFT = 4


def with_signals(listings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Set ``puntaje_palabras`` and ``senales_texto`` from a table of weighted phrases.

    Phrases are normalised like the ad text and ordered by ``place``. Duplicates keep the first row.
    """
    normalized = phrases.withColumn("phrase", normalize("phrase")).fillna({"weight": 0})
    unique_phrases = first_per_key(normalized, ["phrase"], ["place", "weight"]).select(
        *PHRASE_COLUMNS
    )
    score = aggregate(
        "matches.weight", lit(0).cast("bigint"), lambda total, w: total + w
    )
    signals = {
        "puntaje_palabras": least(score, lit(MAX_KEYWORD_SCORE)).cast("int"),
        "senales_texto": array_join("matches.phrase", ", "),
    }
    matched = with_matches(_with_wording(listings), "wording", unique_phrases, LOT_KEY)
    return matched.withColumns(signals).drop("wording", "matches")


def _with_wording(listings: DataFrame) -> DataFrame:
    normalized = market.with_normalized(listings, "title", "ubicacion")
    wording = market.wording("title", "ubicacion")
    return normalized.select(*listings.columns, wording.alias("wording"))


def discount_phrases(
    lots: Lots, min_ads: int = MIN_ADS, max_words: int = MAX_WORDS
) -> DataFrame:
    """Find word n-grams that occur in at least ``min_ads`` ads, and count their discounted ads.

    The counts use substring matching, as signals do. ``expected_discounted`` is based on the share
    of discounted ads in each ad's neighbourhood, and ``lift`` is the observed-to-expected ratio.
    """
    metric_columns = ("n_links", "n_discounted", "expected_discounted")
    sums = [F.sum(name).alias(name) for name in metric_columns]
    wordings = materialize(
        _count_ads_by_wording_and_location(lots).groupBy("wording").agg(*sums)
    )
    frequent_phrases = (
        wordings.select(explode(_word_ngrams(max_words)).alias("phrase"), "n_links")
        .groupBy("phrase")
        .agg(F.sum("n_links").alias("n_links"))
        .filter(col("n_links") >= min_ads)
    )
    return (
        with_matches(
            wordings, "wording", frequent_phrases.select("phrase"), ["wording"]
        )
        .select(inline("matches"), *metric_columns)
        .groupBy("phrase")
        .agg(*sums)
        .withColumn("lift", try_divide("n_discounted", "expected_discounted"))
    )


def _count_ads_by_wording_and_location(lots: Lots) -> DataFrame:
    """Count ads using their first market row, excluding those with too few comparables that day."""
    rows = market.filter_market_rows(lots.rows).select(*market.CORE_COLUMNS)
    valuations = market.with_comparables(*lots.by_day("localidad").settle(rows)).select(
        *LOT_KEY,
        "localidad",
        (col("numero_comparables") >= market.MIN_COMPARABLES).alias("is_valued"),
        (col("descuento_mercado") >= market.MIN_DISCOUNT).alias("is_discounted"),
    )
    first_rows = first_per_key(valuations, ["link"], ["run_date"]).filter("is_valued")
    ads = _with_wording(
        first_rows.join(lots.rows[*LOT_KEY, "title", "ubicacion"], list(LOT_KEY))
    )
    location_keys = ["localidad", "neighbourhood"]
    counts = materialize(
        ads.withColumn("neighbourhood", market.neighbourhood())
        .groupBy("wording", *location_keys)
        .agg(
            count("*").alias("n_links"), count_if("is_discounted").alias("n_discounted")
        )
    )
    shares = counts.groupBy(location_keys).agg(
        (F.sum("n_discounted") / F.sum("n_links")).alias("share")
    )
    joined = join_lookup(counts, shares, location_keys, spread_by=["wording"])
    return joined.withColumn("expected_discounted", col("n_links") * col("share"))


def _word_ngrams(max_words: int) -> Column:
    """Return the distinct n-grams of ``wording`` whose words are separated by single spaces."""
    patterns = (
        f"(?<![a-z])(?=([a-z]++(?: [a-z]++){{{n_extra}}}))"
        for n_extra in range(max_words)
    )
    ngrams = (regexp_extract_all("wording", lit(pattern)) for pattern in patterns)
    return array_distinct(concat(*ngrams))


def extend_phrase_table(candidates: DataFrame, min_lift: float = MIN_LIFT) -> DataFrame:
    """Append :func:`discount_phrases` results with enough lift and support to the curated phrases.

    The weight of a mined phrase is capped at the highest curated weight.
    """
    curated = [
        (position, *entry) for position, entry in enumerate(KEYWORD_WEIGHTS.items())
    ]
    # Round so that floating-point summation order cannot push a lift across a threshold.
    lift = F.round("lift", 6)
    weight = least(
        ceil((lift - 1) * POINTS_PER_LIFT), lit(max(KEYWORD_WEIGHTS.values()))
    )
    is_new = ~col("phrase").isin(*KEYWORD_WEIGHTS)
    eligible = candidates.filter(
        is_new & (lift >= min_lift) & (col("n_discounted") >= MIN_ADS)
    )
    new_phrases = eligible.select(lit(len(curated)), "phrase", weight.cast("int"))
    return literal_frame(
        candidates.sparkSession, curated, to_ddl(PHRASE_COLUMNS)
    ).union(new_phrases)
