"""Jobs that extend the curated seller signals with phrases mined from the ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import phrases
from lotwise.plans.lots import Lots
from lotwise.runtime import spread
from lotwise.sources.outputs import Table, resolve_output_folder
from lotwise.sources.schemas import LOT_KEY
from lotwise.sources.tables import read_table


def mine_discount_phrases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_ads: int = phrases.MIN_ADS,
    max_words: int = phrases.MAX_WORDS,
) -> DataFrame:
    """Extract phrases from ads and score their association with prices well below comparables.

    A ``lift`` of 2 means twice as many discounted ads as the neighbourhood baseline predicts, so
    the name of a cheap area is not a signal. Writes the results to ``discount_phrases``.
    """
    mined_phrases = phrases.discount_phrases(
        Lots.read(spark, data_dir), min_ads, max_words
    )
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/discount_phrases"
    ).replace(mined_phrases)


def extended_keyword_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_lift: float = phrases.MIN_LIFT,
) -> DataFrame:
    """Compute each ad's signals using both the curated phrases and the mined discount phrases.

    Writes the combined phrase table as CSV to ``signal_phrases``. After reviewing it, pass its
    folder as ``phrases`` to ``keyword_signals`` or ``find_opportunities``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    extended = phrases.extend_phrase_table(
        mine_discount_phrases(spark, data_dir, output_path), min_lift
    )
    phrase_table = Table(spark, f"{output_path}/signal_phrases", "csv").replace(
        extended.sort("place", "phrase")
    )
    listings = read_table(spark, data_dir, "listings").select(
        *LOT_KEY, "title", "ubicacion"
    )
    return phrases.with_signals(spread(listings, "link"), phrase_table).drop(
        "title", "ubicacion"
    )
