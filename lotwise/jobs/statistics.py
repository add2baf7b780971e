"""Jobs that compute market statistics, either exactly or within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.bloom import BloomFilter
from lotwise.plans import estimates, history, prices
from lotwise.plans.lots import Lots
from lotwise.sources.outputs import Table, resolve_output_folder
from lotwise.sources.schemas import DIGEST
from lotwise.sources.tables import read_table, read_tables


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate asking prices by locality, stratum and bedrooms.

    Includes subtotals and exact quartiles.
    """
    return prices.summarize_prices(read_table(spark, data_dir, "listings"))


def locality_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices and a mix-adjusted price index for each locality."""
    return prices.compute_price_trend(Lots.read(spark, data_dir))


def trimmed_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily outlier bounds for price per square metre, to validate the fixed limits."""
    return prices.compute_trimmed_bounds(Lots.read(spark, data_dir))


def approx_comparable_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market row's comparable median within 0.5%, for screening very large lots."""
    return estimates.comparable_medians(Lots.read(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative price percentiles per locality, within 1% rank error."""
    return estimates.estimate_value_quantiles(read_table(spark, data_dir, "listings"))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portal's daily, weekly and overall distinct ad counts, within 5%."""
    return estimates.estimate_distinct_links(
        read_table(spark, data_dir, "raw_listings")
    )


def approx_unsent_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find ads never sent in a digest, using a Bloom filter of the full digest history.

    Writes the filter, which stores no links, to ``history_summary``. A sent ad is never returned;
    about one in 500 unsent ads is missed because of false positives.
    """
    listings, sent_links = read_tables(spark, data_dir, "listings", "sent_links")
    bloom_filter = BloomFilter.build(
        history.filter_by_channel(sent_links, DIGEST), "link"
    )
    stored_words = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/history_summary"
    ).replace(bloom_filter.words)
    return estimates.find_never_sent(listings, BloomFilter.load(stored_words))
