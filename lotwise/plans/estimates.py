"""Approximate queries with known error, using mergeable summaries to avoid the cost of sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    exp,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    rint,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from lotwise.functions.numbers import is_finite
from lotwise.operators.band_median import with_peer_median
from lotwise.operators.bloom import BloomFilter
from lotwise.operators.groups import last_per_key
from lotwise.plans import market
from lotwise.plans.cleaning import has_link
from lotwise.plans.lots import WEEK_DAYS, Lots, day_range_window

# Quantizing market values in 1% steps gives about 270 levels, with an error of at most 0.5%.
VALUE_STEP = 0.01
PERCENTILES = (5, 25, 50, 75, 95)
# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000
# A theta sketch is exact up to 2**15 values and has a standard error of 0.55% beyond that.
DISTINCT_SKETCH_BITS = 15


def comparable_medians(lots: Lots) -> DataFrame:
    """Return each market row's exact number of comparables and their median to within 0.5%.

    Quantizing the values lets a large lot skip both the sort by value and the second pass to look
    up the value, and shuffles far fewer distinct points.
    """
    level = exp(rint(log("valor_m2") / VALUE_STEP) * VALUE_STEP)
    quantized = market.filter_market_rows(lots.rows).select(
        *market.CORE_COLUMNS, level.alias("level")
    )
    metric_cols = ["numero_comparables", "approx_median_m2"]
    group_spec = lots.by_day("localidad")
    band = market.COMPARABLES._replace(value="level")
    appraised = with_peer_median(
        *group_spec.settle(quantized), band, *metric_cols, few_values=True
    )
    discount = 1 - col("valor_m2") / col("approx_median_m2")
    return appraised.select(
        "run_date", "link", *metric_cols, discount.alias("approx_discount")
    )


def estimate_value_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate daily percentiles per locality, and cumulative ones by merging daily sketches."""
    keys = ["localidad", "run_date"]
    cumulative_window = Window.partitionBy("localidad").orderBy("run_date")
    probabilities = lit([percentile / 100 for percentile in PERCENTILES])
    estimates = arrays_zip(
        lit(list(PERCENTILES)).alias("percentile_no"),
        kll_sketch_get_quantile_double("day", probabilities).alias("day_m2"),
        kll_sketch_get_quantile_double("to_date", probabilities).alias("to_date_m2"),
    )
    return (
        market.filter_market_rows(listings)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_day"),
            kll_sketch_agg_double("valor_m2", QUANTILE_SKETCH_SIZE).alias("day"),
        )
        .withColumn("n_to_date", F.sum("n_day").over(cumulative_window))
        .withColumn(
            "to_date",
            kll_merge_agg_double("day", QUANTILE_SKETCH_SIZE).over(cumulative_window),
        )
        .select(*keys, "n_day", "n_to_date", inline(estimates))
        .select(*keys, "percentile_no", "n_day", "n_to_date", "day_m2", "to_date_m2")
    )


def estimate_distinct_links(raw_listings: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct link counts per portal in one scan.

    A theta sketch keeps the smallest hashes of a set, so unlike HyperLogLog's running estimator
    it is unaffected by row order or duplicates.
    """
    daily = (
        raw_listings.filter(has_link())
        .groupBy("portal", "run_date")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("link", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    merged = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    sketches = {
        "links_day": col("sketch"),
        "links_week": merged.over(day_range_window(1 - WEEK_DAYS, 0, "portal")),
        "links_to_date": merged.over(
            day_range_window(Window.unboundedPreceding, 0, "portal")
        ),
    }
    estimates = {
        name: theta_sketch_estimate(sketch) for name, sketch in sketches.items()
    }
    return daily.withColumns(estimates).drop("sketch")


def find_never_sent(listings: DataFrame, sent_filter: BloomFilter) -> DataFrame:
    """Return the latest priced row of each link definitely absent from the history Bloom filter."""
    priced = listings.filter(is_finite("valor_m2")).select(
        "link", "run_date", "valor_m2"
    )
    return sent_filter.certainly_absent(
        last_per_key(priced, ["link"], ["run_date"]), "link"
    )
