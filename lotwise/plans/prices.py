"""Exact statistics of asking prices: by segment, over time, and with outliers trimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lag,
    lit,
    log,
    sequence,
    when,
)

from lotwise.functions.numbers import is_finite
from lotwise.operators.groups import GroupSpec, last_per_key
from lotwise.operators.quantiles import Quantile, median, summarize
from lotwise.operators.trimming import trim_outliers
from lotwise.plans import market
from lotwise.plans.lots import WEEK_DAYS, Lots, link_window
from lotwise.runtime import materialize, spread

SUMMARY_LEVELS = ("localidad", "estrato", "habitaciones")


def summarize_prices(listings: DataFrame) -> DataFrame:
    """Roll up counts and quantiles over ``SUMMARY_LEVELS``, using each link's latest market row."""
    rows = market.filter_market_rows(listings).select(
        *market.CORE_COLUMNS, "estrato", "habitaciones"
    )
    level_no = explode(sequence(lit(0), lit(len(SUMMARY_LEVELS))))
    labels = [
        when(col("level_no") <= depth, "all")
        .otherwise(coalesce(col(name).cast("string"), lit("unknown")))
        .alias(name)
        for depth, name in enumerate(SUMMARY_LEVELS)
    ]
    latest = materialize(last_per_key(rows, ["link"], ["run_date"]).drop("link"))
    return summarize(
        latest.withColumn("level_no", level_no).select(
            "level_no", *labels, "precio", "valor_m2"
        ),
        GroupSpec.measure(latest).split_by("level_no", *SUMMARY_LEVELS),
        n_links=count("*"),
        n_in_budget=count_if(col("precio") <= market.MAX_PRICE),
        p25_m2=Quantile("valor_m2", 0.25),
        median_m2=median("valor_m2"),
        p75_m2=Quantile("valor_m2", 0.75),
        median_precio=median("precio"),
    )


def compute_price_trend(lots: Lots) -> DataFrame:
    """Compute each locality's daily and weekly medians and chained Jevons index of matched ads."""
    keys = ["localidad", "run_date"]
    day = col("run_date")
    rows = materialize(
        market.filter_market_rows(lots.rows).select(*keys, "link", "valor_m2")
    )

    rolling_rows = rows.withColumn(
        "age", explode(sequence(lit(0), lit(WEEK_DAYS - 1)))
    ).select(
        "localidad",
        (day + col("age")).alias("run_date"),
        "valor_m2",
        when(col("age") == 0, col("valor_m2")).alias("today_m2"),
    )
    medians = summarize(
        rolling_rows.filter(day <= lots.last_day),
        lots.by_week(*keys),
        n_listings=count("today_m2"),
        median_m2=median("today_m2"),
        week_median_m2=median("valor_m2"),
    ).filter(col("n_listings") > 0)

    ad_window = link_window("localidad")
    log_changes = (
        rows.select(
            *keys,
            lag(day).over(ad_window).alias("previous_date"),
            log(col("valor_m2") / lag("valor_m2").over(ad_window)).alias("move"),
        )
        .groupBy(*keys, "previous_date")
        .agg(count("move").alias("n_matched"), avg("move").alias("move"))
    )
    locality_window = Window.partitionBy("localidad").orderBy(day)
    return (
        medians.withColumn("previous_date", lag(day).over(locality_window))
        .join(log_changes, [*keys, "previous_date"], "left")
        .fillna(0, ["n_matched", "move"])
        .withColumn("price_index", 100 * exp(F.sum("move").over(locality_window)))
        .select(*medians.columns, "n_matched", "price_index")
    )


def compute_trimmed_bounds(lots: Lots) -> DataFrame:
    """Compute bounds on the price per square metre by day and locality after trimming outliers."""
    priced = lots.rows.filter(is_finite("valor_m2") & (col("valor_m2") > 0))
    located = market.with_locality(spread(priced, "link")).filter(
        col("localidad").isNotNull()
    )
    return trim_outliers(
        located, lots.by_day("localidad"), "valor_m2"
    ).withColumnsRenamed(
        {
            "n_passes": "n_rounds",
            "low": "low_m2",
            "median": "median_m2",
            "high": "high_m2",
        }
    )
