"""Track each ad's lifecycle across the daily lots: price changes, gaps and delisting."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    exists,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sort_array,
    stack,
    struct,
    when,
)

from lotwise.operators.groups import first_per_key, last_per_key
from lotwise.plans import market
from lotwise.plans.lots import WEEK_DAYS, Lots, link_window
from lotwise.runtime import literal_frame

MASTER_SCHEMA = (
    "link string, first_seen date, last_seen date, days array<date>, first_precio bigint, "
    "min_precio bigint, title string, ubicacion string, precio bigint, area_m2 double"
)
CURRENT_COLUMNS = ("title", "ubicacion", "precio", "area_m2")
# Ads occasionally miss a day, so only a longer trailing gap counts as a delisting.
GRACE_DAYS = 3
# Minimum observation period before an ad's outcome is counted.
BACKTEST_DAYS = 14


def asking_price() -> Column:
    """Return the price if it is positive, otherwise null."""
    return when(col("precio") > 0, col("precio"))


def is_delisted(last_seen_column: str, lots: Lots) -> Column:
    """Return whether an ad was last seen more than ``GRACE_DAYS`` days before the latest lot."""
    return datediff(lots.last_day, last_seen_column) > GRACE_DAYS


def to_master_rows(listings: DataFrame) -> DataFrame:
    """Convert each listing to a single-day row in the master table schema."""
    day = col("run_date")
    return listings.select(
        "link",
        day.alias("first_seen"),
        day.alias("last_seen"),
        array(day).alias("days"),
        col("precio").alias("first_precio"),
        asking_price().alias("min_precio"),
        *CURRENT_COLUMNS,
    )


def merge_master(rows: DataFrame) -> DataFrame:
    """Merge into one master row per link. Tracking ``days`` handles late and duplicate lots."""
    return rows.groupBy("link").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        sort_array(array_distinct(flatten(collect_list("days")))).alias("days"),
        min_by("first_precio", "first_seen").alias("first_precio"),
        F.min("min_precio").alias("min_precio"),
        *(max_by(name, "last_seen").alias(name) for name in CURRENT_COLUMNS),
    )


def build_price_periods(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per ad and period of constant price."""
    ad_window, price = link_window(), col("precio")
    unbounded_window = ad_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = (
        listings.filter(price > 0)
        .select(
            "link",
            "run_date",
            price,
            (price - lag(price).over(ad_window)).alias("price_change"),
            row_number().over(ad_window).alias("row_no"),
            (count("*").over(unbounded_window) + 1).alias("end_no"),
        )
        .filter(~col("price_change").eqNullSafe(0))
    )
    n_days = coalesce(lead("row_no").over(ad_window), "end_no") - col("row_no")
    return price_changes.select(
        "link",
        row_number().over(ad_window).alias("version_no"),
        price,
        col("run_date").alias("valid_from"),
        lead("run_date").over(ad_window).alias("valid_to"),
        n_days.cast("int").alias("n_days"),
        "price_change",
    )


def changes(lots: Lots) -> DataFrame:
    """Detect ads that are new, returned, removed or repriced since the previous lot.

    A single window pass per link finds all four change types, by comparing each row with the
    previous one and checking whether the link is missing from the next lot.
    """
    ad_window, price = link_window(), col("precio")
    lot_dates = literal_frame(
        lots.spark, pairwise([*lots.days, None]), "run_date date, next_lot date"
    )
    # The lookup has one row per day, so it is small enough to broadcast.
    rows = lots.rows.join(broadcast(lot_dates), "run_date").select(
        "run_date",
        "link",
        price,
        "next_lot",
        (lag("next_lot").over(ad_window) == col("run_date")).alias("continues"),
        lag(price).over(ad_window).alias("last_precio"),
        lead("run_date").over(ad_window).eqNullSafe(col("next_lot")).alias("stays"),
    )
    in_previous_lot = col("continues")
    change_kind = (
        when(in_previous_lot.isNull(), "new")
        .when(~in_previous_lot, "returned")
        .when(~price.eqNullSafe(col("last_precio")), "repriced")
    )
    upsert_event = [
        "run_date",
        change_kind,
        when(in_previous_lot, col("last_precio")),
        price,
    ]
    removal_event = ["next_lot", when(~col("stays"), "removed"), price, lit(None)]
    event_columns = ["run_date", "change_kind", "old_precio", "new_precio"]
    return (
        rows.select(
            "link", stack(lit(2), *upsert_event, *removal_event).alias(*event_columns)
        )
        .filter(col("change_kind").isNotNull() & (col("run_date") > lots.first_day))
        .select("run_date", "link", *event_columns[1:])
    )


def survival(lots: Lots) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of listing duration for each locality."""
    latest = last_per_key(
        lots.rows.select("link", "run_date", "title", "ubicacion"),
        ["link"],
        ["run_date"],
        first_seen=F.min("run_date"),
    )
    delisted = is_delisted("run_date", lots)
    counts = (
        market.with_locality(latest)
        .fillna({"localidad": "other"})
        .groupBy(
            "localidad", (datediff("run_date", "first_seen") + 1).alias("days_listed")
        )
        .agg(count_if(delisted).alias("n_gone"), count_if(~delisted).alias("n_open"))
    )
    locality_window = Window.partitionBy("localidad")
    n_delisted = col("n_gone")
    at_risk = F.sum(n_delisted + col("n_open")).over(
        locality_window.orderBy(desc("days_listed"))
    )
    survival_prob = product(1 - n_delisted / col("n_at_risk")).over(
        locality_window.orderBy("days_listed")
    )
    return counts.select(
        "localidad", "days_listed", at_risk.alias("n_at_risk"), "n_gone", "n_open"
    ).withColumn("survival", survival_prob)


def get_first_seen_outcomes(market_rows: DataFrame, lots: Lots) -> DataFrame:
    """Return each link's earliest market row with the ad's outcomes over the following week.

    ``gone`` means the ad was never listed after that week, and ``cut`` means its price fell during
    it. ``days_watched`` is the number of days from the row's date to the latest lot.
    """
    first_rows = first_per_key(market_rows, ["link"], ["run_date"])
    day, history = col("run_date"), col("seen")
    observation = struct(day.alias("day"), asking_price().alias("price"))
    observations = lots.rows.groupBy("link").agg(
        collect_list(observation).alias("seen")
    )
    outcomes = {
        "gone": array_max(history["day"]) <= day + WEEK_DAYS,
        "cut": exists(
            history,
            lambda x: x["day"].between(day, day + WEEK_DAYS)
            & (x["price"] < col("precio")),
        ).eqNullSafe(True),
        "days_watched": datediff(lots.last_day, day),
    }
    return first_rows.join(observations, "link").withColumns(outcomes).drop("seen")


def backtest(lots: Lots) -> DataFrame:
    """Summarize delistings and price cuts by locality and score band."""
    scores = market.score_market(lots).select(
        "link", "run_date", "localidad", "precio", "puntaje"
    )
    return (
        get_first_seen_outcomes(scores, lots)
        .filter(col("days_watched") >= BACKTEST_DAYS)
        .groupBy(
            "localidad", (col("puntaje") - col("puntaje") % 10).alias("score_band")
        )
        .agg(
            count("*").alias("n_links"),
            count_if("gone").alias("n_gone"),
            count_if("cut").alias("n_cut"),
        )
        .withColumn("gone_share", col("n_gone") / col("n_links"))
    )
