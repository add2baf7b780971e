"""Detect duplicate ads that list the same flat under different links.

Two ads match if their ``MATCH_ATTRIBUTES`` are equal and their areas and prices are within
tolerance. Ads are bucketed into a grid of whole square metres and price bands, fine enough that all
ads in a cell match each other. This blocking step limits comparisons to neighbouring cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotwise.functions.numbers import is_finite
from lotwise.operators.components import connected_components
from lotwise.operators.groups import GroupSpec, last_per_key, join_lookup
from lotwise.operators.ordering import running_max, running_min, with_previous
from lotwise.plans.market import neighbourhood
from lotwise.runtime import materialize

MATCH_ATTRIBUTES = ("habitaciones", "banos", "piso", "administracion")
# Areas may differ by up to one square metre, and prices by up to 2% (1/50) of the lower price.
PRICE_TOLERANCE_DIVISOR = 50
# A band spans 1.5%, so matching prices are at most two bands apart.
PRICE_BAND = math.log(1.015)
# (metres, bands) offsets to the cells that may contain a match; each cell pair is covered once.
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1), (-1, 2), (0, 2), (1, 2))
# Cells with more ads than this are salted to distribute their pairs across tasks.
HOT_CELL_THRESHOLD = 500

_CELL_KEY = ["traits", "metre", "band"]


def _price_band(price: Column) -> Column:
    return floor(log(price) / PRICE_BAND)


def _latest_ads(listings: DataFrame) -> DataFrame:
    """Return each link's latest row and grid cell; ``traits`` is null if match data is incomplete."""
    rows = listings.select(
        "link", "run_date", "precio", "area_m2", "ubicacion", *MATCH_ATTRIBUTES
    )
    area, price = col("area_m2"), col("precio")
    is_comparable = (
        (price > 0) & (area > 0) & is_finite(area) & (col("neighbourhood") != "")
    )
    match_key = concat(
        *(concat(name, lit("|")) for name in MATCH_ATTRIBUTES), "neighbourhood"
    )
    # Floating-point subtraction rounds off the low bits of an area below 1, so the grid must too.
    grid_area = when(area < 1, floor(area * 2.0**52 + 0.5) / 2.0**52).otherwise(area)
    return materialize(
        last_per_key(rows, ["link"], ["run_date"])
        .withColumn("neighbourhood", neighbourhood())
        .select(
            "link",
            "neighbourhood",
            price,
            area,
            when(is_comparable, match_key).alias("traits"),
            (grid_area - grid_area % 1).alias("metre"),
            (grid_area % 1).alias("fraction"),
            _price_band(price).alias("band"),
        )
    )


def find_duplicate_pairs(listings: DataFrame) -> DataFrame:
    """Return each matching pair once, joining ads to equal- or higher-priced ads in nearby cells.

    Since all ads in a cell match, the number of comparisons is within a constant factor of the
    number of pairs returned.
    """
    ads = _latest_ads(listings).filter(col("traits").isNotNull())
    hot_cells = materialize(
        ads.groupBy(*_CELL_KEY)
        .agg(ceil(count("*") / HOT_CELL_THRESHOLD).alias("shares"))
        .filter(col("shares") > 1)
    )
    ad = struct("precio", "link", "area_m2")
    metre = col("metre")
    num_salts = coalesce("shares", lit(1))
    max_band = _price_band(
        (col("precio") * (1 + 1 / PRICE_TOLERANCE_DIVISOR)) * (1 + 1e-12)
    )
    left = (
        ads.withColumn("band", explode(sequence("band", max_band)))
        .withColumn(
            "metre", explode(array_distinct(array(metre - 1, metre, metre + 1)))
        )
        .join(hot_cells, _CELL_KEY, "left")
        .withColumn("share", explode(sequence(lit(0), num_salts - 1)))
        .select(*_CELL_KEY, "share", ad.alias("a"))
    )
    right = (
        ads.join(hot_cells, _CELL_KEY, "left")
        .withColumn("share", pmod(xxhash64("link"), num_salts))
        .select(*_CELL_KEY, "share", "neighbourhood", ad.alias("b"))
    )
    if not hot_cells.isEmpty():
        # Pin the partition count so AQE does not coalesce the small but expensive salted partitions.
        num_partitions = int(
            listings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        left, right = (
            side.repartition(num_partitions, *_CELL_KEY, "share")
            for side in (left, right)
        )
    area_gap = F.abs(col("b.area_m2") - col("a.area_m2"))
    price_gap = col("b.precio") - col("a.precio")
    within_tolerance = (area_gap <= 1) & (
        price_gap <= expr(f"a.precio div {PRICE_TOLERANCE_DIVISOR}")
    )
    return (
        left.join(right, [*_CELL_KEY, "share"])
        .filter((col("a") < col("b")) & within_tolerance)
        .select(
            least("a.link", "b.link").alias("link_a"),
            greatest("a.link", "b.link").alias("link_b"),
            "neighbourhood",
            area_gap.alias("area_gap"),
            price_gap.alias("price_gap"),
        )
    )


def _cell_id(metre_offset: Column | int = 0, band_offset: Column | int = 0) -> Column:
    metre = col("metre") + metre_offset
    band = col("band") + band_offset
    return concat(metre, lit("|"), band, lit("|"), "traits")


def _build_cell_edges(ads: DataFrame) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) linked by a match, without comparing all pairs of ads.

    Cell ``b`` is never in a lower price band than ``a``. Its ads fall within the area tolerance of
    an ad in ``a`` in order of fractional area, so a running minimum in that order gives each ad in
    ``a`` the cheapest ad in ``b`` within one square metre.
    """
    price_ranges = materialize(
        ads.groupBy(*_CELL_KEY, "fraction")
        .agg(F.min("precio").alias("lowest"), F.max("precio").alias("highest"))
        .withColumn("cell", _cell_id())
    )
    cells = price_ranges.select(*_CELL_KEY, "cell").distinct()
    offsets = expr(f"inline(array{NEIGHBOUR_OFFSETS})").alias("metres", "bands")
    neighbours = (
        cells.select("*", offsets)
        .withColumn("b", _cell_id(col("metres"), col("bands")))
        .select(xxhash64("traits").alias("part"), col("cell").alias("a"), "b", "metres")
        .join(cells.select(col("cell").alias("b")), "b")
    )
    in_cell_b = col("cell") == col("b")
    pair_prices = (
        neighbours.withColumn("cell", explode(array("a", "b")))
        .join(price_ranges.drop(*_CELL_KEY), "cell")
        .withColumn("offer", when(in_cell_b, col("lowest")))
    )
    max_cell_size = GroupSpec.measure(price_ranges, "cell").largest
    by_pair = GroupSpec.bounded(ads.sparkSession, ["a", "b"], 2 * max_cell_size)
    order_by = [col("metres") * col("fraction"), ~in_cell_b]
    within_tolerance = col("cheapest") - col("highest") <= expr(
        f"highest div {PRICE_TOLERANCE_DIVISOR}"
    )
    return (
        running_min(pair_prices, by_pair, order_by, "offer", "cheapest")
        .filter(~in_cell_b & within_tolerance)
        .select("part", "a", "b")
        .distinct()
    )


def cluster_duplicates(listings: DataFrame) -> DataFrame:
    """Assign each link to a cluster of transitive matches and add the cluster's cheapest ad.

    Graph nodes are cells rather than ads, so any number of identical ads adds only one node.
    """
    ads = _latest_ads(listings).withColumn("node", _cell_id())
    has_cell = col("node").isNotNull()
    offer = when(col("precio") > 0, struct("precio", "link"))
    components = connected_components(_build_cell_edges(ads.filter(has_cell)))
    members = join_lookup(ads.filter(has_cell), components, ["node"]).select(
        "link", coalesce("root", "node").alias("flat"), offer.alias("offer")
    )
    clusters = members.groupBy("flat").agg(
        F.min("link").alias("flat_link"),
        count("*").alias("n_links"),
        F.min("offer").alias("best"),
    )
    singletons = ads.filter(~has_cell).select("link", "link", lit(1), offer)
    return (
        join_lookup(members, clusters, ["flat"])
        .select("link", "flat_link", "n_links", "best")
        .union(singletons)
        .withColumns({"best_link": col("best.link"), "best_precio": col("best.precio")})
        .drop("best")
    )


def find_relistings(listings: DataFrame) -> DataFrame:
    """Find ads first seen after all earlier ads for the flat ended, each with the last one to end."""
    lifespans = listings.groupBy("link").agg(
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        min_by("precio", "run_date").alias("first_precio"),
        max_by("precio", "run_date").alias("precio"),
    )
    duplicate_links = (
        cluster_duplicates(listings)
        .filter(col("n_links") > 1)
        .select("link", "flat_link")
    )
    ads = materialize(duplicate_links.join(lifespans, "link"))
    by_flat = GroupSpec.measure(ads, "flat_link")
    order_by = ["first_seen", "link"]
    ads_with_end = ads.withColumn("end", struct("last_seen", *order_by, "precio"))
    ads_with_end = running_max(ads_with_end, by_flat, order_by, "end", "last_end")
    previous_ad = col("previous_last_end")
    return (
        with_previous(ads_with_end, by_flat, order_by, "last_end")
        .filter(previous_ad["last_seen"] < col("first_seen"))
        .select(
            "link",
            "flat_link",
            "first_seen",
            "first_precio",
            *(
                previous_ad[name].alias(f"previous_{name}")
                for name in ("link", "last_seen", "precio")
            ),
        )
    )
