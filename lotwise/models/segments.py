"""Market segmentation by size and price level using k-means clustering."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    hypot,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from lotwise.operators.groups import last_per_key
from lotwise.plans import market
from lotwise.runtime import materialize, literal_frame
from lotwise.sources.outputs import Table, resolve_output_folder
from lotwise.sources.tables import read_table

AXES = {"z_area": "area_m2", "z_value": "valor_m2"}
# Centroids have converged once each is within this distance of its cluster mean.
CONVERGENCE_TOLERANCE = 0.01
MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)

Point = list[float]


class SegmentModel(NamedTuple):
    """Scaling parameters for both log features, and centroids ordered by ``segment_no``."""

    means: Point
    deviations: Point
    centres: list[Point]

    def standardize(self, listings: DataFrame) -> DataFrame:
        """Add the z-scores ``z_area`` and ``z_value``, using 0 for zero-variance features."""
        for (output_col, input_col), mean, stddev in zip(
            AXES.items(), self.means, self.deviations
        ):
            z_score = (log(input_col) - mean) / stddev if stddev else lit(0.0)
            listings = listings.withColumn(output_col, z_score)
        return listings

    def assign(self, listings: DataFrame) -> DataFrame:
        """Add the standardized features and the nearest segment to market rows from any lot."""
        assigned_df = self.standardize(listings).withColumn(
            "nearest", _nearest_centroid(self.centres)
        )
        return assigned_df.select(*listings.columns, *AXES, "nearest.*")


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = (
        struct(hypot(col("z_area") - x, col("z_value") - y), lit(n), lit(x), lit(y))
        for n, (x, y) in enumerate(centroids, 1)
    )
    schema = "struct<distance: double, segment_no: int, centre_area: double, centre_value: double>"
    return array_min(array(*candidates).cast(f"array<{schema}>"))


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Continue k-means until no cluster is empty or missing and all centroids have converged.

    A missing cluster is seeded with the point farthest from its nearest centroid. Returns fewer
    than ``k`` centroids only if there are fewer than ``k`` distinct points.
    """
    while True:
        clusters = (
            points_df.select(*AXES, _nearest_centroid(centroids).alias("nearest"))
            .groupBy(col("nearest.segment_no").alias("number"))
            .agg(
                array(*map(avg, AXES)).alias("mean"),
                F.max(struct("nearest.distance", *AXES)).alias("farthest"),
            )
            .collect()
        )
        active_centroids = [centroids[cluster.number - 1] for cluster in clusters]
        distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(active_centroids) < k and distance > 1e-9:
            centroids = [*active_centroids, farthest_point]
        elif any(
            math.dist(c.mean, centroid) > CONVERGENCE_TOLERANCE
            for c, centroid in zip(clusters, active_centroids)
        ):
            centroids = [cluster.mean for cluster in clusters]
        else:
            return sorted(active_centroids, key=lambda centroid: centroid[::-1])


def fit_segments(listings: DataFrame, k: int, seed: int = 0) -> SegmentModel:
    """Fit the scaling parameters and ``k`` centroids on market rows."""
    log_cols = [log(column) for column in AXES.values()]
    stddevs = (
        when(F.min(x) < F.max(x), stddev_pop(x)).otherwise(0.0) for x in log_cols
    )
    stats_df = listings.agg(F.count("*"), array(*map(avg, log_cols)), array(*stddevs))
    count, *scaling_params = stats_df.first()
    model = SegmentModel(*scaling_params, centres=[])
    if not count:
        return model
    points_df = model.standardize(listings)
    features_df = points_df.select(array_to_vector(array(*AXES)).alias("features"))
    centroids = (
        KMeans(k=k, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=100)
        .fit(features_df)
        .clusterCenters()
    )
    return model._replace(
        centres=_refine_centroids(
            points_df, [centroid.tolist() for centroid in centroids], k
        )
    )


def market_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Assign each listing to a market segment based on its size and price level.

    Saves the scaling parameters and centroids to ``segment_model``. Apply a saved model with
    ``SegmentModel(*row).assign``.
    """
    market_df = market.filter_market_rows(read_table(spark, data_dir, "listings"))
    latest_df = materialize(
        last_per_key(
            market_df.select("link", "run_date", *AXES.values()), ["link"], ["run_date"]
        )
    )
    model = fit_segments(latest_df, segments)
    model_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/segment_model", "json"
    )
    model_table.replace(literal_frame(spark, [model], MODEL_SCHEMA))
    return model.assign(latest_df).select(
        "link", *AXES, "segment_no", "centre_area", "centre_value"
    )
