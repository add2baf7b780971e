"""Predict missing listing localities with a decision list (Yarowsky, 1994).

Each feature (``clue``), a neighbourhood or title word, predicts the locality it most often occurs
with, and the highest-confidence rule is used. The model has one row per feature, so it is
interpretable and needs only aggregations and a join, regardless of the number of localities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    struct,
    substring_index,
    translate,
    when,
)

from lotwise.functions.text import normalize, empty_to_null
from lotwise.models.evaluation import has_role, report, split_by_last_week
from lotwise.operators.groups import first_per_key, join_evenly, last_per_key
from lotwise.plans.lots import Lots
from lotwise.plans.market import neighbourhood
from lotwise.runtime import materialize
from lotwise.sources.outputs import Table, resolve_output_folder

# Default feature on every listing, so those with no others fall back to the most common locality.
ANY_AD = "*"
# Smoothing pseudocounts that lower the confidence of rare features. Words need more evidence
# than neighbourhoods, which inherently belong to a single locality.
PLACE_DOUBT, WORD_DOUBT = 0.25, 2.0
PLACE_PREFIX = "place:"


def clues() -> Column:
    """Extract a listing's distinct features, using its location only up to the first comma."""
    words = array_distinct(regexp_extract_all(normalize("title"), lit(r"\p{L}{3,}"), 0))
    return concat(array(lit(ANY_AD), concat(lit(PLACE_PREFIX), neighbourhood())), words)


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Compute the ``predicted_locality`` and ``confidence`` for each ``clue``."""
    features_df = train_df.select(explode("clues").alias("clue"), "stated_locality")
    counts_df = features_df.groupBy(
        "clue", col("stated_locality").alias("predicted_locality")
    ).count()
    rules_df = last_per_key(
        counts_df, ["clue"], ["count", "predicted_locality"], n=F.sum("count")
    )
    smoothing = when(col("clue").startswith(PLACE_PREFIX), PLACE_DOUBT).otherwise(
        WORD_DOUBT
    )
    confidence = col("count") / (col("n") + smoothing)
    return rules_df.select("clue", "predicted_locality", confidence.alias("confidence"))


def apply_rules(listings_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Replace ``clues`` with the highest-confidence rule's prediction, one row per link.

    The default rule is applied as a scalar subquery rather than joined, and frequent words are
    spread across tasks to avoid join skew.
    """
    prediction_cols = ["confidence", "predicted_locality"]
    is_default = col("clue") == ANY_AD
    default_rule = (
        rules_df.filter(is_default).agg(F.max(struct(*prediction_cols))).scalar()
    )
    features_df = (
        listings_df.withColumn("clue", explode("clues"))
        .drop("clues")
        .filter(~is_default)
    )
    candidates_df = join_evenly(features_df, rules_df, ["clue"], ["link"], "left")
    best_df = last_per_key(candidates_df.drop("clue"), ["link"], prediction_cols)
    best_df = best_df.withColumn(
        "best", greatest(struct(*prediction_cols), default_rule)
    )
    return best_df.withColumns(
        {name: col("best")[name] for name in prediction_cols}
    ).drop("best")


def predict_locality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a locality for every listing so those missing one can be assigned to a market.

    Saves the model to ``locality_rules`` and its test accuracy to ``locality_accuracy``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    lots = Lots.read(spark, data_dir)
    location = col("ubicacion")
    label = col("stated_locality")
    location_suffix = translate(substring_index(location, ",", -1), "-", " ")
    listings_df = materialize(
        first_per_key(
            lots.rows.select("link", "run_date", "title", location),
            ["link"],
            ["run_date"],
        )
        .withColumn("stated_locality", normalize(location_suffix))
        .withColumn(
            "stated_locality", when(location.contains(","), empty_to_null(label))
        )
        .withColumn("row_role", split_by_last_week(lots, label.isNotNull(), "predict"))
        .select("link", "row_role", label, clues().alias("clues"))
    )
    rules_df = Table(spark, f"{output_path}/locality_rules").replace(
        learn_rules(listings_df.filter(has_role("train")))
    )
    predictions_df = materialize(apply_rules(listings_df, rules_df))
    metrics_df = predictions_df.filter(has_role("test")).agg(
        count("*").alias("n_test"),
        avg((col("predicted_locality") == label).cast("int")).alias("accuracy"),
    )
    report(spark, f"{output_path}/locality_accuracy", **metrics_df.first().asDict())
    return predictions_df
