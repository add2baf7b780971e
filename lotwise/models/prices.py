"""Linear models that predict a flat's price and monthly fee from its attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    zeroifnull,
)

from lotwise.models.evaluation import has_role, report, split_by_last_week
from lotwise.operators.groups import first_per_key, last_per_key
from lotwise.operators.least_squares import fit_least_squares, linear_prediction
from lotwise.operators.quantiles import median, summarize
from lotwise.plans import market
from lotwise.plans.lots import Lots
from lotwise.runtime import materialize
from lotwise.sources.outputs import Table, resolve_output_folder
from lotwise.sources.tables import read_table

ATTRIBUTES = (
    "habitaciones",
    "banos",
    "estrato",
    "parqueaderos",
    "piso",
    "ascensor_confirmado",
)
# Categories to one-hot encode in the fee model.
FEE_CATEGORIES = {
    "estrato": (1, 2, 3, 4, 5, 6),
    "ascensor_confirmado": (True, False),
    "parqueaderos": (0, 1, 2, 3),
    "localidad": market.LOCALITIES,
}


def prepare_market_features(listings_df: DataFrame) -> DataFrame:
    """Filter to market rows and select the input columns for the price and fee models."""
    features_df = market.with_criteria(market.filter_market_rows(listings_df))
    return features_df.select(*market.CORE_COLUMNS, "administracion", *ATTRIBUTES)


def _value_features() -> list[Column]:
    features = [lit(1.0), log("area_m2")]
    for name in ATTRIBUTES:
        features += [
            zeroifnull(col(name).cast("double")),
            col(name).isNull().cast("double"),
        ]
    return features


def with_expected_value(features_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``expected_m2`` and ``price_ratio`` to market rows from any lot using saved models."""
    log_prediction = linear_prediction(_value_features(), col("coefficients"))
    return (
        features_df.join(models_df, "localidad", "left")
        .withColumn("expected_m2", exp(log_prediction))
        .withColumn("price_ratio", try_divide("valor_m2", "expected_m2"))
    )


def hedonic_valuation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each listing's price with its hedonic estimate, as a cross-check on comparables.

    Fits log price per square metre for each locality, using the latest market row per link, and
    saves the coefficients to ``value_models``.
    """
    features_df = prepare_market_features(read_table(spark, data_dir, "listings"))
    latest_df = materialize(last_per_key(features_df, ["link"], ["run_date"]))
    coefficients_df = fit_least_squares(
        latest_df, "localidad", _value_features(), log("valor_m2")
    )
    models_df = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/value_models"
    ).replace(coefficients_df)
    return with_expected_value(latest_df, models_df).select(
        "link", "localidad", "valor_m2", "expected_m2", "price_ratio"
    )


def _fee_features() -> list[Column]:
    one_hot_features = [
        col(name).eqNullSafe(value).cast("double")
        for name, values in FEE_CATEGORIES.items()
        for value in values
    ]
    return [lit(1.0), log("area_m2"), log("valor_m2"), *one_hot_features]


def with_predicted_fee(features_df: DataFrame, model: Row | None) -> DataFrame:
    """Add ``predicted_fee`` in whole pesos, clipping the rate to the range seen in training."""
    if model is None:
        return features_df.withColumn("predicted_fee", lit(None).cast("double"))
    rate = exp(linear_prediction(_fee_features(), lit(model.coefficients)))
    clipped_rate = least(
        greatest(rate, lit(model.lowest_rate)), lit(model.highest_rate)
    )
    fee = greatest(rint(clipped_rate * col("area_m2")), lit(1.0))
    return features_df.withColumn("predicted_fee", fee)


def impute_fees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a monthly fee for every listing so that missing fees can be imputed.

    Fits log fee per square metre on listings that state a fee. Saves the model to ``fee_model``
    and the test mean absolute error of the model and a median-rate baseline to ``fee_errors``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    lots = Lots.read(spark, data_dir)
    fee = col("administracion")
    area = col("area_m2")
    earliest_df = first_per_key(
        prepare_market_features(lots.rows), ["link"], ["run_date"]
    )
    df = materialize(
        earliest_df.withColumn("row_role", split_by_last_week(lots, fee > 0, "impute"))
    )

    train_df = df.filter(has_role("train")).withColumn("rate", fee / area)
    rate_stats_df = summarize(
        train_df.select("row_role", "rate"),
        lots.across_days("row_role"),
        lowest_rate=F.min("rate"),
        median_rate=median("rate"),
        highest_rate=F.max("rate"),
    )
    coefficients_df = fit_least_squares(
        train_df, "row_role", _fee_features(), log("rate")
    )
    model = (
        Table(spark, f"{output_path}/fee_model")
        .replace(coefficients_df.join(rate_stats_df, "row_role"))
        .first()
    )
    predictions_df = with_predicted_fee(df, model)

    metrics_df = predictions_df.filter(has_role("test")).agg(
        count("*").alias("n_test"),
        avg(F.abs(col("predicted_fee") - fee)).alias("model_error"),
        avg(F.abs(area * (model and model.median_rate) - fee)).alias("baseline_error"),
    )
    report(spark, f"{output_path}/fee_errors", **metrics_df.first().asDict())
    return predictions_df.select("link", "row_role", "administracion", "predicted_fee")
