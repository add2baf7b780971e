"""Model the probability that a listing is delisted within a week of first being seen."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import zip_longest
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    split,
    when,
    zeroifnull,
    zip_with,
)

from lotwise.functions import scoring
from lotwise.functions.criteria import KEYWORD_WEIGHTS, MAX_KEYWORD_SCORE
from lotwise.models.evaluation import has_role, report
from lotwise.operators.groups import join_evenly
from lotwise.operators.least_squares import linear_prediction
from lotwise.plans import market, timeline
from lotwise.plans.lots import Lots
from lotwise.runtime import empty_frame, materialize, literal_frame, run_concurrently
from lotwise.sources.outputs import Table, resolve_output_folder

# Minimum days a listing must be observed to enter the training set or, failing that, the test set.
TRAIN_DAYS, TEST_DAYS = 20, 11
# Prior standard deviations, in log odds, for feature weights and per-term score corrections.
# Corrections are strongly regularized because rare phrases provide little evidence.
SIGNAL_PRIOR, CORRECTION_PRIOR = 2.0, 0.1
MODEL_SCHEMA = "intercept double, signals array<string>, weights array<double>"
HOST_SCHEMA = "host string, host_effect double"
WEIGHT_SCHEMA = (
    "term_kind string, term string, current_weight double, learned_weight double"
)


class RiskModel(NamedTuple):
    """Logistic regression on named features, with a lookup table of host effects in log odds."""

    intercept: float
    signals: list[str]
    weights: list[float]
    hosts: DataFrame

    def with_risk(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the one-week delisting probability, from ``signals`` and ``link``."""
        log_odds = self.intercept + _weighted_signals(self.weights) + col("host_effect")
        return _with_host_effect(df, self.hosts).withColumn(
            "risk", 1 / (1 + exp(-log_odds))
        )


def _weighted_signals(weights: list[float]) -> Column:
    return linear_prediction(
        [col("signals")[i] for i in range(len(weights))], lit(weights)
    )


def _extract_host() -> Column:
    return regexp_extract("link", r"//([^/?#]*)", 1).alias("host")


def _fit_host_effects(train_df: DataFrame, n_train: int, n_delisted: int) -> DataFrame:
    """Estimate each host's log odds of delisting relative to the overall log odds.

    Portals retain listings for different periods. Additive smoothing, with a pseudocount derived
    from the prior, shrinks rare hosts toward the base rate to avoid overconfident estimates.
    """
    base_rate = (n_delisted + 0.5) / (n_train + 1)
    pseudocount = 1 / (SIGNAL_PRIOR**2 * base_rate * (1 - base_rate))
    delisted = count_if("gone") / base_rate + pseudocount
    active = count_if(~col("gone")) / (1 - base_rate) + pseudocount
    return materialize(
        train_df.groupBy(_extract_host()).agg(
            log(delisted / active).alias("host_effect")
        )
    )


def _with_host_effect(df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Add ``host_effect``, defaulting to 0 for hosts not seen in training."""
    joined_df = join_evenly(
        df.select("*", _extract_host()), hosts_df, ["host"], ["link"], "left"
    )
    return joined_df.fillna({"host_effect": 0.0})


def risk_signals() -> dict[str, Column]:
    """Return the risk model's feature expressions for scored market rows."""
    discount = zeroifnull("descuento_mercado")
    return {
        "discount": least(greatest(discount, lit(-0.5)), lit(0.5)),
        "keywords": col("puntaje_palabras") / MAX_KEYWORD_SCORE,
        "log_area": log("area_m2"),
    }


def examples(lots: Lots, signals: dict[str, Column]) -> DataFrame:
    """Return each link's earliest market row with ``signals``, ``row_role`` and the ``gone`` label.

    Features are computed from the row's own lot to prevent leakage of future data.
    """
    scored_df = market.score_market(lots, "puntaje_palabras", "senales_texto")
    values = array(*(zeroifnull(signal.cast("double")) for signal in signals.values()))
    features_df = scored_df.select(
        "link", "run_date", "precio", "puntaje", values.alias("signals")
    )
    days_observed = col("days_watched")
    role = when(days_observed >= TRAIN_DAYS, "train").when(
        days_observed >= TEST_DAYS, "test"
    )
    return materialize(
        timeline.get_first_seen_outcomes(features_df, lots)
        .withColumn("row_role", role.otherwise("open"))
        .withColumn("gone", when(~has_role("open"), col("gone")))
    )


def fit(examples_df: DataFrame, priors: dict[str, float]) -> RiskModel | None:
    """Fit a model predicting ``gone`` on the training rows, or return None if there are none.

    Each weight has a Gaussian prior with the given standard deviation. Scaling features by these
    deviations turns Spark's single L2 penalty into a per-feature penalty. The host effect is an
    additional feature. It is estimated on the same rows, so its weight is capped at 1.
    """
    train_df = examples_df.filter(has_role("train"))
    n_train, n_delisted = train_df.agg(count("*"), count_if("gone")).first()
    if not n_train:
        return None
    hosts_df = _fit_host_effects(train_df, n_train, n_delisted)
    scales = [*priors.values(), SIGNAL_PRIOR]
    features = zip_with(
        array_append("signals", col("host_effect")),
        lit(scales),
        lambda x, scale: x * scale,
    )
    # Use 1e9 instead of infinity: Spark scales each bound by its feature's stddev, which may be 0.
    upper_bounds = [1e9] * len(priors) + [1 / SIGNAL_PRIOR]
    regression = LogisticRegression(
        family="binomial",
        regParam=1 / n_train,
        standardization=False,
        tol=1e-5,
        upperBoundsOnCoefficients=Matrices.dense(1, len(scales), upper_bounds),
    )
    labelled_df = _with_host_effect(train_df, hosts_df).select(
        array_to_vector(features).alias("features"),
        col("gone").cast("int").alias("label"),
    )
    model = regression.fit(labelled_df)
    *weights, host_weight = (model.coefficients.toArray() * scales).tolist()
    hosts_df = hosts_df.withColumn("host_effect", col("host_effect") * host_weight)
    return RiskModel(model.intercept, list(priors), weights, hosts_df)


def held_out_auc(df: DataFrame, score: Column) -> float | None:
    """Return the score's ROC AUC on the test set, or None if either class is missing."""
    test_df = df.filter(has_role("test") & score.isNotNull()).select(
        score.cast("double").alias("rawPrediction"),
        col("gone").cast("int").alias("label"),
    )
    if test_df.agg(F.min("label") < F.max("label")).first()[0]:
        return BinaryClassificationEvaluator(numBins=0).evaluate(test_df)
    return None


def delisting_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each listing's one-week delisting probability so buyers can prioritize visits.

    Saves the model to ``risk_model``, the host effects to ``risk_hosts`` and the test ROC AUC to
    ``risk_quality``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    signals = risk_signals()
    df = examples(Lots.read(spark, data_dir), signals)
    if model := fit(df, dict.fromkeys(signals, SIGNAL_PRIOR)):
        *model_params, hosts_df = model
        df, model_rows = materialize(model.with_risk(df)), [model_params]
    else:
        hosts_df = empty_frame(spark, HOST_SCHEMA)
        df, model_rows = df.withColumn("risk", lit(None).cast("double")), []
    risk = col("risk")
    run_concurrently(
        spark,
        lambda: Table(spark, f"{output_path}/risk_model").replace(
            literal_frame(spark, model_rows, MODEL_SCHEMA)
        ),
        lambda: Table(spark, f"{output_path}/risk_hosts").replace(hosts_df),
        lambda: report(
            spark, f"{output_path}/risk_quality", test_auc=held_out_auc(df, risk)
        ),
    )
    return df.select("link", "row_role", "gone", risk)


def _fit_score_weights(
    df: DataFrame, components: dict[str, Mapping[str, float]]
) -> list[float] | None:
    """Fit term weights normalized to sum to 100, or return None if no positive effect is found."""
    terms = [term for component in components.values() for term in component]
    priors = dict.fromkeys(terms, CORRECTION_PRIOR) | dict.fromkeys(
        components, SIGNAL_PRIOR
    )
    model = fit(df, priors)
    if model is None:
        return None
    # Corrections beyond two prior stddevs are unlikely to be noise, so refit with a weaker prior.
    significant_terms = [
        term for term, w in zip(terms, model.weights) if abs(w) > 2 * CORRECTION_PRIOR
    ]
    if significant_terms:
        model = fit(df, priors | dict.fromkeys(significant_terms, SIGNAL_PRIOR))
    coefficients = dict(zip(model.signals, model.weights))
    raw_weights = [
        max(coefficients[kind] * points / 100 + coefficients[term], 0.0)
        for kind, component in components.items()
        for term, points in component.items()
    ]
    return (
        [100 * weight / sum(raw_weights) for weight in raw_weights]
        if any(raw_weights)
        else None
    )


def calibrate_score_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate the score's criterion and keyword weights against delisting outcomes.

    The model has one shared coefficient for the criteria, one for the keywords and a correction
    per term, so sparse data preserves the current proportions. It controls for the portal but
    awards it no points, since it is not a property of the flat. Saves the weights to
    ``score_weights`` and the test ROC AUC of the current and learned scores to ``score_quality``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    components = {"criterion": scoring.get_max_points(), "keyword": KEYWORD_WEIGHTS}
    phrases = split("senales_texto", ", ")
    features = {
        name: scoring.points_for(name) / max_points
        for name, max_points in components["criterion"].items()
    }
    features |= {
        phrase: array_contains(phrases, phrase).cast("int")
        for phrase in KEYWORD_WEIGHTS
    }
    totals = {
        kind: sum(features[t] * component[t] for t in component) / 100
        for kind, component in components.items()
    }
    examples_df = examples(Lots.read(spark, data_dir), features | totals)
    learned_weights = _fit_score_weights(examples_df, components)

    current_weights = [
        (kind, *term)
        for kind, component in components.items()
        for term in component.items()
    ]
    rows = [
        (*term, points)
        for term, points in zip_longest(current_weights, learned_weights or [])
    ]
    weights_df = literal_frame(spark, rows, WEIGHT_SCHEMA)
    saved_df, current_auc, learned_auc = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_path}/score_weights").replace(weights_df),
        lambda: held_out_auc(examples_df, col("puntaje")),
        lambda: learned_weights
        and held_out_auc(examples_df, _weighted_signals(learned_weights)),
    )
    report(
        spark,
        f"{output_path}/score_quality",
        current_auc=current_auc,
        learned_auc=learned_auc,
    )
    return saved_df
