"""Test the models against reference fits, held-out rows and degenerate training data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from lotwise.models import delisting
from lotwise.models.delisting import calibrate_score_weights, delisting_risk
from lotwise.models.locality import predict_locality
from lotwise.models.prices import ATTRIBUTES, hedonic_valuation, impute_fees
from lotwise.models.segments import MODEL_SCHEMA, SegmentModel, market_segments
from lotwise.sources.outputs import Table
from lotwise.sources.tables import read_table
from lotwise.statements import render_statement
from tests.support import (
    day,
    connect_duckdb,
    flat,
    load,
    collect_records,
    to_tuples,
    write_tables,
)


def index_by_link(df) -> pd.DataFrame:
    return (
        pd.DataFrame(collect_records(df))
        .set_index("link", verify_integrity=True)
        .sort_index()
    )


@pytest.fixture(scope="module")
def market(sample) -> pd.DataFrame:
    """Return market rows in date order, with age in days and days until the link was last seen."""
    relation = connect_duckdb(sample).sql(f"""SELECT l.*, localidad, ascensor_confirmado
            FROM (SELECT *, max(run_date) OVER () - run_date AS age,
                         max(run_date) OVER (PARTITION BY link) - run_date AS ran_on
                  FROM listings) l
            JOIN ({render_statement("market_listings")}) USING (run_date, link)
            JOIN ({render_statement("listing_criteria")}) USING (run_date, link)
            ORDER BY run_date""")
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def read_model_metrics(spark, output_dir, table_name: str) -> dict:
    """Read the model metrics written by a job."""
    [version_path] = Table(spark, f"{output_dir}/{table_name}").versions().values()
    return spark.read.json(version_path).first().asDict()


def deduplicate_by_link(market: pd.DataFrame, keep: str) -> pd.DataFrame:
    return market.drop_duplicates("link", keep=keep).set_index("link").sort_index()


def test_hedonic_valuation_matches_numpy_least_squares(spark, sample, market):
    result = index_by_link(hedonic_valuation(spark, sample))
    latest = deduplicate_by_link(market, "last")
    assert result.localidad.equals(latest.localidad)
    for _, rows in latest.groupby("localidad"):
        features = rows[list(ATTRIBUTES)].astype(float)
        base_terms = [np.ones(len(rows)), np.log(rows.area_m2)]
        design_matrix = np.column_stack(
            [*base_terms, features.fillna(0), features.isna()]
        )
        fitted = np.exp(
            design_matrix @ np.linalg.lstsq(design_matrix, np.log(rows.valor_m2))[0]
        )
        assert result.expected_m2[rows.index].to_numpy() == pytest.approx(
            fitted, rel=1e-9
        )


def test_fee_imputation_beats_median_baseline_without_label_leakage(
    spark, sample, market, tmp_path
):
    result = index_by_link(impute_fees(spark, sample, str(tmp_path)))
    first_seen = deduplicate_by_link(market, "first")
    splits = np.where(
        first_seen.administracion > 0,
        np.where(first_seen.age < 7, "test", "train"),
        "impute",
    )
    assert list(result.row_role) == list(splits) and (result.predicted_fee > 0).all()
    train = first_seen[splits == "train"]
    test = first_seen[splits == "test"]
    baseline = test.area_m2 * (train.administracion / train.area_m2).median()
    errors = [
        (fee - test.administracion).abs().mean()
        for fee in (result.predicted_fee, baseline)
    ]
    assert errors[0] <= 0.9 * errors[1]
    metrics = read_model_metrics(spark, tmp_path, "fee_errors")
    assert [metrics["model_error"], metrics["baseline_error"]] == pytest.approx(errors)

    relabelled_rows = [
        {**row, "administracion": 7} if row["link"] in test.index else row
        for row in load(sample, "listings")
    ]
    rerun_result = index_by_link(
        impute_fees(spark, write_tables(tmp_path, listings=relabelled_rows))
    )
    assert rerun_result.predicted_fee.equals(result.predicted_fee)


def test_locality_accuracy_on_held_out_listings(spark, sample):
    result = index_by_link(predict_locality(spark, sample))
    assert len(result) == len({row["link"] for row in load(sample, "listings")})
    train, test = (result[result.row_role == split] for split in ("train", "test"))
    assert (
        len(test) > 100
        and (test.predicted_locality == test.stated_locality).mean() >= 0.85
    )
    assert result.predicted_locality.isin(train.stated_locality).all()
    assert result.confidence.between(0, 1).all()


def test_locality_prediction_does_not_leak_test_labels(spark, tmp_path):
    listings = [
        flat("old", ubicacion="Norte, A, Zurima-Alto"),
        flat("none", ubicacion="Sur, "),
    ]
    listings.append(flat("new", ubicacion="Sur, Suba", run_date=day(7)))
    result = predict_locality(spark, write_tables(tmp_path, listings=listings)).drop(
        "confidence"
    )
    assert sorted(to_tuples(result)) == [
        ("new", "test", "suba", "zurima alto"),
        ("none", "predict", None, "zurima alto"),
        ("old", "train", "zurima alto", "zurima alto"),
    ]


def test_k_means_segments_converge_and_saved_model_is_reusable(
    spark, sample, market, tmp_path
):
    result = index_by_link(market_segments(spark, sample, str(tmp_path)))
    latest = deduplicate_by_link(market, "last")
    log_features = np.log(latest[["area_m2", "valor_m2"]].to_numpy())
    points = result[["z_area", "z_value"]].to_numpy()
    assert points == pytest.approx(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    )
    means = result.groupby("segment_no").mean()
    centroids = means[["centre_area", "centre_value"]].to_numpy()
    assert (
        list(means.index) == [1, 2, 3, 4, 5, 6]
        and means.centre_value.is_monotonic_increasing
    )
    assert (
        np.linalg.norm(
            centroids - means[["z_area", "z_value"]].to_numpy(), axis=1
        ).max()
        <= 0.02
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1) + 1) == list(result.segment_no)
    assert squared_distances.min(axis=1).sum() <= 0.35 * (points**2).sum()

    saved_model = SegmentModel(
        *Table(spark, f"{tmp_path}/segment_model", "json").read(MODEL_SCHEMA).first()
    )
    new_listings = [flat("later", latest.valor_m2.iloc[0], latest.area_m2.iloc[0])]
    assigned_df = saved_model.assign(
        read_table(spark, write_tables(tmp_path, listings=new_listings), "listings")
    )
    assert assigned_df.first().segment_no == result.segment_no.iloc[0]


def test_segment_count_is_capped_at_distinct_point_count(spark, tmp_path):
    listings = [flat(str(n), value) for n, value in enumerate([3e6] * 50 + [4e6, 9e6])]
    result = index_by_link(
        market_segments(spark, write_tables(tmp_path, listings=listings))
    )
    assert result.segment_no.value_counts().to_dict() == {1: 50, 2: 1, 3: 1}
    assert (result.z_area == 0).all()


def test_delisting_risk_auc_on_held_out_listings(spark, sample, market, tmp_path):
    result = index_by_link(delisting_risk(spark, sample, str(tmp_path)))
    first_seen = deduplicate_by_link(market, "first")
    splits = np.select(
        [first_seen.age >= 20, first_seen.age >= 11], ["train", "test"], "open"
    )
    assert list(result.row_role) == list(splits) and result.risk.between(0, 1).all()
    assert list(result.gone) == list(
        np.where(splits == "open", None, first_seen.ran_on <= 7)
    )
    test = result[splits == "test"]
    positive_scores, negative_scores = (
        test.risk[test.gone == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert read_model_metrics(spark, tmp_path, "risk_quality")[
        "test_auc"
    ] == pytest.approx(auc)


def test_saved_model_includes_all_host_effects_and_reproduces_risks(spark, tmp_path):
    """Of 40 synthetic hosts, only the smallest has all its listings delisted within a week."""
    listings = [flat(f"https://{n % 39}.example/{n}") for n in range(39 * 20)]
    listings += [{**listing, "run_date": day(25)} for listing in listings[: 39 * 16]]
    listings += [flat(f"https://rare.example/{n}") for n in range(12)]
    listings += [
        flat(f"https://{host}.example/new", run_date=day(25))
        for host in ("rare", "unseen")
    ]
    data_dir = write_tables(tmp_path, listings=listings)
    risks = index_by_link(delisting_risk(spark, data_dir, data_dir)).risk
    host_effects = dict(
        to_tuples(Table(spark, f"{data_dir}/risk_hosts").read(delisting.HOST_SCHEMA))
    )
    model = Table(spark, f"{data_dir}/risk_model").read(delisting.MODEL_SCHEMA).first()
    assert len(host_effects) == 40 and risks["https://rare.example/new"] > 0.8
    base_logit = model.intercept + model.weights[
        model.signals.index("log_area")
    ] * math.log(70)
    for host in ("rare.example", "unseen.example"):
        expected = 1 / (1 + math.exp(-base_logit - host_effects.get(host, 0)))
        assert risks[f"https://{host}/new"] == pytest.approx(expected)
    assert risks["https://unseen.example/new"] == pytest.approx(0.21, abs=0.03)


def test_calibration_recovers_predictive_features(spark, tmp_path):
    """In this synthetic data, only a good view and the keyword 'remate' predict early delisting."""
    rng = random.Random(10)
    listings = [flat("last", run_date=day(25))]
    for n in range(3000):
        has_view = rng.random() < 0.5
        is_auction = rng.random() < 0.3
        listing = flat(str(n), rng.uniform(4e6, 6e6), run_date=day(rng.choice([0, 10])))
        listing.update(
            vista="si" if has_view else "no",
            title="Remate" * is_auction,
            parqueaderos=n % 3,
        )
        stays_listed = rng.random() > 1 / (
            1 + math.exp(1.5 - 2 * has_view - 2 * is_auction)
        )
        listings += [listing, *[{**listing, "run_date": day(24)}] * stays_listed]
    data_dir = write_tables(tmp_path, listings=listings)
    result = calibrate_score_weights(spark, data_dir, data_dir)
    weights = dict(to_tuples(result.select("term", "learned_weight")))
    assert sum(weights.values()) == pytest.approx(100) and min(weights.values()) >= 0
    assert weights["vista_confirmada"] > 35 and weights["remate"] > 35
    metrics = read_model_metrics(spark, data_dir, "score_quality")
    assert metrics["learned_auc"] > 0.75 > 0.6 > metrics["current_auc"]


@pytest.mark.parametrize(
    "job, column",
    [
        (impute_fees, "predicted_fee"),
        (predict_locality, "predicted_locality"),
        (delisting_risk, "risk"),
        (calibrate_score_weights, "learned_weight"),
    ],
)
def test_predictions_are_null_without_training_rows(spark, tmp_path, job, column):
    input_dir = write_tables(tmp_path, listings=[flat("a", administracion=300_000)])
    assert set(to_tuples(job(spark, input_dir).select(column))) == {(None,)}


def test_risk_is_valid_probability_with_single_class_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, listings=[flat("a"), flat("b", run_date=day(25))]
    )
    assert index_by_link(delisting_risk(spark, input_dir)).risk.between(0.5, 1).all()
