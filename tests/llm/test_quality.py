from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotwise.llm.jobs import document_quality, quality_score
from lotwise.llm.quality import _to_dense_matrix, _extract_terms, fit_quality_classifier
from lotwise.runtime import literal_frame
from tests.llm.support import corpus, random_words
from tests.support import sample_folder


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, quality int")


def generate_text(rng: random.Random, is_high_quality: bool) -> str:
    """Generate synthetic prose, either clean or corrupted in one of three ways."""
    words = random_words(rng, rng.randint(20, 80), 300)
    corrupted = ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 30)]
    return " ".join(words) + "." if is_high_quality else rng.choice(corrupted)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    docs = [(n, generate_text(rng, n % 4 > 0)) for n in range(200)] + [
        (200, None),
        (201, " "),
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(202)] + [
        (1, 1),
        (2, None),
        (999, 0),
        (None, 0),
    ]
    return fit_quality_classifier(
        corpus(spark, docs + docs[:5]), labels(spark, label_rows)
    )


def test_training_ignores_blank_texts_and_null_unmatched_or_duplicate_labels(
    classifier,
):
    assert len(classifier.labels) == 200 and classifier.labels.mean() == 0.75


def test_scores_match_brute_force_weighted_knn(classifier):
    rng = random.Random(2)
    texts = pa.array(
        [generate_text(rng, True) + generate_text(rng, False) for _ in range(300)]
    )
    expected = []
    for vector in classifier.embed(texts):
        similarities = classifier.examples.astype(float) @ vector
        is_neighbour = (
            similarities >= np.sort(similarities)[-classifier.neighbours] - 1e-6
        )
        expected.append(
            np.average(
                classifier.labels[is_neighbour], weights=similarities[is_neighbour]
            )
        )
    assert classifier.score_texts(texts) == pytest.approx(expected, abs=1e-4)
    assert any(0 < score < 1 for score in expected)


def test_embedding_cosine_similarities_match_exact_svd(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, n % 2 > 0) for n in range(60)]
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    model = fit_quality_classifier(
        corpus(spark, enumerate(texts)), labels_df, dimensions=32
    )
    terms = _to_dense_matrix(list(_extract_terms(pa.array(texts)))).astype(float)
    tfidf = terms * (1 + np.log(41 / (1 + np.count_nonzero(terms[:40], axis=0))))
    expected = tfidf @ np.linalg.svd(tfidf[:40], full_matrices=False).Vh[:32].T
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    vectors = model.embed(pa.array(texts))
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-3)


def test_scores_blank_long_and_duplicate_rows(spark, classifier):
    rng = random.Random(3)
    clean_text = generate_text(rng, True)
    long_noisy_text = generate_text(rng, True) + "!! ".join(random_words(rng, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, long_noisy_text.upper()),
    ]
    scored_df = corpus(spark, rows).select(classifier.score(spark, col("text")))
    assert sorted(score for (score,) in scored_df.collect()) == [0, 0.75, 0.75, 1, 1]


def test_includes_tied_neighbours_and_averages_conflicting_labels(spark):
    docs = corpus(spark, [(n, "the same text") for n in range(4)])
    labels_df = labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0), (3, 1)])
    classifier = fit_quality_classifier(docs, labels_df, neighbours=1)
    assert classifier.score_texts(pa.array(["the same text"])) == pytest.approx(
        [1.5 / 4]
    )


def test_training_sample_is_capped_and_can_be_empty(spark):
    docs = corpus(spark, [(n, f"text {n}") for n in range(100)])
    labels_df = labels(spark, [(n, 1) for n in range(100)])
    assert len(fit_quality_classifier(docs, labels_df, max_examples=7).labels) == 7
    untrained_model = fit_quality_classifier(corpus(spark, []), labels_df)
    assert untrained_model.score_texts(pa.array(["text"])).tolist() == [0.5]


def test_held_out_labels_are_excluded_from_training(spark):
    docs = corpus(spark, [(n, f"text {n}") for n in range(50)])
    labels_df = labels(
        spark, [(n, int(zlib.crc32(str(n).encode()) % 5 > 0)) for n in range(50)]
    )
    assert {
        score for (score,) in docs.select(quality_score(docs, labels_df)).collect()
    } == {1.0}


def test_held_out_accuracy_meets_threshold(spark):
    folder = sample_folder("sf0.01")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (
        document_quality(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 50
        and sum(row.predicted == row.quality for row in rows) / len(rows) >= 0.95
    )
