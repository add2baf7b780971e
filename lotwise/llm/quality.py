"""Document quality scoring with a k-nearest neighbours (k-NN) classifier.

Features cover a text's words, character shapes (case, digits, punctuation, line breaks) and
repetition. Latent semantic analysis (LSA) reduces them to a low-dimensional embedding. The labelled
embeddings are broadcast, and documents are compared against all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from lotwise.llm.batches import (
    hash_byte_ngrams,
    hash_rows,
    hash_words,
    offsets,
    iter_chunk_slices,
)
from lotwise.llm.corpus import broadcast_model, doc_id
from lotwise.runtime import materialize

WORD_BITS = 11
SHAPE_BITS = 10
REPETITION_TERMS = 7
N_TERMS = 2**WORD_BITS + 2**SHAPE_BITS + REPETITION_TERMS
BLOCK_ROWS = 64

_TERM_DTYPE = np.dtype([("slot", np.uint16), ("weight", np.float32)])
# Cosine similarities within this tolerance are ties, as float32 cannot reliably distinguish them.
_TIE_TOLERANCE = 1e-6


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return (
        ord("A")
        if character.isupper()
        else ord("0") if character.isdigit() else max(byte, 1)
    )


_SHAPE_TABLE = bytes(map(_byte_shape, range(256)))


@dataclass(frozen=True)
class QualityClassifier:
    """k-NN model with an LSA ``projection``, unit-vector ``examples`` and their ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised embedding of each text, or a zero vector if it has no words."""
        return _embed(_extract_terms(texts), self.projection)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score each full text as the cosine-weighted mean label of its nearest neighbours.

        All examples tied with the k-th neighbour are included. A text with no similar examples,
        such as a null or blank one, gets the overall mean label, or 0.5 if there are no labels.
        """
        if not len(self.labels) or not len(texts):
            return np.full(len(texts), 0.5)
        blocks = np.split(self.embed(texts), range(BLOCK_ROWS, len(texts), BLOCK_ROWS))
        return np.concatenate([self._vote(block) for block in blocks])

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Apply :meth:`score_texts` to a column. Scores are in [0, 1], and higher favours label 1."""
        classifier_broadcast = broadcast_model(spark, self)

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(classifier_broadcast.value.score_texts(texts))

        return score_quality(text)

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = -min(self.neighbours, len(self.labels))
        cutoff = np.maximum(
            np.partition(similarities, kth)[:, [kth]] - _TIE_TOLERANCE, 0
        )
        row_idx, example_idx = np.divmod(
            np.flatnonzero(similarities > cutoff), len(self.labels)
        )
        weights = similarities[row_idx, example_idx].astype(np.float64)
        votes = np.bincount(row_idx, weights * self.labels[example_idx], len(vectors))
        totals = np.bincount(row_idx, weights, len(vectors))
        return np.divide(
            votes, totals, np.full(len(vectors), self.labels.mean()), where=totals > 0
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 64,
    neighbours: int = 9,
) -> QualityClassifier:
    """Fit a classifier on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by id hash, which bounds both training cost and
    broadcast size. Null labels, unmatched labels and blank texts are excluded. Multiple labels for
    an id are averaged, and only one text is used for an id that has several.
    """
    valid_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("quality").alias("label"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    # Downsample first so the final sort handles only slightly more labels than the limit.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = valid_labels.filter(
        sample_key * valid_labels.count() <= 1.25 * max_examples + 20
    )
    sampled = sampled.orderBy(sample_key, "doc_id").limit(max_examples)

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [terms.tobytes() for terms in _extract_terms(texts)], pa.binary()
        )

    training_df = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
    )
    rows = sorted(row for row in training_df.collect() if row.terms)
    terms = [np.frombuffer(row.terms, _TERM_DTYPE) for row in rows]
    projection = _fit_latent_axes(terms, dimensions)
    training_labels = np.array([row.label for row in rows])
    return QualityClassifier(
        projection, _embed(terms, projection), training_labels, neighbours
    )


def _fit_latent_axes(
    terms: Sequence[np.ndarray], dimensions: int, n_iter: int = 3
) -> np.ndarray:
    """Compute the top singular vectors of the IDF-weighted terms by randomised subspace iteration."""
    doc_freq = np.zeros(N_TERMS)
    for doc_terms in terms:
        doc_freq[doc_terms["slot"]] += 1
    idf = (1 + np.log((1 + len(terms)) / (1 + doc_freq))).astype(np.float32)
    subspace = np.random.default_rng(0).standard_normal(
        (N_TERMS, dimensions + 8), np.float32
    )
    for _ in range(n_iter):
        basis = np.linalg.qr(subspace).Q
        subspace = np.zeros_like(basis)
        for block in batched(terms, BLOCK_ROWS):
            tfidf = _to_dense_matrix(block) * idf
            subspace += tfidf.T @ (tfidf @ basis)
    eigenvectors = np.linalg.eigh(basis.T @ subspace).eigenvectors[:, ::-1]
    return idf[:, None] * (basis @ eigenvectors[:, : min(dimensions, len(terms))])


def _embed(terms: Iterable[np.ndarray], projection: np.ndarray) -> np.ndarray:
    blocks = [
        _to_dense_matrix(block) @ projection for block in batched(terms, BLOCK_ROWS)
    ]
    vectors = np.concatenate([projection[:0], *blocks])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _to_dense_matrix(terms: Sequence[np.ndarray]) -> np.ndarray:
    matrix = np.zeros((len(terms), N_TERMS), np.float32)
    for row, doc_terms in zip(matrix, terms):
        row[doc_terms["slot"]] = doc_terms["weight"]
    return matrix


def _extract_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's sparse terms, weighted by sqrt(relative frequency in the feature group)."""
    for chunk in iter_chunk_slices(texts):
        hashes, n_words = hash_words(texts[chunk])
        encoded = texts[chunk].cast(pa.large_binary()).to_pylist()
        for text, words in zip(encoded, np.split(hashes, offsets(n_words)[1:-1])):
            if not len(words):
                yield np.empty(0, _TERM_DTYPE)
                continue
            feature_groups = (
                _count_words(words),
                _count_shapes(text),
                _count_repetitions(words),
            )
            term_freq = np.concatenate(
                [counts / counts.sum() for counts in feature_groups]
            )
            indices = np.flatnonzero(term_freq > 0)
            terms = np.empty(len(indices), _TERM_DTYPE)
            terms["slot"], terms["weight"] = indices, np.sqrt(term_freq[indices])
            yield terms


def _count_words(words: np.ndarray) -> np.ndarray:
    return np.bincount((words >> 64 - WORD_BITS).view(np.int64), minlength=2**WORD_BITS)


def _count_shapes(text: bytes) -> np.ndarray:
    """Count hashed character shape n-grams, where ``Price: 250 EUR!!`` becomes ``Aa: 0 A!!``."""
    shapes = np.frombuffer(text.translate(_SHAPE_TABLE), np.uint8)
    is_alnum = (shapes == ord("a")) | (shapes == ord("A")) | (shapes == ord("0"))
    collapsed = shapes[~is_alnum | np.append(shapes[:-1] != shapes[1:], True)]
    return np.bincount(
        hash_byte_ngrams(collapsed, 3, SHAPE_BITS), minlength=2**SHAPE_BITS
    )


def _count_repetitions(words: np.ndarray) -> np.ndarray:
    """Count word repeats at lags 1 to 3, then distinct and duplicate unigrams and trigrams."""
    counts = [np.count_nonzero(words[lag:] == words[:-lag]) for lag in (1, 2, 3)]
    for ngrams in (words, hash_rows([words[:-2], words[1:-1], words[2:]])):
        sorted_ngrams = np.sort(ngrams)
        n_duplicates = np.count_nonzero(sorted_ngrams[1:] == sorted_ngrams[:-1])
        counts += [len(ngrams) - n_duplicates, n_duplicates]
    return np.array(counts)
