"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed letter n-grams. An SVM
that only has to separate Danish from Norwegian can concentrate its weights on the few n-grams in
which they differ.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    xxhash64,
)

from lotwise.llm.batches import hash_byte_ngrams
from lotwise.llm.corpus import broadcast_model
from lotwise.operators.ordering import top_per_key
from lotwise.runtime import materialize, literal_frame

UNDETERMINED = "und"
# Groups of related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4
# Maximum weights in the broadcast model (256 MiB). Above 2,048 SVMs, each gets fewer feature bits.
MODEL_WEIGHTS = 1 << 26
# Minimum cosine similarity of n-gram profiles for two unlisted labels to count as related.
FAMILY_SIMILARITY_THRESHOLD = 0.6

_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_CHUNK_BYTES = 1 << 20
_PROFILE_BITS = 12
_TARGET_FAMILY_COUNT = 16
_EXCERPT_WORDS = (1, 2, 4, 8)
# Slope of the logistic function that maps a margin to a score: a margin of 1 gives 0.98.
_STEEPNESS = 4.0

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier with one ``weights`` column per class pair; positive margins favour the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def winner(self, features: Features) -> tuple[str, float]:
        """Return the class with most votes and a score from its minimum margin, the tie-breaker."""
        indices, values = features
        votes = dict.fromkeys(self.classes, 0)
        min_margins = dict.fromkeys(self.classes, math.inf)
        margins = (values @ self.weights.take(indices, axis=0)).tolist()
        for pair, margin in zip(combinations(self.classes, 2), margins):
            for label, signed_margin in zip(pair, (margin, -margin)):
                votes[label] += signed_margin > 0
                min_margins[label] = min(min_margins[label], signed_margin)
        best_label = max(
            self.classes, key=lambda label: (votes[label], min_margins[label])
        )
        return best_label, (1 + math.tanh(_STEEPNESS * min_margins[best_label] / 2)) / 2


@dataclass(frozen=True)
class LanguageIdentifier:
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, text: str | None) -> tuple[str, float, str | None]:
        """Return the language, a score from 0 to 1 and the language family of the full text.

        Returns ``und`` with score 0 and no family if the text is null or has no letters, or if the
        model is empty. Exact ties between classes are broken by name.
        """
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, None
        features = _extract_features(text, len(self.families.weights).bit_length() - 1)
        family, family_score = self.families.winner(features)
        language, score = self.languages[family].winner(features)
        return language, family_score * score, family

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Apply :meth:`identify` to a column, giving a struct of ``lang``, ``score``, ``family``."""
        model_broadcast = broadcast_model(spark, self)
        result_type = pa.struct(
            {"lang": pa.string(), "score": pa.float64(), "family": pa.string()}
        )

        @arrow_udf("lang string, score double, family string")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [model_broadcast.value.identify(text.as_py()) for text in texts],
                result_type,
            )

        return identify_language(text)


def fit_language_identifier(
    labelled_df: DataFrame,
    examples_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

    Samples at most ``examples_per_language`` distinct texts per language, by hash. Each SVM is
    trained in its own task, on at most that many texts per class. ``cost`` is the SVM's C
    parameter, which trades off training error against margin width.

    A label belongs to the family that lists it, or lists its code without a suffix such as ``-BR``
    or ``_Latn``. All remaining labels, however many, are clustered by text similarity.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(text_counts_df.collect())
    sample_df = _sample_per_language(labelled_df, text_counts, examples_per_language)
    family_lookup = {
        language: name for name, members in families.items() for language in members
    }
    family_by_label = {
        label: family_lookup.get(label, family_lookup.get(re.split("[-_]", label)[0]))
        for label in text_counts
    }
    if unlisted := [label for label in text_counts if family_by_label[label] is None]:
        sample_df = materialize(sample_df)
        family_by_label |= _cluster_by_similarity(
            _build_language_profiles(sample_df.filter(col("lang").isin(unlisted)))
        )
    members: dict[str, list[str]] = defaultdict(list)
    for family, language in sorted(zip(family_by_label.values(), family_by_label)):
        members[family].append(language)

    # Each pair holds the two classes of one SVM: two whole families, or two languages of a family.
    pair_groups = [list(combinations(members.values(), 2))] + [
        [([first], [second]) for first, second in combinations(languages, 2)]
        for languages in members.values()
    ]
    class_pairs = [pair for class_pairs in pair_groups for pair in class_pairs]
    bits = min(
        FEATURE_BITS, (MODEL_WEIGHTS // max(len(class_pairs), 1)).bit_length() - 1
    )
    weights = np.zeros((1 << bits, len(class_pairs)), np.float32)
    if class_pairs:
        assignments_df = literal_frame(
            spark,
            (
                (
                    svm_id,
                    sign,
                    language,
                    math.ceil(examples_per_language / len(class_languages)),
                )
                for svm_id, pair in enumerate(class_pairs)
                for sign, class_languages in zip((1, -1), pair)
                for language in class_languages
            ),
            "machine int, sign int, lang string, places int",
        )
        feature_schema = "lang string, place int, cut int, slots binary, values binary"
        svms_df = (
            sample_df.mapInArrow(partial(_featurize_batches, bits=bits), feature_schema)
            .join(broadcast(assignments_df), "lang")
            .filter(col("place") <= col("places"))
            .groupBy("machine")
            .applyInArrow(
                lambda examples: _train_linear_svm(examples, bits, cost),
                "machine int, weights binary",
            )
        )
        for svm_index, weight_bytes in svms_df.collect():
            weights[:, svm_index] = np.frombuffer(weight_bytes, np.float32)
    group_ends = np.cumsum([len(class_pairs) for class_pairs in pair_groups])
    family_weights, *language_weights = map(
        np.ascontiguousarray, np.split(weights, group_ends[:-1], axis=1)
    )
    return LanguageIdentifier(
        OneVsOneClassifier(tuple(members), family_weights),
        {
            name: OneVsOneClassifier(tuple(members[name]), matrix)
            for name, matrix in zip(members, language_weights)
        },
    )


def _sample_per_language(
    labelled_df: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample distinct texts per language, downsampling by hash before the shuffle."""
    rates_df = literal_frame(
        labelled_df.sparkSession,
        (
            (language, (1.25 * sample_size + 20) / n_texts)
            for language, n_texts in text_counts.items()
        ),
        "lang string, rate double",
    )
    downsampled_df = (
        labelled_df.join(broadcast(rates_df), "lang")
        .withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .filter(col("draw") <= col("rate"))
        .dropDuplicates(["lang", "draw"])
    )
    sample_df = top_per_key(downsampled_df, ["lang"], ["draw"], sample_size, "place")
    return sample_df.select("lang", "place", "text")


def _build_language_profiles(sample_df: DataFrame) -> dict[str, np.ndarray]:
    """Return each language's summed feature vector, mean-centred and L2-normalised."""

    def build_profile(texts: pa.Table) -> pa.Table:
        total = np.zeros(1 << _PROFILE_BITS, np.float32)
        for text in texts.sort_by("place")["text"]:
            indices, values = _extract_features(text.as_py(), _PROFILE_BITS)
            total[indices] += values
        total -= total.mean()
        unit_vector = total / np.linalg.norm(total)
        return pa.table({"lang": texts["lang"][:1], "profile": [unit_vector.tobytes()]})

    rows = (
        sample_df.groupBy("lang")
        .applyInArrow(build_profile, "lang string, profile binary")
        .collect()
    )
    return {
        language: np.frombuffer(profile_bytes, np.float32)
        for language, profile_bytes in sorted(rows)
    }


def _cluster_by_similarity(profiles: Mapping[str, np.ndarray]) -> dict[str, str]:
    """Map each label to a family, named after the member that sorts first.

    Uses single-linkage clustering, merging until similarity is below the threshold and the target
    family count is reached. For n labels, a family size near the cube root of 2n minimises the
    number of SVMs, so families are capped slightly above that.
    """
    labels = list(profiles)
    vectors = np.array(list(profiles.values()))
    max_family_size = math.ceil(math.cbrt(2 * len(labels))) + 2
    n_families = len(labels)
    left_indices, right_indices = np.triu_indices(len(labels), 1)
    similarities = (vectors @ vectors.T)[left_indices, right_indices]
    family_by_label = {label: [label] for label in labels}
    for pair_index in np.argsort(-similarities, kind="stable"):
        if (
            similarities[pair_index] < FAMILY_SIMILARITY_THRESHOLD
            and n_families <= _TARGET_FAMILY_COUNT
        ):
            break
        left = family_by_label[labels[left_indices[pair_index]]]
        right = family_by_label[labels[right_indices[pair_index]]]
        if left is not right and len(merged := left + right) <= max_family_size:
            family_by_label |= dict.fromkeys(merged, merged)
            n_families -= 1
    return {label: min(family) for label, family in family_by_label.items()}


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Featurize each full text and short excerpts of it, so the SVMs also handle short inputs."""
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            text = row.pop("text")
            words = text.split()
            excerpts = [
                " ".join(words[len(words) * i // len(_EXCERPT_WORDS) :][:length])
                for i, length in enumerate(_EXCERPT_WORDS)
            ]
            for segment_index, segment in enumerate([text, *excerpts]):
                indices, values = _extract_features(segment, bits)
                serialized = {
                    "slots": indices.astype(np.uint16).tobytes(),
                    "values": values.tobytes(),
                }
                examples.append({**row, "cut": segment_index, **serialized})
        key_types = {"lang": batch["lang"].type, "place": pa.int32(), "cut": pa.int32()}
        schema = pa.schema({**key_types, "slots": pa.binary(), "values": pa.binary()})
        yield pa.RecordBatch.from_pylist(examples, schema)


def _train_linear_svm(
    examples: pa.Table, bits: int, cost: float, max_epochs: int = 30
) -> pa.Table:
    """Train a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "place", "cut")]
    )
    signs = examples["sign"].to_pylist()
    indices = [np.frombuffer(cell.as_buffer(), np.uint16) for cell in examples["slots"]]
    values = [
        np.frombuffer(cell.as_buffer(), np.float32) for cell in examples["values"]
    ]
    weights = np.zeros(1 << bits, np.float32)
    duals = [0.0] * len(signs)
    ridge, rng = 0.5 / cost, np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(signs)).tolist():
            gradient = (
                signs[i] * float(weights.take(indices[i]) @ values[i])
                - 1
                + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices[i]] += step * signs[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _extract_features(text: str, bits: int) -> Features:
    """Return a sparse unit vector of the square roots of hashed byte n-gram frequencies."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACE), np.uint8
    )
    is_space = data == 32
    data = data[np.append(~(is_space[:-1] & is_space[1:]), True)]

    def count_ngrams(start: int, end: int) -> np.ndarray:
        hashes = hash_byte_ngrams(data[start:end], MAX_NGRAM_LENGTH, bits)
        return np.bincount(hashes, minlength=1 << bits)

    counts = count_ngrams(0, _CHUNK_BYTES)
    for boundary in range(_CHUNK_BYTES, len(data), _CHUNK_BYTES):
        # Overlap chunks to include n-grams that cross the boundary; subtract those counted twice.
        overlap_start = boundary - MAX_NGRAM_LENGTH + 1
        counts += count_ngrams(overlap_start, boundary + _CHUNK_BYTES) - count_ngrams(
            overlap_start, boundary
        )
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(counts / counts.sum())
