from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col

from lotwise.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    from_hex,
    estimate_similarity,
    to_hex,
    update,
)
from tests.llm.support import (
    sort_rows,
    corpus,
    random_words,
    has_python_udf,
    spark_hash,
)

ZERO_BITS = "0" * 1024


def paragraphs(rng: random.Random, count: int) -> list[str]:
    return [" ".join(random_words(rng, 20)) for _ in range(count)]


def test_lane_sums_match_reference_implementation(spark):
    rng = random.Random(9)
    texts = ["\n".join(paragraphs(rng, count) * 2) + "\n\né🙂" for count in range(6)]
    expected = []
    for text in texts:
        lanes = [0] * 128
        for paragraph in filter(None, text.encode().split(b"\n")):
            digest = hashlib.sha256(paragraph).digest()
            weight = math.ceil(len(paragraph) ** 0.5)
            for lane in range(128):
                lane_hash = spark_hash(lane, digest)
                lanes[lane] += (
                    lane_hash if lane < 64 else weight if lane_hash & 2 else -weight
                )
        expected.append("".join(f"{total % 2**32:08x}" for total in lanes))
    actual = fingerprint_documents(corpus(spark, enumerate(texts))).collect()
    assert sort_rows(actual) == list(enumerate(expected))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(1)
    lines = ["a", "b", "a b", "A", "a ", "", "é🙂"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 4))) for _ in range(300)]
    result_df = fingerprint_documents(corpus(spark, enumerate(texts)))
    fingerprints = dict(result_df.collect())
    multisets = [
        frozenset(Counter(filter(None, text.split("\n"))).items()) for text in texts
    ]
    pairs = {
        (multiset, fingerprints[doc_id]) for doc_id, multiset in enumerate(multisets)
    }
    assert (
        len(pairs)
        == len(set(multisets))
        == len(set(fingerprints.values()))
        < len(set(texts))
    )
    assert not has_python_udf(result_df)


def test_incremental_update_matches_full_recompute(spark):
    rng = random.Random(2)
    rows = []
    for doc_id in range(20):
        unchanged, removed, added = (
            paragraphs(rng, rng.randint(0, 4)) for _ in range(3)
        )
        rows.append(
            (
                doc_id,
                *map(
                    "\n".join, (unchanged + removed, removed, added, added + unchanged)
                ),
            )
        )
    edits_df = corpus(spark, rows, "goes string, comes string, after string")
    stored_df = edits_df.withColumn("stored", to_hex(fingerprint(col("text"))))
    updated = update(from_hex(col("stored")), col("goes"), col("comes"))
    assert stored_df.filter(updated == fingerprint(col("after"))).count() == 20


@pytest.mark.parametrize("shared", [0, 100, 200])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    rng = random.Random(shared)
    rows = []
    for doc_id in range(15):
        original = paragraphs(rng, 300)
        modified = original[:shared] + paragraphs(rng, 300 - shared)
        rows.append((doc_id, "\n".join(original), "\n".join(modified)))
    fingerprints_df = corpus(spark, rows, "other string").select(
        fingerprint(col("text")).alias("a"), fingerprint(col("other")).alias("b")
    )
    scores = [
        score
        for (score,) in fingerprints_df.select(
            estimate_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert all(0 <= score < 1 for score in scores)
    assert mean(scores) == pytest.approx(shared / 300, abs=0.1)


def test_empty_texts_are_similar_only_to_each_other(spark):
    rows = [(1, None, ""), (2, "", "a"), (3, "a\nb", "b\n\na")]
    similarity = estimate_similarity(
        fingerprint(col("text")), fingerprint(col("other"))
    )
    result_df = corpus(spark, rows, "other string").select("doc_id", similarity)
    assert sort_rows(result_df.collect()) == [(1, 1.0), (2, 0.0), (3, 1.0)]


def test_handles_null_duplicate_and_very_long_rows(spark):
    long_text = "line\n" * 2**16
    rows = [
        (1, None),
        (None, ""),
        (2, "a"),
        (2, "a"),
        (3, long_text),
        (4, long_text + "end"),
    ]
    actual = fingerprint_documents(corpus(spark, rows)).collect()
    by_id = dict(actual)
    assert len(actual) == 6 and by_id[1] == by_id[None] == ZERO_BITS
    assert len({ZERO_BITS, by_id[2], by_id[3], by_id[4]}) == 4
    assert fingerprint_documents(corpus(spark, [])).collect() == []


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    rows = [
        (1, "a\nb", "x"),
        (2, "c", "x"),
        (2, "c", "x"),
        (3, None, "y"),
        (4, "d", None),
    ]
    docs_df = corpus(spark, rows, "source string")
    by_source = dict(fingerprint_groups(docs_df, col("source")).collect())
    concatenated = dict(
        fingerprint_documents(corpus(spark, [(1, "c\nb\nc\na"), (2, "d")])).collect()
    )
    assert by_source == {"x": concatenated[1], "y": ZERO_BITS, None: concatenated[2]}
