from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from lotwise.llm.jobs import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from lotwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lotwise.llm.sketches import similarity_sketches
from tests.llm.support import sort_rows, corpus, random_words, split_words
from tests.support import sample_folder


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    member_ids = [{rows[i][0] for i in group} - {None} for group in groups]
    min_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_edge_cases() -> list[tuple]:
    rng = random.Random(1)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            random_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    passage, base, chain, long_doc = (
        random_words(rng, length) for length in (60, 120, 400, 60_000)
    )
    # A shared passage with distinct suffixes, giving similarities near the threshold,
    # and variants of a base text that is not itself in the corpus.
    word_lists = [passage + random_words(rng, rng.randint(5, 25)) for _ in range(90)]
    word_lists += [mutate_words(base, rng.randint(1, 4)) for _ in range(90)]
    word_lists += [chain[start : start + 60] for start in range(0, 340, 7)]
    word_lists += [
        long_doc,
        mutate_words(long_doc, 100),
        long_doc[:30_000] + random_words(rng, 30_000),
    ]
    # Pairs exactly at the Jaccard similarity threshold and just below it.
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    word_lists += [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
    ]
    texts = [" ".join(words) for words in word_lists] + [
        "the very same text again and again"
    ] * 80
    texts += [
        "a b",
        "A\tb ",
        "a b c",
        "É",
        "é",
        "b a",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    texts += [None, None, "", " \n"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + [
        rows[0],
        (5, "another text"),
        (None, "a b"),
        (None, "no id"),
        (-1, "a b c"),
    ]


def test_groups_match_brute_force_pairwise_comparison(spark):
    rows = make_edge_cases()
    assert sort_rows(find_near_duplicates(corpus(spark, rows)).collect()) == sort_rows(
        brute_force(rows)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(2), 50))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (2, text + " more"),
        (2, "other"),
    ]
    docs = corpus(spark, rows + [(None, text), (7, None), (8, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, text + " more"), (2, "other"), (7, None), (8, None)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_fill_every_coordinate_and_estimate_jaccard_similarity(union):
    n_pairs, overlap = 300, union * 3 // 4
    elements = np.arange(n_pairs * union, dtype=np.uint64).reshape(n_pairs, union)
    full_sketches = similarity_sketches(elements.ravel(), np.full(n_pairs, union), 128)
    subset_sketches = similarity_sketches(
        elements[:, :overlap].ravel(), np.full(n_pairs, overlap), 128
    )
    assert (full_sketches >> 48 < 256).all() and (subset_sketches >> 48 < 256).all()
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.1 * (0.75 * 0.25 / 128) ** 0.5


def test_job_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert sort_rows(near_duplicate_groups(spark, folder).collect()) == sort_rows(
        expected
    )
