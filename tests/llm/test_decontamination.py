from __future__ import annotations

import random
import re
from collections import defaultdict
from unittest.mock import patch

import pytest

from lotwise.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from lotwise.llm.jobs import benchmark_overlaps
from lotwise.operators.groups import join_evenly
from lotwise.runtime import literal_frame
from tests.llm.support import sort_rows, corpus, random_words
from tests.support import sample_folder

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(20))

# Synthetic boilerplate prompts. Only the last is long enough to count as an overlap on its own.
PROMPTS = [[f"p{length}x{i}" for i in range(length)] for length in (8, 12, 20)]


def benchmark(spark, rows):
    return literal_frame(spark, rows, "item_id bigint, text string")


def brute_force(doc: list[str], item: list[str]) -> tuple | None:
    """Compute the expected overlap by checking every window at every offset."""
    matches_by_offset = defaultdict(list)
    covered = set()
    for doc_pos, doc_word in enumerate(doc):
        for item_pos, item_word in enumerate(item):
            if doc_word == item_word:
                matches_by_offset[doc_pos - item_pos].append(doc_pos)
    for offset, positions in matches_by_offset.items():
        for start in positions:
            window = [
                (pos, pos - offset) for pos in positions if start <= pos < start + 16
            ]
            if len(window) / min(16, len(item)) >= 13 / 16:
                covered.update(window)
    if not covered:
        return None
    return (
        len({item_pos for _, item_pos in covered}),
        len(item),
        min(covered)[0],
        max(covered)[0],
    )


@pytest.mark.parametrize("broadcast_seeds", [10**6, 200])
def test_seeded_overlap_search_matches_brute_force(spark, broadcast_seeds):
    rng = random.Random(1)
    items = [random_words(rng, length, 40) for length in (*range(2, 17), 30, 50)] + [
        ["once"]
    ]
    items.append(["again"] * 15)
    docs = []
    for _ in range(250):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        excerpt = item[rng.choice([0, 0, 1, 4]) :][: rng.choice([13, 16, 99])]
        excerpt = [word if rng.random() > noise_rate else "other" for word in excerpt]
        docs.append(
            random_words(rng, rng.choice([0, 3, 245]), 40)
            + excerpt
            + random_words(rng, rng.randint(0, 3))
        )
    overlaps_df = find_overlaps(
        corpus(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
        broadcast_seeds=broadcast_seeds,
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlap := brute_force(doc, item))
    ]
    assert (
        sort_rows(overlaps_df.collect()) == sort_rows(expected)
        and 60 < len(expected) < 200
    )


def test_overlaps_with_boilerplate_prompts_match_brute_force(spark):
    rng = random.Random(2)
    items = [
        random_words(rng, rng.choice([0, 0, 2]), 30)
        + prompt
        + random_words(rng, rng.choice([1, 4, 9, 20]), 30)
        for prompt in PROMPTS
        for _ in range(60)
    ]
    docs = []
    for _ in range(120):
        excerpt, noise_rate = rng.choice(items)[rng.choice([0, 0, 3, 9]) :], rng.choice(
            [0, 0.15, 0.3]
        )
        docs.append(
            [word if rng.random() > noise_rate else "other" for word in excerpt]
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlap := brute_force(doc, item))
    ]
    tables = (
        corpus(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert sort_rows(find_overlaps(*tables).collect()) == sort_rows(expected)
    for min_words in (5, 12, 22):
        dropped_ids = {
            doc_id for doc_id, _, n_matched, *_ in expected if n_matched >= min_words
        }
        clean_rows = drop_contaminated(*tables, min_words=min_words).collect()
        assert (
            dropped_ids
            and clean_rows
            and {row.doc_id for row in clean_rows} == set(range(120)) - dropped_ids
        )


@pytest.mark.parametrize(
    "operator, quoted, n_rows", [(find_overlaps, 9, 1), (drop_contaminated, 20, 100)]
)
def test_boilerplate_prompt_does_not_cause_join_explosion(
    spark, operator, quoted, n_rows
):
    rng = random.Random(3)
    prompts = PROMPTS[::2] * 100
    items = [" ".join(prompt + random_words(rng, 20)) for prompt in prompts]
    docs = [
        " ".join(prompt[:quoted] + random_words(rng, 20)) for prompt in prompts
    ] + items[:1]
    with patch("lotwise.llm.decontamination.materialize_phase", lambda phase: phase()):
        with patch(
            "lotwise.llm.decontamination.join_evenly", wraps=join_evenly
        ) as join_spy:
            result_df = operator(
                corpus(spark, enumerate(docs)), benchmark(spark, enumerate(items))
            )
    candidates_df = join_evenly(*join_spy.call_args.args, **join_spy.call_args.kwargs)
    assert result_df.count() == n_rows
    # 20,100 document-item pairs share a prompt.
    assert candidates_df.select("key", "item").distinct().count() < 1000


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))
    exact_rule = OverlapRule(window=13, matches=13, masks=("1" * 13,))
    assert (exact_rule.masks_for(99), exact_rule.masks_for(3)) == (
        exact_rule.masks,
        ("111",),
    )


def test_handles_short_items_and_languages_without_spaces(spark):
    chinese = "一列火车每小时行驶六十公里，请问它从甲地到乙地一共需要多少个小时？"
    twelve_words = "which planet of the solar system has the largest number of moons"
    items_df = benchmark(
        spark,
        enumerate([chinese, "Who wrote the first dictionary?", twelve_words, "Yes"]),
    )
    texts = [
        f"老师今天问我们{chinese[:-1]}大家都不知道",
        chinese.replace("六", "八"),
        "I wonder who wrote the first dictionary, and when.",
        twelve_words.replace("largest", "greatest"),
        "Yes, who wrote the first novel? 火车很快。",
    ]
    docs_df = corpus(spark, enumerate(texts))
    actual = [row[:4] for row in sort_rows(find_overlaps(docs_df, items_df).collect())]
    assert actual == [
        (0, 0, 31, 31),
        (1, 0, 30, 31),
        (2, 1, 5, 5),
        (3, 2, 11, 12),
        (4, 3, 1, 1),
    ]
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [4]
    assert drop_contaminated(docs_df, items_df, min_words=1).isEmpty()


def test_handles_casing_punctuation_and_edge_case_rows(spark):
    rows = [
        (1, BENCHMARK_ITEM.upper().replace(" ", "!!\n")),
        (2, "filler " * 200_000 + BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, "clean"),
        (5, "clean"),
    ]
    docs_df = corpus(spark, rows)
    items_df = benchmark(
        spark, [(7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (8, None), (9, "")]
    )
    assert sort_rows(find_overlaps(docs_df, items_df).collect()) == [
        (1, 7, 20, 20, 0, 19),
        (2, 7, 20, 20, 200_000, 200_019),
        (5, 7, 20, 20, 0, 19),
        (None, 7, 20, 20, 0, 19),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [*rows[2:4], rows[5], *rows[8:]]
    )


def test_handles_empty_tables(spark):
    assert (
        find_overlaps(
            corpus(spark, []), benchmark(spark, [(None, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark):
    folder = sample_folder("sf0.01")

    def load_normalized_texts(table: str) -> list[tuple[int, str]]:
        rows = spark.read.parquet(f"{folder}/{table}.parquet").collect()
        return [
            (row[0], " ".join(re.findall(r"[^\W_]+", row.text.lower()))) for row in rows
        ]

    items = load_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in load_normalized_texts("documents")
        for item_id, item in items
        if item in text
    ]
    actual = benchmark_overlaps(spark, folder).select("doc_id", "item_id").collect()
    assert expected and sort_rows(actual) == sort_rows(expected)
