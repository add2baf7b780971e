from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lotwise.llm.corpus import tokenizer_path
from lotwise.llm.jobs import line_token_counts
from lotwise.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_by_field,
    count_by_line,
    count_by_section,
)
from tests.llm.support import sort_rows, corpus
from tests.support import sample_folder

SPANS_SCHEMA = "spans array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def token_spans():
    """Return a function that gives the first and last character offset of each token.

    Uses a different library with the same vocabulary as an independent reference.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        (start, end - 1) for start, end in tokenizer.encode(text).offsets
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_token_counts_match_brute_force(spark, token_spans, rule):
    rng = random.Random(1)
    fragments = [
        "hello",
        " world",
        "\n",
        "\n\n",
        "  ",
        "é",
        "🙂",
        "漢字",
        "'s",
        "123",
        "<|endoftext|>",
    ]
    rows, expected = [], []
    for doc_id in range(40):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 30)))
        spans = [
            (f"s{n}", *sorted(rng.choices(range(len(text) + 1), k=2))) for n in range(4)
        ]
        rows.append((doc_id, text, spans))
        tokens = token_spans(text)
        for index, (name, start, end) in enumerate(spans):
            n_tokens = sum(
                start <= ATTRIBUTION_RULES[rule](*token) < end for token in tokens
            )
            in_section = [
                {start <= pos < end for pos in range(a, b + 1)} for a, b in tokens
            ]
            n_crossing = in_section.count({True, False})
            expected.append(
                (doc_id, index, name, start, end, n_tokens, n_crossing, len(tokens))
            )
    counts_df = count_by_section(
        corpus(spark, rows, SPANS_SCHEMA), col("spans"), rule=rule
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    ("rule", "expected"), [("first", [2, 0, 0]), ("last", [1, 1, 0])]
)
def test_attribution_rule_assigns_token_crossing_field_boundary(spark, rule, expected):
    docs = corpus(spark, [(1, "world", "Hello ", None)], "title string, note string")
    rows = count_by_field(docs, ["title", "text", "note"], "", rule=rule).collect()
    assert [row.name for row in rows] == ["title", "text", "note"]
    assert [row.n_tokens for row in rows] == expected
    assert [row.n_crossing for row in rows] == [1, 1, 0]


def test_handles_missing_and_invalid_sections(spark):
    edge_case_spans = [
        ("all", None, None),
        None,
        ("beyond", 4, 99),
        ("backwards", 5, 2),
    ]
    rows = [
        (1, "one two", None),
        (2, "one two", []),
        (3, "one two", edge_case_spans),
        (4, None, edge_case_spans[:1]),
    ]
    assert sort_rows(
        count_by_section(corpus(spark, rows, SPANS_SCHEMA), col("spans")).collect()
    ) == [
        (1, 0, None, 0, 0, 0, 0, 2),
        (2, 0, None, 0, 0, 0, 0, 2),
        (3, 0, "all", 0, 7, 2, 0, 2),
        (3, 1, "beyond", 4, 7, 1, 1, 2),
        (3, 2, "backwards", 5, 5, 0, 0, 2),
        (4, 0, "all", 0, 0, 0, 0, 0),
    ]


def test_count_by_line_handles_null_empty_duplicate_and_long_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb\n"),
        (4, "a"),
        (4, "a"),
        (5, " " * 1_200_000 + "a"),
    ]
    counts_df = count_by_line(corpus(spark, rows)).select(
        "doc_id", "start", "end", "n_tokens"
    )
    assert sort_rows(counts_df.collect()) == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (4, 0, 1, 1),
        (4, 0, 1, 1),
        (5, 0, 1_200_001, 1_200_000),
        (None, 0, 2, 2),
        (None, 2, 4, 2),
    ]
    assert count_by_line(corpus(spark, [])).collect() == []


def test_line_token_counts_sum_to_document_total(spark, token_spans):
    folder = sample_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    sums_df = (
        line_token_counts(spark, folder).groupBy("doc_id", "doc_tokens").sum("n_tokens")
    )
    totals = {doc.doc_id: len(token_spans(doc.text)) for doc in docs}
    assert sort_rows(sums_df.collect()) == sort_rows(
        (doc_id, total, total) for doc_id, total in totals.items()
    )
