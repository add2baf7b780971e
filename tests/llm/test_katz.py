from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotwise.llm import katz, sharded
from lotwise.llm.jobs import language_model_scores
from lotwise.llm.katz import MIN_DISCOUNT, fit_katz_model
from lotwise.llm.sharded import pack_fields, unpack
from tests.llm.support import corpus, split_words
from tests.support import sample_folder

END_TOKEN = ""


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.n = Counter(
            (len(h), c) for h, words in self.after.items() for c in words.values()
        )
        self.n_unknown = max(
            1, self.n[0, 1] * (self.n[0, 1] - 1) // (2 * self.n[0, 2] + 2)
        )
        self.backoff = cache(self.backoff)
        self.total = cache(lambda context: self.after[context].total())

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def discounted(self, context: tuple, count: int) -> float:
        n = [self.n[len(context), c] for c in range(7)]
        if count <= 5 and 6 * n[6] < n[1]:
            correction = 6 * n[6] / n[1]
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            if MIN_DISCOUNT < ratio < 1:
                return min(count * ratio, count - MIN_DISCOUNT)
        return count - MIN_DISCOUNT

    def backoff(self, context: tuple) -> float:
        seen = self.after.get(context, ())
        unseen_mass = 1 - math.fsum(self.probability(context, word) for word in seen)
        if not context:
            return unseen_mass / self.n_unknown
        return unseen_mass / (
            1 - math.fsum(self.probability(context[1:], word) for word in seen)
        )

    def probability(self, context: tuple, word: str) -> float:
        if count := self.after.get(context, {}).get(word):
            return self.discounted(context, count) / self.total(context)
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text: str | None) -> tuple:
        counts = [self.after[()][word] for _, word in self.events(text)]
        denominator = self.total(()) + 0.5 * (len(self.after[()]) + 1)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            pytest.approx(
                sum(math.log10((count + 0.5) / denominator) for count in counts)
            ),
            pytest.approx(
                sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))
            ),
        )


def zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.45))}" for _ in range(rng.randint(0, 60)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "NUMBERED_WORDS", 40)
    edge_cases = [
        None,
        "",
        " W1\tw1\x0bÉ é\xa0é ",
        "only this " * 9,
        "long " * 20_000 + "tail",
    ]
    train_texts = zipf_texts(1, 150) + edge_cases + edge_cases
    rows = list(
        enumerate(
            train_texts[::5] + zipf_texts(2, 40) + edge_cases + ["only w1", "w1 never"],
            -3,
        )
    )
    rows += [(None, "w1 w2"), rows[0]]
    model = fit_katz_model(
        corpus(spark, enumerate(train_texts)), order, block_bytes=2000
    )
    scored = model.score(corpus(spark, rows), block_bytes=1000).collect()
    reference = ReferenceKatz(train_texts, order)
    assert len(scored) == len(rows)
    assert {row[0]: row[1:] for row in scored} == {
        doc_id: reference.row(text) for doc_id, text in rows
    }


def test_relays_limit_task_fan_in_without_changing_scores(spark, monkeypatch):
    original_unpack = sharded.unpack

    def unpack_with_limit(cells):
        cells = list(cells)
        if len(cells) > 60:
            raise MemoryError("heard from too many blocks")
        return original_unpack(cells)

    monkeypatch.setattr(sharded, "unpack", unpack_with_limit)
    texts = zipf_texts(1, 200)
    docs_df = corpus(spark, enumerate(texts))
    reference = ReferenceKatz(texts, order=2)
    with pytest.raises(Exception, match="too many blocks"):
        fit_katz_model(docs_df, block_bytes=150)
    monkeypatch.setattr(sharded, "MAX_SENDERS", 16)
    scored = (
        fit_katz_model(docs_df, block_bytes=150)
        .score(docs_df, block_bytes=150)
        .collect()
    )
    assert {row[0]: row[1:] for row in scored} == dict(
        enumerate(map(reference.row, texts))
    )


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatz(zipf_texts(1, 150) + ["only this"] * 9, order=3)
    for context in [
        *list(reference.after)[:60],
        ("only",),
        (END_TOKEN, "only"),
        ("w1", "never"),
    ]:
        known_mass = sum(
            reference.probability(context, word) for word in reference.after[()]
        )
        unknown_mass = reference.n_unknown * reference.probability(context, "never")
        assert known_mass + unknown_mass == pytest.approx(1, abs=1e-9)
    assert reference.discounted(("w1",), 1) < 0.9


def test_gibberish_scores_below_unseen_in_domain_text(spark):
    model = fit_katz_model(corpus(spark, enumerate(zipf_texts(1, 150))))
    texts = [" ".join(zipf_texts(2, 5)), " ".join(f"x{i}" for i in range(100))]
    in_domain, gibberish = (
        model.score(corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert (
        gibberish.score / gibberish.n_tokens < in_domain.score / in_domain.n_tokens - 1
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_katz_model(corpus(spark, []))
    assert model.score(corpus(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(corpus(spark, [])).collect() == []


@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1, max_size=3))
def test_packed_integers_round_trip(fields):
    cells = pack_fields([np.array(field, np.uint64) for field in fields]).to_pylist()
    assert [field.tolist() for field in unpack(cells * 2)] == [
        field * 2 for field in fields
    ]


def test_job_scores_full_corpus_without_training_on_held_out_documents(spark):
    folder = sample_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    held_out = {
        doc.doc_id: zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs
    }
    reference = ReferenceKatz(
        [doc.text for doc in docs if not held_out[doc.doc_id]], order=2
    )
    rows = language_model_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert {row.train_tokens for row in rows} == {reference.total(())}
    actual = {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score, row.score)
        for row in rows
    }
    assert actual == {doc.doc_id: reference.row(doc.text) for doc in docs}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
