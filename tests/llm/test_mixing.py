from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotwise.llm.jobs import source_mix, build_training_mix
from lotwise.llm.mixing import plan_mix
from tests.llm.support import sort_rows, corpus, has_python_udf, spark_hash, split_words
from tests.support import load, sample_folder

COLUMNS = "source string, n_chars bigint"


def documents(seed: int) -> list[tuple]:
    """Generate rows of globally unique words, with one skewed source and one without words."""
    rng = random.Random(seed)
    sources = ["big"] * 60 + ["Z", "a", "é", "🙂", "\uffee", None] * 5 + ["tiny"]
    texts = [
        " ".join(f"{n}-{i}" for i in range(rng.randint(1, 90)))
        for n in range(len(sources))
    ]
    rows = [(n, text, sources[n], len(text)) for n, text in enumerate(texts)]
    return rows + [
        (900, None, "void", None),
        (901, " \t\n", "void", 3),
        (None, "", "big", 0),
    ]


def reference_targets(sizes: dict, weights: dict, volume: float, epochs: float) -> dict:
    targets, budget = {}, volume * sum(sizes.values())
    while pending := [name for name in sizes if name not in targets]:
        shares = {
            name: budget * weights[name] / sum(map(weights.get, pending))
            for name in pending
        }
        capped = {
            name: epochs * sizes[name]
            for name in pending
            if shares[name] > epochs * sizes[name]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
    return targets


def sizes_and_weights(rows) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    return sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}


def allocate_seats_sequentially(votes: dict, capacity: dict, n_seats: int) -> list:
    allocated, winners = Counter(), []
    for _ in range(n_seats):
        eligible = [name for name in capacity if allocated[name] < capacity[name]]
        winners.append(
            max(
                eligible,
                key=lambda name: round(votes[name] / (2 * allocated[name] + 1), 12),
            )
        )
        allocated[winners[-1]] += 1
    return winners


def taken_by_source(mix) -> dict:
    return dict(mix.usage().groupBy("source").sum("taken").collect())


def test_quotas_match_sequential_seat_allocation(spark, either_way):
    rows = documents(1)
    sizes, weights = sizes_and_weights(rows)
    targets = reference_targets(sizes, weights, 0.6, 2)
    words = {name: math.floor(targets[name] + 0.5) for name in weights}
    capacity = {name: math.ceil(words[name] / 25) for name in weights}
    n_seats = sum(capacity.values())
    allocated = Counter()
    quotas = Counter()
    expected_blocks = []
    for seat, winner in enumerate(
        allocate_seats_sequentially(words, capacity, n_seats)
    ):
        shard = seat * 4 // n_seats
        expected_blocks.append(
            (
                shard,
                winner,
                allocated[winner],
                min(25, words[winner] - 25 * allocated[winner]),
            )
        )
        allocated[winner] += 1
        quotas[shard, winner] += 1
    mix = plan_mix(
        corpus(spark, rows, COLUMNS), (3, 1, 2), 0.6, 2, n_shards=4, block_words=25
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == quotas
    actual_blocks = (
        mix.pieces().groupBy("shard", "source", "block").sum("words").collect()
    )
    assert sort_rows(actual_blocks) == sort_rows(expected_blocks)


def reference_taken_counts(
    rows: list[tuple], block_words: int, n_shards: int = 16
) -> Counter:
    """Count words taken per document by allocating blocks sequentially, then sampling per shard."""
    sizes, weights = sizes_and_weights(rows)
    targets = reference_targets(sizes, weights, 1.5, 2)
    words = {name: math.floor(targets[name] + 0.5) for name in weights}
    capacity = {name: math.ceil(words[name] / block_words) for name in weights}
    winners = allocate_seats_sequentially(words, capacity, sum(capacity.values()))
    quotas = defaultdict(Counter)
    for seat, name in enumerate(winners):
        quotas[name][seat * n_shards // len(winners)] += 1

    taken = Counter()
    shuffled = sorted(rows, key=lambda row: spark_hash(0, *make_key(row)))
    for name, shard_quotas in quotas.items():
        epoch = [
            n
            for n, text, source in shuffled
            if source == name
            for _ in split_words(text)
        ]
        stream = epoch * math.ceil(words[name] / len(epoch))
        required = math.ceil((len(stream) - len(epoch)) / block_words)
        surplus = (len(stream) - words[name]) // block_words
        allocated = 0
        start = 0
        selected = []
        for shard, quota in shard_quotas.items():
            allocated += quota
            end = allocated + surplus * max(allocated - required, 0) // max(
                capacity[name] - required, 1
            )
            credit = spark_hash(0, name, shard) % (end - start)
            for block in range(start, end):
                is_selected, credit = divmod(credit + quota, end - start)
                selected += stream[
                    block * block_words : (block + is_selected) * block_words
                ]
            start = end
        taken.update(selected[: words[name]])
    return taken


def make_key(row: tuple) -> list[np.int64]:
    return [np.int64(row[0]), np.int64(spark_hash(row[1]))]


@pytest.mark.parametrize("block_words", [1024, 60])
def test_job_matches_reference_block_selection(spark, block_words):
    folder = sample_folder("sf0.01")
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in load(folder, "documents")
    ]
    usage_df = source_mix(spark, folder, block_words=block_words).select(
        "doc_id", "taken"
    )
    taken = Counter(dict(usage_df.collect()))
    assert taken == reference_taken_counts(rows, block_words)
    assert taken != reference_taken_counts(rows, block_words, n_shards=1)


def test_preserves_extra_columns_of_otherwise_identical_rows(spark):
    docs = corpus(
        spark, [(1, "a b", "x", lang) for lang in "ppq"], "source string, lang string"
    )
    mixed_df = plan_mix(docs, [1], volume=2, max_epochs=2).apply(docs)
    assert sorted(row.lang for row in mixed_df.collect()) == [*"ppppqq"]


def test_tiny_source_meets_target_under_extreme_skew(spark):
    # Upsample half a million words to five billion by using many epochs.
    rows = [(n, "word " * 50_000, "large") for n in range(10)] + [(10, "a b c", "tiny")]
    targets = {"large": 5_000_029_993, "tiny": 7}
    docs = corpus(spark, rows, "source string")
    mix = plan_mix(docs, targets, volume=10_000, max_epochs=10_001, block_words=2**17)
    assert taken_by_source(mix) == targets
    blocks = dict(mix.quotas().groupBy("source").sum("blocks").collect())
    assert blocks == {name: math.ceil(words / 2**17) for name, words in targets.items()}


def test_last_block_of_source_can_be_partial(spark):
    docs = corpus(
        spark, [(1, "word " * 1025, "large"), (2, "a b c", "tiny")], "source string"
    )
    mix = plan_mix(docs, [1], volume=2, max_epochs=2, block_words=1000)
    assert taken_by_source(mix) == {"large": 2050, "tiny": 6}
    word_counts = Counter(
        word for row in mix.apply(docs).collect() for word in row.text.split()
    )
    assert word_counts == {"word": 2050, "a": 2, "b": 2, "c": 2}


def test_usage_pieces_and_mixed_rows_have_consistent_word_counts(spark):
    rows = documents(2)
    docs = corpus(spark, rows, COLUMNS)
    mix = build_training_mix(docs, block_words=100)
    usage = mix.usage().collect()
    mixed_df = mix.apply(docs)
    doc_words = {row[0]: split_words(row[1]) for row in rows}
    piece_word_counts = Counter(
        word
        for piece in mix.pieces().collect()
        for word in doc_words[piece.doc_id][piece.first_word :][: piece.words]
    )
    mixed_rows = mixed_df.collect()
    assert (
        Counter(word for row in mixed_rows for word in row.text.split())
        == piece_word_counts
    )
    assert max(piece_word_counts.values()) == 2 and mixed_df.columns == docs.columns
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert all(
        row.taken == sum(piece_word_counts[word] for word in doc_words[row.doc_id])
        for row in usage
    )
    two_epoch_ids = {row.doc_id for row in usage if row.taken == 2 * row.size}
    assert all(
        row.text.split() == doc_words[row.doc_id]
        for row in mixed_rows
        if row.doc_id in two_epoch_ids
    )
    assert len(usage) == len(rows) and not has_python_udf(mixed_df)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark, documents(3), COLUMNS)
    baseline = sort_rows(build_training_mix(docs).usage().collect())
    assert sort_rows(build_training_mix(docs, seed=1).usage().collect()) != baseline
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "17")
    assert (
        sort_rows(
            build_training_mix(corpus(other_session, documents(3)[::-1], COLUMNS))
            .usage()
            .collect()
        )
        == baseline
    )


def test_handles_duplicate_rows_long_texts_and_named_weights(spark):
    long_text = "word " * 200_000
    rows = [(1, "a b", "x")] * 3 + [(1, "a b", "unlisted"), (2, long_text, None)]
    docs = corpus(spark, rows, "source string")
    mix = plan_mix(
        docs, {"x": 1, None: 1, "absent": 5}, volume=9, max_epochs=2, block_words=4
    )
    assert sort_rows(
        mix.usage().select("source", "size", "taken").collect()
    ) == sort_rows([("x", 2, 4)] * 3 + [("unlisted", 2, 0), (None, 200_000, 400_000)])
    word_counts = Counter(
        word for row in mix.apply(docs).collect() for word in row.text.split()
    )
    assert word_counts == {"a": 6, "b": 6, "word": 400_000}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs = corpus(spark, rows, COLUMNS)
    mix = build_training_mix(docs)
    assert sort_rows(mix.usage().collect()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.apply(docs).collect() == []


def test_every_source_meets_target_within_tolerance(spark):
    folder = sample_folder("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    sizes, weights = sizes_and_weights(docs.collect())
    targets = reference_targets(sizes, weights, 1.5, 2)
    taken = Counter()
    for row in source_mix(spark, folder).collect():
        assert row.source_size == sizes[row.source] and row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        taken[row.source] += row.taken
    assert dict(taken) == pytest.approx(targets, rel=0.005)
