"""Test that sequence packing preserves all tokens in order and chooses minimum-cost cuts."""

import random
import re
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotwise.llm.corpus import tokenizer_path
from lotwise.llm.jobs import PACKING_TOKENIZER, packed_pieces
from lotwise.llm.packing import assemble_sequences, pack_documents
from lotwise.llm.token_encoder import TokenEncoder
from lotwise.llm.window_cuts import NO_CUT, WindowConfig, find_optimal_cuts
from tests.llm.support import sort_rows, corpus, random_words
from tests.support import load, sample_folder

END_TOKEN_ID = 50256
SMALL_CONFIG = dict(
    end_id=END_TOKEN_ID,
    length=48,
    document_penalty=3,
    sentence_penalty=11,
    long_sentence=30,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(PACKING_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def random_document(rng: random.Random) -> str:
    sentences = (
        random_words(rng, rng.choice([1, 2, 4, 7, 30]))
        for _ in range(rng.randint(1, 6))
    )
    return " ".join(" ".join(words) + rng.choice(".!?") for words in sentences)


def brute_force_min_cost(penalties: dict[int, int], length: int) -> int:
    """Return the minimum total of padding and penalties, checking every predecessor of each cut."""
    min_costs = {0: 0}
    for end in sorted(penalties):
        candidates = (
            cost + length - (end - cut)
            for cut, cost in min_costs.items()
            if end - cut <= length
        )
        min_costs[end] = min(candidates) + penalties[end]
    return min_costs[max(min_costs)]


def sequences_of(pieces, length: int) -> list[list]:
    ordered = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group) for _, group in groupby(ordered, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *starts, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == starts and 0 < n_tokens <= length
    return sequences


def reconstruct_documents(sequences) -> list[tuple]:
    documents = []
    for piece in (piece for sequence in sequences for piece in sequence):
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert documents[-1][:2] == (piece.doc_id, piece.doc_tokens)
        assert (piece.start, piece.length) == (
            len(documents[-1][2]),
            len(piece.ids) // 4,
        )
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert all(n_tokens == len(ids) for _, n_tokens, ids in documents)
    return [(doc_id, ids) for doc_id, _, ids in documents]


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_brute_force_cost(seed):
    rng = random.Random(seed)
    length = rng.randint(3, 30)
    choices = ([0, 2, 9, 40] + [NO_CUT] * 9 * (n % 3 > 0) for n in range(1, 301))
    penalties = np.array([rng.choice(options) for options in choices])
    cuts = find_optimal_cuts(penalties, length)
    assert cuts[-1] == 300 and max(np.diff(cuts, prepend=0)) <= length
    cut_penalties = {
        n: penalty for n, penalty in enumerate(penalties, 1) if penalty != NO_CUT
    }
    assert len(cuts) * length - 300 + sum(
        map(cut_penalties.get, cuts)
    ) == brute_force_min_cost(cut_penalties, length)


def test_cuts_align_with_boundaries_and_minimize_cost(spark, encode):
    rng = random.Random(1)
    rows, cut_penalties, position = (
        [(n, random_document(rng)) for n in range(40)],
        {},
        0,
    )
    for _, text in rows:
        lengths = [len(encode(sentence)) for sentence in re.findall(r".*?[.!?]", text)]
        lengths[-1] += 1
        for n_tokens in lengths:
            if n_tokens > SMALL_CONFIG["long_sentence"]:
                cut_penalties |= dict.fromkeys(
                    range(position + 1, position + n_tokens), 11
                )
            position += n_tokens
            cut_penalties[position] = 3
        cut_penalties[position] = 0
    pieces = pack_documents(
        corpus(spark, rows), PACKING_TOKENIZER, WindowConfig(**SMALL_CONFIG)
    ).collect()
    cuts = list(
        accumulate(
            sum(p.length for p in sequence) for sequence in sequences_of(pieces, 48)
        )
    )
    assert {cut_penalties[cut] for cut in cuts} == {0, 3, 11}
    assert 48 * len(cuts) - position + sum(
        map(cut_penalties.get, cuts)
    ) == brute_force_min_cost(cut_penalties, 48)


@pytest.mark.parametrize(
    "horizon, shard_bytes", [(96, 10**9), (10**6, 3000), (500, 9000)]
)
def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(
    spark, encode, horizon, shard_bytes
):
    rng = random.Random(2)
    rows = [(3 * n - 90, random_document(rng)) for n in range(300)]
    rows += [
        (None, "no id"),
        (1, None),
        (2, ""),
        (4, "a"),
        (4, "b"),
        *[(5, "same. again")] * 3,
    ]
    rows += [
        (7, "x" * 9000),
        (8, "字。" * 400),
        (10, "a <|endoftext|> b"),
        (2**62, " \n\n "),
    ]
    config = WindowConfig(**SMALL_CONFIG, horizon=horizon)
    pieces, repartitioned_pieces = (
        pack_documents(docs, PACKING_TOKENIZER, config, shard_bytes).collect()
        for docs in (corpus(spark, rows), corpus(spark, rows[::-1]).repartition(7))
    )
    documents = reconstruct_documents(sequences_of(pieces, 48))
    assert sort_rows(documents) == sort_rows(
        (doc_id, [*encode(text), END_TOKEN_ID]) for doc_id, text in rows
    )
    first_id, *ids = (doc_id for doc_id, _ in documents)
    assert (
        first_id is None
        and ids == sorted(ids)
        and sort_rows(pieces) == sort_rows(repartitioned_pieces)
    )
    assert (len({piece.sequence_id >> 32 for piece in pieces}) > 1) == (
        shard_bytes < 10**9
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encode):
    docs = corpus(spark, [(1, "a b c d e"), (2, "a b c")])
    pieces_df = pack_documents(
        docs, PACKING_TOKENIZER, WindowConfig(end_id=END_TOKEN_ID, length=7)
    )
    rows = sorted(assemble_sequences(pieces_df, 7, pad_id=9).collect())
    assert [(np.frombuffer(row.ids, "<u4").tolist(), row.lengths) for row in rows] == [
        ([*encode("a b c d e"), END_TOKEN_ID, 9], [6]),
        ([*encode("a b c"), END_TOKEN_ID], [4]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        corpus(spark, []), PACKING_TOKENIZER, WindowConfig(end_id=END_TOKEN_ID)
    ).isEmpty()


def test_cached_spaced_word_encoding_matches_full_text_encoding(encode):
    rng = random.Random(3)
    fragments = [
        *"aB1.,!' \n\t\ré字🙂«\xa0\x85\u2003\u2028\u3000\x1c\0",
        " the",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(6000)
    ] + [None]
    encoder = TokenEncoder(
        tokenizer_path(PACKING_TOKENIZER).read_text("utf-8"), cache_slots=512
    )
    assert encoder.by_spaced_word
    for batch in (texts[:3000], texts[3000:], [""], []):
        ids, lengths = encoder.encode(pa.array(batch, pa.string()))
        assert lengths.tolist() == [len(encode(text)) for text in batch]
        assert ids.tolist() == [token for text in batch for token in encode(text)]


def test_packs_all_sample_tokens_with_low_padding(spark, encode):
    folder = sample_folder("sf0.001")
    pieces = packed_pieces(spark, folder).collect()
    token_counts = {
        row["doc_id"]: len(encode(row["text"])) + 1 for row in load(folder, "documents")
    }
    assert {piece.doc_id: piece.doc_tokens for piece in pieces} == token_counts
    assert sum(piece.length for piece in pieces) == sum(token_counts.values())
    assert sum(token_counts.values()) > 0.96 * 2048 * len(sequences_of(pieces, 2048))
