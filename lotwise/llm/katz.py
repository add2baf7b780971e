"""Score documents with a Katz backoff n-gram model (Katz, 1987).

Texts are split on ASCII whitespace, with A-Z lowercased, and followed by one end token, which is
also the context of a document's first word. With ``c`` for counts in the training texts,
``c*`` for their Good-Turing discounts and ``h'`` for the context ``h`` without its first token::

    P(w | h) = c*(h w) / c(h)            if c(h w) > 0
    P(w | h) = backoff(h) * P(w | h')    otherwise

``backoff(h)`` is the probability mass reserved by discounting after ``h``, divided by the mass that
``h'`` assigns to words never seen after ``h``, so each context's probabilities sum to one. The
reserved unigram mass is split evenly among unknown words, whose number is estimated (Chao, 1984).

N-grams are not pruned. Counts and backoff weights are stored in the shared folder, partitioned by
key, and looked up per block of documents, so the model never has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from lotwise.llm.batches import (
    hash_words,
    split_batches,
    offsets,
    segment_ids,
    places,
    iter_chunk_slices,
)
from lotwise.llm.corpus import doc_id
from lotwise.llm.sharded import (
    MESSAGE_SCHEMA,
    Fields,
    map_with_lookups,
    scatter_partial_sums,
    pack_fields,
    iter_parts,
    store,
    sum_by_key,
)
from lotwise.runtime import materialize_phase

# Counts above this are considered reliable and get no Good-Turing discount.
MAX_DISCOUNTED_COUNT = 5
# Applied even to reliable counts, so that every context has probability mass left for backoff.
MIN_DISCOUNT = 2.0**-10
# Up to this many of the most frequent words are encoded by rank; the rest are encoded by hash.
# This only reduces table size and does not affect counts.
NUMBERED_WORDS = 1 << 18
TOKENS_PER_SHARD = 1_000_000
BLOCK_BYTES = 8 << 20

# A high estimate of bytes per token, used only to estimate the number of blocks.
_TOKEN_BYTES = 8
_END_TOKEN = np.uint64(0)
# Masses are summed as fixed-point integers in these units, so sums are independent of row order.
_DISCOUNT_UNIT = 2.0**-24
_PROBABILITY_UNIT = 2.0**-62


@dataclass(frozen=True)
class Discounts:
    """``losses[c]`` is subtracted from count ``c``; the last entry applies to all larger counts."""

    losses: np.ndarray

    @classmethod
    def good_turing(cls, counts_of_counts: Mapping[int, int]) -> Discounts:
        """Compute Katz discounts, using the minimum where sparse data puts a ratio outside (0, 1)."""
        max_count = MAX_DISCOUNTED_COUNT
        counts = np.arange(1, max_count + 2)
        mass = counts * np.array(
            [counts_of_counts.get(count, 0) for count in counts], float
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = mass[max_count] / mass[0]
            ratios = (mass[1:] / mass[:-1] - correction) / (1 - correction)
        is_valid = (correction < 1) & (ratios > MIN_DISCOUNT) & (ratios < 1)
        losses = np.maximum(
            np.where(is_valid, counts[:-1] * (1 - ratios), 0), MIN_DISCOUNT
        )
        return cls(
            np.rint(np.r_[0, losses, MIN_DISCOUNT] / _DISCOUNT_UNIT) * _DISCOUNT_UNIT
        )

    def loss(self, counts: np.ndarray) -> np.ndarray:
        return self.losses.take(counts.astype(np.int64), mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.loss(counts)


@dataclass(frozen=True)
class ModelStats:
    """Model statistics needed by every task. ``discounts[k]`` applies to (k + 1)-grams."""

    n_tokens: int
    n_words: int
    unknown_probability: float
    discounts: tuple[Discounts, ...]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``counts[k]`` and ``backoffs[k]`` are stored tables keyed by (k + 1)-gram."""

    totals: ModelStats
    numbered_words: Broadcast
    counts: tuple[DataFrame, ...]
    backoffs: tuple[DataFrame, ...]
    n_shards: int

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score the full text of each row, including duplicates. Null text is treated as empty.

        ``score`` is the text's log10 probability and is always finite. ``n_known`` counts how many
        of its ``n_tokens`` occur in the training data. ``base_score`` is a baseline: the unigram
        log10 probability with add-0.5 smoothing.
        """
        stats = self.totals
        lookups = [
            (
                partial(_extract_block_ngrams, length=k + 1),
                [counts, *self.backoffs[k : k + 1]],
            )
            for k, counts in enumerate(self.counts)
        ]
        return materialize_phase(
            lambda: map_with_lookups(
                _build_token_blocks(docs, self.numbered_words, block_bytes),
                lookups,
                self.n_shards,
                lambda block, lookup_results: _score_block(
                    block, lookup_results, stats
                ),
                "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
            )
        )


def fit_katz_model(
    docs: DataFrame, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> KatzModel:
    """Fit a model on all n-grams of up to ``order`` tokens in ``text``, including duplicate rows.

    Null text is treated as empty and contributes one end token. A model fit on no documents has an
    empty vocabulary and assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    sc = docs.sparkSession.sparkContext
    texts = docs.select(lit(None).cast("bigint").alias("doc_id"), "text")
    word_counts = materialize_phase(lambda: _count_words(texts, block_bytes))
    # Safe to collect: counts that sum to N have fewer than sqrt(2 N) distinct values.
    counts_of_counts = dict(word_counts.groupBy("count").agg(F.count("*")).collect())
    n_tokens = sum(count * n for count, n in counts_of_counts.items())
    n_shards = max(2 * sc.defaultParallelism, math.ceil(n_tokens / TOKENS_PER_SHARD))
    n_blocks = n_tokens * _TOKEN_BYTES // block_bytes
    numbered = sc.broadcast(_most_frequent_words(word_counts, counts_of_counts))

    counts = [store(lambda: _count_unigrams(word_counts, numbered, n_shards))]
    discounts = [Discounts.good_turing(counts_of_counts)]
    backoffs = []
    for length in range(2, order + 1):
        build_partial_counts = partial(
            _shard_ngram_counts, texts, length, numbered, n_shards, block_bytes
        )
        counts.append(
            store(lambda: sum_by_key(build_partial_counts(), n_blocks, width=length))
        )
        discounts.append(Discounts.good_turing(_counts_of_counts(counts[-1])))
        backoffs.append(
            store(
                lambda: _compute_backoff_weights(counts, discounts, n_tokens, n_shards)
            )
        )

    freqs, words_per_freq = (
        np.array(sorted(counts_of_counts.items()), np.int64).reshape(-1, 2).T
    )
    reserved_mass = (
        float(discounts[0].loss(freqs) @ words_per_freq) / n_tokens if n_tokens else 1.0
    )
    # A single "unknown" token would be the most probable token, so gibberish would score highest.
    n_singletons = counts_of_counts.get(1, 0)
    n_doubletons = counts_of_counts.get(2, 0)
    n_unknown = max(1, n_singletons * (n_singletons - 1) // (2 * n_doubletons + 2))
    stats = ModelStats(
        n_tokens, int(words_per_freq.sum()), reserved_mass / n_unknown, tuple(discounts)
    )
    return KatzModel(stats, numbered, tuple(counts), tuple(backoffs), n_shards)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count per text."""
    hashed_chunks = [hash_words(texts[rows]) for rows in iter_chunk_slices(texts)]
    hashes, n_words = map(np.concatenate, zip(*hashed_chunks))
    return np.insert(hashes, offsets(n_words)[1:], _END_TOKEN), n_words + 1


def _codes(hashes: np.ndarray, numbered: pd.Index) -> np.ndarray:
    ranks = numbered.get_indexer(hashes)
    return np.where(ranks < 0, hashes >> 2 | 1 << 62, ranks.view(np.uint64))


def _extract_ngrams(
    tokens: np.ndarray, n_tokens: np.ndarray, length: int
) -> np.ndarray:
    """Return the n-gram ending at each token that has enough context within its document."""
    # A document's first word always has an end token as context, even when np.roll wraps around.
    ngrams = np.array([np.roll(tokens, lag) for lag in reversed(range(length))])
    return ngrams[:, _ngram_mask(n_tokens, length)]


def _ngram_mask(n_tokens: np.ndarray, length: int) -> np.ndarray | slice:
    return slice(None) if length <= 2 else places(n_tokens) >= length - 2


def _extract_block_ngrams(block: Fields, length: int) -> np.ndarray:
    return _extract_ngrams(block[0], block[1].view(np.int64), length)


def _count_words(texts: DataFrame, block_bytes: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            words, counts = np.unique_counts(_tokenize(batch["text"])[0])
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "word bigint, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _most_frequent_words(
    word_counts: DataFrame, counts_of_counts: Mapping[int, int]
) -> np.ndarray:
    """Return the hashes of up to ``NUMBERED_WORDS`` words, most frequent first."""
    min_count, n_words = math.inf, 0
    for count in sorted(counts_of_counts, reverse=True):
        if (n_words := n_words + counts_of_counts[count]) > NUMBERED_WORDS:
            break
        min_count = count
    frequent_words = word_counts.where(col("count") >= min_count).toArrow()
    ranked = frequent_words.sort_by([("count", "descending"), ("word", "ascending")])
    return ranked["word"].to_numpy().view(np.uint64)


def _count_unigrams(
    word_counts: DataFrame, numbered: Broadcast, n_shards: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(numbered.value)
        for batch in batches:
            hashes, counts = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            yield scatter_partial_sums(
                _codes(hashes, index)[None], counts[None], n_shards
            )

    # The words are already distinct, so all batches can be treated as a single sender.
    return sum_by_key(
        word_counts.mapInArrow(encode_partition, MESSAGE_SCHEMA), n_senders=1, width=1
    )


def _shard_ngram_counts(
    texts: DataFrame, length: int, numbered: Broadcast, n_shards: int, block_bytes: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(numbered.value)
        for batch in split_batches(batches, block_bytes):
            hashes, n_tokens = _tokenize(batch["text"])
            ngrams = _extract_ngrams(_codes(hashes, index), n_tokens, length)
            yield scatter_partial_sums(ngrams, np.ones_like(ngrams[:1]), n_shards)

    return texts.mapInArrow(count_partition, MESSAGE_SCHEMA)


def _counts_of_counts(counts: DataFrame) -> dict[int, int]:
    """Return the number of keys with each count needed for Good-Turing discounting."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (*_, key_counts) in iter_parts(batches):
            values, n_keys = np.unique_counts(
                key_counts[key_counts <= MAX_DISCOUNTED_COUNT + 1]
            )
            yield pa.record_batch({"count": values.view(np.int64), "n_keys": n_keys})

    count_fields = counts.select("part", F.slice("fields", -1, 1).alias("fields"))
    partial_counts = count_fields.mapInArrow(
        count_partition, "count bigint, n_keys bigint"
    )
    return dict(partial_counts.groupBy("count").agg(F.sum("n_keys")).collect())


def _compute_backoff_weights(
    counts: list[DataFrame], discounts: list[Discounts], n_tokens: int, n_shards: int
) -> DataFrame:
    """Compute each highest-order context's log10 backoff weight, stored as raw float64 bits."""
    length, (lower_discounts, ngram_discounts) = len(counts), discounts[-2:]
    lookups = [(lambda fields: np.array(fields[1:-1]), [counts[-2]])]
    if length > 2:
        lookups.append((lambda fields: np.array(fields[1:-2]), [counts[-3]]))

    def compute_masses(
        fields: Fields, lookup_results: list[np.ndarray]
    ) -> pa.RecordBatch:
        *context, _, count = fields
        lower_context_count = lookup_results[1][0] if length > 2 else n_tokens
        lower_mass = lower_discounts.kept(lookup_results[0][0]) / lower_context_count
        fixed_point = np.rint(
            [
                ngram_discounts.loss(count) / _DISCOUNT_UNIT,
                lower_mass / _PROBABILITY_UNIT,
            ]
        )
        return scatter_partial_sums(
            np.array(context),
            np.vstack([count, fixed_point.astype(np.uint64)]),
            n_shards,
        )

    def compute_weights(sums: np.ndarray) -> np.ndarray:
        total_count, total_discount, lower_mass = sums
        remaining_mass = (int(1 / _PROBABILITY_UNIT) - lower_mass.view(np.int64)).clip(
            min=1
        )
        weight = (
            total_discount
            * _DISCOUNT_UNIT
            / total_count
            / (remaining_mass * _PROBABILITY_UNIT)
        )
        return np.log10(weight).view(np.uint64)[None]

    messages = map_with_lookups(
        counts[-1], lookups, n_shards, compute_masses, MESSAGE_SCHEMA
    )
    return sum_by_key(messages, n_shards, length - 1, compute_weights)


def _build_token_blocks(
    docs: DataFrame, numbered: Broadcast, block_bytes: int
) -> DataFrame:
    """Store one row per document block: tokens, token counts, document IDs and an ID null mask."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(numbered.value)
        for batch in split_batches(batches, block_bytes):
            hashes, n_tokens = _tokenize(batch["text"])
            ids = batch["doc_id"].fill_null(0).to_numpy()
            null_mask = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "fields": pack_fields(
                        [_codes(hashes, index), n_tokens, ids, null_mask]
                    )
                }
            )

    blocks = docs.select(doc_id(), "text").mapInArrow(
        encode_partition, "fields array<binary>"
    )
    return store(
        lambda: blocks.select(monotonically_increasing_id().alias("part"), "fields")
    )


def _score_block(
    block: Fields, lookup_results: list[np.ndarray], stats: ModelStats
) -> pa.RecordBatch:
    tokens, n_tokens, ids, null_mask = (field.view(np.int64) for field in block)

    def get_ngram_values(length: int, table_index: int) -> np.ndarray:
        """Return the table's value for the n-gram ending at each token, or 0 if missing."""
        values = np.zeros(len(tokens), np.uint64)
        values[_ngram_mask(n_tokens, length)] = lookup_results[length - 1][table_index]
        return values

    def compute_log_probs(length: int) -> np.ndarray:
        """Return each token's log10 probability given the preceding ``length - 1`` tokens.

        Unseen contexts have a backoff weight of 1.
        """
        if length == 1:
            context_count = np.broadcast_to(stats.n_tokens, len(tokens))
            log_probs = np.full(len(tokens), math.log10(stats.unknown_probability))
        else:
            context_count = np.roll(get_ngram_values(length - 1, 0), 1)
            log_backoff = np.roll(get_ngram_values(length - 1, 1), 1).view(np.float64)
            log_probs = compute_log_probs(length - 1)
            has_context = _ngram_mask(n_tokens, length)
            log_probs[has_context] += log_backoff[has_context]
        count = get_ngram_values(length, 0)
        seen = np.flatnonzero(count)
        discounted_count = stats.discounts[length - 1].kept(count[seen])
        log_probs[seen] = np.log10(discounted_count / context_count[seen])
        return log_probs

    sum_per_document = partial(np.bincount, segment_ids(n_tokens))
    word_count = lookup_results[0][0]
    baseline = np.log10(
        (word_count + 0.5) / (stats.n_tokens + 0.5 * (stats.n_words + 1))
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(ids, mask=null_mask > 0),
            "n_tokens": n_tokens,
            "n_known": sum_per_document(word_count > 0).astype(np.int64),
            "base_score": sum_per_document(baseline),
            "score": sum_per_document(compute_log_probs(len(lookup_results))),
        }
    )
