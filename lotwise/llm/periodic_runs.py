"""Detect and collapse consecutively repeated passages, as in looping model output and spam.

Documents are processed within their input partition, so there is no shuffle and no key skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwise.llm.batches import (
    ByteSpans,
    to_list_array,
    find_words,
    split_batches,
    offsets,
    segment_ids,
    splitmix64,
)
from lotwise.llm.corpus import doc_id
from lotwise.llm.suffix_automaton import maximal_runs

RUN_FIELDS = ("start", "length", "period")
RUNS_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return each document's periodic ``runs`` and its ``collapsed`` text with repeats removed.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run has a ``start``,
    a ``length`` and a minimal ``period`` of any size. It cannot be extended in either direction,
    and contains at least ``min_repeats`` periods and ``min_words`` words. Runs may overlap or nest,
    and are sorted by start, then period. Words past the first period of any run containing them are
    dropped, and the remaining words are joined with single spaces.

    Null or blank text has no runs and collapses to ''. Each input row produces one output row,
    including duplicates and rows with null ids. Long texts are searched in full, in O(n log n) time
    for n words.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two periods")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _collapse_batch(batch, min_repeats, min_words)
            for batch in split_batches(batches)
        )

    return docs.select(doc_id(), "text").mapInArrow(collapse_batches, RUNS_SCHEMA)


def _collapse_batch(
    batch: pa.RecordBatch, min_repeats: int, min_words: int
) -> pa.RecordBatch:
    words, n_words = find_words(batch["text"])
    doc_idx = segment_ids(n_words)
    batch_runs = [
        (span_start + start, length, period)
        for span_start, span_end in _find_candidate_spans(
            words, doc_idx, min_repeats, min_words
        )
        for start, length, period in maximal_runs(
            words.take(np.arange(span_start, span_end))
        )
        if length >= max(min_words, min_repeats * period)
    ]
    starts, lengths, periods = np.array(batch_runs, np.int64).reshape(-1, 3).T
    drop_starts, drop_ends = (
        np.bincount(starts + shift, minlength=len(doc_idx) + 1)
        for shift in (periods, lengths)
    )
    kept_idx = np.flatnonzero(np.cumsum(drop_starts - drop_ends)[:-1] == 0)
    n_runs, n_kept = (
        np.bincount(doc_idx[idx], minlength=len(batch)) for idx in (starts, kept_idx)
    )
    relative_starts = starts - offsets(n_words)[doc_idx[starts]]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], RUN_FIELDS)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_dropped": n_words - n_kept,
            "runs": to_list_array(runs, n_runs),
            "collapsed": _join_kept_words(words, kept_idx, n_kept).cast(
                batch["text"].type
            ),
        }
    )


def _find_candidate_spans(
    words: ByteSpans, doc_idx: np.ndarray, min_repeats: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Return the ``[start, end)`` word spans to search with the suffix automaton.

    Every word in a run occurs at least ``min_repeats`` times in its document, so no run crosses a
    rarer word. Restarting the automaton at those words keeps it small. Words are counted by hash,
    and a collision can only lengthen a span.
    """
    n_bits = len(doc_idx).bit_length() + 2
    buckets = (
        splitmix64(words.hashes() + doc_idx.astype(np.uint64)) >> 64 - n_bits
    ).view(np.int64)
    is_frequent = np.bincount(buckets)[buckets] >= min_repeats
    continues_span = is_frequent[:-1] & is_frequent[1:] & (doc_idx[:-1] == doc_idx[1:])
    starts = np.flatnonzero(is_frequent & ~np.append(False, continues_span))
    ends = np.flatnonzero(is_frequent & ~np.append(continues_span, False)) + 1
    meets_min_length = ends - starts >= min_words
    return zip(starts[meets_min_length].tolist(), ends[meets_min_length].tolist())


def _join_kept_words(
    words: ByteSpans, kept_idx: np.ndarray, n_kept: np.ndarray
) -> pa.Array:
    """Join the retained words of each text with single spaces."""
    bounds = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
    word_lists = to_list_array(words_and_gaps.take(2 * kept_idx), n_kept)
    return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))
