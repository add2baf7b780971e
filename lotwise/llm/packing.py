"""Order-preserving packing of documents into training sequences with little padding.

The corpus is range-partitioned into shards by id. Each task streams its shard, tokenizes the
texts, and uses :mod:`lotwise.llm.window_cuts` to choose sequence boundaries. Texts are shuffled
once, and tokens are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from lotwise.llm.batches import split_batches, offsets
from lotwise.llm.corpus import (
    broadcast_model,
    doc_id,
    document_key,
    text_or_empty,
    tokenizer_path,
)
from lotwise.llm.token_encoder import TokenEncoder
from lotwise.llm.window_cuts import (
    SentenceBoundaryDetector,
    WindowConfig,
    find_optimal_cuts,
    compute_cut_penalties,
)

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
# A shard's last sequence is half padding on average, an overhead of 1 in 3,000 at this size.
SHARD_BYTES = 8 << 20
# Bounds the sampled keys collected to the driver. Past this limit, shards grow in size instead.
MAX_SHARDS = 1 << 15
SAMPLES_PER_SHARD = 32

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: WindowConfig,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    little-endian 32-bit ``ids``. It is placed at ``offset`` in ``sequence_id``. Sorting by sequence
    and offset gives all documents in ascending id order. The upper 32 bits of a sequence id hold
    the shard, and the lower bits a zero-based index. Output is independent of input partitioning.

    Null or empty text produces only the end token, and long text spans as many sequences as needed.
    Duplicate rows are all packed. Null ids sort first, rows that share an id are ordered by text
    hash, and an empty input produces no pieces.
    """
    spec = tokenizer_path(tokenizer_file).read_text(encoding="utf-8")
    models = broadcast_model(
        docs.sparkSession, (TokenEncoder(spec), SentenceBoundaryDetector(spec))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_shard(batches, *models.value, config)

    shards = _partition_into_shards(docs.select(doc_id(), text_or_empty()), shard_bytes)
    return shards.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``length`` and piece ``lengths``.

    Sequences whose token count is a power of two are not padded, as they can be batched by size.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    n_tokens = col("n_tokens")
    target_len = when(bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids, target_len * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _partition_into_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort documents, one ``shard`` of about ``shard_bytes`` per partition.

    Spark's range partitioner balances row counts and resamples on every run. Here, keys are sampled
    by hash, weighted by text size, so the boundaries balance bytes and are deterministic.
    """
    doc_bytes = octet_length("text") + 1
    total_bytes = docs.agg(F.sum(doc_bytes)).first()[0] or 1
    target_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    boundaries = []
    if target_shards > 1:
        sample_interval = math.ceil(total_bytes / (target_shards * SAMPLES_PER_SHARD))
        sampled = docs.filter(
            pmod(xxhash64(document_key()), lit(sample_interval)) < doc_bytes
        )
        keys = sampled.select(document_key()).distinct().sort("key").toArrow()["key"]
        boundaries = keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD].to_pylist()
    return (
        docs.withColumn("key", document_key())
        .withColumn("shard", _bisect_right(boundaries, col("key")))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "key")
        .drop("key")
    )


def _bisect_right(keys: list[dict], key: Column) -> Column:
    """Count the sorted document ``keys`` less than or equal to ``key``, using binary search."""
    sorted_keys = from_json(
        lit(json.dumps(keys)), "array<struct<doc_id:bigint, text_hash:bigint>>"
    )
    steps = lit([1 << bit for bit in range(len(keys).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(get(sorted_keys, n + step - 1) <= key, n + step).otherwise(
            n
        ),
    )


def _pack_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    sentence_detector: SentenceBoundaryDetector,
    config: WindowConfig,
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in split_batches(batches):
        buffer = buffer or _TokenBuffer(first_sequence=batch["shard"][0].as_py() << 32)
        ids, lengths = encoder.encode(batch["text"])
        doc_ends = offsets(lengths)[1:]
        is_sentence_end = np.insert(sentence_detector.after(ids), doc_ends, True)
        # Keep the end token with the preceding sentence.
        is_sentence_end[offsets(lengths + 1)[1:][lengths > 0] - 2] = False
        penalties = compute_cut_penalties(
            is_sentence_end, offsets(lengths + 1)[1:], config
        )
        buffer.add(
            batch["doc_id"],
            lengths + 1,
            np.insert(ids, doc_ends, config.end_id),
            penalties,
        )
        while buffer.n_tokens > config.horizon:
            cuts = find_optimal_cuts(
                buffer.penalties()[: config.horizon], config.length
            )
            yield buffer.take(cuts[cuts <= config.horizon // 2])
    if buffer:
        yield buffer.take(find_optimal_cuts(buffer.penalties(), config.length))


class _TokenBuffer:
    """Buffers a shard's tokens until they are assigned to a sequence."""

    def __init__(self, first_sequence: int):
        self.n_tokens = 0
        self._next_sequence = first_sequence
        self._taken_of_first = 0
        self._doc_ids = []
        self._lengths = []
        self._ids = []
        self._penalties = []

    def add(
        self,
        doc_ids: pa.Array,
        lengths: np.ndarray,
        ids: np.ndarray,
        penalties: np.ndarray,
    ) -> None:
        self.n_tokens += len(ids)
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self._ids.append(ids)
        self._penalties.append(penalties)

    def penalties(self) -> np.ndarray:
        if len(self._penalties) > 1:
            self._penalties = [np.concatenate(self._penalties)]
        return self._penalties[0]

    def take(self, cuts: np.ndarray) -> pa.RecordBatch:
        """Remove the sequences ending at ``cuts`` from the buffer and return their pieces."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        ids = np.concatenate(self._ids, dtype="<u4")
        n_consumed = int(cuts[-1])
        doc_starts = offsets(lengths) - self._taken_of_first
        sequence_starts = np.append(0, cuts)
        bounds = np.union1d(sequence_starts, doc_starts.clip(0, n_consumed))
        doc_idx = doc_starts.searchsorted(bounds, side="right") - 1
        sequence_idx = sequence_starts.searchsorted(bounds[:-1], side="right") - 1
        buffers = [
            None,
            pa.py_buffer((bounds * _ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        pieces = {
            "doc_id": doc_ids.take(doc_idx[:-1]),
            "start": (bounds - doc_starts[doc_idx])[:-1],
            "length": np.diff(bounds),
            "ids": pa.Array.from_buffers(pa.binary(), len(sequence_idx), buffers),
            "doc_tokens": lengths[doc_idx[:-1]],
            "sequence_id": self._next_sequence + sequence_idx,
            "offset": bounds[:-1] - sequence_starts[sequence_idx],
        }
        self.n_tokens -= n_consumed
        self._next_sequence += len(cuts)
        self._taken_of_first = n_consumed - doc_starts[doc_idx[-1]]
        self._doc_ids, self._lengths = [doc_ids[doc_idx[-1] :]], [
            lengths[doc_idx[-1] :]
        ]
        self._ids, self._penalties = [ids[n_consumed:]], [self.penalties()[n_consumed:]]
        return pa.record_batch(pieces)
