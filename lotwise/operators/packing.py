"""Greedy packing of ordered text blocks into length-limited messages.

Greedy packing looks sequential, since each message starts where the previous one ends. However, a
chunk of blocks depends on earlier chunks only through the remaining capacity of the open message,
and only the few leading blocks that could still fit in it affect the outcome. Each chunk of a long
list therefore precomputes its result for each of these cases, a sequential scan over the small
summaries resolves each chunk's entry state, and then all chunks are packed in parallel.

Spark sorts the blocks and streams their text through Python one Arrow batch at a time, so a worker
holds only one batch and the open message in memory, regardless of list or chunk size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    collect_list,
    expr,
    length,
    lit,
    struct,
)

from lotwise.operators.groups import GroupSpec, join_lookup


def pack_blocks(
    blocks: DataFrame, by: GroupSpec, max_length: int, separator: str
) -> DataFrame:
    """Concatenate each group's ``block_text`` values into messages, ordered by ``position``.

    Positions must be consecutive integers. A block is appended to the open message if the result
    fits in ``max_length`` code points, and otherwise starts a new one; blocks are never split.
    Returns the keys, a 1-based ``message_no``, ``n_blocks`` and ``message_text``. Call
    ``by.settle`` first if the input is expensive to recompute.
    """
    keys, sep_length = list(by.keys), len(separator)
    blocks = blocks.select(
        *keys, "position", "block_text", length("block_text").alias("_length")
    )
    if by.fit_one_task:
        unchunked = blocks.withColumns({"_room": lit(-1), "_opened": lit(0)})
        return _pack_chunks(unchunked, keys, max_length, separator).drop("position")

    chunk_keys = [*keys, "_stretch"]
    blocks = blocks.withColumn("_stretch", expr(f"position div {by.task_rows}"))
    states = _entry_states(blocks.drop("block_text"), keys, max_length, sep_length)
    fragments = _pack_chunks(
        join_lookup(blocks, states, chunk_keys), chunk_keys, max_length, separator
    )
    # Merge the fragments of messages that span a chunk boundary.
    sorted_fragments = array_sort(collect_list(struct("position", "message_text")))
    return fragments.groupBy(*keys, "message_no").agg(
        F.sum("n_blocks").cast("int").alias("n_blocks"),
        array_join(sorted_fragments["message_text"], separator).alias("message_text"),
    )


def _pack_chunks(
    blocks: DataFrame, keys: list[str], max_length: int, separator: str
) -> DataFrame:
    """Pack each chunk from its entry state, returning messages with their starting ``position``."""
    sep_length = len(separator)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, capacity, first_message_no = None, -1, 1
        for segment in _split_at_chunk_boundaries(batches):
            if segment["_first"][0].as_py():
                if buffer is not None:
                    yield from build_messages(
                        buffer, [0, len(buffer)], first_message_no
                    )
                buffer = segment
                capacity = segment["_room"][0].as_py()
                continues_message = (
                    buffer["_length"][0].as_py() + sep_length <= capacity
                )
                first_message_no = buffer["_opened"][0].as_py() + (
                    0 if continues_message else 1
                )
            else:
                buffer = pa.concat_tables([buffer, segment])
            chunk = _BlockChunk(buffer["_length"].to_numpy(), max_length, sep_length)
            n_appended = bisect_right(chunk.ends, capacity)
            starts = ([0] if n_appended else []) + chunk.message_starts(n_appended)
            if len(starts) > 1:
                # The next segment may extend the last message, so keep its blocks buffered.
                yield from build_messages(buffer, starts, first_message_no)
                buffer = buffer.slice(starts[-1])
                capacity = -1
                first_message_no = first_message_no + len(starts) - 1
        if buffer is not None:
            yield from build_messages(buffer, [0, len(buffer)], first_message_no)

    def build_messages(
        rows: pa.Table, offsets: list[int], first_message_no: int
    ) -> list[pa.RecordBatch]:
        starts = offsets[:-1]
        texts = rows["block_text"].cast(pa.large_string()).combine_chunks()
        message_blocks = pa.LargeListArray.from_arrays(offsets, texts)
        messages = pc.binary_join(message_blocks, pa.scalar(separator, texts.type))
        return _prepend_group_keys(
            rows.select(keys),
            message_no=np.arange(
                first_message_no, first_message_no + len(starts), dtype=np.int32
            ),
            n_blocks=np.diff(offsets).astype(np.int32),
            message_text=messages.cast(pa.string()),
            position=rows["position"].take(starts).cast(pa.int64()),
        ).to_batches()

    # The window forces Spark to keep each chunk in one task. A repartition would not: over a union
    # it can be optimized away, after which each side of the union is coalesced separately.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
    sorted_blocks = blocks.withColumn("_first", row_number == 1).sortWithinPartitions(
        *keys, "position"
    )
    key_schema = blocks.select(keys).schema.toDDL()
    schema = f"{key_schema}, message_no int, n_blocks int, message_text string, position bigint"
    return sorted_blocks.mapInArrow(pack_batches, schema)


def _split_at_chunk_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split the batches before each block flagged as the ``_first`` of its chunk."""
    for batch in batches:
        boundaries = {0, *pc.indices_nonzero(batch["_first"]).to_pylist(), len(batch)}
        for start, end in pairwise(sorted(boundaries)):
            yield pa.Table.from_batches([batch[start:end]])


class _BlockChunk:
    """Consecutive blocks. ``ends[i]`` is the capacity blocks 0 to i need in an open message."""

    def __init__(self, lengths: np.ndarray, max_length: int, sep_length: int):
        self.ends = np.cumsum(lengths + sep_length, dtype=np.int64)
        self._full_at = self.ends - lengths + max_length
        first_overflow = np.searchsorted(self.ends, self._full_at, "right")
        self._next_start = np.maximum(
            first_overflow, np.arange(1, len(lengths) + 1)
        ).tolist()

    def message_starts(self, start: int) -> list[int]:
        """Return the index of each message's first block when packing begins at ``start``."""
        starts = []
        while start < len(self._next_start):
            starts.append(start)
            start = self._next_start[start]
        return starts

    def room_left(self, last_start: int) -> int:
        """Return the remaining capacity of the last message, given the index of its first block."""
        return int(self._full_at[last_start] - self.ends[-1])


def _entry_states(
    lengths: DataFrame, keys: list[str], max_length: int, sep_length: int
) -> DataFrame:
    """Compute each chunk's prior message count (``_opened``) and leftover capacity (``_room``)."""
    chunk_keys = [*keys, "_stretch"]
    key_schema = lengths.select(chunk_keys).schema.toDDL()

    def summarize_chunk(rows: pa.Table) -> pa.Table:
        chunk = _BlockChunk(
            rows.sort_by("position")["_length"].to_numpy(), max_length, sep_length
        )
        ends = chunk.ends[: bisect_right(chunk.ends, max_length) + 1]
        cases = [chunk.message_starts(start) for start in range(len(ends))]
        return _prepend_group_keys(
            rows.select(chunk_keys),
            ends=[ends.tolist()],
            opens=[[len(starts) for starts in cases]],
            leaves=[[chunk.room_left(starts[-1]) for starts in cases]],
        )

    def propagate_state(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("_stretch")
        message_counts, capacities = [0], [-1]
        for ends, new_counts, exit_capacities in zip(
            *(summaries[name] for name in ("ends", "opens", "leaves"))
        ):
            case = bisect_right(ends.as_py(), capacities[-1])
            chunk_fits = case == len(ends)
            message_counts.append(
                message_counts[-1] + (0 if chunk_fits else new_counts[case].as_py())
            )
            capacities.append(
                capacities[-1] - ends[-1].as_py()
                if chunk_fits
                else exit_capacities[case].as_py()
            )
        states = summaries.select(chunk_keys).append_column(
            "_opened", [message_counts[:-1]]
        )
        return states.append_column("_room", [capacities[:-1]])

    summary_schema = (
        f"{key_schema}, ends array<bigint>, opens array<bigint>, leaves array<bigint>"
    )
    return (
        lengths.groupBy(*chunk_keys)
        .applyInArrow(summarize_chunk, summary_schema)
        .groupBy(*keys)
        .applyInArrow(propagate_state, f"{key_schema}, _opened bigint, _room bigint")
    )


def _prepend_group_keys(keys: pa.Table, **columns) -> pa.Table:
    """Build a table from the given columns, with the group's keys prepended to every row."""
    result = pa.table(columns)
    repeated = keys.take(np.zeros(len(result), np.int64))
    return pa.table(
        [*repeated.columns, *result.columns], names=[*keys.column_names, *columns]
    )
