"""Sharded aggregation and lookup of integer keys, such as n-grams, packed many per Spark row.

A corpus has about as many n-grams as words, and one Spark row per n-gram would make every shuffle
ten times the size of the text. Instead, each task deduplicates its keys and emits one row per
shard, containing all its keys for that shard as varints. Keys are partitioned by the hash of the
whole key, so frequent words and contexts do not cause skew.

The shard of a hot key would still receive a message from every task. With many senders, they are
therefore split across *relays*, each of which combines its messages for a shard into one.

Keys and values are uint64 matrices with one matrix row per field. Within a task, two keys are
treated as equal if their 64-bit hashes match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from lotwise.llm.batches import to_list_array, hash_rows, offsets
from lotwise.runtime import materialize_phase

# A table has one row per part. In a message, ``part`` is the destination and ``origin`` the sender.
TABLE_SCHEMA = "part bigint, fields array<binary>"
MESSAGE_SCHEMA = f"{TABLE_SCHEMA}, origin bigint"
# Approximate limit on the number of senders per shard or relay (fan-in).
MAX_SENDERS = 1 << 16

# These rows take megabytes each, so the Parquet writer has to check its buffers after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

Fields = list[np.ndarray]


def store(phase: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the table or messages computed by a phase in the shared folder."""
    return materialize_phase(phase, _LARGE_ROW_WRITE_OPTIONS)


def sum_by_key(
    messages: DataFrame,
    n_senders: int,
    width: int,
    finalize: Callable[[np.ndarray], np.ndarray] = lambda sums: sums,
) -> DataFrame:
    """Aggregate :func:`scatter_partial_sums` output into a table of keys and ``finalize(sums)``."""

    def merge_sums(
        group: pa.Table, finalize: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        fields = np.array(unpack(group["fields"].to_pylist()))
        keys, sums = _sum_duplicate_keys(fields[:width], fields[width:])
        order = _argsort_by_leading_code(keys)
        packed = pack_fields([field[order] for field in (*keys, *finalize(sums))])
        return pa.table({"part": group["part"][:1], "fields": packed})

    if n_senders > MAX_SENDERS:
        relay_id = _relay_id(xxhash64(spark_partition_id(), "fields"), n_senders)
        relay_groups = messages.withColumn("relay", relay_id).groupBy("part", "relay")
        messages = relay_groups.applyInArrow(
            lambda group: merge_sums(group, np.asarray), TABLE_SCHEMA
        )
    return messages.groupBy("part").applyInArrow(
        lambda group: merge_sums(group, finalize), TABLE_SCHEMA
    )


def scatter_partial_sums(
    keys: np.ndarray, values: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Sum values by key locally and build one message per destination shard."""
    keys, sums = _sum_duplicate_keys(keys, values)
    shard_ids, order = _route_keys(keys, n_shards)
    return _build_messages(
        np.vstack([keys, sums]).take(order, axis=1), shard_ids[order], origin=0
    )


def request_lookups(
    parts: DataFrame,
    key_fn: Callable[[Fields], np.ndarray],
    tables: Sequence[DataFrame],
    n_shards: int,
    may_relay: bool,
) -> DataFrame:
    """Look up each part's keys in tables that hold one value per key.

    Returns the response messages, which :func:`map_with_lookups` consumes.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, fields in iter_parts(batches):
            keys, _ = _factorize_keys(key_fn(fields))
            shard_ids, order = _route_keys(keys, n_shards)
            yield _build_messages(
                keys.take(order, axis=1), shard_ids[order], origin=part_id
            )

    n_tables = len(tables)

    def serve_requests(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(requests):
            return pa.table({})
        packed_keys = requests["fields"].to_pylist()
        key_hashes = hash_rows(unpack(packed_keys))
        values = np.zeros((n_tables, len(key_hashes)), np.uint64)
        for row in shard_rows.to_pylist():
            *keys, stored_values = unpack([row["fields"]])
            match_idx = pd.Index(hash_rows(keys)).get_indexer(key_hashes)
            values[row["tag"]] = np.where(match_idx < 0, 0, stored_values[match_idx])
        packed = pack_fields(values, offsets(_first_field_lengths(packed_keys)))
        return pa.table(
            {"part": requests["origin"], "fields": packed, "origin": requests["part"]}
        )

    requests = parts.mapInArrow(build_requests, MESSAGE_SCHEMA)
    if may_relay and (n_senders := parts.count()) > MAX_SENDERS:
        return _look_up_via_relays(requests, n_senders, tables, n_shards)
    cogrouped = requests.groupBy("part").cogroup(_tag_and_union(tables).groupBy("part"))
    return cogrouped.applyInArrow(serve_requests, MESSAGE_SCHEMA)


def _relay_id(sender: Column, n_senders: int) -> Column:
    return pmod(sender, lit(math.ceil(n_senders / MAX_SENDERS)))


def _look_up_via_relays(
    requests: DataFrame, n_senders: int, tables: Sequence[DataFrame], n_shards: int
) -> DataFrame:
    """Route requests through relays, each of which deduplicates its keys and queries one shard.

    The responses are the same as for a direct lookup.
    """

    def merge_requests(group: pa.Table) -> pa.Table:
        packed_keys = group["fields"].to_pylist()
        addresses = (group[name].to_numpy() for name in ("origin", "part"))
        return pa.table(
            {
                "fields": pack_fields(
                    [
                        *unpack(packed_keys),
                        _first_field_lengths(packed_keys),
                        *addresses,
                    ]
                )
            }
        )

    def build_responses(fields: Fields, results: list[np.ndarray]) -> pa.RecordBatch:
        sizes, sender_ids, shard_ids = (field.view(np.int64) for field in fields[-3:])
        packed = pack_fields(results[0], offsets(sizes))
        return pa.record_batch(
            {"part": sender_ids, "fields": packed, "origin": shard_ids}
        )

    routed_requests = requests.withColumn(
        "relay", _relay_id(xxhash64("origin"), n_senders)
    )
    merged_requests = routed_requests.groupBy("part", "relay").applyInArrow(
        merge_requests, "fields array<binary>"
    )
    parts = store(
        lambda: merged_requests.select(
            monotonically_increasing_id().alias("part"), "fields"
        )
    )
    lookup = (lambda fields: np.array(fields[:-3]), tables)
    return map_with_lookups(
        parts, [lookup], n_shards, build_responses, MESSAGE_SCHEMA, may_relay=False
    )


def map_with_lookups(
    parts: DataFrame,
    lookups: Sequence[tuple[Callable[[Fields], np.ndarray], Sequence[DataFrame]]],
    n_shards: int,
    map_fn: Callable[[Fields, list[np.ndarray]], pa.RecordBatch],
    schema: str,
    may_relay: bool = True,
) -> DataFrame:
    """Call ``map_fn`` with each part's fields and the result of each lookup.

    A lookup pairs a function that extracts a part's keys with the tables to search. Its result is
    a matrix with one row per table and one column per key, with 0 for missing keys.
    """
    responses = [
        store(lambda: request_lookups(parts, *lookup, n_shards, may_relay))
        for lookup in lookups
    ]
    lookup_specs = [(key_fn, len(tables)) for key_fn, tables in lookups]

    def map_part(part: pa.Table, part_responses: pa.Table) -> pa.Table:
        fields = unpack(part["fields"].to_pylist())
        rows = part_responses.sort_by("origin").to_pylist()
        results = []
        for tag, (key_fn, n_tables) in enumerate(lookup_specs):
            # Responses omit the keys and follow request order, so recompute that order here.
            keys, codes = _factorize_keys(key_fn(fields))
            values = np.zeros((n_tables, keys.shape[1]), np.uint64)
            if len(codes):
                response_fields = unpack(
                    row["fields"] for row in rows if row["tag"] == tag
                )
                _, order = _route_keys(keys, n_shards)
                for table_values, response_values in zip(values, response_fields):
                    table_values[order] = response_values
            results.append(values.take(codes, axis=1))
        return pa.Table.from_batches([map_fn(fields, results)])

    cogrouped = parts.groupBy("part").cogroup(_tag_and_union(responses).groupBy("part"))
    return cogrouped.applyInArrow(map_part, schema)


def iter_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Fields]]:
    """Yield the id and unpacked fields of each part of a table."""
    for batch in batches:
        for part_id, fields in zip(batch["part"], batch["fields"]):
            yield part_id.as_py(), unpack([fields.as_py()])


def pack_fields(
    fields: Sequence[np.ndarray], bounds: np.ndarray | None = None
) -> pa.ListArray:
    """Varint-encode fields into a single cell, or one cell per pair of consecutive ``bounds``."""
    columns = []
    for field in fields:
        data, starts = _encode_varints(field.astype(np.uint64, copy=False))
        cell_offsets = starts[[0, -1] if bounds is None else bounds].astype(np.int32)
        buffers = [None, pa.py_buffer(cell_offsets), pa.py_buffer(data)]
        columns.append(
            pa.Array.from_buffers(pa.binary(), len(cell_offsets) - 1, buffers)
        )
    n_cells = len(columns[0])
    cell_order = (
        np.arange(len(columns) * n_cells).reshape(len(columns), n_cells).T.ravel()
    )
    return to_list_array(
        pa.concat_arrays(columns).take(cell_order), np.full(n_cells, len(columns))
    )


def unpack(cells: Iterable[Sequence[bytes]]) -> Fields:
    """Decode packed cells, concatenating each field across cells."""
    return [
        _decode_varints(np.frombuffer(b"".join(field), np.uint8))
        for field in zip(*cells)
    ]


def _first_field_lengths(cells: Iterable[Sequence[bytes]]) -> np.ndarray:
    """Count the values in the first field of each packed cell."""
    return np.array(
        [np.count_nonzero(np.frombuffer(cell[0], np.uint8) < 128) for cell in cells]
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints and return the bytes and the value offsets.

    The least significant bits come first, and the high bit of each byte is the continuation bit.
    """
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    starts = offsets(lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        continuation_idx = np.flatnonzero(values > 127)
        positions = positions[continuation_idx] + 1
        values = values[continuation_idx] >> 7
    data[starts[1:] - 1] &= 127
    return data, starts


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(positions):
        # At position 0 this wraps around to the last byte, which is safe as it also ends a value.
        prev_bytes = data[positions - 1]
        continuation_idx = np.flatnonzero(prev_bytes > 127)
        positions = positions[continuation_idx] - 1
        pending = pending[continuation_idx]
        values[pending] = values[pending] << 7 | prev_bytes[continuation_idx] & 127
    return values


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of appearance, and each input key's index into them."""
    codes, unique_hashes = pd.factorize(hash_rows(keys))
    unique_idx = np.empty(len(unique_hashes), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return keys.take(unique_idx, axis=1), codes


def _sum_duplicate_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, codes = _factorize_keys(keys)
    sums = np.zeros((len(values), keys.shape[1]), np.uint64)
    for field_sums, field in zip(sums, values):
        np.add.at(field_sums.view(np.int64), codes, field.view(np.int64))
    return keys, sums


def _argsort_by_leading_code(keys: np.ndarray) -> np.ndarray:
    """Return indices that cluster keys with the same small leading code, for better compression."""
    return np.argsort(np.minimum(keys[0], 2**16 - 1).astype(np.uint16), kind="stable")


def _route_keys(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard id and the indices that sort the keys into send order."""
    shard_ids = ((hash_rows(keys) >> 32) * n_shards >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    order = _argsort_by_leading_code(keys)
    return shard_ids, order[np.argsort(shard_ids[order], kind="stable")]


def _build_messages(
    fields: np.ndarray, shard_ids: np.ndarray, origin: int
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1))
    return pa.record_batch(
        {
            "part": shard_ids[starts].astype(np.int64),
            "fields": pack_fields(fields, np.append(starts, len(shard_ids))),
            "origin": np.full(len(starts), origin),
        }
    )


def _tag_and_union(dfs: Sequence[DataFrame]) -> DataFrame:
    union_df, *other_dfs = (
        df.withColumn("tag", lit(tag)) for tag, df in enumerate(dfs)
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df)
    return union_df
