"""Multi-pattern substring matching against a table of phrases, in a single pass over each text.

Phrases are compiled into an Aho-Corasick automaton. If they fit within the automaton size limit,
it is broadcast and the rows are not shuffled. A larger table is split into shards of that size,
and each shard is matched against every block of distinct texts. Both strategies return the same
matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType, StructType

from lotwise.operators.groups import join_evenly, task_rows
from lotwise.runtime import materialize

# An automaton uses up to 50 bytes of worker memory per byte of phrase text.
AUTOMATON_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20


def with_matches(
    rows: DataFrame,
    text_col: str,
    phrases: DataFrame,
    row_key: Sequence[str],
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``matches``, a sorted array of the ``phrases`` rows whose ``phrase`` occurs in the text.

    A phrase matches as a substring, even inside a word or another phrase, and is listed once
    regardless of how often it occurs. Null or empty phrases and null texts never match.
    """
    phrases = materialize(phrases.filter(col("phrase") != ""))
    if (phrase_bytes := _total_bytes(phrases, "phrase")) > automaton_bytes:
        rows = materialize(rows)
        matches = _match_in_shards(
            rows, text_col, phrases, math.ceil(phrase_bytes / automaton_bytes)
        )
        joined = join_evenly(rows, matches, [text_col], row_key, "left")
        return joined.select(
            *rows.columns, coalesce("matches", array()).alias("matches")
        )

    table = phrases.toArrow()
    broadcast = rows.sparkSession.sparkContext.broadcast(
        (table, _build_automaton(table))
    )

    @arrow_udf(ArrayType(phrases.schema))
    def match_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").dictionary_encode()
        return _match_phrases(encoded.dictionary, *broadcast.value).take(
            encoded.indices
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    return rows.withColumn(
        "matches", sort_array(match_texts.asNondeterministic()(text_col))
    )


def _match_in_shards(
    rows: DataFrame, text_col: str, phrases: DataFrame, n_shards: int
) -> DataFrame:
    """Return each distinct matching text with its ``matches``, merged across phrase shards."""
    texts = materialize(rows.select(text_col).dropna().distinct())
    blocks_needed = max(
        _total_bytes(texts, text_col) / BLOCK_BYTES,
        texts.count() / task_rows(rows.sparkSession),
    )
    grid_dims = {"_shard": n_shards, "_block": max(math.ceil(blocks_needed), 1)}

    def group_by_cell(frame: DataFrame, column: str, hash_dim: str, replicate_dim: str):
        bucketed = frame.withColumn(
            hash_dim, pmod(F.hash(column), lit(grid_dims[hash_dim]))
        )
        replicated = bucketed.withColumn(
            replicate_dim, explode(sequence(lit(0), lit(grid_dims[replicate_dim] - 1)))
        )
        return replicated.groupBy(*grid_dims)

    def match_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns(list(grid_dims))
        return pa.table(
            {
                text_col: block[text_col],
                "matches": _match_phrases(
                    block[text_col], shard, _build_automaton(shard)
                ),
            }
        )

    schema = StructType(list(texts.schema)).add("matches", ArrayType(phrases.schema))
    cells = group_by_cell(texts, text_col, "_block", "_shard").cogroup(
        group_by_cell(phrases, "phrase", "_shard", "_block")
    )
    shard_matches = cells.applyInArrow(match_cell, schema).filter(size("matches") > 0)
    merged = sort_array(flatten(collect_list("matches")))
    return shard_matches.groupBy(text_col).agg(merged.alias("matches"))


def _total_bytes(frame: DataFrame, column: str) -> int:
    return frame.agg(F.sum(octet_length(column))).first()[0] or 0


def _build_automaton(phrases: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton that maps each phrase to its row indices in ``phrases``."""
    automaton = ahocorasick.Automaton()
    for row_index, phrase in enumerate(phrases["phrase"].to_pylist()):
        automaton.add_word(phrase, (*automaton.get(phrase, ()), row_index))
    automaton.make_automaton()
    return automaton


def _match_phrases(
    texts: pa.Array, phrases: pa.Table, automaton: ahocorasick.Automaton
) -> pa.ListArray:
    indices_per_text = [
        (
            list(
                {
                    row_index
                    for _, row_indices in automaton.iter(text)
                    for row_index in row_indices
                }
            )
            if len(phrases)
            else []
        )
        for text in texts.to_pylist()
    ]
    row_indices = pa.array(indices_per_text, pa.list_(pa.int32()))
    columns = [
        column.combine_chunks().take(row_indices.values) for column in phrases.columns
    ]
    matches = pa.StructArray.from_arrays(columns, phrases.column_names)
    return pa.ListArray.from_arrays(row_indices.offsets, matches)
