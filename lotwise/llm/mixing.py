"""Mix sources according to target weights, in fixed-size blocks of words.

1. Each source gets a *target*: its weighted share of the mix, capped at ``max_epochs`` times its
   size. Any shortfall from a small source is redistributed among the others.
2. Each target is rounded to whole words and split into blocks, the last of which may be shorter.
   Shards are filled in order, taking each block from the source with the highest Sainte-Laguë
   quotient ``words / (2 * blocks so far + 1)``. This gives each shard an integer *quota* per source.
3. A source's documents are concatenated in a seeded random order, once per required epoch, and the
   resulting stream is split into blocks. Each shard is assigned a *block range* proportional to its
   quota and samples that many evenly spaced blocks from it, starting at a seeded offset. Blocks are
   skipped only in the last epoch, so no word is repeated before all have been used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotwise.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    literal_table,
    text_or_empty,
)
from lotwise.operators.groups import GroupSpec, join_lookup
from lotwise.operators.ordering import number_rows, running_sum
from lotwise.runtime import materialize

BLOCK_WORDS = 1024

_IDENTITY_COLUMNS = ["key", "origin", "variant"]

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``origin`` wraps the source in a struct to make a null-safe join key.

    ``documents`` has one row per input row, with its ``pieces`` that fall in selected blocks.
    ``seats`` has one row per allocated ``shard`` and ``origin``, giving the number of ``blocks``
    the shard takes from that source, starting at ``first_block``.
    """

    documents: DataFrame
    seats: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and words ``taken``."""
        words_taken = aggregate(
            "pieces.words", lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return self.documents.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "origin.source",
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` each ``shard`` takes from each ``source``."""
        return self.seats.select("shard", "origin.source", "blocks")

    def pieces(self) -> DataFrame:
        """Return a row per document piece in a block: offset ``first_word``, length ``words``."""
        return self.documents.select("origin.source", "key.doc_id", inline("pieces"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per occurrence in the mix.

        For a partially sampled document, ``text`` is the excerpt and ``n_chars``, if present, is
        its length. Documents with no words are never sampled. ``docs`` must be the rows the plan
        was built from; rows that differ only in additional columns keep their own values.
        """
        keyed_df = docs.select(*_identity_columns(), struct("*").alias("row"))
        spans_df = self.documents.select(
            *_IDENTITY_COLUMNS, "size", inline(_merge_adjacent_pieces(col("pieces")))
        )
        words = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        start = col("first_word").cast("int") + 1
        n_words = col("words").cast("int")
        excerpt = array_join(F.slice(words, start, n_words), "")
        excerpt_row = col("row").withField("text", excerpt)
        if "n_chars" in docs.columns:
            excerpt_row = excerpt_row.withField(
                "n_chars", F.length(excerpt).cast(dict(docs.dtypes)["n_chars"])
            )
        return (
            keyed_df.dropDuplicates(_IDENTITY_COLUMNS)
            .join(spans_df, _IDENTITY_COLUMNS)
            .select(
                when(n_words < col("size"), excerpt_row)
                .otherwise(col("row"))
                .alias("row")
            )
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    n_shards: int = 16,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs``, which needs a ``source`` column.

    ``weights`` maps sources to weights; missing sources default to 0. A sequence is instead cycled
    over the sources in code point order. Null is treated as a separate source and sorts last.

    A document's size is its word count, split on ASCII whitespace; null text has size 0. Duplicate
    rows count as separate documents. Quotient ties are broken by source order, so the plan is
    deterministic for the same rows and seed. The number of words a source gets is independent of
    ``block_words``: a source with less than a block gets one short block, and a very long document
    spans multiple blocks.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(weight_values) < 0 or volume < 0 or max_epochs <= 0:
        raise ValueError(
            "Weights and volume must not be negative, and max_epochs must be positive"
        )
    if min(n_shards, block_words) < 1:
        raise ValueError("There must be at least one shard, and one word in a block")
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes_df = materialize(
        docs.select(*_identity_columns(), word_count.alias("size"))
    )
    sources_df = _with_targets(
        *_assign_source_weights(doc_sizes_df, weights), volume, max_epochs
    )
    rounded_target = least(F.round("target"), floor("capacity")).cast("bigint")
    sources_df = materialize(sources_df.withColumn("mix_words", rounded_target))
    allocations_df = materialize(
        _allocate_shard_blocks(sources_df, block_words, n_shards)
    )
    source_ranges_df = _with_block_ranges(sources_df, allocations_df, block_words, seed)
    doc_ranges_df = join_lookup(
        _with_start_offsets(doc_sizes_df, seed),
        source_ranges_df,
        ["origin"],
        "inner",
        ["key"],
    )
    pieces = _selected_pieces(block_words).alias("pieces")
    return MixPlan(
        doc_ranges_df.select(
            *_IDENTITY_COLUMNS, "size", "source_size", "target", pieces
        ),
        allocations_df,
    )


def _identity_columns() -> list[Column]:
    """Return the columns identifying a row: ``key``, ``origin`` and a hash of non-text columns."""
    metadata_json = to_json(struct("*").dropFields("text"))
    return [document_key(), _origin_key(), xxhash64(metadata_json).alias("variant")]


def _origin_key() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("bigint"))


def _decimal_product(left: Column, right: Column) -> Column:
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _assign_source_weights(
    doc_sizes_df: DataFrame, weights: Weights
) -> tuple[DataFrame, GroupSpec]:
    spark = doc_sizes_df.sparkSession
    sources_df = materialize(
        doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    global_group = GroupSpec.bounded(spark, [], sources_df.count())
    sources_df = number_rows(
        sources_df, global_group, [asc_nulls_last("origin.source")], "source_no"
    )
    if isinstance(weights, Mapping):
        weights_df = literal_table(
            spark, weights.items(), "source string, weight double"
        )
        weighted_df = sources_df.join(
            weights_df.select(_origin_key(), "weight"), "origin", "left"
        )
        return weighted_df.fillna({"weight": 0.0}), global_group
    weight_index = ((col("source_no") - 1) % len(weights)).cast("int")
    return (
        sources_df.withColumn("weight", lit(list(map(float, weights)))[weight_index]),
        global_group,
    )


def _with_targets(
    sources_df: DataFrame, global_group: GroupSpec, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``capacity`` and ``target`` columns using non-iterative water-filling.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming exactly
    the preceding ones are exhausted gives a candidate level of words per unit weight for the rest.
    Assuming too few or too many underestimates the level, so the true level is the maximum.
    """
    capacity = col("capacity")
    weight = col("weight")
    sources_df = materialize(
        sources_df.withColumn("capacity", col("source_size") * float(max_epochs))
    )
    word_budget = volume * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    order = [capacity / weight, col("source_no")]
    ranked_df = running_sum(
        sources_df.filter(weight > 0), global_group, order, "capacity", "spent"
    )
    ranked_df = running_sum(
        ranked_df, global_group, [key.desc() for key in order], "weight", "weight_left"
    )
    level = ranked_df.agg(
        F.max((word_budget - col("spent") + capacity) / col("weight_left"))
    ).first()[0]
    return sources_df.withColumn("target", least(capacity, weight * (level or 0.0)))


def _allocate_shard_blocks(
    sources_df: DataFrame, block_words: int, n_shards: int
) -> DataFrame:
    """Allocate blocks to shards by differencing the cumulative allocations at shard boundaries."""
    mix_words = col("mix_words")
    source_blocks = _integer_divide(mix_words + block_words - 1, block_words)
    demands_df = sources_df.filter(mix_words > 0).withColumns(
        {"claim": mix_words, "supply": source_blocks}
    )
    n_blocks = demands_df.agg(F.sum("supply")).first()[0] or 0
    shard_ends = [
        ((shard + 1) * n_blocks + n_shards - 1) // n_shards for shard in range(n_shards)
    ]
    previous_total = lag("seats", 1, 0).over(
        Window.partitionBy("origin").orderBy("house_no")
    )
    allocations_df = _apportion(demands_df, shard_ends).select(
        "origin",
        col("house_no").alias("shard"),
        previous_total.alias("first_block"),
        (col("seats") - previous_total).alias("blocks"),
    )
    return allocations_df.filter(col("blocks") > 0)


def _apportion(demands_df: DataFrame, block_totals: list[int]) -> DataFrame:
    """Apportion each of ``block_totals`` among the sources using the Sainte-Laguë method.

    In the result, ``house_no`` is the index of the total and ``seats`` is a source's block count.

    A source gets at most its ``supply``, which is its ``claim`` in blocks, rounded up. Dividing the
    claims by a common divisor and rounding is off by at most half a block per source. With n
    sources, each therefore gets between its share of ``total - n`` and its share of ``total + n``.
    Only the blocks between these bounds are ranked: a few per source, regardless of the total.
    """
    n_sources, total_demand = demands_df.agg(count("*"), F.sum("claim")).first()
    demand, block_total, block_number, guaranteed = map(
        col, ["claim", "house", "seat", "sure"]
    )
    share = demand / (total_demand or 1)
    lower_bound = greatest(floor(share * (block_total - n_sources)), lit(0))
    upper_bound = least(ceil(share * (block_total + n_sources)), "supply")
    indexed_totals = posexplode(lit(block_totals).cast("array<bigint>")).alias(
        "house_no", "house"
    )
    # A source's first row covers all its guaranteed blocks; each further row is one extra block.
    candidates_df = (
        demands_df.select("origin", "source_no", "claim", "supply", indexed_totals)
        .withColumn("sure", lower_bound)
        .withColumn("seat", explode(sequence(guaranteed, upper_bound)))
        .withColumns(
            {
                "contested": block_number > guaranteed,
                "quotient": demand / (2 * block_number - 1),
            }
        )
        .withColumn("seats", when(col("contested"), 1).otherwise(guaranteed))
    )
    group_spec = GroupSpec.bounded(demands_df.sparkSession, ["house_no"], 5 * n_sources)
    order = ["contested", desc("quotient"), "source_no", "seat"]
    allocated_df = running_sum(
        candidates_df, group_spec, order, "seats", "filled"
    ).filter(col("filled") <= block_total)
    return allocated_df.groupBy("house_no", "origin").agg(F.sum("seats").alias("seats"))


def _with_block_ranges(
    sources_df: DataFrame, allocations_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Add each source's ``epochs`` and ``stretches``, its per-shard block ranges ``[low, high)``."""
    mix_words = col("mix_words")
    source_size = col("source_size")
    epochs = col("epochs")
    skipped_blocks = _integer_divide(epochs * source_size - mix_words, block_words)
    full_epoch_blocks, target_blocks = (
        _integer_divide(n_words + block_words - 1, block_words)
        for n_words in ((epochs - 1) * source_size, mix_words)
    )

    def to_stream_index(mix_index: Column) -> Column:
        last_epoch_blocks = greatest(mix_index - full_epoch_blocks, lit(0))
        return mix_index + _integer_divide(
            _decimal_product(skipped_blocks, last_epoch_blocks),
            greatest(target_blocks - full_epoch_blocks, lit(1)),
        )

    first_block = col("first_block")
    n_blocks = col("blocks")
    block_range = struct(
        "shard",
        first_block,
        n_blocks,
        to_stream_index(first_block).alias("low"),
        to_stream_index(first_block + n_blocks).alias("high"),
        xxhash64(lit(seed), "origin", "shard").alias("draw"),
    )
    sources_df = sources_df.withColumn(
        "epochs", _integer_divide(mix_words - 1, greatest(source_size, lit(1))) + 1
    )
    by_source = allocations_df.join(sources_df, "origin").groupBy("origin")
    return sources_df.join(
        by_source.agg(collect_list(block_range).alias("stretches")), "origin", "left"
    )


def _with_start_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the document's word offset in its source's concatenated stream.

    The prefix sum is computed in hash-range buckets (``arc``). The bucket count scales with the
    number of shuffle partitions and does not affect the result.
    """
    partition_bits = int(
        doc_sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    hashed_df = doc_sizes_df.withColumn("draw", xxhash64(lit(seed), "key"))
    hashed_df = hashed_df.withColumn("arc", shiftright("draw", 64 - partition_bits - 2))

    def sum_preceding_words(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(cumulative_window) - col("size")

    bucket_offsets_df = (
        hashed_df.groupBy("origin", "arc")
        .agg(F.sum("size").alias("size"))
        .select(
            "origin", "arc", sum_preceding_words(["origin"], ["arc"]).alias("arc_start")
        )
    )
    offsets_df = hashed_df.withColumn(
        "start", sum_preceding_words(["origin", "arc"], ["draw", "key", "variant"])
    )
    offsets_df = join_lookup(offsets_df, bucket_offsets_df, ["origin", "arc"], "inner")
    return offsets_df.withColumn("start", col("arc_start") + col("start"))


def _selected_pieces(block_words: int) -> Column:
    """Return a document's word span in each selected block, with its ``shard`` and block number."""

    def build_piece(doc_start: Column, block: Column) -> Column:
        def sample_block(block_range: Column) -> Column:
            length = block_range["high"] - block_range["low"]
            quota = block_range["blocks"]
            # Systematic sampling: steps of `quota` cross a multiple of `length` exactly `quota` times.
            position = _decimal_product(block - block_range["low"], quota) + pmod(
                block_range["draw"], length
            )
            mix_index = block_range["first_block"] + _integer_divide(position, length)
            block_start = block * block_words
            block_size = least(
                lit(block_words), col("mix_words") - mix_index * block_words
            )
            start = greatest(doc_start, block_start)
            end = least(doc_start + col("size"), block_start + block_size)
            piece = struct(
                block_range["shard"].alias("shard"),
                mix_index.alias("block"),
                (start - block_start).alias("offset"),
                (start - doc_start).alias("first_word"),
                (end - start).alias("words"),
            )
            return when((position % length + quota >= length) & (start < end), piece)

        containing_ranges = F.filter(
            "stretches", lambda x: block.between(x["low"], x["high"] - 1)
        )
        return get(transform(containing_ranges, sample_block), 0)

    def build_epoch_pieces(epoch: Column) -> Column:
        doc_start = col("start") + epoch * col("source_size")
        blocks = sequence(
            _integer_divide(doc_start, block_words),
            _integer_divide(doc_start + col("size"), block_words),
        )
        return transform(blocks, lambda block: build_piece(doc_start, block))

    pieces = flatten(transform(sequence(lit(0), col("epochs") - 1), build_epoch_pieces))
    return F.filter(pieces, lambda x: x.isNotNull())


def _merge_adjacent_pieces(pieces: Column) -> Column:
    """Merge contiguous pieces into spans of ``first_word`` and ``words``."""
    starts = pieces["first_word"]
    ends = transform(pieces, lambda piece: piece["first_word"] + piece["words"])

    def is_adjacent_to_next(i: Column) -> Column:
        current_piece = get(pieces, i)
        next_piece = get(pieces, i + 1)
        return (current_piece["first_word"] + current_piece["words"]).eqNullSafe(
            next_piece["first_word"]
        )

    return zip_with(
        F.filter(starts, lambda _, i: ~is_adjacent_to_next(i - 1)),
        F.filter(ends, lambda _, i: ~is_adjacent_to_next(i)),
        lambda start, end: struct(
            start.alias("first_word"), (end - start).alias("words")
        ),
    )
