"""Detect benchmark contamination in training documents, including passages with substituted words.

Texts are tokenized into lowercase runs of letters and digits; in scripts without spaces, each
letter is a word. A document *overlaps* a benchmark item if 13 of 16 consecutive words match at some
alignment. Shorter items require the same ratio, rounded up: 10 of 12 words, 5 of 6, and every word
for items of up to 5.

Candidates are found with spaced seeds: masks that hash some of the words at a position and ignore
the others. Masks are chosen per item length so that every overlap has a position where one mask
hashes only matching words. Each hit is then verified against its context, so the result is exact.

Thousands of items may share a prompt template, and therefore a seed. A hit on such a seed is
compared with the template once, and with an individual item only if it overlaps the template or
contains one of that item's distinguishing words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    getbit,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotwise.llm.corpus import document_key, bind_once, text_or_empty, exclude_keys
from lotwise.operators.groups import first_per_key, join_evenly, join_lookup
from lotwise.runtime import materialize, materialize_phase

# Maximum number of 8-byte seeds per broadcast. Larger sets need one corpus scan per batch.
MAX_BROADCAST_SEEDS = 8_000_000
# Shorter overlaps are reported, but by default are considered too common to drop a document.
MIN_EVIDENCE = 5
# A seed with more benchmark occurrences than this is assumed to be part of a prompt template.
FREQUENT_SEED_THRESHOLD = 32

_CHUNK_WORDS = 256
_MAX_SINGLE_MASK_LENGTH = 8
# A context word is part of the prompt if over this fraction of the seed's occurrences contain it.
_PROMPT_SHARE = 1 / 8
# Padding values for documents and items. They differ so that padding never counts as a match.
_DOC_BLANK, _ITEM_BLANK = 0, 1
# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)


@dataclass(frozen=True)
class OverlapRule:
    """Require ``matches`` of ``window`` words to match. In ``masks``, 1 is hashed and 0 ignored."""

    window: int = 16
    matches: int = 13
    masks: tuple[str, ...] = ("1111011", "1101111", "111111")

    def __post_init__(self) -> None:
        if not 0 < self.matches <= self.window <= 32:
            raise ValueError(
                "matches and window must satisfy 0 < matches <= window <= 32"
            )
        if not _masks_cover_all_overlaps(self.masks, self.window, self.matches):
            raise ValueError(
                "These masks would miss some overlaps; use lighter or more masks"
            )

    def masks_for(self, item_words: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of this length."""
        window = min(item_words, self.window)
        matches = math.ceil(window * self.matches / self.window)
        if _masks_cover_all_overlaps(self.masks, window, matches):
            return self.masks
        return (_find_max_weight_mask(window, matches),)


def _masks_cover_all_overlaps(masks: Sequence[str], window: int, matches: int) -> bool:
    shifted = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    mismatches = combinations([1 << pos for pos in range(window)], window - matches)
    return not any(
        all(mask_bits & bits for mask_bits in shifted) for bits in map(sum, mismatches)
    )


@cache
def _find_max_weight_mask(window: int, matches: int) -> str:
    """Return the short mask that hashes the most words while detecting every overlap by itself."""
    masks = (f"{bits:b}" for bits in range(1, 2**_MAX_SINGLE_MASK_LENGTH, 2))
    valid_masks = (
        mask for mask in masks if _masks_cover_all_overlaps([mask], window, matches)
    )
    return max(valid_masks, key=lambda mask: mask.count("1"))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per document and overlapping benchmark item (``item_id``, ``text``).

    ``matched_words`` counts how many of the item's ``item_words`` match within an overlap. The
    matches span the zero-based document positions ``first_word`` to ``last_word``. Clean documents
    produce no rows, and null or empty texts never overlap. Duplicate documents and items are
    reported once. Texts are never truncated, and there is no minimum item length.
    """
    return _compute_overlaps(docs, benchmark, rule, broadcast_seeds).select(
        "key.doc_id",
        "item.item_id",
        "matched_words",
        "item_words",
        "first_word",
        "last_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    min_words: int = MIN_EVIDENCE,
) -> DataFrame:
    """Drop rows that overlap a benchmark item in at least ``min_words`` words.

    All columns are preserved, and the remaining rows are not deduplicated.
    """
    eligible_items = benchmark.filter(size(_tokenize(text_or_empty())) >= min_words)
    overlaps = _compute_overlaps(
        docs, eligible_items, rule, MAX_BROADCAST_SEEDS, enough_words=min_words
    )
    return exclude_keys(
        docs, overlaps.filter(col("matched_words") >= min_words)
    ).select("row.*")


def _tokenize(text: Column) -> Column:
    word_chars = r"\p{L}\p{M}\p{N}"
    # The leading a-z range is a fast path: ASCII letters match on the first comparison.
    pattern = (
        f"[a-z[{word_chars}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{word_chars}]\\p{{M}}*"
    )
    return regexp_extract_all(lower(text), lit(pattern), 0)


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    broadcast_seeds: int,
    enough_words: float = math.inf,
) -> DataFrame:
    """Compute overlaps per document and item.

    If a document has an overlap of at least ``enough_words``, its other overlaps may be omitted.
    """

    def find_verified_overlaps() -> DataFrame:
        item_seeds, masks = _build_item_seeds(benchmark, rule)
        doc_seeds = _generate_seeds(
            docs.select(document_key(), text_or_empty()), rule, masks, _DOC_BLANK
        )
        hits = _match_seeds(doc_seeds.drop("mask_no"), item_seeds, broadcast_seeds)
        seed_counts = item_seeds.groupBy("seed").agg(count("*").alias("n_places"))
        frequent_seeds = seed_counts.filter(col("n_places") > FREQUENT_SEED_THRESHOLD)
        if not frequent_seeds.isEmpty():
            refined_seeds, item_seeds = _refine_frequent_seeds(
                hits, item_seeds, frequent_seeds, rule, enough_words
            )
            hits = _match_seeds(refined_seeds, item_seeds, broadcast_seeds)
        candidates = join_evenly(hits, item_seeds, ["seed"], spread_by=["key", "place"])
        word_matches = candidates.select(
            "key",
            "item",
            "item_words",
            "place",
            "item_place",
            explode(_matching_word_offsets(rule)).alias("step"),
        )
        position = col("place") + col("step")
        return word_matches.groupBy("key", "item", "item_words").agg(
            count_distinct(col("item_place") + col("step")).alias("matched_words"),
            F.min(position).alias("first_word"),
            F.max(position).alias("last_word"),
        )

    return materialize_phase(find_verified_overlaps)


def _build_item_seeds(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, list[str]]:
    """Return materialized item seeds, using the masks for each item length, and all masks used."""
    items = benchmark.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        size(_tokenize(text_or_empty())).cast("bigint").alias("item_words"),
        text_or_empty(),
    )
    items = items.filter(col("item_words") > 0).distinct()
    length = least("item_words", lit(rule.window))
    masks_by_length = {
        n: rule.masks_for(n) for (n,) in items.select(length).distinct().collect()
    }
    masks = sorted(
        {mask for item_masks in masks_by_length.values() for mask in item_masks}
        or rule.masks
    )
    mask_applies = lit(False)
    for n, item_masks in masks_by_length.items():
        mask_applies |= (length == n) & col("mask_no").isin(
            *map(masks.index, item_masks)
        )
    seeds = (
        _generate_seeds(items, rule, masks, _ITEM_BLANK)
        .filter(mask_applies)
        .drop("mask_no")
    )
    item_seeds = seeds.withColumnsRenamed(
        {"place": "item_place", "around": "item_around"}
    )
    return materialize(item_seeds), masks


def _match_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, broadcast_seeds: int
) -> DataFrame:
    """Filter document seeds with a broadcast semi-join, so only matches leave the scanning task."""
    distinct_seeds = item_seeds.select("seed").distinct()
    n_batches = max(1, math.ceil(distinct_seeds.count() / broadcast_seeds))
    batches = (
        distinct_seeds.filter(pmod("seed", lit(n_batches)) == i)
        for i in range(n_batches)
    )
    hits = (
        materialize(doc_seeds.join(broadcast(batch), "seed", "left_semi"))
        for batch in batches
    )
    return reduce(DataFrame.union, hits)


def _refine_frequent_seeds(
    hits: DataFrame,
    item_seeds: DataFrame,
    frequent_seeds: DataFrame,
    rule: OverlapRule,
    enough_words: float,
) -> tuple[DataFrame, DataFrame]:
    """Replace frequent seeds on both join sides with more selective ones, without losing overlaps.

    Each item occurrence gets a seed for its prompt and one per distinguishing word. Each hit gets
    one per prompt that it overlaps and one per context word.
    """
    occurrences = materialize(
        _with_prompts(join_lookup(item_seeds, frequent_seeds, ["seed"], "inner"), rule)
    )
    prompts = occurrences.select(
        "seed",
        "prompt_seed",
        least("item_words", lit(rule.window)).alias("item_words"),
        col("prompt").alias("item_around"),
    )
    candidates = join_lookup(
        hits, prompts.distinct(), ["seed"], "inner", ["key", "place"]
    )
    meets_threshold = _min_required_matches(rule) >= enough_words
    overlapping = candidates.filter(size(_matching_word_offsets(rule)) > 0)
    prompt_hits = materialize(
        overlapping.withColumn("seed", col("prompt_seed")).drop("item_around")
    )

    by_prompt = occurrences.withColumn("seed", col("prompt_seed")).select(
        item_seeds.columns
    )
    item_seed_dfs = (
        join_lookup(item_seeds, frequent_seeds, ["seed"], "left_anti"),
        occurrences.withColumn("seed", explode("word_seeds")).select(
            item_seeds.columns
        ),
        first_per_key(
            by_prompt.filter(meets_threshold), ["seed"], ["item", "item_place"]
        ),
        by_prompt.filter(~meets_threshold),
    )
    unresolved_hits = join_lookup(
        hits,
        prompt_hits.filter(meets_threshold).select("key").distinct(),
        ["key"],
        "left_anti",
    )
    word_seeds = transform("around", lambda word, offset: _word_seed(offset, word))
    by_word = unresolved_hits.withColumn(
        "seed", explode(array_append(word_seeds, col("seed")))
    )
    refined_item_seeds = materialize(reduce(DataFrame.unionByName, item_seed_dfs))
    return by_word.union(prompt_hits.select(by_word.columns)), refined_item_seeds


def _with_prompts(occurrences: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add ``prompt``, ``prompt_seed`` and ``word_seeds`` to each occurrence of a frequent seed.

    The prompt consists of the context words shared by many occurrences. If a window allows k
    mismatches, one of its k + 1 rarest words must match. Those outside the prompt are the
    *distinguishing* words: if none of them matches, the overlap is entirely within the prompt.
    """
    radius = rule.window - 1
    other_cols = [name for name in occurrences.columns if name != "item_around"]
    words = occurrences.select(
        *other_cols, posexplode("item_around").alias("step", "word")
    )
    counts = words.groupBy("seed", "step", "word").agg(count("*").alias("key_rows"))
    with_counts = join_evenly(
        words, materialize(counts), ["seed", "step", "word"], ["item"]
    )
    in_item = (col("item_place") + col("step") - radius).between(
        0, col("item_words") - 1
    )
    word_freq = struct(
        when(in_item, col("key_rows")).otherwise(0).alias("n"), "step", "word"
    )
    context = sort_array(collect_set(struct("step", word_freq.alias("rarity"))))[
        "rarity"
    ]

    def is_prompt_word(entry: Column) -> Column:
        return entry["n"] > col("n_places") * _PROMPT_SHARE

    def build_word_seeds(start: Column) -> Column:
        by_frequency = sort_array(F.slice("context", start + 1, rule.window))
        rarest = F.slice(by_frequency, 1, rule.window - _min_required_matches(rule) + 1)
        distinguishing = F.filter(
            rarest, lambda entry: (entry["n"] > 0) & ~is_prompt_word(entry)
        )
        return transform(
            distinguishing, lambda entry: _word_seed(entry["step"], entry["word"])
        )

    def mask_non_prompt_word(entry: Column) -> Column:
        return when(is_prompt_word(entry), entry["word"]).otherwise(_ITEM_BLANK)

    starts = sequence(lit(0), lit(radius))
    return (
        with_counts.groupBy(other_cols)
        .agg(context.alias("context"))
        .select(
            *other_cols,
            col("context.word").alias("item_around"),
            transform("context", mask_non_prompt_word).alias("prompt"),
            array_distinct(flatten(transform(starts, build_word_seeds))).alias(
                "word_seeds"
            ),
        )
        .withColumn(
            "prompt_seed", xxhash64("seed", _min_required_matches(rule), "prompt")
        )
    )


def _word_seed(offset: Column, word: Column) -> Column:
    return xxhash64("seed", offset, word)


def _min_required_matches(rule: OverlapRule) -> Column:
    """Return the number of matching words required per window for an item of ``item_words``."""
    window_size = least("item_words", lit(rule.window))
    return ceil(window_size * rule.matches / rule.window).cast("int")


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, masks: Sequence[str], padding: int
) -> DataFrame:
    """Return a row per word and mask: ``seed``, position (``place``) and context (``around``).

    Context words are hashed. Texts are padded at both ends with ``padding``, which must differ
    between documents and items.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    radius = rule.window - 1
    pad = array_repeat(lit(padding), radius)
    words = concat(pad, transform(_tokenize(col("text")), lambda w: F.hash(w)), pad)

    # Overlapping chunks bound the row size regardless of text length.
    def split_into_chunks(padded: Column) -> Column:
        return transform(
            sequence(lit(0), size(padded) - 2 * radius, lit(_CHUNK_WORDS)),
            lambda start: F.slice(padded, start + 1, _CHUNK_WORDS + 2 * radius),
        )

    chunk, offset = col("chunk"), col("offset")
    hashes = [
        xxhash64(
            lit(mask_index),
            *(
                get(chunk, offset + (radius + i))
                for i, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    return (
        texts.select(
            *other_cols,
            posexplode(bind_once(words, split_into_chunks)).alias("chunk_no", "chunk"),
        )
        .filter(size(chunk) > 2 * radius)
        .withColumn("offset", explode(sequence(lit(0), size(chunk) - 2 * radius - 1)))
        .select("*", posexplode(array(*hashes)).alias("mask_no", "seed"))
        .select(
            *other_cols,
            "mask_no",
            "seed",
            (col("chunk_no").cast("bigint") * _CHUNK_WORDS + offset).alias("place"),
            F.slice(chunk, offset + 1, 2 * radius + 1).alias("around"),
        )
    )


def _matching_word_offsets(rule: OverlapRule) -> Column:
    """Return the offsets, relative to a hit, of matching words in windows that satisfy the rule."""
    radius = rule.window - 1

    def shift_left(bits: int, n_bits: Column) -> Column:
        return call_function("shiftleft", lit(bits).cast("bigint"), n_bits)

    zero = lit(0).cast("bigint")
    match_flags = reverse(
        zip_with("around", "item_around", lambda a, b: (a == b).cast("bigint"))
    )
    match_bits = aggregate(
        match_flags, zero, lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
    )

    def merge_qualifying_windows(bits: Column) -> Column:
        def merge_window(acc: Column, start: Column) -> Column:
            window = bits.bitwiseAND(shift_left(2**rule.window - 1, start))
            window_size = least("item_words", lit(rule.window))
            qualifies = bit_count(window) * rule.window >= window_size * rule.matches
            return when(qualifies, acc.bitwiseOR(window)).otherwise(acc)

        return aggregate(sequence(lit(0), lit(radius)), zero, merge_window)

    return bind_once(
        bind_once(match_bits, merge_qualifying_windows),
        lambda overlap_bits: F.filter(
            sequence(lit(-radius), lit(radius)),
            lambda offset: getbit(overlap_bits, offset + radius) == 1,
        ),
    )
