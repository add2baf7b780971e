"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams.

Texts are normalised to lower-case alphanumeric tokens, so comment markers, line wrapping and
punctuation are ignored. A licence is usually a small part of its document, so templates are
compared with *passages*. A passage is a span whose first and last bigrams are in the template and
occur only once in the span, and which gains no shared bigram when extended by a word on either
side. Any other span can be trimmed or extended to a passage that scores at least as high, so no
match is missed. Templates and passages whose sizes rule out a match are pruned before comparison.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotwise.llm.corpus import (
    document_key,
    bind_once,
    literal_table,
    plain_words,
    text_or_empty,
)
from lotwise.llm.license_templates import TEMPLATES, Template

# Spelling variants mapped to their canonical form.
EQUIVALENT_SPELLINGS = {"licenc": "licens", "https": "http", "&": " and "}
# Templates are sent to every task, so their total bigram count is capped.
MAX_TEMPLATE_BIGRAMS = 1_000_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, the primary ``license`` and ``dice``, and all ``matches`` per input row.

    A passage matches a template if the Dice coefficient of their bigram sets is at least
    ``min_dice`` and it contains the words that identify the licence and its version. A match is
    dropped if higher-scoring matches overlap more than half of it, so a notice is not also reported
    under every similarly worded licence.

    ``matches`` holds the best passage for each detected licence: its ``license``, ``dice``,
    ``shared_bigrams``, ``first_word`` (0-based) and ``n_words``. Matches are sorted by shared
    bigrams, then Dice, both descending, and the first is the primary match. Ties are broken by
    licence name, then by earliest passage.

    A document with no match, such as a null or empty one, gets a null licence, a Dice of 0 and an
    empty list. Duplicate rows are preserved. Long texts are scanned in full, in time proportional
    to the number of notices they contain.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie above 0 and at most at 1")
    # Sets of sizes a <= b have a Dice of at most 2a / (a + b), so a / b must reach this ratio.
    min_size_ratio = Fraction(str(min_dice)) / (2 - Fraction(str(min_dice)))
    spark = docs.sparkSession
    templates_df = literal_table(
        spark, templates, "license string, text string, naming array<string>"
    )
    required_bigrams = flatten(transform("naming", _hash_bigrams))
    patterns = templates_df.select(
        "license", array_distinct(_hash_bigrams(col("text"))), required_bigrams
    )
    patterns = [pattern for pattern in patterns.collect() if pattern[1]]
    if not 0 < sum(len(bigrams) for _, bigrams, _ in patterns) <= MAX_TEMPLATE_BIGRAMS:
        raise ValueError(f"The templates must hold 1 to {MAX_TEMPLATE_BIGRAMS} bigrams")
    matches_df = _select_best_matches(
        _find_matching_passages(_candidates(docs, patterns, min_size_ratio), min_dice)
    )
    primary_match = get("matches", 0)
    return (
        docs.select(document_key())
        .join(matches_df, "key", "left")
        .select(
            "key.doc_id",
            primary_match["license"].alias("license"),
            coalesce(primary_match["dice"], lit(0.0)).alias("dice"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def _hash_bigrams(text: Column) -> Column:
    """Return the hashes of the normalised word bigrams, in text order."""
    text = lower(text)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))

    def hash_word_pairs(words: Column) -> Column:
        n_pairs = greatest(size(words) - 1, lit(0))
        left_words = F.slice(words, 1, n_pairs)
        right_words = F.slice(words, 2, n_pairs)
        return zip_with(
            left_words, right_words, lambda left, right: xxhash64(left, right)
        )

    return bind_once(plain_words(text), hash_word_pairs)


def _candidates(
    docs: DataFrame,
    patterns: list[tuple[str, list[int], list[int]]],
    min_size_ratio: Fraction,
) -> DataFrame:
    """Return a row per document and ``template`` sharing enough bigrams to match. No shuffle.

    For a matching passage, ``least`` is the minimum number of shared bigrams and ``most`` is the
    maximum number of distinct bigrams.
    """
    records = [
        dict(license=spdx_id, template=template_bigrams, naming=required_bigrams)
        | dict(
            least=math.ceil(len(template_bigrams) * min_size_ratio),
            most=len(template_bigrams) // min_size_ratio,
        )
        for spdx_id, template_bigrams, required_bigrams in patterns
    ]
    bigram_fields = "template array<bigint>, naming array<bigint>"
    templates = from_json(
        lit(json.dumps(records)),
        f"array<struct<license string, {bigram_fields}, least bigint, most bigint>>",
    )

    def filter_templates(doc_bigrams: Column) -> Column:
        size_filtered = F.filter(
            templates, lambda candidate: candidate["least"] <= size(doc_bigrams)
        )
        return F.filter(
            size_filtered,
            lambda candidate: forall(
                candidate["naming"], lambda bigram: array_contains(doc_bigrams, bigram)
            )
            & (
                candidate["least"]
                <= size(array_intersect(candidate["template"], doc_bigrams))
            ),
        )

    vocabulary = {
        bigram for _, template_bigrams, _ in patterns for bigram in template_bigrams
    }
    return (
        # The explode prevents the optimizer from inlining the tokenizer at every reference.
        docs.select(
            document_key(),
            explode(array(_hash_bigrams(text_or_empty()))).alias("bigrams"),
        )
        .withColumn("hits", _match_bigrams(vocabulary))
        .select("*", inline(bind_once(array_distinct("hits.bigram"), filter_templates)))
    )


def _match_bigrams(vocabulary: set[int]) -> Column:
    """Find every occurrence of a ``vocabulary`` bigram in a text.

    ``at`` is its position and ``reach`` is the distance to its next occurrence or the end of text.
    """
    # A SQL IN list becomes one constant set and is built in a single call, regardless of length.
    in_clause = f"IN ({', '.join(f'{bigram}L' for bigram in sorted(vocabulary))})"
    hit_sql = f"IF(b {in_clause}, named_struct('bigram', b, 'at', i), NULL)"
    occurrences = expr(f"array_compact(transform(bigrams, (b, i) -> {hit_sql}))")

    def with_reach(hits: Column) -> Column:
        def add_reach_field(hit: Column, i: Column) -> Column:
            next_hit = get(hits, i + 1)
            next_position = when(next_hit["bigram"] == hit["bigram"], next_hit["at"])
            return hit.withField(
                "reach", coalesce(next_position, size("bigrams")) - hit["at"]
            )

        return transform(hits, add_reach_field)

    return bind_once(sort_array(occurrences), with_reach)


def _find_matching_passages(candidates_df: DataFrame, min_dice: float) -> DataFrame:
    """Return a row per passage and template with a Dice of at least ``min_dice``. No shuffle."""
    max_bigrams = col("most")

    def match_from_hit(hit: Column) -> Column:
        def slice_span(length: Column) -> Column:
            return F.slice("bigrams", hit["at"] + 1, length.cast("int"))

        # Only repetitive text needs a longer scan to reach the maximum number of distinct bigrams.
        lookahead = least(hit["reach"], 2 * max_bigrams)
        scan_length = when(
            size(array_distinct(slice_span(lookahead))) >= max_bigrams, lookahead
        ).otherwise(hit["reach"])
        return bind_once(
            slice_span(scan_length),
            lambda span: _match_prefix_passages(span, hit["at"], min_dice),
        )

    template_hits = F.filter(
        "hits", lambda hit: array_contains("template", hit["bigram"])
    )
    return candidates_df.select(
        "key", "license", inline(flatten(transform(template_hits, match_from_hit)))
    )


def _match_prefix_passages(span: Column, start: Column, min_dice: float) -> Column:
    """Return the matching passages that are prefixes of a bigram ``span`` at word offset ``start``.

    Distinct bigrams keep their first-occurrence order. The passage ending at the n-th shared bigram
    therefore shares n bigrams, and its set size is that bigram's position among the distinct ones.
    """
    previous_bigram = get("bigrams", start - 1)

    def score_prefixes(distinct_bigrams: Column, shared_bigrams: Column) -> Column:
        def score_prefix(last_bigram: Column, i: Column) -> Column:
            n_shared = i + 1
            length = array_position(span, last_bigram)
            dice = (
                2
                * n_shared
                / (array_position(distinct_bigrams, last_bigram) + size("template"))
            )
            contains_previous = array_position(shared_bigrams, previous_bigram).between(
                1, n_shared
            )
            can_extend_left = (
                array_contains("template", previous_bigram) & ~contains_previous
            )
            can_extend_right = get("bigrams", start + length) == get(
                shared_bigrams, n_shared
            )
            can_extend = coalesce(can_extend_right | can_extend_left, lit(False))
            passage = struct(
                dice.alias("dice"),
                n_shared.alias("shared_bigrams"),
                start.cast("bigint").alias("first_word"),
                (length + 1).alias("n_words"),
            )
            has_required = forall(
                "naming",
                lambda bigram: array_position(shared_bigrams, bigram).between(
                    1, n_shared
                ),
            )
            return when(
                (n_shared >= col("least"))
                & ~can_extend
                & (dice >= min_dice)
                & has_required,
                passage,
            )

        return F.filter(
            transform(shared_bigrams, score_prefix), lambda match: match.isNotNull()
        )

    return bind_once(
        array_distinct(span),
        lambda distinct_bigrams: bind_once(
            array_intersect(distinct_bigrams, "template"),
            lambda shared: score_prefixes(distinct_bigrams, shared),
        ),
    )


def _select_best_matches(passages_df: DataFrame) -> DataFrame:
    """Return ``key`` and ``matches`` for each matched document, with at most one per licence."""
    n_shared = col("shared_bigrams")
    dice = col("dice")
    match = struct("license", "dice", "shared_bigrams", "first_word", "n_words")
    overlap_order = struct(-dice, -n_shared, "license", "first_word", "n_words")
    output_order = struct(-n_shared, -dice, "license", "first_word", "n_words")
    start = col("first_word")
    n_bigrams = col("n_words") - 1
    return (
        passages_df.withColumn("at", explode(sequence(start, start + n_bigrams - 1)))
        .groupBy("key", "at")
        .agg(min_by(match, overlap_order).alias("match"))
        .groupBy("key", "match")
        .agg(count("*").alias("fits_best_at"))
        .select("key", "match.*", "fits_best_at")
        .filter(2 * col("fits_best_at") >= n_bigrams)
        .groupBy("key", "license")
        .agg(
            F.min(struct(output_order.alias("rank"), match.alias("match"))).alias(
                "best"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("best"))["match"].alias("matches"))
    )
