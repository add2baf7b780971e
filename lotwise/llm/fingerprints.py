"""Homomorphic fingerprints of a text as a multiset of paragraphs (Bellare and Micciancio, 1997).

A paragraph is a non-empty line. Its SHA-256 digest is expanded to a vector of 128 lanes, and a
text's fingerprint is the sum of its paragraph vectors modulo 2**32. As a result:

- texts with the same multiset of paragraphs have the same fingerprint, regardless of order;
- edits can be applied incrementally by adding and subtracting only the changed paragraphs;
- the fingerprint of a collection is the sum of its document fingerprints.

The first 64 lanes are uniformly random, making accidental collisions negligible. In the other 64,
each paragraph adds the square root of its length with a random sign, forming the linear sketch
used by :func:`estimate_similarity`. A null or empty text has an all-zero fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lotwise.llm.corpus import doc_id, bind_once

RANDOM_LANES, SIGNED_LANES = 64, 64
LANES = RANDOM_LANES + SIGNED_LANES
MODULUS = 2**32

_LANE_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a whole text as an array of lanes."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = transform(
        array_remove(lines, ""),
        lambda paragraph: struct(
            unhex(sha2(paragraph, 256)).alias("digest"),
            ceil(sqrt(octet_length(paragraph))).alias("weight"),
        ),
    )

    def add_paragraph(lanes: Column, paragraph: Column) -> Column:
        def compute_term(lane_index: Column) -> Column:
            bits = xxhash64(lane_index, paragraph["digest"])
            signed_weight = (bits.bitwiseAND(2) - 1) * paragraph["weight"]
            return when(lane_index < RANDOM_LANES, _apply_modulus(bits)).otherwise(
                signed_weight
            )

        return transform(
            lanes, lambda total, i: _apply_modulus(total + compute_term(i))
        )

    return aggregate(
        paragraphs, array_repeat(lit(0).cast("bigint"), LANES), add_paragraph
    )


def combine_fingerprints(left: Column, right: Column) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: _apply_modulus(a + b))


def subtract_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of ``left`` with the paragraphs of ``right`` removed."""
    return zip_with(left, right, lambda a, b: _apply_modulus(a - b))


def update(lanes: Column, deleted: Column, inserted: Column) -> Column:
    """Update a fingerprint given the full text of the deleted and inserted paragraphs."""
    return combine_fingerprints(
        subtract_fingerprints(lanes, fingerprint(deleted)), fingerprint(inserted)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction (0 to 1) of two texts that consists of shared paragraphs.

    Returns 1 for equal fingerprints, including two empty texts, and 0 if only one text is empty.
    The standard error is at most 1/8. Paragraphs must match exactly to count as shared.
    """

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    def compute_dice(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        return greatest(try_divide(2 * dot(a, b), dot(a, a) + dot(b, b)), lit(0.0))

    return when(left == right, 1.0).otherwise(
        bind_once(array(_signed_lanes(left), _signed_lanes(right)), compute_dice)
    )


def to_hex(lanes: Column) -> Column:
    hex_lanes = transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    hex_lanes = regexp_extract_all(hex_string, lit("." * _LANE_DIGITS), 0)
    return transform(hex_lanes, lambda lane: conv(lane, 16, 10).cast("bigint"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a hex ``fingerprint`` per row, without deduplicating or shuffling."""
    return docs.select(doc_id(), to_hex(fingerprint(col("text"))).alias("fingerprint"))


def fingerprint_groups(docs: DataFrame, group_key: Column) -> DataFrame:
    """Return one hex ``fingerprint`` per ``group``, for comparing copies of a corpus by group.

    The result is independent of row order and partitioning. Duplicate rows each contribute, and
    null keys form their own group. Each task pre-aggregates its rows, so groups can be any size.
    """
    lanes = docs.select(group_key.alias("group"), posexplode(fingerprint(col("text"))))
    lane_sums = lanes.groupBy("group", "pos").agg(
        (F.sum(col("col").cast("decimal(20, 0)")) % MODULUS)
        .cast("bigint")
        .alias("lane")
    )
    ordered_lanes = array_sort(collect_list(struct("pos", "lane")))["lane"]
    return lane_sums.groupBy("group").agg(to_hex(ordered_lanes).alias("fingerprint"))


def _apply_modulus(value: Column) -> Column:
    return value.bitwiseAND(MODULUS - 1)


def _signed_lanes(lanes: Column) -> Column:
    return transform(
        F.slice(lanes, RANDOM_LANES + 1, SIGNED_LANES),
        lambda lane: (_apply_modulus(lane + MODULUS // 2) - MODULUS // 2).cast(
            "double"
        ),
    )
