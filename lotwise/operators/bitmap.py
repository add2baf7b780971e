"""Filter rows by ID with a broadcast bitmap to avoid shuffling wide rows for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# A prime, so IDs with any stride use all bits. The bitmap has at most 2 ** 21 words.
BITMAP_BITS = 134_217_689


def filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, bits: int = BITMAP_BITS
) -> DataFrame:
    """Return rows whose integer key is in ``keys_df``, possibly with false positives.

    Keys are mapped into a fixed-size bitmap whose non-zero words are broadcast. A false positive
    occurs only when a key differs from a requested key by a multiple of ``bits``. Join the
    downstream output to ``keys_df`` for an exact result.
    """
    bit_index = f"pmod(`{key}`, {bits})"
    word_index = expr(f"{bit_index} div 64")
    mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")
