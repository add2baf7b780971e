"""A blocked Bloom filter stored as a table, built and probed with regular shuffles.

All bits for a key are in one 64-bit word, so a probe is a single equi-join on the word index and
the filter never needs to fit in one machine's memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Three keys per word and six bits per key give a false positive rate of about 1 in 500.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter backed by a DataFrame.

    ``words`` has the columns ``n_words``, ``word_no`` and ``bits``. All-zero words are omitted.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter on the key column, sized by its approximate distinct count."""
        n_keys = df.agg(approx_count_distinct(key)).first()[0]
        n_words = n_keys // KEYS_PER_WORD + 1
        words_df = df.groupBy(_word_index(key, n_words).alias("word_no")).agg(
            bit_or(_bits(key)).alias("bits")
        )
        return cls(
            words_df.select(lit(n_words).cast("bigint").alias("n_words"), "*"), n_words
        )

    @classmethod
    def load(cls, words_df: DataFrame) -> BloomFilter:
        """Load a filter from a saved table of words."""
        first_row = words_df.first()
        return cls(words_df, first_row.n_words if first_row else 1)

    def certainly_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is definitely absent. False positives cause a few to be omitted."""
        word_matches = _word_index(key, self.n_words) == col("word_no")
        all_bits_set = _bits(key).bitwiseAND(col("bits")) == _bits(key)
        return df.join(self.words, word_matches & all_bits_set, "left_anti")


def _word_index(key: str, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words))


def _bits(key: str) -> Column:
    # Shifting a long uses only the lowest six bits of the shift amount.
    masks = (
        expr(f"shiftleft(1L, hash(xxhash64(`{key}`), {i}))")
        for i in range(BITS_PER_KEY)
    )
    return reduce(Column.bitwiseOR, masks)
