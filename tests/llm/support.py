"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lotwise.runtime import literal_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row rest size score count node seed place draw origin kept label start words part fields
    sections group pos col _salt
""".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(spark, rows: Iterable[Sequence], extra_schema: str = "") -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and ``extra_schema`` columns.

    Also adds ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    df = literal_frame(spark, rows, schema).repartition(3, "doc_id")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def spark_hash(*values: int | np.int64 | str | bytes | None) -> int:
    """Compute Spark's ``xxhash64``. Python ints are hashed as 32-bit integers."""
    state = 42
    for value in values:
        if value is not None:
            data = np.int32(value) if isinstance(value, int) else value
            state = xxhash.xxh64_intdigest(
                data.encode() if isinstance(data, str) else data, state
            )
    return state - (state >> 63 << 64)


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
