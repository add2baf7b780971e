"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

import json
import os
import pickle
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from lotwise.operators.groups import join_lookup

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> Column:
    """Build a join ``key`` from the id and text hash. Unlike the id alone, it is null-safe."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_keys(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the :func:`keyed_rows` of the documents whose ``key`` is not in ``rejected``."""
    return join_lookup(
        keyed_rows(docs), rejected.select("key").distinct(), ["key"], "left_anti"
    )


def assign_fold(n_folds: int = 5) -> Column:
    """Assign a holdout fold: the CRC-32 of the document id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def plain_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), func)[0]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame of job parameters from a single JSON literal, using only SQL functions."""
    column_names = StructType.fromDDL(schema).names
    records_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.tvf.inline(from_json(lit(records_json), f"array<struct<{schema}>>"))


def tokenizer_path(file: str) -> Path:
    """Resolve a vocabulary file path. A bare file name is looked up in ``$TOKENIZER_DIR``."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors don't need this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
