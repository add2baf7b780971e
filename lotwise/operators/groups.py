"""Group size bounds and skew-resistant aggregation and join primitives.

Ranking, exact medians and message packing are simplest with one group per task, but a daily lot
can be arbitrarily large. Operators therefore take a :class:`GroupSpec`, which carries a guaranteed
upper bound on group size. Groups within the per-task row limit are processed in a single task;
otherwise the operator distributes them across tasks. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lotwise.runtime import materialize

TASK_ROWS_SETTING = "spark.lotwise.taskRows"
DEFAULT_TASK_ROWS = 500_000
BROADCAST_ROWS = 100_000
# Salting a key with fewer rows than this costs more than it saves.
MIN_ROWS_PER_SALT = 32


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@dataclass(frozen=True)
class GroupSpec:
    """Non-null grouping keys and an upper bound on the row count of any group."""

    keys: tuple[str, ...]
    largest: int
    task_rows: int

    @classmethod
    def measure(cls, frame: DataFrame, *keys: str) -> GroupSpec:
        """Build a spec by measuring the largest group in one pass over the key columns."""
        max_group_size = frame.groupBy(*keys).count().agg(F.max("count")).first()[0]
        return cls.bounded(frame.sparkSession, keys, max_group_size or 0)

    @classmethod
    def bounded(
        cls, spark: SparkSession, keys: Sequence[str], max_group_size: int
    ) -> GroupSpec:
        """Build a spec from a known upper bound on group size."""
        return cls(tuple(keys), max_group_size, task_rows(spark))

    def split_by(self, *keys: str) -> GroupSpec:
        """Return a spec with additional grouping keys; the existing size bound still holds."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def fit_one_task(self) -> bool:
        return self.largest <= self.task_rows

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def settle(self, frame: DataFrame) -> tuple[DataFrame, GroupSpec]:
        """Prepare an expensive DataFrame for an operator and return it with its group spec.

        If a group might exceed the per-task row limit, the DataFrame is materialized and measured.
        Upstream filters often bring the groups under the limit; if not, the operator can at least
        re-read the data cheaply.
        """
        if self.fit_one_task:
            return frame, self
        materialized = materialize(frame)
        return materialized, GroupSpec.measure(materialized, *self.keys)


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Return the grouping keys prefixed with their hash.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie.
    All links share the same first eight bytes, so without the hash every comparison is a tie.
    """
    return [xxhash64(*keys), *keys]


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus optional aggregates over all the key's rows.

    Rows are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    return _pick_per_key(frame, keys, order, min_by, aggregates)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key."""
    return _pick_per_key(frame, keys, order, max_by, aggregates)


def _pick_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in frame.columns if name not in keys and name not in aggregates
    ]
    aggregated = frame.groupBy(*hash_prefixed_keys(*keys)).agg(
        select_row(struct(*value_cols), struct(*order)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return aggregated.select(*keys, "_row.*", *aggregates)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join rows with potentially skewed keys to a narrow lookup table derived from them.

    The lookup table is materialized and counted first. If small, it is broadcast to avoid shuffling
    ``rows``. Otherwise hot keys are salted using ``spread_by``, which is best when ``rows`` is
    cheap to read twice. Without ``spread_by``, adaptive query execution handles the skew, which it
    could not do if the join read directly from an aggregate.
    """
    table = materialize(table)
    if table.count() <= min(BROADCAST_ROWS, task_rows(rows.sparkSession)):
        return rows.join(broadcast(table), list(keys), how)
    if spread_by:
        return join_evenly(rows, table, keys, spread_by, how)
    return rows.join(table, list(keys), how)


def split_by_group_size(
    frame: DataFrame, by: GroupSpec
) -> list[tuple[DataFrame, GroupSpec]]:
    """Separate groups that fit in one task from oversized ones, as (DataFrame, spec) pairs.

    This lets an operator reserve its expensive distributed path for the few oversized groups. The
    input is returned unsplit if there are none, or too many to broadcast their keys.
    """
    if by.fit_one_task:
        return [(frame, by)]
    group_sizes = frame.groupBy(*by.keys).count()
    oversized = materialize(
        group_sizes.filter(col("count") > by.task_rows).drop("count")
    )
    if oversized.count() > BROADCAST_ROWS:
        return [(frame, by)]
    oversized = broadcast(oversized)
    return [
        (
            frame.join(oversized, list(by.keys), "left_anti"),
            replace(by, largest=by.task_rows),
        ),
        (frame.join(oversized, list(by.keys), "left_semi"), by),
    ]


def join_evenly(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Join rows to a table of any size, salting hot keys so that none overloads a single task.

    A hot key's rows are salted with the hash of ``spread_by``, and its rows in ``table`` are
    replicated for every salt. A key is hot if it exceeds 1/16 of an average shuffle partition, so
    the broadcast list of hot keys has at most 16 entries per partition.

    ``rows`` is re-read to count its keys unless ``table`` provides the counts in ``key_rows``.
    Set ``fans_out`` if a row may match many rows of ``table``. Spark sizes tasks by their input, so
    it could otherwise coalesce a small input with a large join output into a single task.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if "key_rows" in table.columns:
        key_counts = table
        n_rows = table.agg(F.sum("key_rows")).first()[0] or 0
    else:
        key_counts = rows.groupBy(*keys).agg(count("*").alias("key_rows"))
        n_rows = rows.count()
    rows_per_salt = max(MIN_ROWS_PER_SALT, n_rows // (16 * n_partitions))
    key_rows = col("key_rows")
    hot_keys = broadcast(
        key_counts.filter(key_rows > rows_per_salt).select(
            *keys, ceil(key_rows / rows_per_salt).alias("_salts")
        )
    )
    n_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, list(keys), "left").select(
        *rows.columns, pmod(xxhash64(*spread_by), n_salts).alias("_salt")
    )
    replicated = table.join(hot_keys, list(keys), "left").select(
        *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    if fans_out:
        salted = salted.repartition(n_partitions, *keys, "_salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
