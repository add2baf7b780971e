"""Spark session setup, the shared scratch directory, and query execution helpers."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Static configs, which cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many expressions. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Defaults that apply unless the cluster or the caller overrides them.
TUNING = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Links are slow to sort, so prefer a shuffled hash join when AQE finds partitions small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows are expensive to process for their size, so even small shuffles need several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile longer methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds every link and attempt, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the keys changed by each micro-batch instead of the state store's files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum number of tasks that read the same input split, each keeping a subset of its rows.
MAX_READERS = 8

_scope_tables: ContextVar[list[Location]] = ContextVar("scope_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("lotwise")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in TUNING.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, TUNING[key])
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which every executor can access.

    It is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a staging table in the shared directory and read it back.

    The result survives executor loss and gives Spark an accurate size for join planning. It is
    bound to ``spark``, which defaults to the DataFrame's session. The table is deleted when the
    enclosing :func:`scratch_scope` exits, or otherwise when the application ends. ``options`` are
    passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    table = Location(spark, new_folder(spark, "stage"))
    df.write.options(**(options or {})).parquet(table.path)
    table.release_on_exit()
    _scope_tables.get([]).append(table)
    return spark.read.schema(df.schema).parquet(table.path)


@contextmanager
def scratch_scope() -> Iterator[list[Location]]:
    """Delete the tables materialized inside the ``with`` block on exit."""
    tables: list[Location] = []
    token = _scope_tables.set(tables)
    try:
        yield tables
    finally:
        _scope_tables.reset(token)
        for table in tables:
            table.release()


def materialize_phase(
    phase: Callable[[], DataFrame], options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize the result of ``phase`` and clean up its intermediate tables and shuffle files.

    This limits a job's peak disk usage to that of its largest phase, not the sum of all phases.
    """
    with scratch_scope() as tables:
        result_df = materialize(phase(), options=options)
        result_table = tables.pop()
    _scope_tables.get([]).append(result_table)
    # Spark deletes shuffle files only after their plan is garbage-collected, and it keeps a
    # reference to the last plan until another one runs.
    result_df.sparkSession.range(0).collect()
    gc.collect()
    result_df.sparkSession._jvm.System.gc()
    return result_df


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that it uses at most half of the cores."""
    return _cores_per_partition(df) >= 2


def _cores_per_partition(df: DataFrame) -> int:
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_cores / 2 < n_partitions <= 2 * n_cores:
        # A medium-sized input gets one split per core, but each row group goes to only one split.
        files = df.inputFiles()
        if 0 < len(files) <= n_cores / 2:
            n_partitions = sum(Location(spark, file).row_groups() for file in files)
    return n_cores // max(n_partitions, 1)


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition so expensive per-row expressions use all cores. Large inputs are unchanged."""
    if df.isStreaming or not underutilizes_cores(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_cols)


def parallelize_scan(df: DataFrame, key_col: str) -> DataFrame:
    """Like :func:`spread`, but avoid shuffling large rows by rereading splits on idle cores."""
    n_readers = 1 if df.isStreaming else min(_cores_per_partition(df), MAX_READERS)
    if n_readers < 2:
        return df
    shards = (
        df.where(pmod(F.hash(key_col), lit(n_readers)) == n) for n in range(n_readers)
    )
    union_df = reduce(lambda acc, shard: acc.union(shard), shards)
    # Stop the optimizer from pushing all downstream operators into every branch of the union.
    return with_pushdown_barrier(union_df, key_col, col(key_col))


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. That
    repeats the work and can make the generated method too long for the JVM to compile. A filter on
    a generator's output cannot be pushed below the generator.
    """
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan and need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
