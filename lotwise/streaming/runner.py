"""Helpers that run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotwise.plans.lots import Lots
from lotwise.runtime import materialize, scratch_scope
from lotwise.sources.outputs import DailyLog, DailyTable, Log, Table


def get_checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location of the stream that writes to ``table_path``."""
    return f"{table_path}_checkpoint"


def _run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    checkpointed = writer.option("checkpointLocation", get_checkpoint_path(table_path))
    checkpointed.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream: DataFrame,
    table_path: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its ID, checkpointing next to the output table.

    An interrupted batch is replayed on restart, so the handler must be idempotent, using the batch
    ID as the version or label of its writes. Each batch is materialized first, so repeated scans
    are cheap. That copy, and any others that the handler materializes, is deleted when the handler
    returns.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch_df, spark), batch_id)

    _run_available_now(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        table_path,
    )


def for_complete_lots(
    stream: DataFrame, output_table: DailyTable, handler: Callable[[Lots, int], object]
) -> None:
    """Call ``handler`` with complete lots in date order, regardless of micro-batch boundaries.

    Incoming rows are staged by day. A lot is ready once a later lot has rows or all available input
    is processed, and it is reprocessed if more rows arrive afterwards. The handler must write the
    lots' days to ``output_table`` with the version that it is given.
    """
    staging_log = DailyLog(output_table.spark, f"{output_table.path}_arrivals").held()
    schema = stream.schema.toDDL()

    def process_ready_lots(batch_id: int, caught_up: bool) -> None:
        staged_versions = staging_log.history()
        output_versions = output_table.history()
        ready_days = [
            day
            for day in sorted(staged_versions)[: None if caught_up else -1]
            if day not in output_versions
            or max(output_versions[day]) // 2 < max(staged_versions[day])
        ]
        if ready_days:
            # Batch n writes version 2n; the end-of-run flush after it writes version 2n + 1.
            handler(
                Lots(staging_log.read(schema, ready_days), ready_days),
                2 * batch_id + caught_up,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_log.write(batch_df, version=batch_id)
        with scratch_scope():
            process_ready_lots(batch_id, caught_up=False)

    _run_available_now(
        stream.writeStream.foreachBatch(process_batch), output_table.path
    )
    with scratch_scope():
        process_ready_lots(staging_log.next_version() - 1, caught_up=True)


def append_to_log(stream: DataFrame, log: Log, output_mode: str = "append") -> None:
    """Append each micro-batch of a stream to a log exactly once."""
    _run_available_now(
        stream.writeStream.outputMode(output_mode).foreachBatch(log.held().append),
        log.path,
    )


def materialize_aggregate(
    aggregate: DataFrame, table_path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform and persist a small streaming aggregate after every batch, and return the table."""
    table = Table(aggregate.sparkSession, table_path).held()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df), batch_id)

    for_each_batch(aggregate, table_path, write_batch, "complete")
    return table.read(transform(aggregate).schema.toDDL())
