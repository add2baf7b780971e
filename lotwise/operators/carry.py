"""Sequential fold over days with bounded list state, for recurrences with no closed form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FoldStep = Callable[[list[str], list[str]], list[str]]


def fold_links_by_day(daily_df: DataFrame, step: FoldStep, max_size: int) -> DataFrame:
    """Fold each day's ``links`` into a state list truncated to its last ``max_size`` entries.

    Returns ``run_date`` with the state ``before`` and ``after`` that day. Each day depends on the
    previous one, so days are processed in order in a single partition. The caller must provide one
    row per day, prefiltered to the few links that can enter the state. This bounds the work by the
    number of days times ``max_size``, independent of lot size.
    """

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after: list[str] = []
        for batch in batches:
            for row_index, links in enumerate(batch["links"]):
                before, after = after, step(after, links.as_py() or [])
                after = after[max(len(after) - max_size, 0) :]
                states = (
                    pa.array([state], pa.list_(pa.string()))
                    for state in (before, after)
                )
                run_date = batch["run_date"].slice(row_index, 1)
                yield pa.record_batch(
                    [run_date, *states], names=["run_date", "before", "after"]
                )

    sorted_df = (
        daily_df.select("run_date", "links")
        .repartition(1)
        .sortWithinPartitions("run_date")
    )
    return sorted_df.mapInArrow(
        fold_batches, "run_date date, before array<string>, after array<string>"
    )
