"""Compute the exact median value of each row's similarly sized peers without a self-join.

A row's *band* contains all rows in its group whose size is between two multiples of its own. Bands
grow with the table, so a self-join is quadratic. However, a band's leave-one-out median depends
only on its three middle values, which can be selected for all bands at once in O(n log n).

Groups too large for one task are range-partitioned twice: into size buckets (``_strip``) and value
buckets (``_slab``).

1. Bands with the same first and last size bucket share a task. It receives the rows of those two
   buckets, plus only a count per value bucket for the size buckets in between. This is enough to
   find each middle value's bucket and its rank within that bucket.
2. Each rank query is routed to a task holding that value bucket's rows, which looks up the value.
   Hot buckets are replicated across as many tasks as their queries require.

Each task processes at most a few buckets' worth of rows, regardless of data skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.operators.groups import GroupSpec, join_lookup, split_by_group_size
from lotwise.operators.ordering import number_rows
from lotwise.runtime import materialize

_MIDDLE_COLUMNS = ("_middle_0", "_middle_1", "_middle_2")
# At equal size, band starts sort before points and band ends after them, so bounds are inclusive.
_OPENS, _POINT, _CLOSES = 0, 1, 2


class Band(NamedTuple):
    """Peer range from ``low`` to ``high`` times a row's ``size``, compared on ``value``."""

    size: str
    value: str
    low: float
    high: float


def with_peer_median(
    df: DataFrame,
    spec: GroupSpec,
    band: Band,
    count_col: str,
    median_col: str,
    few_values: bool = False,
) -> DataFrame:
    """Add each row's peer count and peer median, excluding the row itself.

    Sizes must be positive and finite, and values non-null. Set ``few_values`` only if values have
    low cardinality: each then gets its own bucket, and large groups need only the first step.
    Pass an expensive DataFrame through ``spec.settle`` first, and drop free-text columns, since
    groups that fit in one task are loaded fully into memory.
    """

    def with_middle_values(subset_df: DataFrame, subset_spec: GroupSpec) -> DataFrame:
        if subset_spec.fit_one_task:
            return _middles_in_whole_groups(subset_df, subset_spec, band)
        middle_values_df = _middles_in_split_groups(
            subset_df, subset_spec, band, few_values
        )
        return join_lookup(subset_df, middle_values_df, [*subset_spec.keys, band.size])

    combined_df = reduce(
        DataFrame.unionByName,
        starmap(with_middle_values, split_by_group_size(df, spec)),
    )

    def middle_excluding_self(index: int) -> Column:
        current = col(_MIDDLE_COLUMNS[index])
        following = col(_MIDDLE_COLUMNS[index + 1])
        return when(current < col(band.value), current).otherwise(following)

    peer_count = col("_members") - 1
    median = when(peer_count % 2 == 1, middle_excluding_self(0)).when(
        peer_count > 0, (middle_excluding_self(0) + middle_excluding_self(1)) / 2
    )
    return combined_df.select(
        *df.columns, peer_count.alias(count_col), median.alias(median_col)
    )


class _RangeQueryIndex:
    """Index of weighted (size, value) points for vectorized range queries."""

    def __init__(
        self, size: np.ndarray, value: np.ndarray, weight: np.ndarray, band: Band
    ):
        size_order = np.argsort(size)
        self.size = size[size_order]
        self.weight = weight[size_order]
        self.band = band
        self.values, self.codes = np.unique(value[size_order], return_inverse=True)

    @classmethod
    def of(cls, points_pdf: pd.DataFrame, value: str, band: Band) -> _RangeQueryIndex:
        return cls(
            *(points_pdf[name].to_numpy() for name in ("_size", value, "_weight")), band
        )

    def _spans(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.searchsorted(self.size, centres * self.band.low, "left"),
            np.searchsorted(self.size, centres * self.band.high, "right"),
        )

    def middle_ranks(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and the three middle ranks of the band around each centre."""
        start, stop = self._spans(centres)
        cumulative_weights = _prefix_sums(self.weight)
        band_weights = cumulative_weights[stop] - cumulative_weights[start]
        ranks = (band_weights - 2) // 2 + np.arange(len(_MIDDLE_COLUMNS))[:, None]
        return band_weights, np.clip(ranks, 0, band_weights - 1)

    def select(
        self, centres: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the value at the given rank in each band, and its residual rank among ties.

        Implements the wavelet matrix quantile query (Claude, Navarro and Ordóñez, 2015): one
        iteration per bit of the encoded value, each halving every query's candidate values.
        """
        start, stop = self._spans(centres)
        codes = self.codes
        weight = self.weight
        result_codes = np.zeros_like(ranks)
        for bit in reversed(range((len(self.values) - 1).bit_length())):
            is_zero = (codes >> bit) & 1 == 0
            zero_counts, zero_weights = _prefix_sums(is_zero), _prefix_sums(
                weight * is_zero
            )
            lower_weight = zero_weights[stop] - zero_weights[start]
            is_upper = ranks >= lower_weight
            ranks = ranks - lower_weight * is_upper
            result_codes = 2 * result_codes + is_upper
            start, stop = (
                np.where(
                    is_upper,
                    zero_counts[-1] + bound - zero_counts[bound],
                    zero_counts[bound],
                )
                for bound in (start, stop)
            )
            partition_order = np.argsort(~is_zero, kind="stable")
            codes = codes[partition_order]
            weight = weight[partition_order]
        return self.values[result_codes], ranks


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def _middles_in_whole_groups(df: DataFrame, spec: GroupSpec, band: Band) -> DataFrame:
    middle_ddl = ", ".join(f"{name} double" for name in _MIDDLE_COLUMNS)
    schema = StructType.fromDDL(f"{df.schema.toDDL()}, _members bigint, {middle_ddl}")

    def add_middle_values(table: pa.Table) -> pa.Table:
        size = table[band.size].to_numpy()
        value = table[band.value].to_numpy()
        index = _RangeQueryIndex(size, value, np.ones(len(size), np.int64), band)
        centres, centre_indices = np.unique(size, return_inverse=True)
        band_weights, ranks = index.middle_ranks(centres)
        middle_values, _ = index.select(centres, ranks)
        for name, column in zip(
            ("_members", *_MIDDLE_COLUMNS), (band_weights, *middle_values)
        ):
            table = table.append_column(name, pa.array(column[centre_indices]))
        # Spark may pass in Arrow large_string columns, but only accepts regular strings back.
        return table.cast(to_arrow_schema(schema))

    return df.groupBy(*spec.keys).applyInArrow(add_middle_values, schema)


def _middles_in_split_groups(
    df: DataFrame, spec: GroupSpec, band: Band, few_values: bool
) -> DataFrame:
    """Return one row per group and size, with its band's total weight and middle values."""
    points_df = df.groupBy(
        *spec.keys, col(band.size).alias("_size"), col(band.value).alias("_value")
    ).agg(count("*").alias("_weight"))
    if few_values:
        points_df = materialize(points_df.withColumnRenamed("_value", "_slab"))
        results_df = _find_slabs(points_df, spec, band).withColumnRenamed(
            "_slab", "_value"
        )
    else:
        points_df = _split_into_chunks(points_df, spec, ["_value", "_size"], "_slab")
        results_df = _find_values(
            materialize(_find_slabs(points_df, spec, band)), points_df, spec, band
        )
    return results_df.groupBy(*spec.keys, col("_size").alias(band.size)).agg(
        F.max("_members").alias("_members"),
        *(
            F.max(when(col("_place") == i, col("_value"))).alias(name)
            for i, name in enumerate(_MIDDLE_COLUMNS)
        ),
    )


def _split_into_chunks(
    df: DataFrame, spec: GroupSpec, order_by: list[str], chunk_col: str
) -> DataFrame:
    """Split each sorted group into task-sized chunks, numbered from 0."""
    numbered_df = number_rows(df, spec, order_by, chunk_col)
    return numbered_df.withColumn(
        chunk_col, expr(f"({chunk_col} - 1) div {spec.task_rows}")
    )


def _find_slabs(points_df: DataFrame, spec: GroupSpec, band: Band) -> DataFrame:
    """Find the value bucket (``_slab``) and in-bucket ``_rank`` of each band's middle values."""
    size = col("_size")
    bounds = array(
        *(
            struct((size * factor).alias("_at"), lit(event).alias("_event"))
            for factor, event in ((band.low, _OPENS), (band.high, _CLOSES))
        )
    )
    # Bucket points and band endpoints together to limit how many of each a task receives.
    events_df = (
        points_df.groupBy(*spec.keys, "_size", "_slab")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns({"_at": size, "_event": lit(_POINT)})
        .unionByName(
            points_df.select(*spec.keys, "_size")
            .distinct()
            .select("*", inline(bounds)),
            allowMissingColumns=True,
        )
    )
    events_df = _split_into_chunks(
        events_df, spec, ["_at", "_event", "_size", "_slab"], "_strip"
    )
    members_df = events_df.where(col("_event") == _POINT).drop("_at", "_event")
    bands_df = materialize(
        events_df.where(col("_event") != _POINT)
        .groupBy(*spec.keys, "_size")
        .agg(F.min("_strip").alias("_first"), F.max("_strip").alias("_last"))
    )
    task_keys = [*spec.keys, "_first", "_last"]
    tasks_df = materialize(
        bands_df.groupBy(*task_keys).agg(F.max(size * band.low).alias("_inside"))
    )
    boundary_buckets_df = tasks_df.select(
        *task_keys, explode(array_distinct(array("_first", "_last"))).alias("_strip")
    )
    candidates_df = (
        members_df.join(boundary_buckets_df, [*spec.keys, "_strip"])
        .drop("_strip")
        .unionByName(_aggregate_inner_strips(members_df, tasks_df, spec))
    )

    def locate_buckets(
        queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        index = _RangeQueryIndex.of(candidates_pdf, "_slab", band)
        centres = queries_pdf["_size"].to_numpy()
        band_weights, ranks = index.middle_ranks(centres)
        buckets, bucket_ranks = index.select(centres, ranks)
        return pd.concat(
            queries_pdf.assign(
                _members=band_weights, _place=i, _slab=buckets[i], _rank=bucket_ranks[i]
            )
            for i in range(len(_MIDDLE_COLUMNS))
        )

    bucket_type = dict(points_df.dtypes)["_slab"]
    schema = f"{bands_df.schema.toDDL()}, _members bigint, _place int, _slab {bucket_type}, _rank bigint"
    cogrouped = bands_df.groupBy(*task_keys).cogroup(candidates_df.groupBy(*task_keys))
    return cogrouped.applyInPandas(locate_buckets, schema).drop("_first", "_last")


def _aggregate_inner_strips(
    members_df: DataFrame, tasks_df: DataFrame, spec: GroupSpec
) -> DataFrame:
    """Aggregate each task's interior size buckets into one weighted point per value bucket.

    Each point is assigned a size that falls within all of the task's bands.
    """
    window = Window.partitionBy(*spec.keys, "_slab").orderBy("_strip")
    last_buckets_df = tasks_df.groupBy(*spec.keys).agg(F.max("_last").alias("_end"))
    cumulative_weights_df = (
        members_df.groupBy(*spec.keys, "_slab", "_strip")
        .agg(F.sum("_weight").alias("_weight"))
        .join(last_buckets_df, list(spec.keys))
        .withColumns(
            {
                "_weight": F.sum("_weight").over(window),
                "_end": coalesce(lead("_strip").over(window) - 1, "_end"),
            }
        )
        .withColumn("_strip", explode(sequence("_strip", "_end")))
    )
    signed_bounds_df = tasks_df.where(col("_last") > col("_first") + 1).selectExpr(
        "*", "stack(2, _last - 1, 1, _first, -1) AS (_strip, _sign)"
    )
    return (
        signed_bounds_df.join(cumulative_weights_df, [*spec.keys, "_strip"])
        .groupBy(*spec.keys, "_first", "_last", col("_inside").alias("_size"), "_slab")
        .agg(F.sum(col("_sign") * col("_weight")).alias("_weight"))
        .where(col("_weight") > 0)
    )


def _find_values(
    queries_df: DataFrame, points_df: DataFrame, spec: GroupSpec, band: Band
) -> DataFrame:
    """Look up the ``_value`` at each query's rank within its value bucket and band."""
    bucket_keys = [*spec.keys, "_slab"]
    replica_counts_df = materialize(
        queries_df.groupBy(*bucket_keys).agg(
            ceil(count("*") / spec.task_rows).alias("_copies")
        )
    )
    salted_df = queries_df.join(replica_counts_df, bucket_keys).select(
        *queries_df.columns, pmod(xxhash64("_size"), col("_copies")).alias("_copy")
    )
    replicated_df = points_df.join(replica_counts_df, bucket_keys).select(
        *points_df.columns, explode(sequence(lit(0), col("_copies") - 1)).alias("_copy")
    )

    def select_values(
        queries_pdf: pd.DataFrame, bucket_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        centres = queries_pdf["_size"].to_numpy()
        ranks = queries_pdf["_rank"].to_numpy()
        return queries_pdf.assign(
            _value=_RangeQueryIndex.of(bucket_pdf, "_value", band).select(
                centres, ranks
            )[0]
        )

    cogrouped = salted_df.groupBy(*bucket_keys, "_copy").cogroup(
        replicated_df.groupBy(*bucket_keys, "_copy")
    )
    return cogrouped.applyInPandas(
        select_values, f"{salted_df.schema.toDDL()}, _value double"
    )
