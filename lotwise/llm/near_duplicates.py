"""Near-duplicate document detection using locality-sensitive hashing (LSH) and exact verification.

Two documents match if the Jaccard similarity of their word shingle sets meets a threshold. A
duplicate group is a connected component of the resulting match graph.

1. Documents with identical shingle sets collapse into one node, so copies add no comparisons.
2. Nodes whose sketches agree in a band share an LSH bucket. Each is verified, on the full sets,
   against the bucket's first node only. A bucket is resolved if its other nodes then belong to
   one component.
3. Nodes in unresolved buckets, which mostly share only a common passage, are split into cells by
   prefix filtering on their rarest shingles. This loses no matches (Xiao et al., 2008). The few
   cells that still span multiple components are compared against a growing number of pivot nodes
   until all are resolved.

Bucket sizes are not capped, and nodes already known to be connected are never verified again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from lotwise.llm.batches import to_list_array, split_batches, offsets
from lotwise.llm.corpus import document_key, exclude_keys
from lotwise.llm.sketches import band_keys, shingle_sets, similarity_sketches
from lotwise.operators.components import contract_to_stars
from lotwise.operators.groups import first_per_key, join_evenly, join_lookup
from lotwise.runtime import materialize, materialize_phase

# Each round uses as many pivots per cell as fit a budget of COMPARISONS_PER_ROW size comparisons
# per corpus row, and at least PIVOT_GROWTH times as many as the previous round.
COMPARISONS_PER_ROW, PIVOT_GROWTH = 128, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: a Jaccard ``threshold`` over shingles of ``shingle_words`` words.

    Each LSH band has ``band_rows`` sketch values. The band count is chosen so that a pair exactly
    at the threshold shares no band with probability at most ``miss_probability``. More similar
    pairs have a much lower false negative rate.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_rows: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the overlap and set sizes meet the threshold, using exact arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return (
            overlap.cast("bigint") * (denominator + numerator)
            >= (size + other_size) * numerator
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms one
    shingle. ``component_id`` is the minimum id in the document's group, and ``kept`` is true if the
    document has that id. Null or blank text has no shingles and matches nothing. Duplicate rows are
    all reported, and rows that share an id are each matched on their own text. A group whose ids
    are all null has a null ``component_id`` and is marked as kept.
    """
    return _assign_duplicate_groups(docs, config).select(
        "key.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping all columns of the row with the lowest id."""
    duplicates = _assign_duplicate_groups(docs, config).filter(
        col("key") != col("leader")
    )
    canonical = exclude_keys(docs, duplicates)
    canonical = canonical.withColumn("rest", to_json(col("row").dropFields("text")))
    return first_per_key(canonical, ["key"], ["rest"]).select("row.*")


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's canonical key (``leader``)."""
    texts = docs.select(document_key(), "text")
    return materialize_phase(lambda: _DuplicateGrouper(texts, config).leaders())


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set ``digest`` and LSH ``buckets``."""
    shingle_words = config.shingle_words
    rows = config.band_rows
    n_bands = config.n_bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = shingle_sets(batch["text"], shingle_words)
            buckets = band_keys(
                similarity_sketches(shingles, sizes, rows * n_bands), rows
            )
            sets = np.split(shingles, offsets(sizes)[1:-1])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sizes,
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": to_list_array(
                        buckets.view(np.int64).ravel(), [n_bands] * len(sizes)
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, n_shingles bigint, digest binary, buckets array<bigint>",
    )


class _DuplicateGrouper:
    """Runs one near-duplicate search, sharing the sketches and distinct nodes between steps."""

    def __init__(self, texts: DataFrame, config: SimilarityConfig):
        self.texts, self.similarity = texts, config
        self.sketched = materialize(_compute_sketches(texts, config))
        self.n_rows = self.sketched.count()
        distinct_sets = _aggregate_by_key(
            self.sketched.filter(col("n_shingles") > 0),
            ["digest"],
            key=_min_document_key(),
            buckets=first("buckets"),
        )
        self.nodes = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

    def leaders(self) -> DataFrame:
        nodes = _with_component(self.nodes.drop("buckets"), self._components())
        groups = _aggregate_by_key(
            nodes, ["component"], leader=_min_document_key(), size=F.sum("key_rows")
        )
        dup_groups = groups.filter(col("size") > 1)
        members = join_lookup(
            nodes.drop("key_rows"), dup_groups, ["component"], "inner", ["node"]
        )
        df = self.sketched.drop("buckets")
        df = join_lookup(
            df, members.select("digest", "leader"), ["digest"], "left", ["key"]
        )
        return df.select("key", "n_shingles", coalesce("leader", "key").alias("leader"))

    def _components(self) -> DataFrame:
        """Return the connected component ``root`` of every ``node`` that has a match."""
        members = materialize_phase(self._bucket_members)
        if members.isEmpty():
            return members.select("node", col("pivot").alias("root"))
        node_ids = members.select(explode(array("node", "pivot")).alias("node"))
        sets = materialize_phase(
            lambda: self._full_sets(_filter_referenced_nodes(self.nodes, node_ids))
        )
        roots = materialize_phase(
            lambda: contract_to_stars(self._verify(members, sets))
        )
        unresolved = materialize(
            _filter_multi_component_groups(_with_component(members, roots), "bucket")
        )
        if unresolved.isEmpty():
            return roots
        cells = materialize_phase(
            lambda: self._prefix_cells(_filter_referenced_nodes(sets, unresolved))
        )
        n_pivots = 0
        while n_pending := (
            cells := materialize(self._open_cells(cells, roots))
        ).count():
            # Start with small sets, which match most easily. After that, every unresolved pair has a
            # node outside the cell's main component, so that component needs no self-comparison.
            candidates = (
                cells.filter(col("component") != col("main")) if n_pivots else cells
            )
            n_pivots = max(
                n_pivots * PIVOT_GROWTH,
                COMPARISONS_PER_ROW * self.n_rows // n_pending,
                1,
            )
            pivots = materialize(_select_pivots(candidates, n_pivots))
            edges = self._verify(self._pairs(cells, pivots), sets)
            if not edges.isEmpty():
                roots = materialize_phase(lambda: contract_to_stars(edges.union(roots)))
            cells = cells.join(pivots, ["cell", "node"], "left_anti")
            cells = cells.drop("component", "main", "cell_rows")
        return roots

    def _bucket_members(self) -> DataFrame:
        """Pair the lowest node of each ``bucket`` (its ``pivot``) with every other ``node`` in it."""
        members = self.nodes.select("node", explode("buckets").alias("bucket"))
        pivots = _aggregate_by_key(members, ["bucket"], pivot=F.min("node")).filter(
            col("key_rows") > 1
        )
        pairs = join_evenly(members, materialize(pivots), ["bucket"], ["node"])
        return pairs.filter(col("node") != col("pivot")).drop("key_rows")

    def _full_sets(self, nodes: DataFrame) -> DataFrame:
        """Recompute the ``shingles`` of the given nodes by rescanning their texts."""
        shingle_words = self.similarity.shingle_words

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shingles, sizes = shingle_sets(batch["text"], shingle_words)
                sets = to_list_array(shingles.view(np.int64), sizes)
                yield pa.record_batch({"node": batch["node"], "shingles": sets})

        node_texts = join_lookup(
            self.texts, nodes.select("key", "node"), ["key"], "inner"
        )
        deduped = _aggregate_by_key(node_texts, ["node"], text=first("text")).select(
            "node", "text"
        )
        return deduped.mapInArrow(
            shingle_batches, "node bigint, shingles array<bigint>"
        )

    def _verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Materialize the ``node``/``pivot`` pairs that meet the threshold as edges ``(a, b)``."""
        pairs = pairs.select(greatest("node", "pivot"), least("node", "pivot")).toDF(
            "a", "b"
        )
        pairs = materialize(_aggregate_by_key(pairs, ["a", "b"]))
        endpoints = pairs.select("a", "b", explode(array("a", "b")).alias("node"))
        endpoint_sets = join_evenly(endpoints, sets, ["node"], ["a", "b"])
        pair_sets = _aggregate_by_key(
            endpoint_sets, ["a", "b"], sets=collect_list("shingles")
        )
        left, right = col("sets")[0], col("sets")[1]
        overlap = F.size(array_intersect(left, right))
        is_match = self.similarity.suffices(
            overlap, F.size(left).cast("bigint"), F.size(right)
        )
        return materialize(pair_sets.filter(is_match).select("a", "b"))

    def _prefix_cells(self, sets: DataFrame) -> DataFrame:
        """Return a row per set and shingle (``cell``) that could be the rarest shared with a match.

        ``rest`` counts the set's shingles that are no rarer than the cell, which is an upper bound
        on the overlap of a pair sharing no rarer shingle. Shingles unique to one set are skipped.
        """
        with_size = sets.withColumn("size", F.size("shingles").cast("bigint"))
        postings = with_size.select("node", "size", explode("shingles").alias("cell"))
        shared_shingles = _aggregate_by_key(postings, ["cell"]).filter(
            col("key_rows") > 1
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("key_rows"), "cell")
        return (
            join_evenly(postings, materialize(shared_shingles), ["cell"], ["node"])
            .select(
                "cell",
                "node",
                "size",
                row_number().over(frequency_window).alias("rest"),
            )
            .filter(self.similarity.suffices(col("rest"), col("size"), col("rest")))
        )

    def _open_cells(self, cells: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the rows of multi-component cells that could match their cell's smallest set.

        ``main`` is the component of a pseudorandom row, so it is most likely the cell's largest.
        """
        aggregations = {
            "smallest": F.min("size"),
            "main": min_by("component", xxhash64("node")),
            "cell_rows": count("*"),
        }
        unresolved = _filter_multi_component_groups(
            _with_component(cells, roots), "cell", **aggregations
        )
        can_match = self.similarity.suffices(col("rest"), col("size"), col("smallest"))
        return unresolved.filter(can_match).drop("smallest")

    def _pairs(self, cells: DataFrame, pivots: DataFrame) -> DataFrame:
        """Pair each cell's nodes with its pivots in other components, pruning by overlap bound."""
        pivots = pivots.select("cell", "node", "size", "rest", "component").toDF(
            "cell", "pivot", "pivot_size", "pivot_rest", "pivot_component"
        )
        max_overlap = least("rest", "pivot_rest")
        return join_lookup(cells, pivots, ["cell"], "inner", ["node"]).filter(
            (col("component") != col("pivot_component"))
            & self.similarity.suffices(max_overlap, col("size"), col("pivot_size"))
        )


def _select_pivots(cells: DataFrame, n_pivots: int) -> DataFrame:
    """Select every row of a small cell, or the smallest set per salt value of a larger cell.

    The salt is part of the grouping key, so even the largest cell is spread across tasks.
    """
    hash_bucket = pmod(xxhash64("node", lit(n_pivots)), lit(n_pivots))
    salt = when(col("cell_rows") <= n_pivots, col("node")).otherwise(hash_bucket)
    smallest = F.min(struct("size", "node", "rest", "component")).alias("smallest")
    return cells.groupBy("cell", salt).agg(smallest).select("cell", "smallest.*")


def _filter_multi_component_groups(
    rows: DataFrame, group_col: str, **aggregations: Column
) -> DataFrame:
    """Keep rows whose group spans multiple components, adding any group-level aggregations."""
    is_mixed = F.min("component") < F.max("component")
    groups = _aggregate_by_key(
        rows, [group_col], is_mixed=is_mixed, **aggregations
    ).filter("is_mixed")
    return join_lookup(rows, groups, [group_col], "inner", ["node"]).drop(
        "is_mixed", "key_rows"
    )


def _filter_referenced_nodes(nodes: DataFrame, references: DataFrame) -> DataFrame:
    """Keep rows whose ``node`` appears at least once in ``references``."""
    return join_lookup(
        nodes, _aggregate_by_key(references, ["node"]), ["node"], "left_semi"
    )


def _aggregate_by_key(
    rows: DataFrame, keys: list[str], **aggregations: Column
) -> DataFrame:
    """Group by ``keys`` and compute the row count (``key_rows``) and the given aggregations."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return rows.groupBy(*keys).agg(count("*").alias("key_rows"), *agg_exprs)


def _min_document_key() -> Column:
    return min_by("key", struct(col("key.doc_id").isNull(), "key"))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's currently known ``component`` and materialize the result."""
    joined = rows.join(roots, "node", "left")
    return materialize(
        joined.select(*rows.columns, coalesce("root", "node").alias("component"))
    )
