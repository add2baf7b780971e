"""Connected components of a graph made up of many disjoint subgraphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from lotwise.operators.groups import GroupSpec, join_lookup, task_rows
from lotwise.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with its ``root``, the smallest node in its component.

    ``edges`` has columns ``a``, ``b`` and ``part``; edges that share a node must have the same
    ``part``. Edges are hash-bucketed by ``part`` and each bucket is processed in a single task. If
    a bucket is too large, the whole graph falls back to join-based star contraction.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    n_edges = edges.count()
    n_buckets = max(
        spark.sparkContext.defaultParallelism, 4 * n_edges // task_rows(spark)
    )
    bucketed = edges.select(
        pmod(xxhash64("part"), lit(n_buckets)).alias("bucket"), "a", "b"
    )
    if (
        n_edges > task_rows(spark)
        and not GroupSpec.measure(bucketed, "bucket").fit_one_task
    ):
        return contract_to_stars(edges.select("a", "b"))
    node_type = dict(edges.dtypes)["a"]
    return bucketed.groupBy("bucket").applyInPandas(
        _label_components, f"node {node_type}, root {node_type}"
    )


def _label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Link each tree to its smallest neighbour and compress paths until no edge spans two trees."""
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    a, b = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Find the ``root`` of every ``node`` in an (``a``, ``b``) edge list, for any component size.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never grows,
    and each step shortens a chain by a constant factor. Every edge points from a node to a smaller
    one, which at convergence is the root of its component.
    """
    node, root = col("node"), col("root")
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    self_loops = edges.where(node == root).select("node")
    edges = edges.where(node != root)

    def get_min_neighbours() -> DataFrame:
        return edges.groupBy("node").agg(F.min("root").alias("least"))

    while True:
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = get_min_neighbours().withColumnRenamed("node", "root")
        joined = join_lookup(edges, min_neighbours, ["root"], spread_by=["node"])
        edges = materialize(
            joined.select("node", coalesce("least", "root").alias("root"))
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = materialize(get_min_neighbours())
        relinked = (
            edges.join(min_neighbours, "node")
            .where(root != col("least"))
            .select("root", "least")
        )
        edges = materialize(
            min_neighbours.union(relinked).toDF("node", "root").distinct()
        )
        endpoints = edges.select("node", lit(True).alias("points")).union(
            edges.select("root", lit(False))
        )
        node_stats = endpoints.groupBy("node").agg(
            F.max("points").alias("points"), count("*").alias("n")
        )
        if node_stats.where(col("points") & (col("n") > 1)).isEmpty():
            roots = (
                edges.select("root")
                .union(self_loops.join(edges, "node", "left_anti"))
                .distinct()
            )
            return edges.union(roots.select("root", "root"))
