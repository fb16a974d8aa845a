"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwind.storage.scratch import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` with a representative node of its `component`.

    `edges` has bigint `source` and `target` columns.

    In each iteration, every task contracts its edges to stars. A node seen by several tasks gets
    several roots; one becomes its parent, and the edges between that parent and the other roots
    form the next, smaller graph. Parents are chosen by a hash that is reseeded every iteration, and
    edges are partitioned by parent, so even a single long chain shrinks by a constant factor per
    iteration. Adaptive query execution (AQE) splits a skewed parent's edges across several tasks.
    """
    # This window is not skewed: a node appears once per contracted chunk, regardless of its degree.
    node_window = Window.partitionBy("node")
    parent_levels: list[DataFrame] = []
    stars = materialize(_rebalance_and_contract(edges, edges_in_memory))
    while True:
        root_hash = F.xxhash64("root", F.lit(len(parent_levels)))
        parent_levels.append(
            stars.groupBy("node").agg(F.min_by("root", root_hash).alias("parent"))
        )
        edges = materialize(
            stars.select(
                F.min_by("root", root_hash).over(node_window).alias("source"),
                F.col("root").alias("target"),
            ).filter("source != target")
        )
        if edges.isEmpty():
            break
        stars = materialize(_rebalance_and_contract(edges.distinct(), edges_in_memory))

    labels = parent_levels.pop().withColumnRenamed("parent", "component")
    for level in reversed(parent_levels):
        labels = level.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        ).select("node", F.coalesce("component", "parent").alias("component"))
    return materialize(labels)


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Reduce the edges to at most one per node and chunk, preserving components, with no shuffle."""
    stars = _contract_to_stars(
        edges.select("source", "target"), MAX_EDGES_IN_MEMORY
    ).filter("node != root")
    return stars.selectExpr("root AS source", "node AS target")


def _rebalance_and_contract(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    return _contract_to_stars(
        edges.select("source", "target").hint("rebalance", "source"), edges_in_memory
    )


def _contract_to_stars(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Contract each chunk of edges to (`node`, `root`) rows with the same connectivity."""

    # Both functions are nested so that they are serialized with the task and executors do not need
    # this package installed.
    def contract_chunk(batches):
        import numpy as np
        import pyarrow as pa

        endpoints = [
            batch.column(side).to_numpy() for side in (0, 1) for batch in batches
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
            unmerged = root[left] != root[right]
            left = root[left[unmerged]]
            right = root[right[unmerged]]
        return pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    def contract_partition(batches):
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_in_memory:
                yield contract_chunk(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
