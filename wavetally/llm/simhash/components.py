"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. A step needs only each
node's minimum neighbour, which is aggregated before the shuffle. No task collects all edges of a
high-degree node: they are joined to a materialised table, so adaptive execution can split skewed partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.sources.scratch import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (node, other) to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Every step is checkpointed, and the number of steps is
    logarithmic in the component size.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = pin(oriented_edges.where("node != other").distinct())
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array((node, other), (other AS node, node AS other)))"
        )
        node_stats = pin(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("least"), F.count("*").alias("degree")
            )
        )
        if node_stats.where("least < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")

        min_neighbours = node_stats.selectExpr(
            "node AS other", "least(node, least) AS lowest"
        )
        large_stars = pin(
            edges.join(min_neighbours, "other").selectExpr("node", "lowest AS other")
        )
        min_neighbours = pin(
            large_stars.groupBy("node").agg(F.min("other").alias("lowest"))
        )
        rewired_edges = (
            large_stars.join(min_neighbours, "node")
            .where("other != lowest")
            .select("other", "lowest")
        )
        edges = pin(
            min_neighbours.union(rewired_edges).toDF("node", "other").distinct()
        )


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
