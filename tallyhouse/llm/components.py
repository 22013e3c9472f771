"""Connected components for graphs whose edges do not fit on one machine.

Implements the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither step increases the edge count, and long chains converge in
few iterations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Transform
from tallyhouse.operators.joins import skew_aware_join


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(edges: DataFrame, checkpoint: Transform) -> DataFrame:
    """Return ``(node, root)`` for every non-root node. A component's root is its smallest node.

    `edges` has the columns ``node`` and ``lesser``, with ``lesser < node``. `checkpoint` writes a
    DataFrame to shared storage. A node's edges are only aggregated or joined, never collected
    into a single task.
    """
    edges = checkpoint(edges.distinct())
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("lesser").alias("parent")))
        grandparents = parents.toDF("lesser", "grandparent")
        joined_df = skew_aware_join(
            skew_aware_join(edges, parents, ["node"]), grandparents, ["lesser"]
        )
        is_parent_edge = F.col("lesser") == F.col("parent")
        if joined_df.filter(~is_parent_edge | F.isnotnull("grandparent")).isEmpty():
            return parents.toDF("node", "root")
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("lesser"))
        edges = checkpoint(
            joined_df.select(source.alias("node"), F.col("parent").alias("lesser"))
        )
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = (
            edges.groupBy("node").agg(F.min("lesser")).toDF("lesser", "least")
        )
        target = F.coalesce("least", "lesser").alias("lesser")
        edges = checkpoint(
            skew_aware_join(edges, checkpoint(min_neighbours), ["lesser"])
            .select("node", target)
            .distinct()
        )
