"""Connected components for graphs with long chains and high-degree nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count grows with the logarithm of a component's size, not with its diameter.
After each iteration, every task also contracts its edges locally. Edges are coalesced into partitions as large as a
task can handle, so small components converge early and a small graph needs no iterations at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import join_on
from tidemill.runtime import materialize_as_table

_EDGE_SCHEMA = "graph string, node bigint, root bigint"

# Number of Arrow batches a task contracts at a time: two million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 200
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map nodes to their root, the smallest node ID in their connected component.

    ``edges`` has three non-null columns: a string label identifying the graph, and two bigint node IDs.
    The result has ``graph``, ``node`` and ``root`` for every non-root node.
    """
    pairs = edges.toDF("graph", "a", "b").where("a != b")
    current = materialize_as_table(
        pairs.selectExpr("graph", "greatest(a, b) AS node", "least(a, b) AS root")
    )
    num_partitions = max(1, math.ceil(current.count() / edges_per_task))
    current = _contract_edges(current, num_partitions)
    while not _has_converged(current):
        current = _contract_edges(
            _small_star(_large_star(current)).distinct(), num_partitions
        )
    return current


def to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce local edges to a minimal equivalent set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[_find_component_roots(len(nodes), endpoints)]
    return nodes[nodes != roots], roots[nodes != roots]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("graph", F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_on(edges, min_neighbours, ["graph", "root"], "left")
    return joined.selectExpr("graph", "node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("graph", "node").agg(F.min("root").alias("least"))
    joined = join_on(edges, min_neighbours, ["graph", "node"])
    return joined.selectExpr(
        "graph", "if(root = least, node, root) AS node", "least AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars, meaning that a node pointing to a root has no other edge."""
    endpoints = edges.selectExpr(
        "graph", "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("graph", "node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points AND degree > 1").isEmpty()


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    return materialize_as_table(
        edges.coalesce(num_partitions).mapInPandas(_contract_edge_batches, _EDGE_SCHEMA)
    )


def _contract_edge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract a partition's edges into stars rooted at the smallest node of each local component."""
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        for graph, edges in pd.concat(chunk).groupby("graph"):
            nodes, roots = to_star_edges(edges[["node", "root"]].to_numpy())
            yield pd.DataFrame({"graph": graph, "node": nodes, "root": roots})


def _find_component_roots(node_count: int, edges: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``node_count - 1``, return the smallest node reachable through ``edges``."""
    parent = np.arange(node_count)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return parent
