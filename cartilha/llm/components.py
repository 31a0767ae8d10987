"""In-memory and distributed connected components for graphs with integer node ids."""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import skew_join_dimension
from cartilha.session import materialize

EDGES_PER_TASK = 1 << 21


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def spanning_forest(
    edge_batches: Iterable[np.ndarray], held: int = 1 << 20
) -> list[np.ndarray]:
    """Run `contract_to_stars` over (2, n) edge batches, buffering about `held` edges at a time."""
    edges = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    for batch in edge_batches:
        edges.append(batch)
        num_buffered += batch.shape[1]
        if num_buffered >= held:
            edges = [np.stack(contract_to_stars(*np.hstack(edges)))]
            num_buffered = 0
    return list(contract_to_stars(*np.hstack(edges)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Roots have no row of their own. Large-star and small-star steps alternate until the graph is a
    star forest (Kiveris et al., "Connected Components in MapReduce and Beyond"). Both steps need
    only each node's minimum neighbour, and the edges of high-degree nodes are salted across tasks.
    """
    endpoint_cols = edges.columns
    oriented_df = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(oriented_df.filter("high != low").distinct())
    # Neither step increases the edge count, so the task count is computed once.
    num_tasks = math.ceil((edges.count() or 1) / EDGES_PER_TASK)
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges).coalesce(num_tasks))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_join_dimension(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = skew_join_dimension(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees_df.filter("leaf AND degree > 1").isEmpty()
