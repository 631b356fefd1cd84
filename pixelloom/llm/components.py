"""In-memory and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize_parquet
from pixelloom.llm.groups import with_group_aggregates


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest; ``roots`` maps each node to its tree's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["other"], least=(F.min, F.col("other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(F.min("other").alias("least"), F.count("*").alias("n"))
    return degrees.filter("least < node AND n > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (its component's smallest node) for each non-root node.

    ``input_edges`` has two integer columns. Large-star and small-star steps alternate until the
    graph is a star forest (Kiveris et al., 2014). This takes a roughly logarithmic number of
    iterations and never increases the edge count. Salting prevents skew from high-degree nodes.
    """
    node = F.col("node")
    neighbor = F.col("other")
    min_neighbor = F.col("least")
    edges = input_edges.toDF("node", "other").filter(node != neighbor)
    edges = edges.select(F.greatest(node, neighbor), F.least(node, neighbor))
    while not _is_star_forest(
        edges := materialize_parquet(edges.toDF("node", "other").distinct(), "links")
    ):
        large_star = _with_min_neighbor(_symmetrize_edges(edges)).filter(
            neighbor > node
        )
        large_star = large_star.select(
            neighbor.alias("node"), F.least(node, min_neighbor).alias("other")
        )
        small_star = _with_min_neighbor(large_star)
        edges = small_star.select(
            F.when(neighbor == min_neighbor, node).otherwise(neighbor), min_neighbor
        )
    return edges.toDF("node", "root")
