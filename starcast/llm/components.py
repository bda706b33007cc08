"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from starcast.operators.joins import salted_join
from starcast.runtime import materialise


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node, pointing to the smallest node reachable from it."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(high, low)`` with high > low.

    The smallest node itself has no output row. A chain of n nodes takes about log n iterations, and the edge count
    never increases.
    """
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = salted_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of those neighbours."""
    joined = edges.join(_get_min_neighbours(edges), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return true if no node has multiple lower neighbours, or both a lower and a higher neighbour."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("is_high") + 1 - F.min("is_high")).alias("roles")
    )
    return role_counts.where(col("roles") > 1).isEmpty()
