"""Subtree sums over a forest, using the Euler tour technique (Tarjan and Vishkin 1985).

Each node has an entry arc and an exit arc. Linked in depth-first order, the arcs of a tree form a single list, in which
a subtree is the range between the two arcs of its root. After list ranking, a subtree's sum is therefore the difference
of two prefix sums. No step depends on the depth of the tree.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.list_ranking import rank_lists
from starcast.operators.ordering import BUCKET_COL, with_running_totals_by_bucket
from starcast.runtime import materialise

ARCS_PER_BUCKET = 1 << 15


def compute_subtree_sums(
    nodes: DataFrame, value_cols: Sequence[str], locality_key: Column | None = None
) -> DataFrame:
    """Return each ``node`` with its ``n_children``, plus ``n_leaves`` and the sums of ``value_cols`` over its subtree.

    ``nodes`` must be materialised and have a unique ``node`` from 0 to 2**62, a ``parent`` that is null for roots, and
    non-null integer ``value_cols``. A subtree includes its root. The optional ``locality_key`` identifies short paths,
    whose arcs are ranked together first.
    """
    locality_key = col("node") if locality_key is None else locality_key
    arcs = materialise(
        _build_tour_arcs(
            nodes.select("node", "parent", *value_cols, locality_key.alias("near")),
            value_cols,
        )
    )
    bucket = floor(col("position") / ARCS_PER_BUCKET)
    ranked_arcs = (
        arcs.drop("successor", "near")
        .join(rank_lists(arcs, col("near")), "item")
        .withColumn(BUCKET_COL, bucket)
    )
    sum_cols = {name: col(name) for name in ("n_leaves", *value_cols)}
    prefix_sums = with_running_totals_by_bucket(
        materialise(ranked_arcs), "head", ["position"], sum_cols
    )
    # Values are stored on the exit arcs, so the prefix sum at a node's entry arc excludes its whole subtree.
    sign = 2 * (col("item") % 2) - 1
    subtree_sums = [
        F.sum(sign * col(f"running_{name}")).alias(name) for name in sum_cols
    ]
    return prefix_sums.groupBy(shiftright("item", 1).alias("node")).agg(
        F.sum("n_children").alias("n_children"), *subtree_sums
    )


def _entry_arc_id(node: str) -> Column:
    return 2 * col(node)


def _exit_arc_id(node: str) -> Column:
    return 2 * col(node) + 1


def _build_tour_arcs(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Build two arcs per node, as ``item`` and ``successor``. The exit arc holds the node's metrics; the entry holds 0.

    An entry arc points to the first child, or for a leaf to its own exit arc. An exit arc points to the next sibling,
    or for the last sibling to the parent's exit arc. Siblings are linked within hash buckets and the buckets are then
    chained, so no task sorts more than about sqrt(n) nodes even if all nodes share one parent.
    """
    sibling_bucket = pmod(xxhash64("node"), lit(math.isqrt(nodes.count()) + 1))
    children = nodes.where(isnotnull("parent")).withColumn("brood", sibling_bucket)
    buckets = children.groupBy("parent", "brood").agg(
        F.min("node").alias("eldest"), count("*").alias("size")
    )
    next_bucket_head = lead("eldest").over(
        Window.partitionBy("parent").orderBy("brood")
    )
    buckets = materialise(buckets.withColumn("next_eldest", next_bucket_head))
    next_in_bucket = lead("node").over(
        Window.partitionBy("parent", "brood").orderBy("node")
    )
    siblings = children.join(buckets, ["parent", "brood"]).withColumn(
        "sibling", coalesce(next_in_bucket, "next_eldest")
    )
    child_stats = buckets.groupBy(col("parent").alias("node")).agg(
        min_by("eldest", "brood").alias("first_child"),
        F.sum("size").alias("n_children"),
    )
    roots = nodes.where(isnull("parent"))
    linked_nodes = siblings.unionByName(roots, allowMissingColumns=True).join(
        child_stats, "node", "left"
    )

    metrics = {name: col(name) for name in value_cols}
    metrics |= {
        "n_children": zeroifnull("n_children"),
        "n_leaves": isnull("first_child").cast("bigint"),
    }
    entry_successor = coalesce(_entry_arc_id("first_child"), _exit_arc_id("node"))
    exit_successor = coalesce(_entry_arc_id("sibling"), _exit_arc_id("parent"))
    is_exit = col("item") == _exit_arc_id("node")
    return linked_nodes.withColumn(
        "item", explode(array(_entry_arc_id("node"), _exit_arc_id("node")))
    ).select(
        "item",
        when(is_exit, exit_successor).otherwise(entry_successor).alias("successor"),
        "near",
        *[
            when(is_exit, metric).otherwise(0).alias(name)
            for name, metric in metrics.items()
        ],
    )
