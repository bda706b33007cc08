"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each iteration joins the vectors to every pivot node's
neighbourhood, compares the members of each neighbourhood pairwise (the local join), and keeps the nearest candidates
found so far for every node.

Nodes are partitioned into blocks. A vector is shuffled once to each block that needs it, and never more times than its
node has edges. Neighbourhoods without a new edge are skipped, so an iteration is at most linear in the number of nodes.
Block assignment depends only on the vectors, so the graph is the same on any cluster.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from starcast.functions.arrays import list_array_to_matrix
from starcast.runtime import materialise

BLOCK_BYTES = 128 << 20
MIN_BLOCKS = 8
INITIAL_GROUP_SIZE = 512
PIVOT_BATCH_SIZE = 256
NEIGHBOUR_LIST_SCHEMA = (
    "node bigint, neighbours array<bigint>, distances array<int>, is_new array<boolean>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph whose ``points`` map each ``vector`` to a ``node`` and whose ``links`` list each node's ``neighbours``.

    Neighbours cover both forward and reverse edges. A node's block is its id modulo ``n_blocks``, and ``most_links`` is
    the maximum number of neighbours per node.
    """

    points: DataFrame
    links: DataFrame
    n_nodes: int
    n_blocks: int
    most_links: int


def build_graph(
    vectors: DataFrame, degree: int = 32, convergence_threshold: float = 0.1
) -> NeighbourGraph:
    """Build a graph that connects each ``vector`` to its ``degree`` approximate nearest neighbours.

    Vectors must be distinct, finite and of equal length. Other columns are preserved. The descent stops when the
    fraction of edges replaced in an iteration is at most ``convergence_threshold``.
    """
    n_nodes, n_dims = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    shuffle_bytes = n_nodes * 2 * degree * 8 * max(n_dims or 0, degree)
    n_blocks = max(MIN_BLOCKS, shuffle_bytes // BLOCK_BYTES)
    block = pmod(xxhash64("vector"), lit(n_blocks))
    index_in_block = (
        row_number().over(Window.partitionBy(block).orderBy("vector")).cast("bigint")
        - 1
    )
    points = materialise(vectors.withColumn("node", index_in_block * n_blocks + block))

    neighbour_lists = _merge_neighbour_lists(
        _generate_initial_candidates(points, n_nodes, degree), n_blocks, degree
    )
    for iteration in count():
        active_neighbourhoods = _build_neighbourhoods(
            neighbour_lists, n_blocks, degree, iteration
        ).where(array_contains("is_new", True))
        candidates = _run_local_join(
            materialise(active_neighbourhoods), points, neighbour_lists, degree
        )
        existing = neighbour_lists.withColumn(
            "is_new", array_repeat(lit(False), size("neighbours"))
        )
        neighbour_lists = _merge_neighbour_lists(
            existing.unionByName(candidates), n_blocks, degree
        )
        n_new = (
            neighbour_lists.agg(F.sum(size(array_remove("is_new", False)))).first()[0]
            or 0
        )
        if n_new <= convergence_threshold * n_nodes * degree:
            break
    links = _build_neighbourhoods(neighbour_lists, n_blocks, degree, 0).select(
        "node", array_distinct("members").alias("neighbours")
    )
    return NeighbourGraph(points, materialise(links), n_nodes, n_blocks, 2 * degree)


def _generate_initial_candidates(
    points: DataFrame, n_nodes: int, degree: int
) -> DataFrame:
    """Find each node's nearest neighbours within two random groups of bounded size.

    The groups overlap, so later iterations can reach any part of the graph.
    """
    n_groups = n_nodes // INITIAL_GROUP_SIZE + 1
    groups = [
        pmod(xxhash64("node", lit(seed)), lit(n_groups)) + seed * n_groups
        for seed in range(2)
    ]

    def find_nearest_in_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        distances = _squared_distances(list_array_to_matrix(table["vector"]))
        np.fill_diagonal(distances, np.inf)
        nearest = np.argsort(distances, axis=1)[:, : min(degree, len(nodes) - 1)]
        rows = np.repeat(np.arange(len(nodes)), nearest.shape[1])
        columns = nearest.ravel()
        return _build_neighbour_table(
            nodes[rows],
            nodes[columns],
            _encode_distances(distances[rows, columns]),
            np.ones(len(rows), bool),
        )

    group_assignments = points.select(
        "node", "vector", explode(array(groups)).alias("group")
    )
    return group_assignments.groupBy("group").applyInArrow(
        find_nearest_in_group, NEIGHBOUR_LIST_SCHEMA
    )


def _build_neighbourhoods(
    neighbour_lists: DataFrame, n_blocks: int, degree: int, seed: int
) -> DataFrame:
    """Return each ``node`` with its ``block`` and ``members``: its neighbours plus a sample of reverse neighbours."""
    edges = neighbour_lists.select(
        "node", inline(arrays_zip("neighbours", "is_new"))
    ).toDF("member", "node", "is_new")
    # The sampling key is shuffled with every edge, so limit it to one byte.
    sample_key = pmod(xxhash64("node", "member", lit(seed)), lit(256))
    sample_rank = row_number().over(
        Window.partitionBy("node").orderBy(sample_key, "member")
    )
    sampled = (
        edges.withColumn("draw", sample_rank)
        .where(col("draw") <= degree)
        .groupBy("node")
    )
    reverse_lists = sampled.agg(collect_list(struct("member", "is_new")).alias("links"))
    all_lists = neighbour_lists.select("node", "neighbours", "is_new").union(
        reverse_lists.select("node", "links.member", "links.is_new")
    )
    partitioned = all_lists.withColumn(
        "block", (col("node") % n_blocks).cast("int")
    ).repartitionById(n_blocks, "block")
    merged = partitioned.groupBy("block", "node").agg(
        collect_list(struct("neighbours", "is_new")).alias("halves")
    )
    return merged.selectExpr(
        "block",
        "node",
        "flatten(halves.neighbours) AS members",
        "flatten(halves.is_new) AS is_new",
    )


def _run_local_join(
    neighbourhoods: DataFrame,
    points: DataFrame,
    neighbour_lists: DataFrame,
    degree: int,
) -> DataFrame:
    """Return, per node and block, the nearest two-hop neighbours that would improve the node's neighbour list."""
    radii = neighbour_lists.select("node", get("distances", degree - 1).alias("radius"))
    points_with_radius = (
        points.select("node", "vector")
        .join(radii, "node", "left")
        .fillna({"radius": int(_encode_distances(np.inf))})
    )
    required_nodes = neighbourhoods.select(
        col("block").alias("wanted_by"), explode("members").alias("node")
    ).distinct()
    # Even a hub node appears at most once per block, so this join has no hot key.
    member_points = required_nodes.join(points_with_radius, "node")

    def find_block_candidates(
        block_neighbourhoods: pa.Table, members: pa.Table
    ) -> pa.Table:
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        radius = _decode_distances(members["radius"].to_numpy())
        vectors, (member_matrix, is_new) = list_array_to_matrix(
            members["vector"]
        ), _build_member_matrix(block_neighbourhoods, nodes)
        pair_batches = [
            _find_improving_pairs(
                member_matrix[start:][:PIVOT_BATCH_SIZE],
                is_new[start:][:PIVOT_BATCH_SIZE],
                vectors,
                radius,
            )
            for start in range(0, len(member_matrix), PIVOT_BATCH_SIZE)
        ]
        rows, columns, distances = map(np.concatenate, zip(*pair_batches))
        return _select_nearest(
            nodes[rows], nodes[columns], distances, np.ones(len(rows), bool), degree
        )

    return (
        neighbourhoods.groupBy("block")
        .cogroup(member_points.groupBy("wanted_by"))
        .applyInArrow(find_block_candidates, NEIGHBOUR_LIST_SCHEMA)
    )


def _build_member_matrix(
    neighbourhoods: pa.Table, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each neighbourhood's members as a row of indices into ``nodes`` (padded with -1), and an is-new mask."""
    pivot_column = neighbourhoods["node"].take(
        pc.list_parent_indices(neighbourhoods["members"])
    )
    flat_columns = [
        pc.list_flatten(neighbourhoods[name]) for name in ("members", "is_new")
    ]
    edges = pa.table([pivot_column, *flat_columns], ["pivot", "member", "is_new"])
    distinct_edges = edges.group_by(["pivot", "member"], use_threads=False).aggregate(
        [("is_new", "any")]
    )
    sorted_edges = distinct_edges.sort_by(
        [("pivot", "ascending"), ("member", "ascending")]
    )
    pivots, members, is_new_edge = map(np.asarray, sorted_edges.columns)
    _, row_starts, rows = np.unique(pivots, return_index=True, return_inverse=True)
    columns = np.arange(len(rows)) - row_starts[rows]
    member_matrix = np.full((len(row_starts), columns.max() + 1), -1)
    is_new = np.zeros(member_matrix.shape, bool)
    member_matrix[rows, columns], is_new[rows, columns] = (
        np.searchsorted(nodes, members),
        is_new_edge,
    )
    return member_matrix, is_new


def _find_improving_pairs(
    member_matrix: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    radius: np.ndarray,
) -> tuple:
    """Return pairs not yet compared in their neighbourhood whose target lies within the radius of the source."""
    distances = _squared_distances(vectors[member_matrix])
    is_valid = member_matrix >= 0
    is_new_pair = (
        (is_new[:, :, None] | is_new[:, None])
        & is_valid[:, :, None]
        & is_valid[:, None]
    )
    is_improving = (
        is_new_pair
        & (distances < radius[member_matrix][:, :, None])
        & ~np.eye(member_matrix.shape[1], dtype=bool)
    )
    pivot, source, target = np.unravel_index(
        np.flatnonzero(is_improving), is_improving.shape
    )
    return (
        member_matrix[pivot, source],
        member_matrix[pivot, target],
        _encode_distances(distances[pivot, source, target]),
    )


def _merge_neighbour_lists(
    candidates: DataFrame, n_blocks: int, degree: int
) -> DataFrame:
    """Merge each node's candidate lists into one list of its ``degree`` nearest, and materialise the result."""

    def merge_block(table: pa.Table) -> pa.Table:
        nodes = (
            table["node"].take(pc.list_parent_indices(table["neighbours"])).to_numpy()
        )
        flat_columns = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("neighbours", "distances", "is_new")
        )
        return _select_nearest(nodes, *flat_columns, degree)

    blocks = candidates.withColumn("block", col("node") % n_blocks).groupBy("block")
    return materialise(blocks.applyInArrow(merge_block, NEIGHBOUR_LIST_SCHEMA))


def _select_nearest(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    distances: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.Table:
    """Keep each node's ``degree`` nearest distinct neighbours. An edge is new only if all its duplicates are new."""
    edges = pa.table(
        {"node": nodes, "other": neighbours, "distance": distances, "is_new": is_new}
    )
    distinct_edges = edges.group_by(["node", "other"], use_threads=False).aggregate(
        [("distance", "min"), ("is_new", "all")]
    )
    sorted_edges = distinct_edges.sort_by(
        [(name, "ascending") for name in ("node", "distance_min", "other")]
    )
    sorted_nodes = sorted_edges["node"].to_numpy()
    is_top_k = (
        np.arange(len(sorted_nodes)) - np.searchsorted(sorted_nodes, sorted_nodes)
        < degree
    )
    return _build_neighbour_table(
        *map(np.asarray, sorted_edges.filter(is_top_k).columns)
    )


def _build_neighbour_table(
    sorted_nodes: np.ndarray, *flat_columns: np.ndarray
) -> pa.Table:
    list_starts = np.flatnonzero(np.diff(sorted_nodes, prepend=-1))
    offsets = np.append(list_starts, len(sorted_nodes)).astype(np.int32)
    list_columns = [
        pa.ListArray.from_arrays(offsets, values) for values in flat_columns
    ]
    return pa.table(
        [sorted_nodes[list_starts], *list_columns], NEIGHBOUR_LIST_SCHEMA.split()[::2]
    )


def _encode_distances(distances: np.ndarray | float) -> np.ndarray:
    """Encode doubles as their upper 32 bits.

    This preserves sort order and keeps six significant digits over the full double range, which float32 would not.
    """
    return (np.asarray(distances).view(np.int64) >> 32).astype(np.int32)


def _decode_distances(encoded: np.ndarray) -> np.ndarray:
    return (encoded.astype(np.int64) << 32).view(np.float64)


def _squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of a matrix, or of each matrix in a batch.

    Centring on the first row keeps small distances accurate.
    """
    centred = np.subtract(vectors, vectors[..., :1, :], dtype=np.float64)
    dot_products = centred @ centred.mT
    squared_norms = np.diagonal(dot_products, axis1=-2, axis2=-1)
    return squared_norms[..., None] + squared_norms[..., None, :] - 2 * dot_products
