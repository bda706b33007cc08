"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the nearest nodes seen so far. Each hop expands the frontier (the nodes that just entered the
beam) and computes the distances to their neighbours. A query finishes when a hop no longer improves its beam.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from starcast.llm.nn_descent import NeighbourGraph
from starcast.operators.joins import salted_join
from starcast.runtime import materialise

RECALL_SAMPLE_SIZE = 100
NUM_ENTRY_NODES = 32
SEARCH_BATCH_SIZE = 64
# If a hop can reach at most this many nodes, broadcast their ids to avoid shuffling the rest of the graph.
MAX_REQUESTED_NODES = 1_000_000
REQUEST_SCHEMA = "block bigint, search bigint, radius double, vector array<double>, nodes array<bigint>"

log = logging.getLogger(__name__)


class RecallNotReachedError(ArithmeticError):
    """Raised when the graph is too sparse to reach the requested recall."""


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam_width: int,
    min_recall: float,
) -> DataFrame:
    """Return each query's ``search`` id and ``vector`` with a ``beam`` of (distance, node) pairs, nearest first.

    Recall@k is measured against brute force on up to ``RECALL_SAMPLE_SIZE`` queries. While it is below ``min_recall``,
    ``beam_width`` is doubled and all queries resume. Raises ``RecallNotReachedError`` if recall stops improving.
    """
    blocks = materialise(_pack_blocks(graph.points, graph.n_blocks))
    sample_queries = queries.orderBy(xxhash64("search")).limit(RECALL_SAMPLE_SIZE)
    all_block_ids = explode(sequence(lit(0), lit(graph.n_blocks - 1)))
    ground_truth = materialise(
        _scan_blocks(sample_queries.withColumn("block", all_block_ids), blocks, k)
    )
    # A query vector that is already in the graph hashes to the block that contains its own node.
    routed_queries = queries.withColumn(
        "block", pmod(xxhash64("vector"), lit(graph.n_blocks))
    )
    state = materialise(
        queries.join(_scan_blocks(routed_queries, blocks, NUM_ENTRY_NODES), "search")
    )
    best_recall = -1.0
    while True:
        state = _descend(
            state.withColumn("frontier", col("beam.node")), graph, blocks, beam_width
        )
        query_recall = size(array_intersect("beam.node", "exact.node")) / size("exact")
        recall = (
            state.join(ground_truth.toDF("search", "exact"), "search")
            .agg(avg(query_recall))
            .first()[0]
        )
        log.info("Recall with a beam of %d: %s", beam_width, recall)
        if recall is None or recall >= min_recall:
            return state
        if recall <= best_recall:
            raise RecallNotReachedError(
                f"A wider beam does not raise the recall above {recall:.3f} in this graph."
            )
        beam_width, best_recall = 2 * beam_width, recall


def _descend(
    state: DataFrame, graph: NeighbourGraph, blocks: DataFrame, beam_width: int
) -> DataFrame:
    """Run search hops until every query's ``frontier`` is empty."""
    while n_frontier := state.agg(F.sum(size("frontier"))).first()[0]:
        frontier = state.select("search", explode("frontier").alias("node"))
        can_broadcast = n_frontier * graph.most_links <= min(
            MAX_REQUESTED_NODES, graph.n_nodes
        )
        links, candidate_blocks = (
            _expand_frontier(frontier, graph)
            if can_broadcast
            else (graph.links, blocks)
        )
        links_by_query = salted_join(frontier, links, ["node"], "inner").groupBy(
            "search"
        )
        candidates = state.join(
            links_by_query.agg(flatten(collect_list("neighbours")).alias("nodes")),
            "search",
        ).select(
            "search",
            get("beam.distance", beam_width - 1).alias("radius"),
            col("vector").cast("array<double>"),
            array_except("nodes", "beam.node").alias("nodes"),
        )
        block_beams = _evaluate_requests(
            _split_requests_by_block(candidates, graph.n_blocks),
            candidate_blocks,
            beam_width,
        )
        joined = state.join(
            block_beams.groupBy("search").agg(
                _merge_beams("beam", beam_width).alias("nearer")
            ),
            "search",
            "left",
        )
        beam = F.slice(
            sort_array(concat("beam", coalesce("nearer", array()))), 1, beam_width
        )
        next_frontier = array_except(beam["node"], "beam.node")
        state = materialise(
            joined.select(
                "search", "vector", beam.alias("beam"), next_frontier.alias("frontier")
            )
        )
    return state.drop("frontier")


def _expand_frontier(
    frontier: DataFrame, graph: NeighbourGraph
) -> tuple[DataFrame, DataFrame]:
    """Return the adjacency lists of a small frontier, and packed blocks containing only its neighbours."""
    links = materialise(
        graph.links.join(broadcast(frontier.select("node")), "node", "left_semi")
    )
    neighbours = broadcast(links.select(explode("neighbours").alias("node")))
    return links, _pack_blocks(
        graph.points.join(neighbours, "node", "left_semi"), graph.n_blocks
    )


def _merge_beams(beam_col: str, beam_width: int) -> Column:
    return F.slice(sort_array(flatten(collect_list(beam_col))), 1, beam_width)


def _scan_blocks(queries: DataFrame, blocks: DataFrame, beam_width: int) -> DataFrame:
    """Compute each query's ``beam`` by brute force over its assigned blocks, merged with a two-stage aggregation."""
    block_beams = _evaluate_requests(
        queries.select("block", "search", "vector"), blocks, beam_width
    )
    partition_beams = block_beams.groupBy("search", spark_partition_id()).agg(
        _merge_beams("beam", beam_width).alias("beam")
    )
    return partition_beams.groupBy("search").agg(
        _merge_beams("beam", beam_width).alias("beam")
    )


def _pack_blocks(points: DataFrame, n_blocks: int) -> DataFrame:
    """Pack each block into one ``REQUEST_SCHEMA`` row with a null ``search`` and vectors concatenated in node order."""
    sorted_points = sort_array(collect_list(struct("node", "vector")))
    packed = points.groupBy((col("node") % n_blocks).alias("block")).agg(
        sorted_points.alias("points")
    )
    null_query_cols = "bigint(NULL) AS search", "double(NULL) AS radius"
    return packed.selectExpr(
        "block",
        *null_query_cols,
        "flatten(points.vector) AS vector",
        "points.node AS nodes",
    )


def _split_requests_by_block(candidates: DataFrame, n_blocks: int) -> DataFrame:
    """Split each query's candidate ``nodes`` into one request per block."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(SEARCH_BATCH_SIZE):
                nodes = chunk["nodes"].flatten().to_numpy()
                row_indices = np.repeat(
                    np.arange(chunk.num_rows), chunk["nodes"].value_lengths()
                )
                keys = row_indices * n_blocks + nodes % n_blocks
                order = np.argsort(keys)
                request_keys, offsets = np.unique(keys[order], return_index=True)
                node_lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(nodes)).astype(np.int32), nodes[order]
                )
                query_rows = chunk.drop_columns("nodes").take(request_keys // n_blocks)
                yield query_rows.add_column(
                    0, "block", pa.array(request_keys % n_blocks)
                ).append_column("nodes", node_lists)

    return candidates.mapInArrow(split_batches, REQUEST_SCHEMA)


def _evaluate_requests(
    requests: DataFrame, blocks: DataFrame, beam_width: int
) -> DataFrame:
    """Return a ``beam`` of the nearest ``nodes`` within ``radius`` for each request.

    Null ``nodes`` means every node in the block, and a null ``radius`` means no limit. Each block sorts before its
    requests, so a task keeps one block in memory at a time while streaming any number of requests.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            query_ids, beams = [], []
            for block, query_id, radius, vector, nodes in zip(*batch.columns):
                if not query_id.is_valid:
                    current_block = block
                    block_nodes = nodes.values.to_numpy()
                    matrix = (
                        vector.values.to_numpy()
                        .reshape(len(block_nodes), -1)
                        .astype(np.float64)
                    )
                elif block == current_block:
                    requested_nodes = (
                        nodes.values.to_numpy() if nodes.is_valid else block_nodes
                    )
                    distances = np.linalg.norm(
                        matrix[block_nodes.searchsorted(requested_nodes)]
                        - vector.values.to_numpy(),
                        axis=1,
                    )
                    nearest = np.flatnonzero(
                        distances <= (radius.as_py() if radius.is_valid else np.inf)
                    )
                    nearest = nearest[
                        np.lexsort((requested_nodes[nearest], distances[nearest]))[
                            :beam_width
                        ]
                    ]
                    query_ids.append(query_id.as_py())
                    beams.append((distances[nearest], requested_nodes[nearest]))
            if query_ids:
                yield pa.record_batch(
                    [query_ids, *zip(*beams)], ["search", "distance", "node"]
                )

    combined_df = blocks.unionByName(requests, allowMissingColumns=True)
    sorted_df = combined_df.repartition("block").sortWithinPartitions(
        "block", col("search").isNotNull()
    )
    results = sorted_df.mapInArrow(
        evaluate_batches, "search bigint, distance array<double>, node array<bigint>"
    )
    return results.select("search", arrays_zip("distance", "node").alias("beam"))
