"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

Anchors and candidates are multiplied in integer tiles with Strassen's algorithm, in two passes. The first pass builds a
top-k heap of positives for each anchor. Each positive defines a score window, and the second pass builds a heap of
negatives for each window. Heaps are updated tile by tile within a task, and Spark merges them across shards.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct

from starcast.llm.exhaustive import (
    SCORE_SENTINEL,
    SearchGrid,
    top_k_per_row,
    top_k_per_key,
)
from starcast.llm.integer_vectors import SCALE, quantise_embeddings
from starcast.llm.strassen import strassen_matmul
from starcast.runtime import materialise

TILE_ANCHORS = 128
TILE_CANDIDATES = 1024


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = SCALE,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Input rows have a ``vec_id``, an ``embedding`` and a ``label`` of any primitive type; ``is_anchor`` is a predicate
    on the id or label. A score is the inner product with the anchor after quantising each component x to
    floor(scale * x). An anchor's positives are the top-scoring other rows with the same label. A positive's negatives
    are the top-scoring rows with a different label within ``window``, an inclusive range in percent of the positive's
    score. Rows that score above the window are excluded as likely mislabelled.

    - Ties go to the smaller id. A positive with a negative score has an empty window and produces no rows.
    - Rows with a null id, label or embedding, or with a null or non-finite component, are dropped.
    - Rows are deduplicated by id, keeping the one with the greatest embedding. Other columns are never read.
    - Shorter vectors, including empty ones, are zero-padded to the longest vector in their tile.
    - Empty input gives an empty result. Vectors whose scores could exceed 64 bits raise ``OverflowError``.
    """
    if not 0 <= window[0] <= window[1] <= 100:
        raise ValueError("The window must run upwards, within 0 to 100 percent.")
    vectors = materialise(quantise_embeddings(embeddings, scale, ["label"]))
    anchors = materialise(vectors.where(is_anchor))
    grid = SearchGrid.of(anchors, vectors, "vector")

    schema = "anchor_id bigint, vec_id bigint, score bigint"
    shard_results = grid.search(
        anchors, vectors, partial(_find_positives, k=n_positives), schema
    )
    positives = top_k_per_key(shard_results, ["anchor_id"], n_positives).groupBy(
        col("anchor_id").alias("vec_id")
    )
    matches = positives.agg(collect_list(struct("vec_id", "score")).alias("matches"))
    matched_anchors = materialise(anchors.join(matches, "vec_id"))

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
    shard_results = grid.search(
        matched_anchors,
        vectors,
        partial(_find_negatives, k=n_negatives, window=window),
        schema,
    )
    negatives = top_k_per_key(shard_results, ["anchor_id", "positive_id"], n_negatives)
    triplets = negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class _TopKHeaps:
    """One min-heap of the top ``k`` candidates per query. Tiles must be offered in ascending candidate id order."""

    def __init__(self, queries: pa.Table, k: int):
        self._askers = queries
        self._k = k
        self._heaps = defaultdict(list)
        self._to_beat = np.full(len(queries), SCORE_SENTINEL)

    def offer(
        self,
        query_slice: slice,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Merge a (queries, candidates) score tile into the heaps, skipping scores not above a full heap's minimum."""
        selected = eligible & (scores > self._to_beat[query_slice, None])
        excess_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > self._k)
        top_columns = top_k_per_row(
            np.where(selected[excess_rows], scores[excess_rows], SCORE_SENTINEL),
            self._k,
        )[0]
        selected[excess_rows] = False
        selected[excess_rows[:, None], top_columns] = True
        rows, columns = np.divmod(np.flatnonzero(selected), len(ids))
        candidates = np.column_stack(
            [rows + query_slice.start, ids[columns], scores[rows, columns]]
        )
        for query_row, vec_id, score in candidates.tolist():
            heap = self._heaps[query_row]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self._k:
                self._to_beat[query_row] = heap[0][0]

    def entries(self) -> pa.Table:
        """Return one row per heap entry, with the query's columns plus ``vec_id`` and ``score``."""
        records = [
            (query_row, -negated_id, score)
            for query_row, heap in self._heaps.items()
            for score, negated_id in heap
        ]
        query_rows, ids, scores = np.array(records, np.int64).reshape(-1, 3).T
        return (
            self._askers.take(query_rows)
            .append_column("vec_id", pa.array(ids))
            .append_column("score", pa.array(scores))
        )


def _find_positives(anchors: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    heaps = _TopKHeaps(pa.table({"anchor_id": anchors["vec_id"]}), k)
    anchor_ids = anchors["vec_id"].to_numpy()
    for anchor_slice, ids, scores, same_label in _iter_scored_tiles(anchors, shard):
        heaps.offer(
            anchor_slice,
            ids,
            scores,
            same_label & (anchor_ids[anchor_slice, None] != ids),
        )
    return heaps.entries()


def _find_negatives(
    anchors: pa.Table, shard: pa.Table, k: int, window: tuple[int, int]
) -> pa.Table:
    anchor_indices = np.arange(len(anchors)).repeat(
        pc.list_value_length(anchors["matches"])
    )
    positive_ids, positive_scores = pc.list_flatten(anchors["matches"]).flatten()
    pairs = [anchors["vec_id"].take(anchor_indices), positive_ids, positive_scores]
    heaps = _TopKHeaps(
        pa.table(pairs, ["anchor_id", "positive_id", "positive_score"]), k
    )
    # Divide by 100 before multiplying by the percentages to avoid int64 overflow.
    quotient, remainder = np.divmod(positive_scores.to_numpy()[:, None], 100)
    lower_bounds = window[0] * quotient + (window[0] * remainder + 99) // 100
    upper_bounds = window[1] * quotient + window[1] * remainder // 100
    for anchor_slice, ids, scores, same_label in _iter_scored_tiles(anchors, shard):
        pair_slice = slice(
            *np.searchsorted(anchor_indices, [anchor_slice.start, anchor_slice.stop])
        )
        negative_scores = np.where(same_label, SCORE_SENTINEL, scores)[
            anchor_indices[pair_slice] - anchor_slice.start
        ]
        heaps.offer(
            pair_slice,
            ids,
            negative_scores,
            (lower_bounds[pair_slice] <= negative_scores)
            & (negative_scores <= upper_bounds[pair_slice]),
        )
    return heaps.entries()


def _iter_scored_tiles(
    anchors: pa.Table, shard: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor slice, candidate ids, score matrix and same-label mask of each tile."""
    unique_labels = anchors["label"].unique()
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (anchors, shard)
    )
    anchor_tiles = list(_iter_tiles(anchors, TILE_ANCHORS))
    ids = shard["vec_id"].to_numpy()
    for candidate_slice, right in _iter_tiles(shard, TILE_CANDIDATES):
        right = np.ascontiguousarray(right.T)
        for anchor_slice, left in anchor_tiles:
            scores = strassen_matmul(left[:, : len(right)], right[: left.shape[1]])
            yield anchor_slice, ids[candidate_slice], scores, anchor_labels[
                anchor_slice, None
            ] == candidate_labels[candidate_slice]


def _iter_tiles(rows: pa.Table, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive row slices, each with its vectors as a zero-padded matrix."""
    for start in range(0, len(rows), size):
        vectors = rows["vector"].slice(start, size)
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        yield slice(start, start + len(vectors)), matrix
