"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation (Turtle and Flood 1995).

Each task builds an inverted index of its shard, one segment at a time. For each term, the weighted postings are added
to the dense score arrays of the queries that contain it. The top k of each array are selected with ``np.partition``,
then merged across segments and shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, concat, exists

from starcast.llm.corpus import deduplicate_by_key
from starcast.llm.exhaustive import SearchGrid, top_k_per_row, top_k_per_key
from starcast.runtime import run_concurrently, materialise

# Sized so that the score arrays for one query batch and one segment fit in the CPU cache.
SEGMENT_ROWS = 4096
QUERIES_PER_BATCH = 32
# Terms in at least this fraction of rows get dense, zero-filled postings, as a dense add is faster than a scatter-add.
COMMON_TERM_FRACTION = 1 / 8

# The indices of the rows that contain a term (a slice if dense), and the term's weight in each row.
Postings = tuple[np.ndarray | slice, np.ndarray]


def exact_top_k(
    queries: DataFrame, corpus: DataFrame, k: int = 5, exclude_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs are sparse vectors with ``vec_id`` and the integer arrays ``terms`` and ``weights``; other columns are
    never read. Every row is a candidate, even with a zero or negative score, and ties go to the smaller id.

    - Rows with any null, a duplicate term, or arrays of different lengths are dropped.
    - Rows are deduplicated by id, keeping the one with the greatest ``terms``.
    - An empty vector scores 0 against everything. A very long one takes time proportional to its number of terms.
    - If either input is empty, so is the result. Weights whose scores could exceed 64 bits raise ``OverflowError``.
    """
    queries, corpus = run_concurrently(
        corpus.sparkSession,
        partial(_filter_valid_vectors, queries),
        partial(_filter_valid_vectors, corpus),
    )
    grid = SearchGrid.of(queries, corpus, "weights")
    score_type = np.int32 if grid.score_bound < 2**31 else np.int64
    search_fn = partial(_search_shard, k=k + exclude_self, score_type=score_type)
    results = grid.search(
        queries, corpus, search_fn, "query_id bigint, vec_id bigint, score bigint"
    )
    if exclude_self:
        results = results.where(col("vec_id") != col("query_id"))
    return top_k_per_key(results, ["query_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    array_cols = [col(name).cast("array<bigint>") for name in ("terms", "weights")]
    n_terms = F.size("terms")
    has_null = exists(concat("terms", "weights"), lambda value: value.isNull())
    is_valid = (
        (n_terms == F.size("weights"))
        & (n_terms == F.size(array_distinct("terms")))
        & ~has_null
    )
    typed_df = rows.select(col("vec_id").cast("bigint"), *array_cols)
    return deduplicate_by_key(
        materialise(typed_df).dropna().where(is_valid), "vec_id", "terms"
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, score_type: type
) -> pa.Table:
    """Return the top ``k`` rows of a shard for each query. The running top k stays in id order for tie-breaking."""
    query_batches = [
        (len(batch), _build_inverted_index(batch, score_type))
        for batch in _iter_slices(queries, QUERIES_PER_BATCH)
    ]
    ids = scores = np.zeros((len(queries), 0), np.int64)
    for segment in _iter_slices(shard, SEGMENT_ROWS):
        index = _build_inverted_index(segment, score_type)
        score_matrices = (
            _accumulate_scores(
                query_index, index, np.zeros((size, len(segment)), score_type)
            )
            for size, query_index in query_batches
        )
        segment_indices, segment_scores = map(
            np.vstack, zip(*(top_k_per_row(matrix, k) for matrix in score_matrices))
        )
        top_indices, scores = top_k_per_row(np.hstack([scores, segment_scores]), k)
        ids = np.take_along_axis(
            np.hstack([ids, segment["vec_id"].to_numpy()[segment_indices]]),
            top_indices,
            axis=1,
        )
    query_ids = queries["vec_id"].to_numpy().repeat(ids.shape[1])
    return pa.table(
        {"query_id": query_ids, "vec_id": ids.ravel(), "score": scores.ravel()}
    )


def _iter_slices(table: pa.Table, size: int) -> Iterator[pa.Table]:
    return (table.slice(start, size) for start in range(0, len(table), size))


def _build_inverted_index(rows: pa.Table, score_type: type) -> dict[int, Postings]:
    """Map each term to its postings."""
    terms, weights = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights")
    )
    row_indices = np.arange(len(rows)).repeat(pc.list_value_length(rows["terms"]))
    order = np.argsort(terms, kind="stable")
    row_indices = row_indices[order]
    weights = weights[order].astype(score_type)
    unique_terms, offsets = np.unique(terms[order], return_index=True)
    index = {}
    for term, (start, end) in zip(
        unique_terms.tolist(), pairwise([*offsets.tolist(), len(row_indices)])
    ):
        index[term] = row_indices[start:end], weights[start:end]
        if end - start >= COMMON_TERM_FRACTION * len(rows):
            dense_weights = np.zeros(len(rows), score_type)
            dense_weights[row_indices[start:end]] = weights[start:end]
            index[term] = slice(None), dense_weights
    return index


def _accumulate_scores(
    query_index: dict[int, Postings], index: dict[int, Postings], scores: np.ndarray
) -> np.ndarray:
    """Add each query term's postings, scaled by the query's weight, to the (queries, rows) matrix ``scores``."""
    for term in query_index.keys() & index.keys():
        (query_rows, query_weights), (corpus_rows, weights) = (
            query_index[term],
            index[term],
        )
        both_sparse = isinstance(query_rows, np.ndarray) and isinstance(
            corpus_rows, np.ndarray
        )
        scores[
            (
                np.ix_(query_rows, corpus_rows)
                if both_sparse
                else (query_rows, corpus_rows)
            )
        ] += (query_weights[:, None] * weights)
    return scores
