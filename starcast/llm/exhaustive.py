"""Shared utilities for exhaustive search, where each (query block, candidate shard) pair runs in its own task.

Neither side is broadcast or collected, and a task emits only the top results per query rather than all row pairs. The
shuffle replicates each candidate once per block and each query once per shard.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.runtime import run_concurrently, task_slots

# Approximate per-task limits on the number of vector components from each side and on the number of queries.
MAX_VALUES_PER_SIDE = 4_000_000
QUERIES_PER_BLOCK = 50_000
# Marks a candidate as excluded from a query's results. Lower than any real score.
SCORE_SENTINEL = np.iinfo(np.int64).min


@dataclass(frozen=True)
class SearchGrid:
    """The number of query blocks and candidate shards, hash-partitioned by ``vec_id``, and an upper bound on scores."""

    n_blocks: int
    n_shards: int
    score_bound: float

    @classmethod
    def of(cls, queries: DataFrame, candidates: DataFrame, values: str) -> "SearchGrid":
        """Size the grid from the integer array column ``values`` of both sides. Raise if scores could exceed 64 bits."""
        squared_norm = aggregate(
            values, lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stats = (
            F.count("*"),
            zeroifnull(F.sum(size(values) + 1)),
            zeroifnull(F.max(squared_norm)),
        )
        (n_queries, n_query_values, max_query_sq_norm), (
            _,
            n_candidate_values,
            max_candidate_sq_norm,
        ) = run_concurrently(
            queries.sparkSession,
            queries.agg(*stats).first,
            candidates.agg(*stats).first,
        )
        # Cauchy-Schwarz bound, with a margin for floating-point error in the squared norms.
        score_bound = math.sqrt(max_query_sq_norm * max_candidate_sq_norm) * (1 + 1e-9)
        if score_bound >= 2**63:
            raise OverflowError(
                "These vectors are too long for 64-bit scores; quantise them on a smaller scale."
            )
        n_blocks = 1 + max(
            n_query_values // MAX_VALUES_PER_SIDE, n_queries // QUERIES_PER_BLOCK
        )
        n_shards = max(
            1 + n_candidate_values // MAX_VALUES_PER_SIDE,
            math.ceil(task_slots(queries.sparkSession) / n_blocks),
        )
        return cls(n_blocks, n_shards, score_bound)

    def search(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to every (block, shard) pair. Each shard is passed in ascending ``vec_id`` order."""
        n_blocks, n_shards = self.n_blocks, self.n_shards
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def group_by_cell(df: DataFrame, block: Column, shard: Column) -> GroupedData:
            bucketed_df = df.select("*", block.alias("block")).select(
                "*", shard.alias("shard")
            )
            cells = bucketed_df.select(
                *df.columns,
                (col("block") * n_shards + col("shard")).cast("int").alias("cell"),
            )
            return cells.repartitionById(n_blocks * n_shards, "cell").groupBy("cell")

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            return (
                search_fn(block, shard.sort_by("vec_id"))
                if len(block) and len(shard)
                else empty_result
            )

        blocks = group_by_cell(
            queries, _assign_bucket(n_blocks), _explode_buckets(n_shards)
        )
        return blocks.cogroup(
            group_by_cell(
                candidates, _explode_buckets(n_blocks), _assign_bucket(n_shards)
            )
        ).applyInArrow(search_cell, schema)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` scores, in column order. Earlier columns win ties.

    ``np.partition`` finds the k-th score in linear time, which avoids sorting the rows.
    """
    n_rows, n_cols = scores.shape
    k = min(k, n_cols)
    kth_score = np.partition(scores, n_cols - k, axis=1)[:, n_cols - k, None]
    selected = scores >= kth_score
    n_excess = np.count_nonzero(selected, axis=1) - k
    excess_rows = np.flatnonzero(n_excess)
    is_tied = scores[excess_rows] == kth_score[excess_rows]
    remaining_ties = is_tied[:, ::-1].cumsum(axis=1, dtype=np.int32)[:, ::-1]
    selected[excess_rows] &= ~is_tied | (remaining_ties > n_excess[excess_rows, None])
    flat_indices = np.flatnonzero(selected).reshape(n_rows, k)
    return flat_indices % n_cols, scores.take(flat_indices)


def top_k_per_key(results: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Merge per-shard results into the top ``k`` rows per key by ``score``, adding ``rank``. Break ties by ``vec_id``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(col("rank") <= k)


def _assign_bucket(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count))


def _explode_buckets(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
