"""Distributed scoring: compute the votes of trees for each row.

Trees are broadcast in size-limited batches, so the rows need no shuffle. If a forest is too large for a few batches,
only the tree tops are broadcast, and each row is shuffled once to every tree chunk it needs. In both cases, a task
pre-aggregates the votes of all its trees before returning them.

A row may include the cells of a *donor* row, which supplies permuted feature values. The output then also contains,
for each feature, the change in the row's votes when only that feature takes the donor's value. A tree is traversed
again only if this changes the outcome of a split on the row's path, and only from that split down.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.functions.arrays import list_array_to_matrix
from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import Grove
from starcast.models.trees.histograms import Histogram
from starcast.models.trees.nodes import Nodes, Visits
from starcast.models.trees.routing import ROUTE_SCHEMA, Routes, slice_rows
from starcast.models.trees.walking import ORIGINAL_VERSION, TreeTraverser, steps
from starcast.operators.summaries import coalesce_batches
from starcast.runtime import (
    checkpoint,
    broadcast_state,
    shared_value,
    materialise,
    task_slots,
)

WAVE_BYTES = 64 << 20
MOST_WAVES = 4
TRAVERSALS_WITH_DONOR = 8
# Up to MOST_SUMS_IN_PLACE, a task keeps dense sums per row and feature. Above it, it buffers votes and merges them.
MOST_SUMS_IN_PLACE = 12_000_000
VOTES_PER_MERGE = 500_000
# Each Arrow batch deserializes all trees, so coalesce batches up to these limits or half of MOST_SUMS_IN_PLACE.
BATCH_ROWS = 100_000
BATCH_BYTES = 16 << 20
# Round leaf values to this many bits so that their sums are exact regardless of Spark's aggregation order.
LEAF_PRECISION_BITS = 34
UNPERMUTED = -1

# A tree group's ID, a subset of its nodes, and the visits that ended at those nodes.
ReachedLeaves = tuple[int, Nodes, Visits]


def compute_votes(
    rows: DataFrame,
    chunks_df: DataFrame,
    vote_spec: "Ballot",
    grid: FeatureGrid,
    groves: Sequence[Grove],
    n_salts: int,
) -> DataFrame:
    """Return ``row``, ``forest``, ``feature`` and the vote sums ``vote0`` (the tree count), ``vote1`` and so on.

    ``feature`` is ``UNPERMUTED`` for a row's baseline votes; all other records hold deltas from that baseline. Rows
    routed to a chunk are salted across ``n_salts`` replicas of it. Rows with donors get many votes from every chunk, so
    they are scored in several passes. Each pass aggregates its votes and frees its shuffle files before the next starts.
    """
    spark = rows.sparkSession
    chunk_bytes = octet_length("structure") + octet_length("sums")
    sizes = sorted(
        chunks_df.groupBy("grove")
        .agg(F.sum(chunk_bytes), F.sum(when(col("piece") == 0, chunk_bytes)))
        .collect()
    )
    _, total_sizes, top_sizes = zip(*sizes)
    broadcast_all = (
        max(total_sizes) <= WAVE_BYTES
        and len(_batch_tree_groups(total_sizes)) <= MOST_WAVES
    )
    scorer = _VoteScorer(
        vote_spec, broadcast_state(spark, (grid, groves)), vote_spec.schema(rows)
    )
    vote_dfs = []
    tree_batches = _batch_tree_groups(total_sizes if broadcast_all else top_sizes)
    n_passes = estimate_traversals_per_tree(rows.columns)
    for tree_batch in tree_batches:
        batch_chunks_df = chunks_df.where(
            col("grove").between(tree_batch[0], tree_batch[-1])
        )
        local_chunks = (
            batch_chunks_df.where(lit(broadcast_all) | (col("piece") == 0))
            .toArrow()
            .to_pylist()
        )
        with shared_value(
            spark, sorted(local_chunks, key=itemgetter("grove"))
        ) as chunks_bc:
            if broadcast_all:
                vote_dfs.append(checkpoint(scorer.in_place(rows, chunks_bc)))
                continue
            for pass_index in range(n_passes):
                pass_df = rows.where(
                    pmod(xxhash64("draw"), lit(n_passes)) == pass_index
                )
                routed_df = scorer.routed(
                    pass_df,
                    chunks_bc,
                    batch_chunks_df.where(col("piece") > 0),
                    math.ceil(n_salts / n_passes),
                )
                vote_dfs.append(
                    materialise(
                        vote_spec.totals(
                            [scorer.in_place(pass_df, chunks_bc), routed_df]
                        )
                    )
                )
    return (
        reduce(DataFrame.union, vote_dfs)
        if len(tree_batches) == 1
        else vote_spec.totals(vote_dfs)
    )


@dataclass(frozen=True)
class Ballot:
    """Specifies which votes to compute. With ``out_of_bag``, a tree votes only on rows it was not trained on."""

    n_responses: int
    out_of_bag: bool

    @property
    def columns(self) -> list[str]:
        return [f"vote{index}" for index in range(1 + self.n_responses)]

    def schema(self, rows: DataFrame) -> StructType:
        vote_ddl = ", ".join(
            [
                "forest int",
                "feature bigint",
                *(f"{name} double" for name in self.columns),
            ]
        )
        return StructType([rows.schema["row"], *StructType.fromDDL(vote_ddl)])

    def totals(self, vote_dfs: Sequence[DataFrame]) -> DataFrame:
        grouped = reduce(DataFrame.union, vote_dfs).groupBy("row", "forest", "feature")
        return grouped.agg(*[F.sum(name).alias(name) for name in self.columns])


def _batch_tree_groups(sizes: Sequence[int]) -> list[list[int]]:
    """Batch consecutive tree groups up to ``WAVE_BYTES``. An oversized group gets its own batch."""
    batches, remaining_bytes = [], 0
    for grove_id, size in enumerate(sizes):
        if size > remaining_bytes:
            batches.append([])
            remaining_bytes = WAVE_BYTES
        batches[-1].append(grove_id)
        remaining_bytes -= size
    return batches


@dataclass(frozen=True)
class _VoteScorer:
    ballot: Ballot
    grid_and_groves: Broadcast
    schema: StructType

    def in_place(self, rows: DataFrame, chunks_bc: Broadcast) -> DataFrame:
        """Compute votes from the leaves in the broadcast chunks, without shuffling the rows."""
        sums_per_row = self._variant_count(rows.columns) * len(self.ballot.columns)
        target_batch_rows = min(BATCH_ROWS, MOST_SUMS_IN_PLACE // (2 * sums_per_row))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, target_batch_rows, BATCH_BYTES):
                reached_leaves = self._from_roots(
                    batch, _iter_tree_groups(chunks_bc.value), to_leaves=True
                )
                yield from self._votes(batch, reached_leaves, all_rows=True)

        return rows.mapInArrow(score_partition, self.schema)

    def routed(
        self,
        rows: DataFrame,
        tree_tops_bc: Broadcast,
        chunks_df: DataFrame,
        n_salts: int,
    ) -> DataFrame:
        """Compute votes from the leaves below the tree tops by shuffling rows to the chunks they reach."""
        (grid, groves), top_nodes = self.grid_and_groves.value, dict(
            _iter_tree_groups(tree_tops_bc.value)
        )
        routes = Routes.below(
            top_nodes,
            2 * len(grid.names) + 1 if "donor" in rows.columns else ORIGINAL_VERSION,
        )
        routes_bc = broadcast_state(rows.sparkSession, routes)
        n_traversals = estimate_traversals_per_tree(rows.columns)
        n_trees = sum(groves[grove_id].n_trees for grove_id in top_nodes)

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = list(_iter_tree_groups(tree_tops_bc.value))
            for row_slice in (
                row_slice
                for batch in batches
                for row_slice in slice_rows(batch, n_trees * n_traversals)
            ):
                yield routes_bc.value.send(
                    row_slice,
                    (
                        (grove_id, visits)
                        for grove_id, _, visits in self._from_roots(row_slice, trees)
                    ),
                )

        def traverse_chunks(
            routed_rows: pa.RecordBatch, chunks: pa.Table
        ) -> Iterator[ReachedLeaves]:
            cells, donors = _extract_cells_and_donors(routed_rows)
            for grove_id, visits in routes_bc.value.receive(routed_rows):
                (chunk,) = chunks.filter(pc.field("grove") == grove_id).to_pylist()
                nodes = Nodes.from_bytes(chunk["structure"], chunk["sums"])
                yield grove_id, nodes, descend_with_permutations(
                    nodes, self.grid_and_groves.value[0], cells, donors, visits
                )

        def score_cogroup(routed_rows: pa.Table, chunks: pa.Table) -> pa.Table:
            if not len(routed_rows):
                return to_arrow_schema(self.schema).empty_table()
            batch = pa.concat_batches(routed_rows.to_batches())
            return pa.Table.from_batches(
                self._votes(batch, traverse_chunks(batch, chunks), all_rows=False)
            )

        routed_df = rows.mapInArrow(
            route_rows, StructType([*rows.schema, *ROUTE_SCHEMA])
        )
        salted_df = routed_df.withColumn("lane", pmod("draw", lit(n_salts)).cast("int"))
        replicated_df = chunks_df.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        n_tasks = max(
            task_slots(rows.sparkSession), len(np.unique(routes.pieces)) * n_salts
        )
        left, right = (
            df.repartition(n_tasks, "piece", "lane").groupBy("piece", "lane")
            for df in (salted_df, replicated_df)
        )
        return left.cogroup(right).applyInArrow(score_cogroup, self.schema)

    def _from_roots(
        self,
        rows: pa.RecordBatch,
        trees: Iterable[tuple[int, Nodes]],
        to_leaves: bool = False,
    ) -> Iterator[ReachedLeaves]:
        """Traverse trees from their roots. With ``to_leaves``, skip trees whose leaves are all in other chunks."""
        (grid, groves), (cells, donors) = (
            self.grid_and_groves.value,
            _extract_cells_and_donors(rows),
        )
        for grove_id, nodes in trees:
            grove = groves[grove_id]
            traverser = TreeTraverser(nodes, grid, cells, donors)
            should_traverse = (
                nodes.leads_to_leaf()[: grove.n_trees]
                if to_leaves
                else np.ones(grove.n_trees, bool)
            )
            for row_indices in slice_rows(
                _select_rows_to_score(rows, grove),
                grove.n_trees * estimate_traversals_per_tree(rows.column_names),
            ):
                may_vote = should_traverse[:, None].repeat(len(row_indices), axis=1)
                if self.ballot.out_of_bag:
                    may_vote &= (
                        grove.times_drawn(rows["draw"].to_numpy()[row_indices]) == 0
                    )
                visits = Visits.at_roots(may_vote * np.uint8(ORIGINAL_VERSION))
                yield grove_id, nodes, traverser.walk(
                    visits._replace(rows=row_indices.take(visits.rows))
                )

    def _variant_count(self, columns: Sequence[str]) -> int:
        """Return the number of variants scored per row: the original, plus one per feature if it has a donor."""
        return 1 + len(self.grid_and_groves.value[0].names) if "donor" in columns else 1

    def _votes(
        self,
        rows: pa.RecordBatch,
        reached_leaves: Iterable[ReachedLeaves],
        all_rows: bool,
    ) -> Iterator[pa.RecordBatch]:
        """Sum the values of the reached leaves by forest. With ``all_rows``, also emit rows that got no votes."""
        groves = self.grid_and_groves.value[1]
        n_votes = len(self.ballot.columns)
        accumulators = {}
        n_variants = self._variant_count(rows.column_names)
        for grove_id, nodes, visits in reached_leaves:
            grove = groves[grove_id]
            if grove.forest not in accumulators:
                required_keys = (
                    _select_rows_to_score(rows, grove) * n_variants
                    if all_rows
                    else np.arange(0)
                )
                accumulators[grove.forest] = _VoteAccumulator(
                    len(rows) * n_variants, n_votes, required_keys
                )
            for visit_batch in steps(visits):
                leaf_visits = visit_batch.where(
                    nodes.split_cell.take(visit_batch.nodes) == NODE_TOTAL_CELL
                )
                sums = nodes.sums[:n_votes].take(leaf_visits.nodes, axis=1)
                values = _round_leaf_values(sums / np.maximum(sums[0], 1)) * (
                    2.0 * (leaf_visits.tags & 1) - 1
                )
                accumulators[grove.forest].add(
                    leaf_visits.rows * n_variants + (leaf_visits.tags >> 1), values
                )
        for forest, accumulator in accumulators.items():
            row_indices, variants = (votes := accumulator.totals()).nodes_and_cells(
                n_variants
            )
            key_columns = (
                rows["row"].take(row_indices),
                np.full(len(row_indices), forest, np.int32),
                variants + UNPERMUTED,
            )
            yield pa.record_batch([*key_columns, *votes.sums], self.schema.names)


class _VoteAccumulator:
    """Sums votes by key, in a dense array if all keys fit. The result always includes ``required_keys``."""

    def __init__(self, n_keys: int, n_votes: int, required_keys: np.ndarray):
        self._in_place = n_keys * n_votes <= MOST_SUMS_IN_PLACE
        self._parts = []
        self._room = VOTES_PER_MERGE
        if self._in_place:
            self._is_used = np.zeros(n_keys, bool)
            self._sums = np.zeros((n_votes, n_keys))
        self.add(required_keys, np.zeros((n_votes, len(required_keys))))

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        if self._in_place:
            self._is_used[keys] = True
            for sums, increments in zip(self._sums, values):
                np.add.at(sums, keys, increments)
            return
        # Histogram drops keys whose first sum is 0, so prepend a count to keep keys whose votes cancel out.
        self._parts.append(Histogram(keys, np.vstack([np.ones(len(keys)), values])))
        self._room -= len(keys)
        if self._room < 0:
            self._parts = [Histogram.total(self._parts)]
            self._room = max(VOTES_PER_MERGE, len(self._parts[0].keys) // 2)

    def totals(self) -> Histogram:
        if self._in_place:
            return Histogram(
                np.flatnonzero(self._is_used),
                self._sums.compress(self._is_used, axis=1),
            )
        keys, sums = Histogram.total(self._parts)
        return Histogram(keys, sums[1:])


def _round_leaf_values(values: np.ndarray) -> np.ndarray:
    """Round to ``LEAF_PRECISION_BITS`` significant bits, with ties to even."""
    bits = values.view(np.int64)
    n_dropped = 53 - LEAF_PRECISION_BITS
    return (
        bits + (bits >> n_dropped & 1) + (2 ** (n_dropped - 1) - 1) & -(2**n_dropped)
    ).view(np.float64)


def estimate_traversals_per_tree(columns: Sequence[str]) -> int:
    """Estimate how many times a row with these columns traverses each tree, for sizing batches."""
    return TRAVERSALS_WITH_DONOR if "donor" in columns else 1


def descend_with_permutations(
    nodes: Nodes,
    grid: FeatureGrid,
    cells: np.ndarray,
    donors: np.ndarray | None,
    visits: Visits,
) -> Visits:
    """Like ``Nodes.descend``, but add two visits per feature on which an original row and its donor (if any) diverge.

    Both are tagged with the permuted feature. One follows the donor's branch at the first diverging split, continues
    down and adds its vote. The other is placed where the original row ends, and its vote is subtracted.
    """
    return TreeTraverser(nodes, grid, cells, donors).walk(visits)


def _extract_cells_and_donors(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray | None]:
    return list_array_to_matrix(rows["cells"]), (
        list_array_to_matrix(rows["donor"]) if "donor" in rows.column_names else None
    )


def _select_rows_to_score(rows: pa.RecordBatch, grove: Grove) -> np.ndarray:
    """Return the indices of the rows in the forest's held-out fold, or of all rows if no fold was held out."""
    fold = grove.settings.held_out_fold
    return (
        np.arange(len(rows))
        if fold is None
        else np.flatnonzero(rows["fold"].to_numpy() == fold)
    )


def _iter_tree_groups(chunks: Sequence[dict]) -> Iterator[tuple[int, Nodes]]:
    """Deserialize one tree group at a time. ``chunks`` must be sorted by ``grove``."""
    for grove_id, grove_chunks in groupby(chunks, itemgetter("grove")):
        yield grove_id, Nodes.joined(
            {
                row["piece"]: Nodes.from_bytes(row["structure"], row["sums"])
                for row in grove_chunks
            }
        )
