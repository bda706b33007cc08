"""Distributed forest training on a DataFrame."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod
from pyspark.sql.types import StructType

from starcast.functions.arrays import list_array_to_matrix
from starcast.models.trees.crowns import TreeTop, TrainingBatch, grow_crowns
from starcast.models.trees.forest import Forests, encode_rows
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.grove import (
    TREES_PER_SUBSET_POOL,
    FeatureSampler,
    Grove,
    lottery,
)
from starcast.models.trees.growth import grow_to_leaves
from starcast.models.trees.histograms import RowBlock, map_row_blocks
from starcast.models.trees.nodes import TREE_CHUNK_SCHEMA, Nodes, Visits
from starcast.models.trees.routing import ROUTE_SCHEMA, Routes, slice_rows
from starcast.models.trees.row_sets import RowBitsets
from starcast.models.trees.settings import MAX_SAMPLE_COUNT, ForestSettings
from starcast.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    create_local_df,
    get_max_parallelism,
    broadcast_state,
    shared_value,
    task_slots,
)

ROWS_PER_TASK = 40_000
# Tree groups get more trees when blocks are small, so that each array operation handles about this many visits.
VISITS_PER_GROVE = 160_000
# Tree groups train in batches whose tree tops share passes over the data and end in about this many full-size subtrees.
BRANCHES_PER_WAVE = 500_000
# Rows reach the subtree partitions in a series of shuffles, each with at most this many visits per block.
VISITS_PER_SHIPMENT = 32_000_000
# Up to this many blocks, tree tops are small and startup overhead dominates a pass, so several shuffles share a batch.
SMALL_BLOCK_COUNT = 100
SHUFFLES_PER_BATCH = 3
ANCHORS_PER_BLOCK = 8
# A subtree's cost is its row count times its depth, estimated as the number of halvings needed to reach this size.
ROWS_PER_SMALL_SUBTREE = 50
# The task memory budget for a subtree partition, and the memory used per visit and per cell of a row.
PLOT_BYTES = 400 << 20
VISIT_BYTES = 16
CELL_BYTES = 12


def train_forests(
    train: DataFrame,
    key: str,
    label: str,
    grid: FeatureGrid,
    settings: Sequence[ForestSettings],
    classes: Sequence[float] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> Forests:
    """Train one forest per ``settings`` entry in shared passes: classifiers if ``classes`` is given, else regressors.

    Below the top levels, a node is assigned to a single task once it fits both ``rows_per_task`` and a task's share of
    the work. This only affects where the node is split, not how. A forest with no training rows predicts null.
    """
    with binned(train, key, label, grid, classes, rows_per_task) as table:
        return table.grow(settings)


@contextmanager
def binned(
    train: DataFrame,
    key: str,
    label: str,
    grid: FeatureGrid,
    classes: Sequence[float] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> Iterator["BinnedTable"]:
    """Bin, partition and cache the rows once, for reuse in training and scoring any number of forests."""
    target = col(label).cast("double")
    if classes is not None:
        target = array_position(lit(list(classes)), col(label)) - 1
    encoded_df = encode_rows(train, grid, key, [label], target.alias("label"))
    n_rows = train.count()
    n_slots = min(
        task_slots(train.sparkSession), get_max_parallelism(train.sparkSession)
    )
    # Give every core the same number of blocks; one extra block would add a round of tasks to each pass.
    n_blocks = max(n_slots * math.ceil(n_rows / (n_slots * rows_per_task)), n_slots, 2)
    partitioned_df = encoded_df.repartitionById(
        n_blocks, pmod(F.hash("draw"), lit(n_blocks))
    ).sortWithinPartitions("draw")
    with cached(partitioned_df) as blocks_df:
        yield BinnedTable(blocks_df, grid, classes, n_rows, n_blocks, rows_per_task)


@dataclass(frozen=True)
class BinnedTable:
    """Training ``rows`` produced by ``encode_rows``, with a ``label`` column and one partition per block."""

    rows: DataFrame
    grid: FeatureGrid
    classes: Sequence[float] | None
    n_rows: int
    n_blocks: int
    rows_per_task: int

    def grow(self, settings: Sequence[ForestSettings]) -> Forests:
        """Train forests on this table. See ``train_forests``."""
        spark = self.rows.sparkSession
        rows_per_block = self.n_rows // self.n_blocks + 1
        grove_size = TREES_PER_SUBSET_POOL * max(
            VISITS_PER_GROVE // (TREES_PER_SUBSET_POOL * rows_per_block), 1
        )
        groves = Grove.plant(*settings, size=grove_size) if self.n_rows else []
        groves_per_shuffle = max(VISITS_PER_SHIPMENT // rows_per_block // grove_size, 1)
        n_shuffles = SHUFFLES_PER_BATCH if self.n_blocks <= SMALL_BLOCK_COUNT else 1
        groves_per_batch = max(
            min(
                BRANCHES_PER_WAVE // self.n_blocks // grove_size,
                n_shuffles * groves_per_shuffle,
            ),
            1,
        )
        n_classes = None if self.classes is None else len(self.classes)
        chunks_df = create_local_df(spark, [], TREE_CHUNK_SCHEMA)
        n_chunks = 0
        grid_bc = broadcast_state(spark, self.grid)
        for batch_groves in map(dict, batched(enumerate(groves), groves_per_batch)):
            visits_per_task = math.ceil(
                sum(grove.n_trees for grove in batch_groves.values())
                * self.n_rows
                / self.n_blocks
            )
            batch = TrainingBatch(
                grid_bc,
                broadcast_state(spark, batch_groves),
                n_classes,
                min(self.rows_per_task, visits_per_task),
                groves_per_shuffle,
            )
            grow_tree_tops = partial(grow_crowns, batch, self.rows.drop("row"))
            (tree_tops, blocks_df), anchors = run_concurrently(
                spark, grow_tree_tops, self._anchors
            )
            for shuffle_tops in map(
                dict, batched(tree_tops.items(), groves_per_shuffle)
            ):
                chunk_ids = range(
                    n_chunks + 1, n_chunks + 1 + self._plot_count(shuffle_tops)
                )
                top_nodes = _assign_subtrees_to_partitions(
                    chunk_ids, shuffle_tops, batch_groves, self.grid, anchors
                )
                chunks_df = chunks_df.union(
                    _grow_tree_chunks(
                        batch, blocks_df, shuffle_tops, top_nodes, chunk_ids
                    )
                )
                n_chunks = chunk_ids[-1]
        return Forests(
            settings, self.grid, self.classes, chunks_df, self.n_rows, grove_size
        )

    def _anchors(self) -> np.ndarray:
        """Sample the cells of a few rows per block. These anchors only affect which subtrees share a partition."""
        anchors_df = self.rows.orderBy("draw").limit(ANCHORS_PER_BLOCK * self.n_blocks)
        return list_array_to_matrix(anchors_df.select("cells").toArrow()["cells"])

    def _plot_count(self, tree_tops: dict[int, TreeTop]) -> int:
        """Return the partition count: one per block, or more to fit memory. Each stores a row once, not per visit."""
        row_bytes = CELL_BYTES * (len(self.grid.columns) + 4)
        capacity = max(
            (PLOT_BYTES - self.n_rows * row_bytes) / VISIT_BYTES,
            PLOT_BYTES / (row_bytes + VISIT_BYTES),
        )
        n_visits = sum(
            tree_top.branches.sums[0].sum() for tree_top in tree_tops.values()
        )
        return self.n_blocks * (int(n_visits / (capacity * self.n_blocks)) + 1)


def _assign_subtrees_to_partitions(
    chunk_ids: range,
    tree_tops: dict[int, TreeTop],
    groves: dict[int, Grove],
    grid: FeatureGrid,
    anchors: np.ndarray,
) -> dict[int, Nodes]:
    """Return the tree-top nodes with each subtree pointing to its partition, balancing the work across partitions.

    Subtrees are assigned in order of the first anchor row that reaches them. As in MinHash, the chance that two subtrees
    have the same first anchor equals their row overlap, so one shuffled copy of a row tends to serve many trees.
    """
    top_nodes = {grove_id: tree_top.nodes() for grove_id, tree_top in tree_tops.items()}
    first_anchors = []
    for grove_id, top in top_nodes.items():
        anchor_visits = top.descend(
            grid,
            anchors,
            Visits.at_roots(np.ones((groves[grove_id].n_trees, len(anchors)), bool)),
        )
        first_anchor = np.full(len(top.split_cell), len(anchors))
        np.minimum.at(first_anchor, anchor_visits.nodes, anchor_visits.rows)
        first_anchors.append(first_anchor[tree_tops[grove_id].branches.nodes])
    order = np.argsort(np.concatenate(first_anchors), kind="stable")
    sizes = np.concatenate(
        [tree_top.branches.sums[0] for tree_top in tree_tops.values()]
    )[order]
    costs = sizes * np.log2(2 + sizes / ROWS_PER_SMALL_SUBTREE)
    assignments = np.empty_like(order)
    assignments[order] = chunk_ids.start + (costs.cumsum() - costs / 2) * len(
        chunk_ids
    ) // max(costs.sum(), 1)
    for (grove_id, top), assigned_ids in zip(
        top_nodes.items(),
        np.split(assignments, np.cumsum(list(map(len, first_anchors)))),
    ):
        chunk_order = np.argsort(assigned_ids, kind="stable")
        nodes = tree_tops[grove_id].branches.nodes[chunk_order]
        assigned_ids = assigned_ids[chunk_order]
        top.split_cell[nodes], top.first_child[nodes] = -assigned_ids, np.arange(
            len(assigned_ids)
        ) - np.searchsorted(assigned_ids, assigned_ids)
    return top_nodes


def _grow_tree_chunks(
    batch: TrainingBatch,
    blocks_df: DataFrame,
    tree_tops: dict[int, TreeTop],
    top_nodes: dict[int, Nodes],
    chunk_ids: range,
) -> DataFrame:
    """Grow the subtrees in their assigned partitions and return them, along with the tree tops, as tree chunks."""
    spark = blocks_df.sparkSession
    n_trees = sum(batch.groves.value[grove_id].n_trees for grove_id in tree_tops)
    payload_schema = blocks_df.select("cells", "draw", "label").schema
    subtree_roots = {
        grove_id: tree_top.branches for grove_id, tree_top in tree_tops.items()
    }
    with shared_value(
        spark, (top_nodes, subtree_roots, Routes.below(top_nodes, MAX_SAMPLE_COUNT))
    ) as state_bc:

        def route_rows(block: RowBlock) -> Iterator[pa.RecordBatch]:
            tops, _, routes = state_bc.value
            for rows in slice_rows(block.rows, n_trees):
                sub_block = RowBlock(
                    rows, list_array_to_matrix(rows["cells"]), block.n_classes
                )
                get_visits = partial(
                    batch.visits,
                    sub_block,
                    RowBitsets(batch.grid.value, sub_block.cells),
                )
                subtree_visits = (
                    (grove_id, get_visits(grove_id, top, top.split_cell < 0))
                    for grove_id, top in tops.items()
                )
                yield routes.send(rows.select(payload_schema.names), subtree_visits)

        def grow_subtrees(partition: RowBlock) -> Iterator[pa.RecordBatch]:
            (tops, frontiers, routes), grid, cached_lottery = (
                state_bc.value,
                batch.grid.value,
                cache(lottery),
            )
            chunk_id = partition.rows["piece"][0].as_py()
            for grove_id, visits in routes.receive(partition.rows):
                grove = batch.groves.value[grove_id]
                frontier = frontiers[grove_id]
                roots = frontier.take(
                    np.flatnonzero(
                        tops[grove_id].split_cell[frontier.nodes] == -chunk_id
                    )
                )
                nodes = grow_to_leaves(
                    grove,
                    grid,
                    FeatureSampler(grove, grid, cached_lottery),
                    partition,
                    visits,
                    roots,
                )
                yield pa.record_batch(
                    list(zip([grove_id, chunk_id, *nodes.to_bytes()])),
                    TREE_CHUNK_SCHEMA.split()[::2],
                )

        routed_df = map_row_blocks(
            blocks_df,
            batch.n_classes,
            route_rows,
            StructType([*payload_schema, *ROUTE_SCHEMA]),
        )
        partitioned_df = routed_df.repartitionById(
            len(chunk_ids), (col("piece") - chunk_ids.start).cast("int")
        )
        subtrees_df = map_row_blocks(
            partitioned_df.sortWithinPartitions("draw"),
            batch.n_classes,
            grow_subtrees,
            TREE_CHUNK_SCHEMA,
        )
        top_records = [
            (grove_id, 0, *top.to_bytes()) for grove_id, top in top_nodes.items()
        ]
        return checkpoint(
            subtrees_df.union(create_local_df(spark, top_records, TREE_CHUNK_SCHEMA))
        )
