"""Histogram-based training of the top levels of trees, without shuffling the rows.

Each level takes one pass. Row blocks build histograms only for the smaller child of each split, and Spark aggregates
them by node range. The larger child's histogram is derived by subtracting its sibling's from the checkpointed parent
histogram. Only the chosen splits are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starcast.functions.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    serialize_array,
    deserialize_array,
)
from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import FeatureSampler, Grove
from starcast.models.trees.growth import Front, TreeBuilder
from starcast.models.trees.histograms import Histogram, RowBlock, map_row_blocks
from starcast.models.trees.nodes import Nodes, Visits
from starcast.models.trees.row_sets import RowBitsets
from starcast.models.trees.splitting import choose_splits
from starcast.runtime import checkpoint, shared_value, task_slots

# Number of levels that always belong to the tree top, regardless of their row counts.
TOP_LEVELS = 2
# Up to this many nodes per tree, filtering row bitsets through the whole tree top is cheaper than per-row traversal.
MOST_SIFTED_NODES = 2000
# Larger tree tops cache each row's node IDs at this interval, which caps the levels traversed in one pass.
LEVELS_PER_NOTE = 8
NODES_PER_RANGE = 512
# A task merges its buffered histograms whenever they exceed this many cells.
CELLS_PER_MERGE = 1_000_000
COUNTED = "counted"
PARENT = "parent"
CHOSEN = "chosen"
HISTOGRAM_SCHEMA = "grove bigint, range bigint, role string, gaps binary, sums binary"


def _is_top_node(
    sums: np.ndarray, depths: np.ndarray, rows_per_branch: int
) -> np.ndarray:
    return (sums[0] > rows_per_branch) | (depths < TOP_LEVELS)


def _uses_row_bitsets(top_nodes: Nodes, grove: Grove) -> bool:
    return len(top_nodes.split_cell) <= MOST_SIFTED_NODES * grove.n_trees


class TreeTop(TreeBuilder):
    """Builder for a grove's nodes that have too many rows for one task. The rest are deferred to ``branches``."""

    def __init__(self, grove: Grove, roots: Front, rows_per_branch: int):
        super().__init__(grove.settings, roots)
        self._rows_per_branch = rows_per_branch
        self.branches = roots.take(np.arange(0))

    def _grows_here(self, children: Front) -> np.ndarray:
        is_splittable = super()._grows_here(children)
        is_deferred = is_splittable & ~_is_top_node(
            children.sums, children.depths, self._rows_per_branch
        )
        self.branches = Front.together(
            [self.branches, children.take(np.flatnonzero(is_deferred))]
        )
        return is_splittable & ~is_deferred


class _Level(NamedTuple):
    """Tree-top state needed for one pass. Histograms are keyed by the parent's index in the previous frontier.

    ``counted_for`` maps each directly counted node to its parent's index. ``counted`` and ``derived`` map each parent
    to the index in ``front`` of that child and of its sibling, respectively. All three use -1 for missing entries.
    """

    nodes: Nodes
    front: Front
    counted_for: np.ndarray
    counted: np.ndarray
    derived: np.ndarray

    @classmethod
    def first(cls, grove: Grove) -> "_Level":
        """Create the root level, whose sums are not yet known. Each root's histogram is keyed by its own index."""
        trees = np.arange(grove.n_trees)
        empty_sums = np.zeros((0, grove.n_trees))
        roots = Front(trees, trees, grove.tree_salts, np.zeros_like(trees), empty_sums)
        return cls(
            TreeBuilder(grove.settings, roots).nodes(),
            roots,
            trees,
            trees,
            np.full_like(trees, -1),
        )

    @classmethod
    def after(cls, tree_top: TreeTop, splits: Histogram, n_cells: int) -> "_Level":
        """Apply the splits to the tree top and select the children to count in the next pass."""
        parents = tree_top.front.nodes
        child_indices = tree_top.split(splits, n_cells)
        nodes = tree_top.nodes()
        parent_indices = np.flatnonzero(child_indices.max(axis=1) >= 0)
        first_children = nodes.first_child[parents[parent_indices]]
        smaller_side = np.zeros_like(parents)
        smaller_side[parent_indices] = (
            nodes.sums[0, first_children + 1] < nodes.sums[0, first_children]
        )
        counted_for = np.full_like(nodes.first_child, -1)
        counted_for[first_children + smaller_side[parent_indices]] = parent_indices
        return cls(
            nodes,
            tree_top.front,
            counted_for,
            smaller_side.choose(child_indices.T),
            (1 - smaller_side).choose(child_indices.T),
        )


@dataclass(frozen=True)
class TrainingBatch:
    """Task-side state for the groves that are trained together. ``groves`` maps grove IDs to groves.

    Blocks have room to cache their rows' node IDs for the first ``n_noted`` groves only.
    """

    grid: Broadcast
    groves: Broadcast
    n_classes: int | None
    rows_per_branch: int
    n_noted: int

    def visits(
        self,
        block: RowBlock,
        bitsets: RowBitsets,
        number: int,
        top_nodes: Nodes,
        node_mask: np.ndarray,
        trees: np.ndarray | slice = slice(None),
    ) -> Visits:
        """Assign a block's rows to the tree-top leaves in ``node_mask``, all of which must belong to ``trees``."""
        grove = self.groves.value[number]
        if _uses_row_bitsets(top_nodes, grove):
            sample_counts = block.times_drawn(
                replace(grove, tree_salts=grove.tree_salts[trees])
            )
            return bitsets.sifted(
                top_nodes, np.arange(grove.n_trees)[trees], sample_counts, node_mask
            )
        _, visits = self.descend(block, number, top_nodes)
        return visits.where(node_mask.take(visits.nodes))

    def descend(
        self, block: RowBlock, number: int, top_nodes: Nodes
    ) -> tuple[np.ndarray, Visits]:
        """Return the trees and nodes that a block's rows reach in one grove, resuming from any cached node IDs."""
        start = sample = block.sample(self.groves.value[number])
        if (cache_column := f"nodes{number}") in block.rows.column_names:
            start = sample._replace(
                nodes=list_array_to_matrix(block.rows[cache_column])[
                    sample.rows, sample.nodes
                ]
            )
        return sample.nodes, top_nodes.descend(self.grid.value, block.cells, start)


def grow_crowns(
    wave: TrainingBatch, blocks: DataFrame
) -> tuple[dict[int, TreeTop], DataFrame]:
    """Train a batch's tree tops and return them with the blocks, including the latest cached node IDs."""
    levels = {
        grove_id: _Level.first(grove) for grove_id, grove in wave.groves.value.items()
    }
    tree_tops = {}
    level_df = None
    n_cells = wave.grid.value.n_cells
    groves = wave.groves.value
    for depth in count(1):
        level_df = _compute_next_level(wave, blocks, levels, level_df)
        splits_table = level_df.where(col("role") == CHOSEN).toArrow().sort_by("grove")
        for grove_id, chosen in _sum_histograms_by(
            splits_table.to_batches(), "grove"
        ).items():
            if grove_id not in tree_tops:
                roots = _with_sums(levels[grove_id].front, chosen, n_cells)
                tree_tops[grove_id] = TreeTop(
                    wave.groves.value[grove_id], roots, wave.rows_per_branch
                )
            levels[grove_id] = _Level.after(
                tree_tops[grove_id],
                chosen.where(chosen.keys % n_cells != NODE_TOTAL_CELL),
                n_cells,
            )
        if not (
            levels := {
                grove_id: level
                for grove_id, level in levels.items()
                if len(level.front.nodes)
            }
        ):
            return tree_tops, blocks
        if depth % LEVELS_PER_NOTE == 0:
            cacheable = {
                grove_id: tree_top.nodes()
                for grove_id, tree_top in islice(tree_tops.items(), wave.n_noted)
            }
            if to_cache := {
                grove_id: nodes
                for grove_id, nodes in cacheable.items()
                if not _uses_row_bitsets(nodes, groves[grove_id])
            }:
                blocks = _with_noted_nodes(wave, blocks, to_cache)


def _with_noted_nodes(
    wave: TrainingBatch, blocks: DataFrame, nodes_by_grove: dict[int, Nodes]
) -> DataFrame:
    """Cache each row's current node ID in every tree, as one array column per grove, without a shuffle."""
    cache_columns = [f"nodes{grove_id}" for grove_id in nodes_by_grove]
    base_schema = blocks.drop(*cache_columns).schema
    schema = StructType(
        [
            *base_schema,
            *StructType.fromDDL(
                ", ".join(f"{name} array<int>" for name in cache_columns)
            ),
        ]
    )
    with shared_value(blocks.sparkSession, nodes_by_grove) as bc_nodes:

        def append_node_ids(block: RowBlock) -> Iterator[pa.RecordBatch]:
            columns = block.rows.select(base_schema.names).columns
            for grove_id, top_nodes in bc_nodes.value.items():
                node_ids = np.zeros(
                    (len(block.cells), wave.groves.value[grove_id].n_trees), np.int32
                )
                trees, visits = wave.descend(block, grove_id, top_nodes)
                node_ids[visits.rows, trees] = visits.nodes
                columns.append(matrix_to_list_array(node_ids))
            yield pa.record_batch(columns, schema.names)

        return checkpoint(
            map_row_blocks(blocks, wave.n_classes, append_node_ids, schema)
        )


def _compute_next_level(
    wave: TrainingBatch,
    blocks: DataFrame,
    levels: dict[int, _Level],
    previous_df: DataFrame | None,
) -> DataFrame:
    """Return the frontiers' sums and splits as ``CHOSEN`` rows and the histograms their children need as ``PARENT``."""
    with shared_value(blocks.sparkSession, levels) as bc_levels:

        def build_block_histograms(block: RowBlock) -> Iterator[pa.RecordBatch]:
            bitsets = RowBitsets(wave.grid.value, block.cells)
            for grove_id, level in bc_levels.value.items():
                active_trees = np.unique(level.front.trees)
                visits = wave.visits(
                    block,
                    bitsets,
                    grove_id,
                    level.nodes,
                    level.counted_for >= 0,
                    active_trees,
                )
                visits = visits._replace(nodes=level.counted_for.take(visits.nodes))
                grid = wave.grid.value
                histogram = _build_feature_histograms(
                    grid, wave.groves.value[grove_id], block, visits
                )
                yield _serialize_histogram(grove_id, COUNTED, histogram, grid.n_cells)

        def find_best_splits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            grove_id, grid = key[0].as_py(), wave.grid.value
            histogram = _derive_sibling_histograms(
                bc_levels.value[grove_id],
                _sum_histograms_by(batches, "role"),
                grid.n_cells,
            )
            frontier = _with_sums(
                bc_levels.value[grove_id].front, histogram, grid.n_cells
            )
            chosen = _compute_sums_and_splits(
                grid, wave.groves.value[grove_id], frontier, histogram
            )
            is_needed = _is_top_node(
                frontier.sums, frontier.depths + 1, wave.rows_per_branch
            )
            yield _serialize_histogram(
                grove_id,
                PARENT,
                histogram.where(is_needed[histogram.keys // grid.n_cells]),
                grid.n_cells,
            )
            yield _serialize_histogram(grove_id, CHOSEN, chosen, grid.n_cells)

        partials_df = map_row_blocks(
            blocks, wave.n_classes, build_block_histograms, HISTOGRAM_SCHEMA
        )
        if previous_df is not None:
            partials_df = partials_df.union(
                previous_df.where((col("role") == PARENT) & col("grove").isin(*levels))
            )
        # Fix the partition count: Spark would otherwise coalesce these few rows into one task based on their byte size.
        grouped = partials_df.repartition(
            task_slots(blocks.sparkSession), "grove", "range"
        ).groupBy("grove", "range")
        return checkpoint(grouped.applyInArrow(find_best_splits, HISTOGRAM_SCHEMA))


def _build_feature_histograms(
    grid: FeatureGrid, grove: Grove, block: RowBlock, visits: Visits
) -> Histogram:
    """Build histograms for all features, since a child may have different candidate features than its parent.

    ``NODE_TOTAL_CELL`` holds each node's totals. Columns are processed sequentially so that memory does not grow with
    their number. Low-cardinality columns share a joint histogram, which is then marginalised for each column.
    """
    partials = []
    row_stats = block.amounts(grove, visits)
    keys_per_cell = block.keys_per_cell
    for codes, cells in block.joint_columns(grid, grove.settings.features):
        keys = visits.nodes * len(cells)
        keys += codes.take(visits.rows, mode="clip")
        joint = Histogram.count(block.keyed(keys, visits.rows), None, row_stats)
        nodes, offsets = joint.nodes_and_cells(len(cells) * keys_per_cell)
        base_keys = nodes * grid.n_cells * keys_per_cell + offsets % keys_per_cell
        marginals = [] if partials else [Histogram(base_keys, joint.sums)]
        for column_cells in cells.T.take(offsets // keys_per_cell, axis=1):
            marginals.append(
                Histogram(base_keys + column_cells * keys_per_cell, joint.sums).where(
                    column_cells != NODE_TOTAL_CELL
                )
            )
        partials += marginals if len(marginals) == 1 else [Histogram.total(marginals)]
    return block.by_class(Histogram.total(partials))


def _derive_sibling_histograms(
    level: _Level, by_role: dict[str, Histogram], n_cells: int
) -> Histogram:
    """Return histograms keyed by frontier index, deriving each larger child as its parent minus its sibling."""

    def reindex(histogram: Histogram, child_indices: np.ndarray) -> Histogram:
        parents, cells = histogram.nodes_and_cells(n_cells)
        return Histogram(
            child_indices.take(parents) * n_cells + cells, histogram.sums
        ).where(child_indices.take(parents) >= 0)

    if PARENT not in by_role:
        return reindex(by_role[COUNTED], level.counted)
    counted = by_role.get(COUNTED, by_role[PARENT].where([]))
    siblings = Histogram.total(
        [by_role[PARENT], Histogram(counted.keys, -counted.sums)]
    )
    return Histogram.total(
        [reindex(counted, level.counted), reindex(siblings, level.derived)]
    )


def _compute_sums_and_splits(
    grid: FeatureGrid, grove: Grove, frontier: Front, histogram: Histogram
) -> Histogram:
    (node_indices, cells), sampler = histogram.nodes_and_cells(
        grid.n_cells
    ), FeatureSampler(grove, grid)
    subsets = sampler.subsets(frontier.trees, frontier.salts).take(node_indices)
    is_splittable = grove.settings.may_split(frontier.sums, frontier.depths).take(
        node_indices
    )
    candidates = histogram.where(
        is_splittable & sampler.include(subsets, sampler.places.take(cells))
    )
    return Histogram.total(
        [
            histogram.where(cells == NODE_TOTAL_CELL),
            choose_splits(grove.settings, grid, frontier.sums, candidates),
        ]
    )


def _with_sums(frontier: Front, histogram: Histogram, n_cells: int) -> Front:
    totals = histogram.where(histogram.keys % n_cells == NODE_TOTAL_CELL)
    sums = np.zeros((len(histogram.sums), len(frontier.nodes)))
    sums[:, totals.keys // n_cells] = totals.sums
    return frontier._replace(sums=sums)


def _serialize_histogram(
    grove: int, role: str, histogram: Histogram, n_cells: int
) -> pa.RecordBatch:
    """Serialise a histogram as one row per node range, with delta-encoded keys. An empty histogram yields one row."""
    ranges = histogram.keys // (NODES_PER_RANGE * n_cells)
    boundaries = 1 + np.flatnonzero(np.diff(ranges))
    key_deltas = (
        np.diff(keys, prepend=0) for keys in np.split(histogram.keys, boundaries)
    )
    chunks = zip(
        np.split(ranges, boundaries), key_deltas, np.hsplit(histogram.sums, boundaries)
    )
    return pa.RecordBatch.from_pylist(
        [
            {
                "grove": grove,
                "range": int(range_ids.max(initial=0)),
                "role": role,
                "gaps": serialize_array(deltas),
                "sums": serialize_array(sums),
            }
            for range_ids, deltas, sums in chunks
        ]
    )


def _sum_histograms_by(batches: Iterator[pa.RecordBatch], column: str) -> dict:
    """Deserialise histogram rows and sum them, grouped by ``column``."""
    buffers, n_buffered = {}, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        partial = Histogram(
            deserialize_array(row["gaps"]).cumsum(), deserialize_array(row["sums"])
        )
        buffers.setdefault(row[column], []).append(partial)
        n_buffered += len(partial.keys)
        if n_buffered > CELLS_PER_MERGE:
            buffers, n_buffered = {
                key: [Histogram.total(partials)] for key, partials in buffers.items()
            }, 0
    return {key: Histogram.total(partials) for key, partials in buffers.items()}
