"""Level-wise (breadth-first) tree construction."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import FeatureSampler, Grove, splitmix64
from starcast.models.trees.histograms import Histogram, RowBlock
from starcast.models.trees.nodes import VISITS_PER_STEP, Nodes, Signposts, Visits
from starcast.models.trees.packed_visits import BitFieldLayout, PackedVisits
from starcast.models.trees.settings import ForestSettings
from starcast.models.trees.splitting import choose_splits

WORD_BITS = 64


class Front(NamedTuple):
    """The frontier of leaves that can still be split. Histograms identify nodes by their frontier index."""

    nodes: np.ndarray
    trees: np.ndarray
    salts: np.ndarray
    depths: np.ndarray
    sums: np.ndarray

    @classmethod
    def together(cls, frontiers: Sequence["Front"]) -> "Front":
        return cls(*map(np.hstack, zip(*frontiers)))

    def take(self, places: np.ndarray) -> "Front":
        return Front(*(array.take(places, axis=-1) for array in self))


class TreeBuilder:
    """Accumulates the nodes grown from a set of roots and tracks the current frontier in ``front``."""

    def __init__(self, settings: ForestSettings, roots: Front):
        self.settings = settings
        self.front = roots._replace(nodes=np.arange(len(roots.nodes)))
        self._n_roots = self._n_nodes = len(roots.nodes)
        self._splits = [np.zeros((2, 0), np.intp)]
        self._sums = [roots.sums]

    def split(self, splits: Histogram, n_cells: int) -> np.ndarray:
        """Apply ``splits`` to the frontier and finalize the unsplit nodes as leaves.

        Returns an array of shape (old frontier size, 2) with each child's index in the new frontier, or -1 if absent.
        """
        parent_indices, cells = splits.nodes_and_cells(n_cells)
        parents = self.front.take(parent_indices)
        sums = np.stack([parents.sums - splits.sums, splits.sums], axis=2).reshape(
            len(splits.sums), -1
        )
        salts = splitmix64(
            parents.salts[:, None] + np.arange(2, dtype=np.uint64)
        ).ravel()
        child_ids = self._n_nodes + np.arange(len(salts))
        children = Front(
            child_ids,
            parents.trees.repeat(2),
            salts,
            parents.depths.repeat(2) + 1,
            sums,
        )
        self._n_nodes += len(salts)
        self._splits.append(np.array([parents.nodes, cells]))
        self._sums.append(sums)

        child_indices = np.full(2 * len(self.front.nodes), -1)
        active = np.flatnonzero(self._grows_here(children))
        child_indices[2 * parent_indices.take(active >> 1) + (active & 1)] = np.arange(
            len(active)
        )
        self.front = children.take(active)
        return child_indices.reshape(-1, 2)

    def nodes(self) -> Nodes:
        (parents, cells), (split_cell, first_child) = np.hstack(self._splits), np.full(
            (2, self._n_nodes), NODE_TOTAL_CELL
        )
        split_cell[parents], first_child[parents] = cells, np.arange(
            self._n_roots, self._n_nodes, 2
        )
        return Nodes(split_cell, first_child, np.hstack(self._sums))

    def _grows_here(self, children: Front) -> np.ndarray:
        return self.settings.may_split(children.sums, children.depths)


def merge_duplicate_visits(
    grove: Grove, grid: FeatureGrid, block: RowBlock, visits: Visits
) -> tuple[np.ndarray, Histogram]:
    """Merge rows that match on all of a forest's features into one weighted row per node, as no split separates them.

    Returns the cells of the distinct rows and their statistics, keyed by node * distinct row count + distinct row
    index. Rows of different classes stay distinct, with the class stored in an extra last column.
    """
    cells, distinct_ids = block.distinct(grid, grove.settings.features)
    keys = visits.nodes * len(cells) + distinct_ids.take(visits.rows)
    return cells, Histogram.count(keys, None, block.amounts(grove, visits))


class Columns:
    """Column index over distinct rows, used to find the visits that contribute to a node's candidate features.

    The cells of low-cardinality columns are packed into shared bitmask words, so one lookup per word covers all of
    them. A column that maps to the same feature in every row needs no lookup: either all of a node's visits
    contribute to it or none do.
    """

    def __init__(
        self,
        grid: FeatureGrid,
        cells: np.ndarray,
        n_classes: int | None,
        candidates: FeatureSampler,
    ):
        by_column = np.ascontiguousarray(cells.T)
        self._candidates = candidates
        self._n_cells = grid.n_cells
        self._n_classes = n_classes
        self._labels = by_column[-1]
        self._single, self._wide, self._words = [], [], []
        for column in by_column[: len(grid.columns)]:
            cell_ids = column.astype(np.intp)
            used_cells = np.flatnonzero(np.bincount(cell_ids))
            if len(feature_ids := np.unique(candidates.places[used_cells])) == 1:
                self._single.append((column, feature_ids))
            elif (
                len(feature_cells := used_cells[used_cells != NODE_TOTAL_CELL])
                > WORD_BITS
            ):
                self._wide.append((column, candidates.places.take(cell_ids)))
            else:
                if (
                    not self._words
                    or len(self._words[-1][1]) + len(feature_cells) > WORD_BITS
                ):
                    self._words.append(
                        (np.zeros(len(cells), np.uint64), feature_cells[:0])
                    )
                (row_masks, word_cells), cell_masks = self._words.pop(), np.zeros(
                    grid.n_cells, np.uint64
                )
                cell_masks[feature_cells] = [
                    1 << len(word_cells) + i for i in range(len(feature_cells))
                ]
                row_masks |= _take_unchecked(cell_masks, cell_ids)
                self._words.append((row_masks, np.append(word_cells, feature_cells)))

    def keys(
        self, subsets: np.ndarray, nodes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a histogram key and a visit index for each feature of a visit that is in its node's subset."""
        matches = [(nodes[:0], nodes[:0])]
        include = self._candidates.include
        column_masks = [
            (column, _take_unchecked(include(subsets, feature_id), nodes))
            for column, feature_id in self._single
        ]
        column_masks += [
            (
                column,
                include(
                    _take_unchecked(subsets, nodes), _take_unchecked(feature_ids, rows)
                ),
            )
            for column, feature_ids in self._wide
        ]
        for column, mask in column_masks:
            (visit_indices,) = mask.nonzero()
            matches.append(
                (
                    _take_unchecked(column, _take_unchecked(rows, visit_indices)),
                    visit_indices,
                )
            )
        for row_masks, word_cells in self._words:
            is_candidate = np.zeros((len(subsets), WORD_BITS), bool)
            is_candidate[:, : len(word_cells)] = include(
                subsets[:, None], self._candidates.places[word_cells]
            )
            hits = _take_unchecked(
                np.packbits(is_candidate, bitorder="little").view("<u8"), nodes
            ) & _take_unchecked(row_masks, rows)
            matches += [
                (_take_unchecked(word_cells, bit_positions), visit_indices)
                for bit_positions, visit_indices in _iter_set_bits(hits)
            ]
        keys, visit_indices = map(np.concatenate, zip(*matches))
        keys += _take_unchecked(nodes * self._n_cells, visit_indices)
        if self._n_classes:
            keys = keys * self._n_classes + _take_unchecked(
                _take_unchecked(self._labels, rows), visit_indices
            )
        return keys, visit_indices

    def count(
        self,
        subsets: np.ndarray,
        nodes: np.ndarray,
        rows: np.ndarray,
        stats: np.ndarray,
    ) -> Histogram:
        """Build the histogram over ``keys`` in batches of nodes. Visits must be sorted by node."""
        histograms = []
        keys_per_node = self._n_cells * (self._n_classes or 1)
        for batch in _slice_by_node(nodes):
            first, last = nodes[batch][[0, -1]]
            keys, visit_indices = self.keys(
                subsets[first : last + 1], nodes[batch] - first, rows[batch]
            )
            keys, sums = Histogram.count(keys, visit_indices, stats[:, batch])
            histograms.append((first * keys_per_node + keys, sums))
        return Histogram(*map(np.hstack, zip(*histograms)))


def _iter_set_bits(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bit positions, word indices), clearing the lowest set bit of each word until all words are zero."""
    word_indices = np.arange(len(words))
    while len(nonzero := (words != 0).nonzero()[0]):
        words = _take_unchecked(words, nonzero)
        word_indices = _take_unchecked(word_indices, nonzero)
        decremented = words - 1
        yield np.bitwise_count(words ^ decremented) - 1, word_indices
        words &= decremented


def _slice_by_node(nodes: np.ndarray) -> list[slice]:
    """Split visits sorted by node into batches, keeping each node within a single batch."""
    starts = np.unique(np.searchsorted(nodes, nodes[::VISITS_PER_STEP])).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(nodes)])]


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Index into ``values`` without bounds checking; out-of-range indices are clipped."""
    return values.take(places, mode="clip")


def grow_to_leaves(
    grove: Grove,
    grid: FeatureGrid,
    candidates: FeatureSampler,
    block: RowBlock,
    visits: Visits,
    roots: Front,
) -> Nodes:
    """Grow ``roots`` until no node can be split. All of their visits must be available locally."""
    cells, merged = merge_duplicate_visits(grove, grid, block, visits)
    layout = BitFieldLayout(grid)
    builder = TreeBuilder(grove.settings, roots)
    needs_only_means = not (block.n_classes or grove.settings.min_gain)
    if needs_only_means and layout.suit(
        block.rows["label"].to_numpy(), roots.sums[0].sum(), grove.settings.min_split
    ):
        packed_visits = PackedVisits(
            layout, candidates, cells, merged, len(roots.nodes)
        )
        while len((frontier := builder.front).nodes):
            histogram = packed_visits.count(
                candidates.subsets(frontier.trees, frontier.salts)
            )
            splits = choose_splits(grove.settings, grid, frontier.sums, histogram)
            packed_visits.move(
                splits, frontier.sums[0], builder.split(splits, grid.n_cells)
            )
        return builder.nodes()

    (node_indices, rows), stats = merged.nodes_and_cells(len(cells)), merged.sums
    columns = Columns(grid, cells, block.n_classes, candidates)
    while len(rows):
        subsets = candidates.subsets(builder.front.trees, builder.front.salts)
        histogram = block.by_class(columns.count(subsets, node_indices, rows, stats))
        splits = choose_splits(grove.settings, grid, builder.front.sums, histogram)

        split_cells = np.full(len(builder.front.nodes), NODE_TOTAL_CELL)
        np.put(split_cells, *splits.nodes_and_cells(grid.n_cells))
        split_rules = Signposts.of(grid, split_cells, 2 * np.arange(len(split_cells)))
        child_indices = builder.split(splits, grid.n_cells).ravel()
        n_active = 0
        for batch in _slice_by_node(node_indices):
            rules = split_rules.at(node_indices[batch])
            next_nodes = _take_unchecked(
                child_indices,
                rules.child
                + rules.matches(cells.ravel(), rows[batch] * cells.shape[1]),
            )
            # Compact the active visits in place, sorted by their new node.
            sort_keys = np.sort(next_nodes << 32 | np.arange(batch.start, batch.stop))
            sort_keys = sort_keys[np.searchsorted(sort_keys, 0) :]
            source, target = sort_keys & 0xFFFFFFFF, slice(
                n_active, n_active := n_active + len(sort_keys)
            )
            node_indices[target] = sort_keys >> 32
            for values in (rows, *stats):
                values[target] = _take_unchecked(values, source)
        rows = rows[:n_active]
        node_indices = node_indices[:n_active]
        stats = stats[:, :n_active]
    return builder.nodes()
