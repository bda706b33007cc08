"""Bit-packed visits that are updated in place while subtrees grow.

A visit's cells are packed as bit fields in one word, so evaluating a split takes one addition and one mask. One child
inherits its parent's *slot*, so only the other child's visits are updated. Each active node stores its sums per
categorical level, and the inheriting child gets its sums by histogram subtraction (parent minus sibling). Numeric
features are aggregated only for nodes where they are split candidates.
"""

from itertools import pairwise

import numpy as np

from starcast.models.trees.grid import FIRST_FEATURE_CELL, NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import FeatureSampler
from starcast.models.trees.histograms import Histogram

WORD_BITS = 63
# Labels with at most this many fractional bits, such as half-star ratings, add and subtract without rounding error.
LABEL_PRECISION = 8
# Limit on the worst-case number of per-level sums stored across all active nodes.
MAX_LEVEL_SUMS = 16_000_000
VISITS_PER_STEP = 40_000
# Visits of finalized nodes are dropped once the active nodes hold less than this fraction of the weight.
MIN_ACTIVE_FRACTION = 0.7


class BitFieldLayout:
    """The bit field of each column in a word. A row matches a split if ``word + addends[cell] & masks[cell]`` is 0.

    The lowest bit is always set, so no row matches ``NODE_TOTAL_CELL``. A numeric field holds the bin index, with a
    carry bit above it. A categorical field holds the one-based level index, or 0 for none.
    """

    def __init__(self, grid: FeatureGrid):
        self.grid = grid
        self.sizes = np.bincount(grid.column_of_cell[1:], minlength=len(grid.columns))
        self.is_numeric = np.arange(len(self.sizes)) < len(grid.cuts)
        self.bases = (
            FIRST_FEATURE_CELL + self.sizes.cumsum() - self.sizes - ~self.is_numeric
        )
        self.widths = np.frexp(self.sizes - self.is_numeric)[1].astype(np.intp)
        *self.shifts, self.n_bits = np.cumsum(
            [1, *(self.widths + self.is_numeric)]
        ).tolist()

    def suit(self, labels: np.ndarray, total_weight: float, min_split: int) -> bool:
        """Return whether the visits fit the size limits and give results bit-identical to recomputing every node."""
        scaled_labels = labels * 2.0**LABEL_PRECISION
        n_codes = (self.sizes + 1)[~self.is_numeric].sum()
        is_exact = (scaled_labels == np.rint(scaled_labels)).all() and np.abs(
            scaled_labels
        ).max() * total_weight < 2**53
        return (
            is_exact
            and self.n_bits <= WORD_BITS
            and total_weight * n_codes <= MAX_LEVEL_SUMS * min_split
        )

    def words(self, cells: np.ndarray) -> np.ndarray:
        words = np.ones(len(cells), np.int64)
        for column, base, shift in zip(cells.T, self.bases, self.shifts):
            words |= np.maximum(column.astype(np.int64) - base, 0) << shift
        return words

    def read(self, words: np.ndarray, column: int) -> np.ndarray:
        return words >> self.shifts[column] & (1 << self.widths[column]) - 1

    def addends_and_masks(self) -> tuple[np.ndarray, np.ndarray]:
        columns = self.grid.column_of_cell
        codes = np.arange(len(columns)) - self.bases[columns]
        shifts = np.take(self.shifts, columns)
        modulus = 1 << self.widths[columns]
        is_numeric = self.is_numeric[columns]
        addends = modulus - codes - is_numeric << shifts
        masks = modulus - ~is_numeric << shifts
        addends[NODE_TOTAL_CELL], masks[NODE_TOTAL_CELL] = 0, 1
        return addends, masks


class PackedVisits:
    """A frontier's visits from ``merge_duplicate_visits``, with each weight and label sum stored as one complex number."""

    def __init__(
        self,
        layout: BitFieldLayout,
        candidates: FeatureSampler,
        cells: np.ndarray,
        merged: Histogram,
        n_roots: int,
    ):
        self._fields = layout
        self._candidates = candidates
        self._n_cells = layout.grid.n_cells
        self._addends, self._masks = layout.addends_and_masks()
        self._slots, rows = merged.nodes_and_cells(len(cells))
        self._words = layout.words(cells).take(rows)
        self._amounts = np.empty(len(rows), complex)
        self._amounts.real, self._amounts.imag = merged.sums
        self._front = np.arange(n_roots)
        self._n_slots = n_roots
        self._weight = merged.sums[0].sum()
        self._set_steps(np.searchsorted(self._slots, self._front))

        self._first_codes, coded_cells = {}, []
        for column in np.flatnonzero(~layout.is_numeric).tolist():
            self._first_codes[column] = len(coded_cells)
            coded_cells += [
                NODE_TOTAL_CELL,
                *layout.bases[column] + 1 + np.arange(layout.sizes[column]),
            ]
        self._coded_cells = np.array(coded_cells, np.intp)
        self._by_level = np.zeros((n_roots, len(coded_cells)), complex)
        for batch in self._steps:
            self._add_levels(
                self._by_level,
                self._slots[batch],
                self._words[batch],
                self._amounts[batch],
            )

    def count(self, subsets: np.ndarray) -> Histogram:
        """Build the histogram of each active node's candidate features."""
        numeric_histograms = (
            histogram
            for column in range(len(self._fields.grid.cuts))
            for histogram in self._count_bins(subsets, column)
        )
        keys, sums = map(
            np.hstack, zip(self._count_levels(subsets), *numeric_histograms)
        )
        order = np.argsort(keys, kind="stable")
        return Histogram(keys.take(order), sums.take(order, axis=1))

    def move(
        self, splits: Histogram, weights: np.ndarray, child_indices: np.ndarray
    ) -> None:
        """Apply ``splits`` to a frontier with these ``weights``. ``child_indices`` comes from ``TreeBuilder.split``."""
        parent_indices, cells = splits.nodes_and_cells(self._n_cells)
        child_indices = child_indices.take(parent_indices, axis=0).T
        child_weights = np.array(
            [weights.take(parent_indices) - splits.sums[0], splits.sums[0]]
        )
        # Adding the carry bit inverts a numeric test, so that the smaller child is the one that moves.
        is_inverted = (
            cells < self._fields.grid.first_cells[len(self._fields.grid.cuts)]
        ) & (child_weights[1] > child_weights[0])
        parent_slots, (addends, masks, split_ids) = self._front.take(
            parent_indices
        ), np.zeros((3, self._n_slots), np.int64)
        masks += self._masks[NODE_TOTAL_CELL]
        masks[parent_slots], split_ids[parent_slots] = self._masks.take(
            cells
        ), np.arange(len(parent_indices))
        addends[parent_slots] = self._addends.take(
            cells
        ) + is_inverted * self._masks.take(cells)

        moved_sums = np.zeros((len(parent_indices), len(self._coded_cells)), complex)
        for batch in self._steps:
            slots = self._slots[batch]
            words = self._words[batch]
            test_bits = addends.take(slots, mode="clip")
            test_bits += words
            test_bits &= masks.take(slots, mode="clip")
            (matched,) = (test_bits == 0).nonzero()
            matched_split_ids = split_ids.take(
                slots.take(matched, mode="clip"), mode="clip"
            )
            slots[matched] = matched_split_ids + self._n_slots
            self._add_levels(
                moved_sums,
                matched_split_ids,
                words.take(matched, mode="clip"),
                self._amounts[batch].take(matched, mode="clip"),
            )

        inheriting_children, moved_children = np.where(
            is_inverted, child_indices[::-1], child_indices
        )
        active_inheriting = np.flatnonzero(inheriting_children >= 0)
        active_moved = np.flatnonzero(moved_children >= 0)
        level_sums = np.empty(
            (len(active_inheriting) + len(active_moved), moved_sums.shape[1]), complex
        )
        level_sums[inheriting_children[active_inheriting]] = self._by_level.take(
            parent_indices[active_inheriting], axis=0
        ) - moved_sums.take(active_inheriting, axis=0)
        level_sums[moved_children[active_moved]] = moved_sums.take(active_moved, axis=0)
        self._by_level, self._front = level_sums, np.empty(len(level_sums), np.intp)
        (
            self._front[inheriting_children[active_inheriting]],
            self._front[moved_children[active_moved]],
        ) = (parent_slots[active_inheriting], self._n_slots + active_moved)
        self._n_slots += len(parent_indices)
        if (
            0
            < (active_weight := child_weights[child_indices >= 0].sum())
            < MIN_ACTIVE_FRACTION * self._weight
        ):
            self._weight = active_weight
            self._close_up()

    def _add_levels(
        self,
        level_sums: np.ndarray,
        node_indices: np.ndarray,
        words: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        node_offsets = node_indices * level_sums.shape[1]
        for column, first_code in self._first_codes.items():
            np.add.at(
                level_sums.ravel()[first_code:],
                node_offsets + self._fields.read(words, column),
                stats,
            )

    def _count_levels(self, subsets: np.ndarray) -> Histogram:
        nonzero = np.flatnonzero(self._by_level.real != 0)
        nodes = nonzero // max(len(self._coded_cells), 1)
        cells = self._coded_cells.take(nonzero - nodes * len(self._coded_cells))
        (selected,) = self._candidates.include(
            subsets.take(nodes), self._candidates.places.take(cells)
        ).nonzero()
        sums = self._by_level.take(nonzero.take(selected))
        return Histogram(
            nodes.take(selected) * self._n_cells + cells.take(selected),
            np.array([sums.real, sums.imag]),
        )

    def _count_bins(self, subsets: np.ndarray, column: int) -> list[Histogram]:
        base = int(self._fields.bases[column])
        n_bins = int(self._fields.sizes[column])
        histograms = []
        (nodes,) = self._candidates.include(
            subsets, self._candidates.places[base]
        ).nonzero()
        slot_offsets = np.full(self._n_slots, -1)
        slot_offsets[self._front.take(nodes)] = n_bins * np.arange(len(nodes))
        is_candidate = slot_offsets >= 0
        for batch in self._steps:
            if len(
                selected := is_candidate.take(
                    self._slots[batch], mode="clip"
                ).nonzero()[0]
            ):
                keys = slot_offsets.take(
                    self._slots[batch].take(selected, mode="clip"), mode="clip"
                )
                keys -= (min_key := keys.min())
                keys += self._fields.read(
                    self._words[batch].take(selected, mode="clip"), column
                )
                stats = (
                    self._amounts[batch]
                    .take(selected, mode="clip")
                    .view(np.float64)
                    .reshape(-1, 2)
                    .T
                )
                histogram = Histogram.count(keys, None, stats)
                local_nodes, bins = histogram.nodes_and_cells(n_bins)
                histograms.append(
                    Histogram(
                        nodes[min_key // n_bins :].take(local_nodes) * self._n_cells
                        + base
                        + bins,
                        histogram.sums,
                    )
                )
        return histograms

    def _close_up(self) -> None:
        """Drop the visits of finalized nodes and renumber the slots to match the frontier indices."""
        new_slots = np.full(self._n_slots, -1)
        starts = [0]
        new_slots[self._front] = np.arange(len(self._front))
        for batch in self._steps:
            self._slots[batch] = new_slots.take(self._slots[batch], mode="clip")
            (active,) = (self._slots[batch] >= 0).nonzero()
            starts.append(starts[-1] + len(active))
            for values in (self._slots, self._words, self._amounts):
                values[starts[-2] : starts[-1]] = values[batch].take(
                    active, mode="clip"
                )
        n_active = starts.pop()
        self._slots, self._words, self._amounts = (
            self._slots[:n_active],
            self._words[:n_active],
            self._amounts[:n_active],
        )
        self._front, self._n_slots = np.arange(len(self._front)), len(self._front)
        self._set_steps(np.array(starts))

    def _set_steps(self, starts: np.ndarray) -> None:
        """Choose batch boundaries from ``starts``, none of which may fall inside a node's visits."""
        batch_starts = starts[
            np.diff(starts // VISITS_PER_STEP, prepend=-1) > 0
        ].tolist()
        self._steps = [
            slice(*bounds) for bounds in pairwise([*batch_starts, len(self._slots)])
        ]
