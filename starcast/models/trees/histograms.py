"""Sparse histograms keyed by node and cell, and the row blocks they are aggregated from."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starcast.functions.arrays import list_array_to_matrix, distinct_rows
from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import Grove
from starcast.models.trees.nodes import Visits

# Minimum ratio of key count to key range for direct aggregation. Sparser keys are sorted first.
DENSITY_THRESHOLD = 1 / 3
# Maximum number of cell combinations when merging low-cardinality columns into one joint column.
MAX_JOINT_CODES = 128


class Histogram(NamedTuple):
    """Sorted keys (node * n_cells + cell) and their sums, shaped (statistics, keys). Empty cells are omitted."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def count(
        cls, keys: np.ndarray, stat_indices: np.ndarray | None, stats: np.ndarray
    ) -> "Histogram":
        """Sum ``stats`` by key. ``stat_indices`` maps each key to a column of ``stats``; None aligns by position."""
        size, unique_keys = keys.max(initial=-1) + 1, None
        if len(keys) < DENSITY_THRESHOLD * size:
            index_bits = stats.shape[1].bit_length()
            packed = keys << index_bits | (
                np.arange(len(keys)) if stat_indices is None else stat_indices
            )
            packed.sort()
            keys, stat_indices = packed >> index_bits, packed & (1 << index_bits) - 1
            is_new = np.append(True, keys[1:] != keys[:-1])
            unique_keys, keys = (
                keys.take(np.flatnonzero(is_new)),
                is_new.astype(np.intp).cumsum() - 1,
            )
            size = len(unique_keys)
        aligned_stats = (
            stats if stat_indices is None else (stat[stat_indices] for stat in stats)
        )
        sums = np.array(
            [np.bincount(keys, stat, size) for stat in aligned_stats], np.float64
        )
        return (
            cls(np.arange(size), sums).where(sums[0] != 0)
            if unique_keys is None
            else cls(unique_keys, sums)
        )

    @classmethod
    def total(cls, histograms: Iterable["Histogram"]) -> "Histogram":
        """Sum histograms by key. Inputs may have unsorted keys and negative sums."""
        keys, sums = map(np.hstack, zip(*histograms))
        merged = cls.count(keys, np.arange(len(keys)), sums)
        return merged.where(merged.sums[0] != 0)

    def where(self, mask: np.ndarray) -> "Histogram":
        indices = np.flatnonzero(mask)
        return Histogram(self.keys.take(indices), self.sums.take(indices, axis=1))

    def nodes_and_cells(self, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = self.keys // n_cells
        return nodes, self.keys - nodes * n_cells


class JointColumn(NamedTuple):
    """Dictionary encoding of one or more columns: a code per row and a ``cells`` lookup, shaped (codes, columns)."""

    codes: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> "JointColumn":
        is_used = np.bincount(column) > 0
        codes = (is_used.cumsum() - is_used).astype(
            np.min_scalar_type(np.count_nonzero(is_used))
        )
        return cls(codes.take(column), np.flatnonzero(is_used)[:, None])

    def joined(self, other: "JointColumn") -> "JointColumn":
        cells = np.hstack(
            [
                self.cells.repeat(len(other.cells), axis=0),
                np.tile(other.cells, (len(self.cells), 1)),
            ]
        )
        return JointColumn(
            self.codes.astype(np.min_scalar_type(len(cells))) * len(other.cells)
            + other.codes,
            cells,
        )


@dataclass(frozen=True)
class RowBlock:
    """Training rows for one task. If ``n_classes`` is set, the ``label`` column holds zero-based class indices."""

    rows: pa.RecordBatch
    cells: np.ndarray
    n_classes: int | None
    _last: dict[tuple, Any] = field(default_factory=dict)

    def distinct(
        self, grid: FeatureGrid, features: tuple[str, ...] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``distinct_rows`` of the selected features' cells, with any class label as the last column."""

        def compute() -> tuple[np.ndarray, np.ndarray]:
            labels = (
                [self.rows["label"].to_numpy().astype(self.cells.dtype)]
                if self.n_classes
                else []
            )
            dtype = np.min_scalar_type(max(grid.n_cells, self.keys_per_cell))
            cells, ids = distinct_rows(
                np.column_stack(
                    [grid.limited_to(features, self.cells), *labels]
                ).astype(dtype)
            )
            return cells.astype(dtype), ids

        return self._remembered(("distinct", features), compute)

    def joint_columns(
        self, grid: FeatureGrid, features: tuple[str, ...] | None
    ) -> list[JointColumn]:
        """Encode the selected features' columns, merging low-cardinality ones in ascending order of cardinality."""

        def compute() -> list[JointColumn]:
            encoded = (
                JointColumn.of(grid.limited_to(features, column))
                for column in self.cells.T
            )
            joint = [JointColumn.of(np.full(len(self.cells), NODE_TOTAL_CELL))]
            for column in sorted(encoded, key=lambda col: len(col.cells)):
                if (
                    len(joint[-1].cells) == 1
                    or len(joint[-1].cells) * len(column.cells) <= MAX_JOINT_CODES
                ):
                    column = joint.pop().joined(column)
                joint.append(column)
            return joint

        return self._remembered(("joint", features), compute)

    def _remembered[Answer](
        self, cache_key: tuple, compute: Callable[[], Answer]
    ) -> Answer:
        """Cache only the latest result, since a forest's groves run consecutively and request the same key."""
        if cache_key not in self._last:
            self._last.clear()
            self._last[cache_key] = compute()
        return self._last[cache_key]

    def times_drawn(self, grove: Grove) -> np.ndarray:
        """Return how many times each tree in the grove samples each row. Held-out rows get zero."""
        counts = grove.times_drawn(self.rows["draw"].to_numpy())
        if grove.settings.held_out_fold is not None:
            counts *= (
                self.rows["fold"].to_numpy() != grove.settings.held_out_fold
            ).view(np.uint8)
        return counts

    def sample(self, grove: Grove) -> Visits:
        """Return the sampled rows for each tree in the grove, assigned to its root node."""
        return Visits.at_roots(self.times_drawn(grove))

    def amounts(self, grove: Grove, visits: Visits) -> np.ndarray:
        """Return per-visit statistics: weight and, for regression, weight * label and weight * label ** 2.

        The squared term is included only if ``min_gain`` is nonzero. For classification, a visit contributes to
        a single class, so the class is encoded in its key instead; see ``keyed``.
        """
        stats = np.empty(
            (
                1 if self.n_classes else 3 if grove.settings.min_gain else 2,
                len(visits.rows),
            )
        )
        stats[0] = visits.tags
        for power, moment in enumerate(stats[1:], start=1):
            (self.rows["label"].to_numpy().astype(np.float64) ** power).take(
                visits.rows, out=moment, mode="clip"
            )
            moment *= stats[0]
        return stats

    @property
    def keys_per_cell(self) -> int:
        return self.n_classes or 1

    def keyed(self, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Encode each row's class in its key as key * n_classes + label. Regression keys are unchanged."""
        return (
            keys * self.n_classes + self.rows["label"].to_numpy().take(rows)
            if self.n_classes
            else keys
        )

    def by_class(self, histogram: Histogram) -> Histogram:
        """Pivot ``keyed`` weights back to plain keys, each with its total weight followed by per-class weights."""
        if not self.n_classes:
            return histogram
        keys, labels = histogram.nodes_and_cells(self.n_classes)
        is_new = np.diff(keys, prepend=-1) != 0
        indices = is_new.astype(np.intp).cumsum() - 1
        sums = np.zeros((1 + self.n_classes, np.count_nonzero(is_new)))
        sums[0], sums[1 + labels, indices] = (
            np.bincount(indices, histogram.sums[0]),
            histogram.sums[0],
        )
        return Histogram(keys.take(np.flatnonzero(is_new)), sums)


def map_row_blocks(
    blocks_df: DataFrame,
    n_classes: int | None,
    func: Callable[[RowBlock], Iterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each non-empty partition as a ``RowBlock`` and return its output batches as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            rows = pa.concat_batches([first_batch, *batches])
            yield from func(
                RowBlock(rows, list_array_to_matrix(rows["cells"]), n_classes)
            )

    return blocks_df.mapInArrow(map_partition, schema)
