"""Sparse feature vectors, stored in a ``features`` column of type ``struct<indices: array<int>, values: array<double>>``.

Indices are sorted within each row. Rows are stored and transferred in sparse form; tasks densify only small tiles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_append, struct

TILE_ROWS = 128
PRODUCTS_PER_STEP = 500_000
# Number of dense matrix cells to gather at a time, small enough to stay in the CPU cache.
MAX_GATHERED_CELLS = 100_000
# Keys at least this dense in their range are factorized with a lookup table. Sparser keys are sorted instead.
LOOKUP_TABLE_MIN_DENSITY = 1 / 32
# With at least this many rows, it is faster to densify only the columns used by the following fraction of rows.
MIN_ROWS_TO_SPLIT = 4000
FREQUENT_COLUMN_FRACTION = 1 / 16
SCORES_PER_STEP = 50_000
# Maximum number of most frequent columns to densify when computing their products with all other columns.
MAX_HUBS = 48

# Maps a row selection (a slice or index array) and its scores to responses of the same shape as the scores.
ResponseFn = Callable[[slice | np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """One Arrow batch of feature vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.StructArray) -> "SparseRows":
        indices = features.field("indices")
        values = features.field("values")
        offsets = indices.offsets.to_numpy().astype(np.intp)
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def shifted(self, shifts: np.ndarray) -> "SparseRows":
        """Shift the column indices of each row by the corresponding element of ``shifts``."""
        return SparseRows(
            self.offsets,
            self.indices + shifts.repeat(np.diff(self.offsets)),
            self.values,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a vector. Identical rows give bitwise identical results, regardless of their position."""
        return np.bincount(self.owners, self.values * weights[self.indices], len(self))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, using its dtype. Rows with the same number of entries are batched together."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(self), matrix.shape[1]), matrix.dtype)
        order = np.argsort(lengths, kind="stable")
        values = self.values.astype(matrix.dtype, copy=False)
        for group_start, group_stop in pairwise(
            [*np.flatnonzero(np.diff(lengths[order], prepend=0)).tolist(), len(self)]
        ):
            positions = np.arange(lengths[order[group_start]])
            chunk_size = max(
                MAX_GATHERED_CELLS // (len(positions) * matrix.shape[1]), 1
            )
            for start in range(group_start, group_stop, chunk_size):
                rows = order[start : min(start + chunk_size, group_stop)]
                entries = self.offsets.take(rows)[:, None] + positions
                product[rows] = (
                    values.take(entries)[:, None]
                    @ matrix.take(self.indices.take(entries), axis=0)
                )[:, 0]
        return product

    def transposed(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of the non-empty columns and the transpose of those columns."""
        bits = len(self.indices).bit_length()
        sorted_keys = np.sort(self.indices << bits | np.arange(len(self.indices)))
        columns = sorted_keys >> bits
        entries = sorted_keys & (1 << bits) - 1
        offsets = np.append(
            np.flatnonzero(np.diff(columns, prepend=-1) != 0), len(columns)
        )
        return columns.take(offsets[:-1]), SparseRows(
            offsets, self.owners.take(entries), self.values.take(entries)
        )

    def there_and_back(
        self, weights: np.ndarray, response_fn: ResponseFn
    ) -> np.ndarray:
        """Compute ``X.T @ response_fn(rows, X @ weights)``, using the dtype of ``weights``."""
        result = np.zeros_like(weights)
        if len(self) < MIN_ROWS_TO_SPLIT:
            for rows, columns, tile in self.tiles(weights.dtype):
                result[columns] += tile.T @ response_fn(rows, tile @ weights[columns])
            return result
        common = np.flatnonzero(
            np.bincount(self.indices) >= FREQUENT_COLUMN_FRACTION * len(self)
        )
        dense, sparse = self._split(common, weights.dtype)
        dense = dense[:, :-1]
        responses = sparse.times(weights)
        dense_weights = weights[common]
        chunk_size = SCORES_PER_STEP // weights.shape[1] + 1
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, len(self), chunk_size)
        ):
            responses[rows] = response_fn(
                rows, responses[rows] + dense[rows] @ dense_weights
            )
        columns, transposed = sparse.transposed()
        result[common], result[columns] = dense.T @ responses, transposed.times(
            responses
        )
        return result

    def _split(
        self, common: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, "SparseRows"]:
        """Split into a dense matrix of the ``common`` columns plus a final scratch column, and the sparse remainder."""
        positions = np.full(self.indices.max(initial=-1) + 1, len(common))
        positions[common] = np.arange(len(common))
        positions = positions.take(self.indices)
        values = self.values.astype(dtype, copy=False)
        # Write all other entries to the scratch column, which is cheaper than filtering them out first.
        dense = np.zeros((len(self), len(common) + 1), dtype)
        remaining = np.flatnonzero(positions == len(common))
        positions += np.arange(0, dense.size, dense.shape[1]).repeat(
            np.diff(self.offsets)
        )
        dense.ravel()[positions] = values
        sparse = SparseRows(
            np.searchsorted(remaining, self.offsets),
            self.indices.take(remaining),
            values.take(remaining),
        )
        return dense, sparse

    def hub_products(
        self, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, "SparseRows"]:
        """Compute the contribution of the most frequent columns (*hubs*) to the weighted Gram matrices X'WX.

        ``sample_weights`` has shape (weight sets, rows). If it is float32, products are computed in float32.

        Returns the non-empty column indices, the hub indices, their summed products with shape
        (columns, weight sets, hubs), and the rows with the hub columns removed.
        """
        columns, transposed = self.transposed()
        hubs = np.sort(
            columns[np.argsort(-np.diff(transposed.offsets), kind="stable")[:MAX_HUBS]]
        )
        dtype = np.float32 if sample_weights.dtype == np.float32 else np.float64
        (dense, sparse), row_weights = self._split(hubs, dtype), np.ascontiguousarray(
            sample_weights.T, dtype
        )
        values = transposed.values.astype(dtype)
        sums = np.zeros((len(columns), len(sample_weights), len(hubs)))
        chunk_size = MAX_GATHERED_CELLS // MAX_HUBS
        for col_sums, (col_start, col_stop) in zip(
            sums, pairwise(transposed.offsets.tolist())
        ):
            for chunk in (
                slice(start, min(start + chunk_size, col_stop))
                for start in range(col_start, col_stop, chunk_size)
            ):
                rows = transposed.indices[chunk]
                col_sums += (
                    (row_weights.take(rows, axis=0).T * values[chunk])
                    @ dense.take(rows, axis=0)
                )[:, :-1]
        return columns, hubs, sums, sparse

    def tiles(
        self, dtype: type = np.float64, rows: int = TILE_ROWS
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, non-empty column indices and dense submatrix for each chunk of rows."""
        row_indices = self.owners
        for start in range(0, len(self), rows):
            stop = min(start + rows, len(self))
            entries = slice(self.offsets[start], self.offsets[stop])
            columns, positions = _factorize_keys(self.indices[entries])
            tile = np.zeros((stop - start, len(columns)), dtype)
            tile[row_indices[entries] - start, positions] = self.values[entries]
            yield slice(start, stop), columns, tile

    def outer_products(
        self, step: int | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the lower triangle of each row's x'x in bounded chunks of (row, higher index, lower index, value)."""
        row_indices = self.owners
        row_starts = self.offsets[row_indices]
        pair_counts = np.arange(len(row_indices)) - row_starts + 1
        boundaries = np.searchsorted(
            np.cumsum(pair_counts),
            np.arange(0, pair_counts.sum(), step or PRODUCTS_PER_STEP),
        )
        for start, stop in pairwise([*boundaries, len(row_indices)]):
            counts = pair_counts[start:stop]
            high_pos = np.repeat(np.arange(stop - start), counts)
            shifts = row_starts[start:stop] - np.cumsum(counts) + counts
            low_pos = np.arange(len(high_pos)) + shifts.take(high_pos, mode="clip")
            rows, high_cols, high_values = (
                array[start:].take(high_pos, mode="clip")
                for array in (row_indices, self.indices, self.values)
            )
            yield rows, high_cols, self.indices.take(
                low_pos, mode="clip"
            ), high_values * self.values.take(low_pos, mode="clip")


def append_constant_feature(width: int) -> Column:
    """Return the ``features`` column, of dimension ``width``, with a constant 1 appended to each vector."""
    indices = array_append("features.indices", width)
    values = array_append("features.values", 1.0)
    return struct(indices.alias("indices"), values.alias("values")).alias("features")


def sum_by_key(
    *parts: tuple[np.ndarray, Iterable[np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(keys, values)`` parts, with values shaped (measures, keys), into sorted distinct keys and their sums."""
    keys, inverse = _factorize_keys(_concat_arrays([keys for keys, _ in parts]))
    measures = zip(*(values for _, values in parts))
    return keys, np.array(
        [np.bincount(inverse, _concat_arrays(measure)) for measure in measures],
        np.float64,
    )


def _concat_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them. Keys must be non-negative."""
    size = keys.max(initial=-1) + 1
    if len(keys) < LOOKUP_TABLE_MIN_DENSITY * size:
        return np.unique(keys, return_inverse=True)
    is_used = np.zeros(size, bool)
    lookup = np.empty(size, np.intp)
    is_used[keys] = True
    distinct_keys = np.flatnonzero(is_used)
    lookup[distinct_keys] = np.arange(len(distinct_keys))
    return distinct_keys, lookup[keys]
