"""A padded sparse layout for repeated matrix products, based on the sliced ELLPACK format (Monakov et al. 2010).

A *kind* is a distinct (column, value) pair. Count features have few such pairs, so each is multiplied by its weights
once and a row's product is the sum of those results. The transposed product likewise sums over the rows of each pair.
"""

import pickle
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.models.sparse import (
    MAX_GATHERED_CELLS,
    SCORES_PER_STEP,
    ResponseFn,
    SparseRows,
)

LAYOUT_METADATA_KEY = b"layout"
# Round lengths up to this many significant bits, so that many lists share a block at the cost of a little padding.
LENGTH_BITS = 2
# Batches with few repeated values are not converted, as their (column, value) pairs would need more memory than scores.
MAX_DISTINCT_VALUES_PER_ROW = 3


class Lists(NamedTuple):
    """Lists of row indices, in blocks whose ``shapes`` are (length, n_lists). Padding points to an all-zero row."""

    picks: np.ndarray
    shapes: list[tuple[int, int]]

    @classmethod
    def of(
        cls, items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_index: int
    ) -> "Lists":
        """Build padded lists from slices of ``items``. ``lengths`` must be in ascending order."""
        shift = np.maximum(np.frexp(lengths)[1] - LENGTH_BITS, 0)
        padded_lengths = -(-lengths >> shift) << shift
        items = np.append(items, pad_index).astype(np.min_scalar_type(pad_index))
        blocks = [items[:0].reshape(0, 0)]
        for start, stop in pairwise(
            [
                *np.flatnonzero(np.diff(padded_lengths, prepend=-1)).tolist(),
                len(lengths),
            ]
        ):
            positions = np.arange(padded_lengths[start])[:, None]
            blocks.append(
                items.take(
                    np.where(
                        positions < lengths[start:stop],
                        starts[start:stop] + positions,
                        -1,
                    )
                )
            )
        return cls(np.concatenate(blocks, axis=None), [block.shape for block in blocks])

    def slabs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(list_slice, block)`` for each block, where the slice gives the lists that it holds."""
        offset = n_lists = 0
        for length, count in self.shapes:
            block = self.picks[offset : (offset := offset + length * count)]
            yield slice(n_lists, n_lists := n_lists + count), block.reshape(
                length, count
            )

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of ``matrix`` that each list indexes. Both the input and the result end in an all-zero row."""
        sums = np.zeros(
            (sum(count for _, count in self.shapes) + 1, matrix.shape[1]), matrix.dtype
        )
        ones = np.ones(self.shapes[-1][0], matrix.dtype)
        for list_slice, block in self.slabs():
            chunk_size = (
                MAX_GATHERED_CELLS // (max(len(block), 1) * matrix.shape[1]) + 1
            )
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, block.shape[1], chunk_size)
            ):
                out = sums[list_slice][chunk].reshape(-1)
                gathered = matrix.take(block[:, chunk], axis=0, mode="clip")
                np.dot(
                    ones[: len(block)], gathered.reshape(len(block), len(out)), out=out
                )
        return sums


class PaddedRows(NamedTuple):
    """Sparse rows in the padded layout.

    ``indices`` and ``values`` hold the distinct (column, value) pairs, and ``columns`` lists the non-empty columns.
    """

    indices: np.ndarray
    values: np.ndarray
    columns: np.ndarray
    kinds_by_row: Lists
    rows_by_kind: Lists
    kinds_by_column: Lists

    def shifted(self, shifts: np.ndarray) -> "PaddedRows":
        """Shift the column indices like ``SparseRows.shifted``, except that all rows must have the same shift."""
        if (shifts != shifts[0]).any():
            raise ValueError(
                "Rows that were laid out together cannot be shifted apart."
            )
        return self._replace(
            indices=self.indices + shifts[0], columns=self.columns + shifts[0]
        )

    def there_and_back(
        self, weights: np.ndarray, response_fn: ResponseFn
    ) -> np.ndarray:
        """Compute ``X.T @ response_fn(rows, X @ weights)``, like ``SparseRows.there_and_back``."""
        values = np.append(self.values, 0).astype(weights.dtype)[:, None]
        result = np.zeros_like(weights)
        responses = self.kinds_by_row.sums(
            weights.take(np.append(self.indices, 0), axis=0) * values
        )
        scores = responses[:-1]
        chunk_size = SCORES_PER_STEP // weights.shape[1] + 1
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, len(scores), chunk_size)
        ):
            scores[rows] = response_fn(rows, scores[rows])
        result[self.columns] = self.kinds_by_column.sums(
            self.rows_by_kind.sums(responses) * values
        )[:-1]
        return result

    def features(self) -> pa.StructArray:
        """Convert the rows back to sparse vectors."""
        blocks = [block.T for _, block in self.kinds_by_row.slabs()]
        pad_index = len(self.indices)
        pair_ids, lengths = np.concatenate(blocks, axis=None), [
            np.count_nonzero(block != pad_index, axis=1) for block in blocks
        ]
        pair_ids, offsets = pair_ids[pair_ids != pad_index], np.cumulative_sum(
            np.concatenate(lengths), include_initial=True
        )
        fields = [
            pa.ListArray.from_arrays(offsets, items.take(pair_ids))
            for items in (self.indices, self.values)
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])


def to_padded_layout(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort the rows by entry count and replace ``features`` with a padded layout in the schema metadata.

    Batches with no entries or too many distinct (column, value) pairs are returned unchanged.
    """
    rows = SparseRows.of(batch["features"])
    values = pa.array(rows.values).dictionary_encode()
    pairs = pa.array(
        rows.indices * len(values.dictionary) + values.indices.to_numpy()
    ).dictionary_encode()
    if not 0 < len(pairs.dictionary) <= MAX_DISTINCT_VALUES_PER_ROW * len(rows):
        return batch
    lengths = np.diff(rows.offsets)
    pair_ids = pairs.indices.to_numpy().astype(np.intp)
    row_order = np.argsort(lengths, kind="stable")
    pair_order, rows_by_pair = _group_by_key(
        pair_ids, np.argsort(row_order).repeat(lengths), len(rows)
    )
    pairs_by_row = Lists.of(
        np.argsort(pair_order).take(pair_ids),
        rows.offsets[row_order],
        lengths[row_order],
        len(pair_order),
    )
    indices, value_ids = np.divmod(
        pairs.dictionary.to_numpy()[pair_order], len(values.dictionary)
    )
    columns, pairs_by_column = _group_by_key(
        indices, np.arange(len(indices)), len(indices)
    )
    arrays = (
        indices.astype(np.int32),
        values.dictionary.to_numpy()[value_ids],
        columns.astype(np.int32),
    )
    layout = pickle.dumps(
        (arrays, list(map(tuple, (pairs_by_row, rows_by_pair, pairs_by_column))))
    )
    return (
        batch.drop_columns("features")
        .take(row_order)
        .replace_schema_metadata({LAYOUT_METADATA_KEY: layout})
    )


def read_feature_rows(batch: pa.RecordBatch) -> SparseRows | PaddedRows:
    """Read a batch's feature vectors, whether or not it was converted by ``to_padded_layout``."""
    if "features" in batch.column_names:
        return SparseRows.of(batch["features"])
    arrays, index_lists = pickle.loads(batch.schema.metadata[LAYOUT_METADATA_KEY])
    return PaddedRows(*arrays, *map(Lists._make, index_lists))


def with_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the batch with ``features`` as its last column, in the same schema for padded and unpadded input."""
    columns = dict(zip(batch.column_names, batch.columns))
    features = (
        columns.pop("features")
        if "features" in columns
        else read_feature_rows(batch).features()
    )
    vector_type = pa.struct(
        {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
    )
    return pa.record_batch(columns | {"features": features.cast(vector_type)})


def _group_by_key(
    keys: np.ndarray, items: np.ndarray, pad_index: int
) -> tuple[np.ndarray, Lists]:
    """Return the distinct keys in ascending order of frequency, and the items grouped by key."""
    counts = np.bincount(keys)
    sorted_items = np.sort(keys << 32 | items) & 0xFFFFFFFF
    key_order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    return key_order, Lists.of(
        sorted_items,
        (counts.cumsum() - counts)[key_order],
        counts[key_order],
        pad_index,
    )
