"""Distributed Gram matrix X'X of sparse rows, with multiplication performed on the executors.

The matrix is built in a single pass over the rows. Iterative solvers then read only this table, whose size scales with
the number of co-occurring feature pairs rather than the row count.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lit,
    sequence,
)

from starcast.functions.arrays import serialize_array, deserialize_array
from starcast.models.padded import with_features
from starcast.models.panels import PANEL_SCHEMA, Panels, make_panel_row, panel_width
from starcast.models.sparse import MIN_ROWS_TO_SPLIT, SparseRows, sum_by_key
from starcast.operators.summaries import (
    coalesce_batches,
    aggregate_batches,
    deserialize_batches,
)
from starcast.runtime import checkpoint, shared_value, task_slots

TILE_SIZE = 256
CELLS_PER_TASK = 2_000_000
BANDS_PER_STRIP = 8
# With at least this many weightings, dense multiplication of the most frequent columns (hubs) beats per-cell products.
MIN_WEIGHTINGS_FOR_HUBS = 3
# The dense path adds per-column overhead to each batch, so batches are coalesced up to this many rows or bytes.
BATCH_ROWS = 40_000
BATCH_BYTES = 8 << 20
# Products accumulated in place need no merge step, so they can be generated in chunks that fit the CPU cache.
MAX_IN_PLACE_PRODUCTS = 16_000
# Pre-aggregate the partial sums of this many tasks per salt, so that no single reducer has to merge them all.
TASKS_PER_SALT = 1024
# A partial sum: array values (``cells``) and their indices (``places``), keyed by ``target`` and ordered by ``part``.
PARTIAL_SUM_SCHEMA = "target bigint, part bigint, places binary, cells binary"
# Placeholder indices for a partial sum that covers its entire array.
DENSE_INDICES = np.zeros(0, int)
TILE_SCHEMA = "weighting bigint, high bigint, low bigint, places binary, sums binary"

RowWeightFn = Callable[[pa.RecordBatch, SparseRows], np.ndarray]
PartialSum = tuple[np.ndarray, np.ndarray]
# Row (higher) and column (lower) feature indices of lower-triangle cells, and the values to add for each weighting.
Products = tuple[np.ndarray, np.ndarray, Iterable[np.ndarray]]


@dataclass(frozen=True)
class Gram:
    """Sparse lower triangle of a Gram matrix, stored as square tiles for one or more row weightings.

    ``trace`` and ``times`` require a single weighting; select one with ``choose``.
    """

    tiles: DataFrame
    n_bands: int
    columns: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, width: int, row_weights: RowWeightFn | None = None
    ) -> "Gram":
        """Build from the ``features`` column. ``row_weights`` returns a batch's weights, shaped (weightings, rows)."""
        n_bands = math.ceil(width / TILE_SIZE)
        fits_in_place = width**2 <= 2 * CELLS_PER_TASK

        def iter_weighted_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Products]:
            decoded = map(with_features, deserialize_batches(batches))
            for batch in (
                coalesce_batches(decoded, BATCH_ROWS, BATCH_BYTES)
                if fits_in_place
                else decoded
            ):
                rows = SparseRows.of(batch["features"])
                weightings = (
                    row_weights(batch, rows) if row_weights else np.ones((1, len(rows)))
                )
                if (
                    fits_in_place
                    and len(rows) >= MIN_ROWS_TO_SPLIT
                    and len(weightings) >= MIN_WEIGHTINGS_FOR_HUBS
                ):
                    columns, hubs, sums, rows = rows.hub_products(weightings)
                    yield _to_lower_triangle(columns, hubs, sums)
                weightings = weightings.astype(np.float64, copy=False)
                for row_ids, high, low, products in rows.outer_products(
                    MAX_IN_PLACE_PRODUCTS if fits_in_place else None
                ):
                    yield high, low, (
                        products * weights.take(row_ids, mode="clip")
                        for weights in weightings
                    )

        def iter_cell_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Yield the partition's per-cell sums, flushing the buffer only as needed to bound memory."""
            buffer, (bands, offsets) = [], np.divmod(np.arange(width), TILE_SIZE)
            high_keys = (bands * n_bands * TILE_SIZE + offsets) * TILE_SIZE
            low_keys = bands * TILE_SIZE**2 + offsets
            chunks = iter_weighted_products(batches)
            for high, low, values in (
                _added_in_place(chunks, width) if fits_in_place else chunks
            ):
                buffer.append(sum_by_key((high_keys[high] + low_keys[low], values)))
                if sum(len(cells) for cells, _ in buffer) > CELLS_PER_TASK:
                    buffer = [sum_by_key(*buffer)]
                    if len(buffer[0][0]) > CELLS_PER_TASK // 2:
                        yield buffer.pop()
            if buffer:
                yield sum_by_key(*buffer) if len(buffer) > 1 else buffer[0]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cells, sums in iter_cell_sums(batches):
                tile_ids, starts = np.unique(cells // TILE_SIZE**2, return_index=True)
                indices = (cells % TILE_SIZE**2).astype(np.int32)
                for tile_id, *partial_sum in zip(
                    tile_ids, np.split(indices, starts[1:]), np.hsplit(sums, starts[1:])
                ):
                    yield _make_partial_sum_row(
                        tile_id, TaskContext.get().partitionId(), *partial_sum
                    )

        def merge_salt_group(
            tile_id: int, salt: int, partial_sums: Iterator[PartialSum]
        ) -> pa.RecordBatch:
            return _make_partial_sum_row(
                tile_id, salt, *reduce(sum_by_key, partial_sums)
            )

        def build_tile_rows(
            tile_id: int, partial_sums: Iterator[PartialSum]
        ) -> pa.RecordBatch:
            (high, low), (indices, sums) = divmod(tile_id, n_bands), reduce(
                sum_by_key, partial_sums
            )
            coords = {
                "high": high,
                "low": low,
                "places": indices.astype("<i4").tobytes(),
            }
            records = [
                {"weighting": n, **coords, "sums": values.astype("<f8").tobytes()}
                for n, values in enumerate(sums)
            ]
            return pa.RecordBatch.from_pylist(records)

        salted_df = df.mapInArrow(aggregate_partition, PARTIAL_SUM_SCHEMA).withColumn(
            "salt", floor(col("part") / TASKS_PER_SALT)
        )
        partial_df = _apply_by_key(
            salted_df, ["target", "salt"], merge_salt_group, PARTIAL_SUM_SCHEMA
        )
        return cls(
            checkpoint(
                _apply_by_key(partial_df, ["target"], build_tile_rows, TILE_SCHEMA)
            ),
            n_bands,
            np.arange(width),
        )

    def choose(self, weighting: int, columns: list[int]) -> "Gram":
        return Gram(
            self.tiles.where(col("weighting") == weighting),
            self.n_bands,
            self.columns[columns],
        )

    def trace(self) -> float:
        column_mask = self._in_bands(np.ones((len(self.columns), 1)))

        def sum_diagonal(batch: pa.RecordBatch) -> float:
            return sum(
                2 * tile.diagonal() @ column_mask[band, :, 0]
                for band, _, tile in _iter_dense_tiles(batch)
            )

        return float(
            aggregate_batches(
                self.tiles.where("high = low"), sum_diagonal, operator.add
            )
            or 0
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a local matrix with one row per selected column, broadcasting it one panel at a time."""
        step = panel_width(self.n_bands * TILE_SIZE)
        return np.hstack(
            [
                self._times_panel(panel)
                for panel in np.hsplit(matrix, range(step, matrix.shape[1], step))
            ]
        )

    def as_panels(self) -> Panels:
        """Return the full matrix as dense panels."""
        band_indices = self._places()
        width = len(self.columns)

        def split_by_panel(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row_band, col_band, block in (
                block for batch in batches for block in _iter_symmetric_blocks(batch)
            ):
                rows, (panels, columns) = band_indices[row_band], np.divmod(
                    band_indices[col_band], panel_width(width)
                )
                for panel in np.unique(panels[panels >= 0]):
                    indices = np.append(rows[rows >= 0], columns[panels == panel])
                    yield _make_partial_sum_row(
                        panel, 0, indices, block[np.ix_(rows >= 0, panels == panel)]
                    )

        def assemble_panel(panel: int, blocks: Iterator[PartialSum]) -> pa.RecordBatch:
            cells = np.zeros(
                (width, min(panel_width(width), width - panel * panel_width(width)))
            )
            for indices, block in blocks:
                cells[np.ix_(*np.split(indices, [len(block)]))] = block
            return make_panel_row(panel, cells)

        n_panels = math.ceil(width / panel_width(width))
        empty_arrays = [
            lit(serialize_array(np.zeros(shape, int))) for shape in (0, (0, 0))
        ]
        placeholders_df = self.tiles.sparkSession.range(0, n_panels, 1, 1).select(
            "id", lit(0), *empty_arrays
        )
        blocks_df = self.tiles.mapInArrow(split_by_panel, PARTIAL_SUM_SCHEMA).union(
            placeholders_df
        )
        return Panels(
            _apply_by_key(blocks_df, ["target"], assemble_panel, PANEL_SCHEMA), n_panels
        )

    def times_panels(self, basis: Panels, min_norm: float = 0.0) -> Panels:
        """Multiply by a basis after normalizing its columns. Columns with a norm of at most ``min_norm`` are zeroed.

        Tiles are cogrouped with the matching bands of the basis. Each output panel also carries its columns' Rayleigh
        quotients and residual norms, interleaved.
        """
        band_indices = self._places()
        width = len(self.columns)
        n_bands = self.n_bands

        def split_by_band(panel: int, cells: np.ndarray) -> Iterator[pa.RecordBatch]:
            norms = np.linalg.norm(cells, axis=0)
            cells = cells / np.where(norms > min_norm, norms, np.inf)
            for band, rows in enumerate(band_indices):
                yield _make_partial_sum_row(
                    panel, band, rows[rows >= 0], cells[rows[rows >= 0]]
                )

        def multiply(
            key: tuple[pa.Scalar, ...], tiles: pa.Table, bands: pa.Table
        ) -> pa.Table:
            (band, panel), basis_block = (
                scalar.as_py() for scalar in key
            ), deserialize_array(bands["cells"][0].as_py())
            # Also emit the basis band itself, offset by ``width`` so that it is stacked below the product.
            partial_sums = [
                _make_partial_sum_row(
                    panel,
                    n_bands + band,
                    width + deserialize_array(bands["places"][0].as_py()),
                    basis_block,
                )
            ]
            for row_band, col_band, block in _iter_symmetric_blocks(tiles):
                if col_band == band:
                    block = block[
                        np.ix_(band_indices[row_band] >= 0, band_indices[band] >= 0)
                    ]
                    partial_sums.append(
                        _make_partial_sum_row(
                            panel,
                            band,
                            band_indices[row_band][band_indices[row_band] >= 0],
                            block @ basis_block,
                        )
                    )
            return pa.Table.from_batches(partial_sums)

        def assemble_panel(
            panel: int, partial_sums: Iterator[PartialSum]
        ) -> pa.RecordBatch:
            stacked = None
            for rows, block in partial_sums:
                stacked = (
                    np.zeros((2 * width, block.shape[1]))
                    if stacked is None
                    else stacked
                )
                stacked[rows] += block
            product, vectors = np.vsplit(stacked, 2)
            rayleigh_quotients = np.vecdot(vectors, product, axis=0)
            stats = np.column_stack(
                [
                    rayleigh_quotients,
                    np.linalg.norm(product - vectors * rayleigh_quotients, axis=0),
                ]
            )
            return make_panel_row(panel, product, stats.ravel())

        tiles_by_band = self.tiles.withColumn(
            "part", explode(array_distinct(array("high", "low")))
        )
        panel_ids = explode(sequence(lit(0).cast("bigint"), lit(basis.count - 1)))
        grouped_tiles, grouped_bands = (
            df.repartition(task_slots(df.sparkSession), "part", "target").groupBy(
                "part", "target"
            )
            for df in (
                tiles_by_band.withColumn("target", panel_ids),
                basis.map(split_by_band, PARTIAL_SUM_SCHEMA),
            )
        )
        products_df = grouped_tiles.cogroup(grouped_bands).applyInArrow(
            multiply, PARTIAL_SUM_SCHEMA
        )
        return Panels(
            checkpoint(
                _apply_by_key(products_df, ["target"], assemble_panel, PANEL_SCHEMA)
            ),
            basis.count,
        )

    def along(self, basis: np.ndarray) -> dict[int, np.ndarray]:
        """Return ``basis' G basis`` keyed by weighting index. The basis is broadcast, so it must have few columns."""
        spark = self.tiles.sparkSession
        with shared_value(spark, self._in_bands(basis)) as basis_bc:

            def multiply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
                products = defaultdict(int)
                for high, low, tile in _iter_dense_tiles(
                    table.sort_by([("high", "ascending"), ("low", "ascending")])
                ):
                    products[high] += (
                        tile.astype(basis_bc.value.dtype) @ basis_bc.value[low]
                    )
                half_sum = sum(
                    basis_bc.value[high].T @ product
                    for high, product in products.items()
                )
                return pa.table(
                    _make_partial_sum_row(
                        key[0].as_py(), key[1].as_py(), DENSE_INDICES, half_sum
                    )
                )

            strips_df = self.tiles.withColumn(
                "strip", floor(col("high") / BANDS_PER_STRIP)
            )
            grouped = strips_df.repartition(
                task_slots(spark), "weighting", "strip"
            ).groupBy("weighting", "strip")
            half_sums = _collect_sums(
                grouped.applyInArrow(multiply, PARTIAL_SUM_SCHEMA)
            )
        return {
            weighting: half_sum + half_sum.T
            for weighting, half_sum in half_sums.items()
        }

    def _times_panel(self, matrix: np.ndarray) -> np.ndarray:
        banded = self._in_bands(matrix)
        with shared_value(self.tiles.sparkSession, banded) as matrix_bc:

            def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for row_band, col_band, block in (
                    block
                    for batch in batches
                    for block in _iter_symmetric_blocks(batch)
                ):
                    yield _make_partial_sum_row(
                        row_band,
                        col_band,
                        DENSE_INDICES,
                        block @ matrix_bc.value[col_band],
                    )

            band_sums = _collect_sums(
                self.tiles.mapInArrow(multiply, PARTIAL_SUM_SCHEMA)
            )
        return np.vstack(
            [
                band_sums.get(band, np.zeros_like(banded[0]))
                for band in range(self.n_bands)
            ]
        )[self.columns]

    def _places(self) -> np.ndarray:
        """Return, for each band, the index of each feature in ``columns``, or -1 if it is not selected."""
        return self._in_bands(np.arange(1, len(self.columns) + 1)[:, None])[..., 0] - 1

    def _in_bands(self, matrix: np.ndarray) -> np.ndarray:
        padded = np.zeros((self.n_bands * TILE_SIZE, matrix.shape[1]), matrix.dtype)
        padded[self.columns] = matrix
        return padded.reshape(self.n_bands, TILE_SIZE, matrix.shape[1])


def _to_lower_triangle(
    columns: np.ndarray, hubs: np.ndarray, sums: np.ndarray
) -> Products:
    """Convert ``hub_products`` output to lower-triangle cells, deduplicating hub pairs, which it lists twice."""
    col_idx, hub_idx = np.nonzero(
        ~np.isin(columns, hubs)[:, None] | (columns[:, None] >= hubs)
    )
    flat_indices = col_idx * math.prod(sums.shape[1:]) + hub_idx
    values = (
        sums.ravel()[weighting * len(hubs) :].take(flat_indices)
        for weighting in range(sums.shape[1])
    )
    return (
        np.maximum(columns[col_idx], hubs[hub_idx]),
        np.minimum(columns[col_idx], hubs[hub_idx]),
        values,
    )


def _added_in_place(steps: Iterator[Products], width: int) -> Iterator[Products]:
    """Accumulate all chunks in a dense triangle that must fit in task memory, avoiding a merge by key per chunk."""
    row_starts = np.cumsum(np.arange(width + 1))
    is_used = np.zeros(row_starts[-1], bool)
    sums = defaultdict(lambda: np.zeros(row_starts[-1]))
    for high, low, values_by_weighting in steps:
        cells = row_starts[high] + low
        is_used[cells] = True
        for weighting, values in enumerate(values_by_weighting):
            np.add.at(sums[weighting], cells, values)
    if len(cells := np.flatnonzero(is_used)):
        high = np.searchsorted(row_starts, cells, side="right") - 1
        yield high, cells - row_starts[high], (
            totals[cells] for totals in sums.values()
        )


def _iter_dense_tiles(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (row band, column band, dense tile). The diagonal is halved so that tiles plus transposes sum to X'X."""
    for row in rows.to_pylist():
        cells = np.zeros(TILE_SIZE**2)
        cells[np.frombuffer(row["places"], "<i4")] = np.frombuffer(row["sums"], "<f8")
        if row["high"] == row["low"]:
            cells[:: TILE_SIZE + 1] /= 2
        yield row["high"], row["low"], cells.reshape(TILE_SIZE, TILE_SIZE)


def _iter_symmetric_blocks(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Expand lower-triangle tiles into (row band, column band, block) tuples of the full symmetric matrix."""
    for high, low, tile in _iter_dense_tiles(rows):
        yield high, low, tile + tile.T if high == low else tile
        if high != low:
            yield low, high, tile.T


def _make_partial_sum_row(
    target: int, part: int, places: np.ndarray, cells: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        list(zip([target, part, serialize_array(places), serialize_array(cells)])),
        PARTIAL_SUM_SCHEMA.split()[::2],
    )


def _apply_by_key(
    df: DataFrame, keys: list[str], func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func`` with each key and an iterator of its partial sums, sorted by ``part`` for deterministic results."""

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(rows, lambda row: [row[name] for name in keys]):
            yield func(
                *key,
                (
                    (deserialize_array(row["places"]), deserialize_array(row["cells"]))
                    for row in group
                ),
            )

    # Set the partition count explicitly, or AQE would coalesce these few rows into one task based on their byte size.
    partitioned_df = df.repartition(task_slots(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, "part").mapInArrow(
        apply_to_partition, schema
    )


def _collect_sums(df: DataFrame) -> dict[int, np.ndarray]:
    """Add up the dense partial sums for each target and collect the totals to the driver."""

    def sum_group(target: int, partial_sums: Iterator[PartialSum]) -> pa.RecordBatch:
        return _make_partial_sum_row(
            target, 0, DENSE_INDICES, sum(cells for _, cells in partial_sums)
        )

    sums = _apply_by_key(df, ["target"], sum_group, PARTIAL_SUM_SCHEMA).toArrow()
    return {row["target"]: deserialize_array(row["cells"]) for row in sums.to_pylist()}
