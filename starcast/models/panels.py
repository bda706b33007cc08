"""A dense matrix too large for one machine, stored as a DataFrame of *panels* (full-height column blocks)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, pmod, when

from starcast.functions.arrays import serialize_array, deserialize_array
from starcast.models.convergence import ConvergenceMonitor
from starcast.runtime import checkpoint

# Maximum number of cells per panel. A task holds at most two panels.
PANEL_CELLS = 4_000_000
PANEL_SCHEMA = "panel bigint, cells binary, figures array<double>, error double"
# Columns count as orthogonal when no projection onto a longer column exceeds this fraction of the largest column norm.
ORTHOGONALITY_TOLERANCE = 1e-11
PATIENCE = 20


def make_panel_row(
    number: int, block: np.ndarray, stats: np.ndarray | tuple = (), error: float = 0.0
) -> pa.RecordBatch:
    """Build a ``PANEL_SCHEMA`` row. The driver collects ``stats`` (as ``figures``) and ``error``, never the block."""
    columns = [
        [number],
        [serialize_array(block)],
        pa.array([stats], pa.list_(pa.float64())),
        [float(error)],
    ]
    return pa.record_batch(columns, PANEL_SCHEMA.split()[::2])


def panel_width(height: int) -> int:
    return max(PANEL_CELLS // height, 1)


@dataclass(frozen=True)
class Panels:
    """A distributed matrix with one ``PANEL_SCHEMA`` row per panel, numbered from 0."""

    table: DataFrame
    count: int

    @classmethod
    def random(cls, spark: SparkSession, height: int, n_columns: int) -> "Panels":
        """Generate a reproducible standard normal matrix directly on the executors."""
        column_offsets = range(0, n_columns, panel_width(height))

        def generate_panels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for panel_id in (
                panel_id for batch in batches for panel_id in batch["id"].to_pylist()
            ):
                shape = height, min(
                    column_offsets.step, n_columns - column_offsets[panel_id]
                )
                yield make_panel_row(
                    panel_id, np.random.default_rng(panel_id).standard_normal(shape)
                )

        return cls(
            checkpoint(
                spark.range(0, len(column_offsets), 1, len(column_offsets)).mapInArrow(
                    generate_panels, PANEL_SCHEMA
                )
            ),
            len(column_offsets),
        )

    def map(
        self, func: Callable[[int, np.ndarray], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each panel's number and matrix block, and return the output batches as a DataFrame."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for panel_id, serialized_block in zip(batch["panel"], batch["cells"]):
                    yield from func(
                        panel_id.as_py(), deserialize_array(serialized_block.as_py())
                    )

        return self.table.select("panel", "cells").mapInArrow(map_batches, schema)

    def figures(self) -> tuple[np.ndarray, float]:
        """Collect the ``figures`` column, concatenated in panel order, and the maximum ``error``."""
        rows = sorted(self.table.select("panel", "figures", "error").collect())
        return np.concatenate([row.figures for row in rows]), max(
            row.error for row in rows
        )

    def orthogonalised(self) -> tuple["Panels", np.ndarray]:
        """Return the left singular vectors scaled by their singular values, and those values, in no particular order.

        Uses the one-sided block Jacobi method (Hestenes 1958). Each round pairs the panels on a round-robin schedule,
        and one task per pair rotates its columns until they are orthogonal. Sweeps repeat until all pairs are
        orthogonal within the tolerance.
        """
        panels = self
        monitor = ConvergenceMonitor("The orthogonalisation", PATIENCE)
        n_rounds = self.count - 1 + self.count % 2
        while True:
            errors = []
            for round_index in range(n_rounds):
                panels = panels._after_round(round_index, n_rounds)
                singular_values, error = panels.figures()
                errors.append(error)
            if (
                n_rounds == 1
                or max(errors) <= ORTHOGONALITY_TOLERANCE * singular_values.max()
            ):
                return panels, singular_values
            monitor.note(max(errors))

    def _after_round(self, number: int, n_rounds: int) -> "Panels":
        """Run one Jacobi round, pairing panels at the same circular distance from panel ``number``.

        If the panel count is even, the last panel is paired with panel ``number`` itself.
        """
        offset = pmod(col("panel") - number, lit(n_rounds))
        pair_id = (
            when(col("panel") < n_rounds, least(offset, n_rounds - offset))
            .otherwise(0)
            .cast("int")
        )
        pairs = (
            self.table.withColumn("pair", pair_id)
            .repartitionById((self.count + 1) // 2, "pair")
            .groupBy("pair")
        )
        return Panels(
            checkpoint(pairs.applyInArrow(_rotate_panel_pair, PANEL_SCHEMA)), self.count
        )


def _rotate_panel_pair(pair: pa.Table) -> pa.Table:
    """Orthogonalise the columns of a panel pair, assigning those with the largest norms to the lower-numbered panel.

    The ``error`` column holds the orthogonality error between the two panels before the rotation.
    """
    pair = pair.sort_by("panel")
    first, *rest = blocks = [
        deserialize_array(serialized_block.as_py())
        for serialized_block in pair["cells"]
    ]
    error = 0.0
    if rest:
        max_norms = np.maximum.outer(
            *(np.linalg.norm(block, axis=0) for block in blocks)
        )
        error = np.max(
            np.abs(first.T @ rest[0]) / np.maximum(max_norms, np.finfo(float).tiny)
        )
    stacked = np.hstack(blocks)
    vectors, singular_values, _ = np.linalg.svd(
        stacked, full_matrices=False, hermitian=np.array_equal(stacked, stacked.T)
    )
    splits = (
        np.hsplit(array, [first.shape[1]])
        for array in (vectors * singular_values, singular_values)
    )
    return pa.Table.from_batches(
        [
            make_panel_row(*fields, error)
            for fields in zip(pair["panel"].to_pylist(), *splits)
        ]
    )
