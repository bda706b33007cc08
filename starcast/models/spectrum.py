"""Uncentred truncated SVD of a tall sparse matrix. The left singular vectors are never materialised."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.functions.arrays import matrix_to_list_array, list_array_to_matrix
from starcast.models.convergence import ConvergenceMonitor
from starcast.models.gram import Gram
from starcast.models.panels import PANEL_CELLS, Panels, panel_width
from starcast.models.sparse import SparseRows
from starcast.operators.joins import BROADCAST_BYTES
from starcast.operators.summaries import aggregate_batches
from starcast.runtime import (
    create_local_df,
    check_result_size,
    broadcast_state,
    shared_value,
    task_slots,
)
from starcast.sources.outputs import OutputFolder

ENERGY_FRACTION = 0.95
# A cumulative energy fraction within this tolerance of the target counts as equal to it, not above it.
ENERGY_FRACTION_TOLERANCE = 1e-12

FIRST_DIRECTIONS = 1536
# Each iteration scales the error by (smallest basis eigenvalue / smallest retained). Above this, the basis doubles.
SLOWEST_CONVERGENCE_RATE = 0.25
# The iteration has converged once the residuals are below this fraction of the smallest retained eigenvalue.
RESIDUAL_TOLERANCE = 1e-8
# A column whose norm is below this fraction of the total energy is treated as rounding noise.
RELATIVE_NOISE_FLOOR = 1e-10
PATIENCE = 20
DIRECTION_SCHEMA = "component bigint, loadings array<double>"

# Maps sparse rows and a matrix of singular vectors (as columns) to those vectors' additive contribution to each row.
ContributionFn = Callable[[SparseRows, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Spectrum:
    """The smallest set of leading components that captures more than a given fraction of a matrix's energy.

    ``table`` has one row per zero-based ``component``, with its right singular vector of length ``width`` in
    ``loadings``.
    """

    singular_values: np.ndarray
    table: DataFrame
    width: int
    total_energy: float

    @classmethod
    def of(cls, gram: Gram, energy_fraction: float = ENERGY_FRACTION) -> "Spectrum":
        """Compute the SVD from a Gram matrix by subspace iteration, keeping the basis on the executors.

        The driver collects only an eigenvalue and a residual per vector. The basis doubles until it covers the required
        components with a margin. A full basis needs no iteration, as the columns of the Gram matrix are its image.
        """
        spark = gram.tiles.sparkSession
        trace = gram.trace()
        width = len(gram.columns)
        if trace == 0:
            return cls(
                np.zeros(0), create_local_df(spark, [], DIRECTION_SCHEMA), width, trace
            )

        def select_top(eigenvalues: np.ndarray) -> np.ndarray:
            order = np.argsort(-eigenvalues, kind="stable")
            return order[
                : 1
                + np.count_nonzero(
                    eigenvalues[order].cumsum()
                    <= (energy_fraction + ENERGY_FRACTION_TOLERANCE) * trace
                )
            ]

        basis_size = FIRST_DIRECTIONS
        product = None
        monitor = ConvergenceMonitor("The spectrum", PATIENCE)
        while basis_size < width:
            basis, _ = (
                product or gram.times_panels(Panels.random(spark, width, basis_size))
            ).orthogonalised()
            product = gram.times_panels(basis, RELATIVE_NOISE_FLOOR * trace)
            eigenvalues, residuals = product.figures()[0].reshape(-1, 2).T
            retained = select_top(eigenvalues)
            max_residual = residuals[retained].max() / max(
                eigenvalues[retained[-1]], RELATIVE_NOISE_FLOOR * trace
            )
            if len(retained) < basis_size and max_residual <= RESIDUAL_TOLERANCE:
                return cls(
                    np.sqrt(eigenvalues[retained]),
                    _normalize_columns(basis, retained),
                    width,
                    trace,
                )
            monitor.note(max_residual)
            if eigenvalues.min() > SLOWEST_CONVERGENCE_RATE * eigenvalues[retained[-1]]:
                basis_size, product = 2 * basis_size, None
        basis, eigenvalues = gram.as_panels().orthogonalised()
        return cls(
            np.sqrt(eigenvalues[select_top(eigenvalues)]),
            _normalize_columns(basis, select_top(eigenvalues)),
            width,
            trace,
        )

    @property
    def k(self) -> int:
        return len(self.singular_values)

    @property
    def energy_shares(self) -> np.ndarray:
        return self.singular_values**2 / self.total_energy

    @property
    def n_bytes(self) -> int:
        """Total size of the singular vectors in bytes."""
        return self.k * self.width * np.dtype(float).itemsize

    @cached_property
    def directions(self) -> np.ndarray:
        """Singular vectors as columns, collected for model fitting. Limited by ``spark.driver.maxResultSize``."""
        if not self.k:
            return np.zeros((self.width, 0))
        check_result_size(
            self.table.sparkSession, self.n_bytes, f"{self.k:,} directions"
        )
        return np.ascontiguousarray(
            list_array_to_matrix(
                self.table.toArrow().sort_by("component")["loadings"]
            ).T
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project a few dense row vectors, such as model weights, onto the retained subspace.

        If the components are too large to broadcast, ``vectors`` is broadcast instead and the table is scanned once.
        """
        if self.n_bytes <= BROADCAST_BYTES:
            return vectors @ self.directions @ self.directions.T
        with shared_value(self.table.sparkSession, vectors) as bc_vectors:

            def project_batch(batch: pa.RecordBatch) -> np.ndarray:
                loadings = list_array_to_matrix(batch["loadings"])
                return bc_vectors.value @ loadings.T @ loadings

            return aggregate_batches(
                self.table.select("loadings"), project_batch, np.add
            )

    def with_projection(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``projected``, the dense projection of ``features`` onto the subspace. ``keys`` must be unique."""

        def project(rows: SparseRows, components: np.ndarray) -> np.ndarray:
            return _project_rows(rows, components) @ components.T

        return self._with_sums(df, keys, project, self.width).withColumnRenamed(
            "_sums", "projected"
        )

    def with_measures(
        self, df: DataFrame, keys: Sequence[str], probes: Mapping[str, np.ndarray]
    ) -> DataFrame:
        """Add ``input_norm``, ``projected_norm`` and the dot product of each probe vector with the projection.

        The projection itself is never materialised.
        """
        probe_matrix = np.column_stack(list(probes.values()))

        def compute_measures(rows: SparseRows, components: np.ndarray) -> np.ndarray:
            scores = _project_rows(rows, components)
            return np.column_stack(
                [np.vecdot(scores, scores), scores @ (components.T @ probe_matrix)]
            )

        input_norm = sqrt(
            aggregate("features.values", lit(0.0), lambda acc, x: acc + x * x)
        )
        norms = {
            "input_norm": input_norm,
            "projected_norm": least(sqrt(col("_sums")[0]), input_norm),
        }
        dot_products = {
            name: col("_sums")[index] for index, name in enumerate(probes, start=1)
        }
        return (
            self._with_sums(df, keys, compute_measures, 1 + len(probes))
            .withColumns(norms | dot_products)
            .drop("_sums")
        )

    def save(self, outputs: OutputFolder, name: str) -> None:
        metadata = {
            "singular_values": self.singular_values.tolist(),
            "total_energy": self.total_energy,
        }
        outputs.write_table(name, self.table, width=self.width, **metadata)

    @classmethod
    def load(cls, outputs: OutputFolder, name: str) -> "Spectrum":
        metadata = outputs.manifest(name)
        if "width" not in metadata:
            raise ValueError(
                f"The directions {name} were saved in an older format; fit them again."
            )
        return cls(
            np.array(metadata["singular_values"]),
            outputs.read_table(name),
            metadata["width"],
            metadata["total_energy"],
        )

    def _with_sums(
        self,
        df: DataFrame,
        keys: Sequence[str],
        contribution_fn: ContributionFn,
        size: int,
    ) -> DataFrame:
        """Add ``_sums``, an array of ``size`` contributions summed over all components.

        The components are broadcast if they are small enough, and joined otherwise.
        """
        if self.n_bytes > BROADCAST_BYTES:
            return df.join(
                _sum_contributions_by_join(df, keys, self, contribution_fn, size),
                list(keys),
            )
        bc_components = broadcast_state(df.sparkSession, self.directions)

        @arrow_udf("array<double>")
        def sum_contributions(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                contribution_fn(SparseRows.of(vectors), bc_components.value)
            )

        return df.withColumn("_sums", sum_contributions("features"))


def _normalize_columns(basis: Panels, column_indices: np.ndarray) -> DataFrame:
    """Return the selected columns at unit norm as ``DIRECTION_SCHEMA`` rows, numbered in the given order."""

    def normalize_panel(panel_id: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        panel_ids, offsets = np.divmod(column_indices, panel_width(len(values)))
        component_ids = np.flatnonzero(panel_ids == panel_id)
        columns = values.T[offsets[component_ids]]
        loadings = matrix_to_list_array(
            columns / np.linalg.norm(columns, axis=1, keepdims=True)
        )
        yield pa.record_batch([component_ids, loadings], ["component", "loadings"])

    return basis.map(normalize_panel, DIRECTION_SCHEMA)


def _project_rows(rows: SparseRows, components: np.ndarray) -> np.ndarray:
    return np.vstack([tile @ components[columns] for _, columns, tile in rows.tiles()])


def _sum_contributions_by_join(
    df: DataFrame,
    keys: Sequence[str],
    spectrum: Spectrum,
    contribution_fn: ContributionFn,
    size: int,
) -> DataFrame:
    """Cogroup every block of rows with every panel of components, then sum the partial results per row."""
    per_panel = min(panel_width(spectrum.width), spectrum.k)
    n_panels = math.ceil(spectrum.k / per_panel)
    n_blocks = (
        max(
            df.count() * max(size, per_panel) // PANEL_CELLS,
            task_slots(df.sparkSession) // n_panels,
        )
        + 1
    )
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL("panel int, part array<double>")]
    )

    def compute_partial(rows: pa.Table, components: pa.Table) -> pa.Table:
        if not len(rows):
            return to_arrow_schema(schema).empty_table()
        columns = np.ascontiguousarray(
            list_array_to_matrix(components.sort_by("component")["loadings"]).T
        )
        partial = contribution_fn(
            SparseRows.of(rows["features"].combine_chunks()), columns
        )
        return rows.select([*keys, "panel"]).append_column(
            "part", matrix_to_list_array(partial)
        )

    block = pmod(F.hash(*keys), lit(n_blocks))
    panel = floor(col("component") / per_panel).cast("int")
    all_blocks, all_panels = (
        explode(sequence(lit(0), lit(count - 1))) for count in (n_blocks, n_panels)
    )
    sides = (
        df.select(*keys, "features", block.alias("block"), all_panels.alias("panel")),
        spectrum.table.select("*", all_blocks.alias("block"), panel.alias("panel")),
    )
    left, right = (
        side.repartition(n_blocks * n_panels, "block", "panel").groupBy(
            "block", "panel"
        )
        for side in sides
    )
    partials = sort_array(collect_list(struct("panel", "part")))["part"]
    zeros = array_repeat(lit(0.0), size)
    total = aggregate(
        partials, zeros, lambda acc, partial: zip_with(acc, partial, lambda x, y: x + y)
    )
    return (
        left.cogroup(right)
        .applyInArrow(compute_partial, schema)
        .groupBy(*keys)
        .agg(total.alias("_sums"))
    )
