"""Discretisation of tree features into histogram cells."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from starcast.functions.arrays import matrix_to_list_array
from starcast.operators.encoding import (
    indicator_names,
    lookup_indicator_indices,
    collect_model_levels,
)
from starcast.operators.quantiles import compute_bin_edges
from starcast.runtime import run_concurrently, broadcast_state

DEFAULT_BINS = 256
BINS_CONF_KEY = "spark.starcast.trees.bins"

NODE_TOTAL_CELL = 0
FIRST_FEATURE_CELL = 1


@dataclass(frozen=True)
class FeatureGrid:
    """Mapping from feature values to histogram cells.

    A numeric column is one feature with a cell per bin. A string column is one-hot encoded, with a single-cell feature
    per level.

    A split is identified by a cell. A row *matches* it if the row falls in that cell or an earlier one of the same
    feature: its value is at most the bin's upper edge, or equals the categorical level.
    """

    cuts: dict[str, np.ndarray]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
        bins: int | None = None,
    ) -> "FeatureGrid":
        """Compute categorical levels and quantile bins, independently of labels, row order and feature scale.

        ``bins`` defaults to the session's ``spark.starcast.trees.bins`` setting.
        """
        bins = bins or int(df.sparkSession.conf.get(BINS_CONF_KEY, str(DEFAULT_BINS)))
        bin_edges, levels = run_concurrently(
            df.sparkSession,
            lambda: compute_bin_edges(df, numeric_columns, bins),
            lambda: collect_model_levels(df, categorical_columns),
        )
        return cls(bin_edges, levels)

    @property
    def columns(self) -> list[str]:
        return [*self.cuts, *self.levels]

    @cached_property
    def names(self) -> list[str]:
        return [*self.cuts, *indicator_names(self.levels)]

    @cached_property
    def first_cells(self) -> np.ndarray:
        """Index of each feature's first cell, followed by the total number of cells."""
        sizes = [len(edges) + 1 for edges in self.cuts.values()] + [1] * sum(
            map(len, self.levels.values())
        )
        return np.cumsum([FIRST_FEATURE_CELL, *sizes])

    @property
    def n_cells(self) -> int:
        return int(self.first_cells[-1])

    @cached_property
    def feature_of_cell(self) -> np.ndarray:
        """Feature index of each cell, or -1 for ``NODE_TOTAL_CELL``."""
        return (
            np.searchsorted(self.first_cells, np.arange(self.n_cells), side="right") - 1
        )

    @cached_property
    def lowest_of_cell(self) -> np.ndarray:
        """The first cell of each cell's feature."""
        return self.first_cells.take(self.feature_of_cell)

    @cached_property
    def column_of_cell(self) -> np.ndarray:
        sizes = [len(edges) + 1 for edges in self.cuts.values()] + [
            len(levels) for levels in self.levels.values()
        ]
        return np.r_[0, np.repeat(np.arange(len(sizes)), sizes)]

    def describe(self, cell: int) -> tuple[str, float, bool]:
        """Return a split's feature name, its threshold, and whether matching rows are at or below the threshold."""
        feature = self.feature_of_cell[cell]
        name = self.names[feature]
        if feature < len(self.cuts):
            return name, float(self.cuts[name][cell - self.first_cells[feature]]), True
        return name, 0.5, False

    def condition(self, cell: int) -> Column:
        """Build a predicate on the raw columns that is true for rows matching a split."""
        (name, threshold, is_numeric), column = (
            self.describe(cell),
            self.columns[self.column_of_cell[cell]],
        )
        return (
            col(column) <= threshold
            if is_numeric
            else col(column).eqNullSafe(name[len(column) + 1 :])
        )

    def cells(self, spark: SparkSession) -> Column:
        """Build an array of the row's cell index per column. Null and unseen levels map to ``NODE_TOTAL_CELL``."""
        bc_grid = broadcast_state(spark, self)

        @arrow_udf("array<int>")
        def bin_rows(*columns: pa.Array) -> pa.Array:
            grid = bc_grid.value
            n_numeric = len(bc_grid.value.cuts)
            numeric_cells = [
                offset + np.searchsorted(edges, values.to_numpy(zero_copy_only=False))
                for offset, edges, values in zip(
                    grid.first_cells, grid.cuts.values(), columns
                )
            ]
            level_indices = lookup_indicator_indices(grid.levels, columns[n_numeric:])
            categorical_cells = [
                np.where(
                    index < 0, NODE_TOTAL_CELL, grid.first_cells[n_numeric] + index
                )
                for index in level_indices
            ]
            return matrix_to_list_array(
                np.column_stack(numeric_cells + categorical_cells).astype(np.int32)
            )

        return bin_rows(*self.columns).alias("cells")

    def is_among(self, names: Sequence[str] | None) -> np.ndarray:
        """Return a boolean mask of the features in ``names``. ``None`` selects all features."""
        return (
            np.ones(len(self.names), bool)
            if names is None
            else np.isin(self.names, names)
        )

    def limited_to(self, names: Sequence[str] | None, cells: np.ndarray) -> np.ndarray:
        """Replace the cells of features not in ``names`` with ``NODE_TOTAL_CELL``."""
        is_selected = np.append(self.is_among(names), False).take(self.feature_of_cell)
        return np.where(
            is_selected, np.arange(self.n_cells, dtype=cells.dtype), NODE_TOTAL_CELL
        ).take(cells)

    def all_matches(self, cells: np.ndarray, split_cell: int) -> np.ndarray:
        """Return a boolean mask of the rows that match a split."""
        column_cells = np.ascontiguousarray(cells[:, self.column_of_cell[split_cell]])
        return (column_cells <= split_cell) & (
            column_cells >= int(self.lowest_of_cell[split_cell])
        )
