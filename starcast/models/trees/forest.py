"""Fitted forests, stored as a distributed table of tree fragments."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import Grove, row_sampling_hash
from starcast.models.trees.nodes import Nodes
from starcast.models.trees.scoring import (
    UNPERMUTED,
    Ballot,
    compute_votes,
    estimate_traversals_per_tree,
)
from starcast.models.trees.settings import ForestSettings
from starcast.operators.encoding import collect_levels
from starcast.operators.metrics import safe_divide
from starcast.operators.summaries import aggregate_batches
from starcast.runtime import create_local_df, broadcast_state, task_slots
from starcast.sources.outputs import OutputFolder

# Repartition inputs with fewer rows per task slot than this: scoring costs far more than Spark infers from row size.
MIN_ROWS_IN_PLACE = 100_000


def encode_rows(
    df: DataFrame,
    grid: FeatureGrid,
    key: str,
    keep: Sequence[str],
    *extra_columns: Column,
) -> DataFrame:
    """Encode rows as tree input: ``cells``, ``draw``, ``fold`` and a ``row`` struct of the key and ``keep`` columns."""
    row_struct = struct(*dict.fromkeys([key, *keep]))
    fold = col("fold") if "fold" in df.columns else lit(0)
    return df.select(
        row_struct.alias("row"),
        grid.cells(df.sparkSession),
        row_sampling_hash(key),
        fold.alias("fold"),
        *extra_columns,
    )


@dataclass(frozen=True)
class Forests:
    """One forest per ``settings`` entry, sharing a grid and trained on ``n_rows`` rows in groves of ``grove_size``."""

    settings: Sequence[ForestSettings]
    grid: FeatureGrid
    classes: Sequence[float] | None
    pieces: DataFrame
    n_rows: int
    grove_size: int

    @property
    def n_responses(self) -> int:
        return max(len(self.classes or ()), 1)

    @property
    def groves(self) -> list[Grove]:
        return Grove.plant(*self.settings, size=self.grove_size)

    def importances(self) -> list[dict[str, float]]:
        """Return each feature's fraction of the total split gain, per forest. All are 0 if no tree has a split."""
        bc_feature_of_cell = broadcast_state(
            self.pieces.sparkSession, self.grid.feature_of_cell
        )
        forest_ids = [grove.forest for grove in self.groves]
        n_responses = self.n_responses
        shape = len(self.settings), len(self.grid.names)

        def sum_gains(batch: pa.RecordBatch) -> np.ndarray:
            batch_gains = np.zeros(shape)
            for row in batch.to_pylist():
                nodes = Nodes.from_bytes(row["structure"], row["sums"])
                is_split = nodes.split_cell > NODE_TOTAL_CELL
                features = bc_feature_of_cell.value[nodes.split_cell[is_split]]
                gains = nodes.gains(n_responses)[is_split]
                batch_gains[forest_ids[row["grove"]]] += np.bincount(
                    features, gains, shape[1]
                )
            return batch_gains

        totals = (
            aggregate_batches(self.pieces, sum_gains, np.add)
            if self.n_rows
            else np.zeros(shape)
        )
        fractions = np.nan_to_num(
            safe_divide(totals, totals.sum(axis=1, keepdims=True))
        )
        return [
            dict(zip(self.grid.names, forest_fractions))
            for forest_fractions in fractions.tolist()
        ]

    def predict(
        self, df: DataFrame, key: str, keep: Sequence[str], out_of_bag: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns plus ``forest``, ``prediction`` and ``n_trees``. ``key`` must be unique.

        The prediction is the average of the leaf means, or the class with the highest mean probability. With
        ``out_of_bag``, only trees not trained on a row vote on it. A forest with a held-out fold scores only that fold.
        """
        encoded_df = encode_rows(df, self.grid, key, keep)
        n_rows = df.count()
        n_slots = task_slots(df.sparkSession)
        encoded_df = (
            encoded_df.repartition(n_slots)
            if n_rows < n_slots * MIN_ROWS_IN_PLACE
            else encoded_df
        )
        votes_df = self.votes(encoded_df, n_rows, out_of_bag)
        output_columns = self.prediction().alias("prediction"), col("vote0").cast(
            "int"
        ).alias("n_trees")
        return votes_df.select(
            *[f"row.{name}" for name in keep], "forest", *output_columns
        )

    def votes(
        self, encoded_df: DataFrame, n_rows: int, out_of_bag: bool = False
    ) -> DataFrame:
        """Run ``compute_votes`` on roughly ``n_rows`` rows from ``encode_rows``, which may include ``donor`` cells."""
        vote_spec = Ballot(self.n_responses, out_of_bag)
        if self.n_rows:
            n_buckets = math.ceil(
                max(n_rows, 1)
                * estimate_traversals_per_tree(encoded_df.columns)
                / self.n_rows
            )
            return compute_votes(
                encoded_df, self.pieces, vote_spec, self.grid, self.groves, n_buckets
            )
        folds = lit([settings.held_out_fold for settings in self.settings]).cast(
            "array<int>"
        )
        eligible_df = encoded_df.select(
            "*", posexplode(folds).alias("forest", "held_out")
        ).where("nvl(held_out = fold, true)")
        zero_votes = [lit(0.0).alias(name) for name in vote_spec.columns]
        return eligible_df.select(
            "row", "forest", lit(UNPERMUTED).alias("feature"), *zero_votes
        )

    def prediction(self) -> Column:
        """Build the prediction expression over the ``votes`` columns. It is null if no tree voted."""
        n_trees, *sums = [col(f"vote{index}") for index in range(1 + self.n_responses)]
        if self.classes is None:
            return try_divide(sums[0], n_trees)
        argmax = array_position(array(sums), array_max(array(sums))).cast("int")
        return when(
            n_trees > 0,
            try_element_at(lit(list(self.classes)).cast("array<double>"), argmax),
        )

    def save(self, outputs: OutputFolder, name: str) -> None:
        levels = [
            (column, level)
            for column, values in self.grid.levels.items()
            for level in values
        ]
        outputs.write_table(
            f"{name}_levels",
            create_local_df(outputs.spark, levels, "column_name string, level string"),
        )
        outputs.write_table(
            name,
            self.pieces,
            settings=[asdict(settings) for settings in self.settings],
            cuts={column: edges.tolist() for column, edges in self.grid.cuts.items()},
            categorical=list(self.grid.levels),
            classes=self.classes,
            n_rows=self.n_rows,
            grove_size=self.grove_size,
        )

    @classmethod
    def load(cls, outputs: OutputFolder, name: str) -> "Forests":
        metadata = outputs.manifest(name)
        if "grove_size" not in metadata:
            raise ValueError(
                f"The forest {name} was saved in an older format; fit it again."
            )
        bin_edges = {
            column: np.array(values) for column, values in metadata["cuts"].items()
        }
        grid = FeatureGrid(
            bin_edges,
            collect_levels(
                outputs.read_table(f"{name}_levels"), metadata["categorical"]
            ),
        )
        settings = [ForestSettings(**fields) for fields in metadata["settings"]]
        return cls(
            settings,
            grid,
            metadata["classes"],
            outputs.read_table(name),
            metadata["n_rows"],
            metadata["grove_size"],
        )
