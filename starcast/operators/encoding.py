"""Feature encodings that are fitted on training data and applied unchanged to other data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    stddev_samp,
    when,
)

from starcast.operators.ordering import with_running_totals
from starcast.runtime import collect_parameters, create_local_df


@dataclass(frozen=True)
class Scaling:
    """Z-score standardisation using the mean and sample standard deviation of the training data."""

    mean: float | None
    deviation: float | None

    @classmethod
    def fit(cls, train_df: DataFrame, value: Column | str) -> "Scaling":
        return cls(*train_df.agg(avg(value), stddev_samp(value)).first())

    def apply(self, value: Column) -> Column:
        """Return the z-score, or 0 if the value is null or the training data had no variance."""
        return (
            coalesce((value - self.mean) / self.deviation, lit(0.0))
            if self.deviation
            else lit(0.0)
        )


def unpivot_levels(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot string columns into rows of ``column_name`` and ``level``, dropping nulls."""
    return df.unpivot(list(keys), list(columns), "column_name", "level").where(
        isnotnull("level")
    )


def index_levels(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index the levels of string columns in code point order. Scales to high-cardinality columns.

    ``level_code`` is the index within a column and ``indicator_no`` the index across all columns. ``contrast_no`` is
    like ``indicator_no`` but skips each column's first level, as required for a regression with an intercept.
    """
    levels = unpivot_levels(train_df, [], columns).distinct()
    indexed = with_running_totals(levels, "column_name", ["level"], {"levels": lit(1)})
    offsets, offset = [], 0
    for column_index, (name, count) in enumerate(
        sorted(indexed.groupBy("column_name").count().collect())
    ):
        offsets.append((name, offset, offset - column_index - 1))
        offset += count
    offsets_df = create_local_df(
        train_df.sparkSession,
        offsets,
        "column_name string, indicator_shift int, contrast_shift int",
    )
    code = col("running_levels").cast("int")
    return indexed.join(broadcast(offsets_df), "column_name").select(
        "column_name",
        "level",
        code.alias("level_code"),
        (code + col("indicator_shift")).alias("indicator_no"),
        when(code > 1, code + col("contrast_shift")).alias("contrast_no"),
    )


def collect_model_levels(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each string column's levels in code point order, for a model with one parameter per level."""
    return (
        collect_levels(unpivot_levels(train_df, [], columns).distinct(), columns)
        if columns
        else {}
    )


def collect_levels(
    distinct_levels: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect rows of ``column_name`` and ``level`` into a sorted list of levels per column."""
    levels = {name: [] for name in columns}
    for name, level in sorted(collect_parameters(distinct_levels, "levels")):
        levels[name].append(level)
    return levels


def indicator_names(levels: Mapping[str, Sequence[str]]) -> list[str]:
    return [f"{name}={level}" for name, values in levels.items() for level in values]


def lookup_indicator_indices(
    levels: Mapping[str, Sequence[str]], columns: Sequence[pa.Array]
) -> list[np.ndarray]:
    """Map each column's values to indices into ``indicator_names``, or -1 if null or unseen. Runs on executors."""
    indices, offset = [], 0
    for known_levels, values in zip(levels.values(), columns, strict=True):
        codes = pc.index_in(values, pa.array(known_levels, values.type))
        indices.append(pc.add(codes, offset).fill_null(-1).to_numpy())
        offset += len(known_levels)
    return indices


def build_indicator_columns(
    levels: Mapping[str, Sequence[str]], drop_first: bool = False
) -> dict[str, Column]:
    """Build one-hot boolean columns named ``column=level``. All are false for null and unseen values."""
    return {
        f"{name}={level}": col(name).eqNullSafe(level)
        for name, values in levels.items()
        for level in (values[1:] if drop_first else values)
    }
