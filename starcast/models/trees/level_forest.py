"""A regression forest whose only features are the one-hot indicators of a single string column.

Each tree depends on its sample only through the row count and label sum per level (category). A single aggregation
therefore provides everything the forest needs, and each tree is fit from its own totals without rescanning the rows.
"""

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from starcast.models.trees.grove import Grove, row_sampling_hash
from starcast.models.trees.settings import ForestSettings
from starcast.operators.joins import join_dimension
from starcast.runtime import checkpoint, task_slots

# Labels are summed in fixed point (millionths) and leaf values as decimals. Both sums are exact, so the forest does
# not depend on the order in which partitions are aggregated.
FIXED_POINT_SCALE = 1e6
EXACT_DECIMAL_TYPE = "decimal(24, 12)"
TOTALS_SCHEMA = "tree bigint, levels array<string>, n array<double>, total array<double>, least double, most double"
LEAF_SCHEMA = "level string, value double, rest double, least double, most double"


def fit_by_level(
    train_df: DataFrame,
    key_col: str,
    label_col: str,
    factor_col: str,
    settings: ForestSettings,
) -> DataFrame:
    """Fit the forest and return it as a lookup table of ``prediction`` by ``factor_col``.

    The null row is the default for levels without their own row, including the first level, which has no indicator.
    The table is empty if there are no training rows.
    """
    groves = Grove.plant(settings)
    rows_df = train_df.select(
        col(factor_col).alias("level"),
        col(label_col).cast("double").alias("label"),
        row_sampling_hash(key_col),
    )
    # Range partitioning spreads a frequent level across many tasks while keeping each level in as few as possible.
    totals_df = rows_df.repartitionByRange("level", "draw").mapInArrow(
        lambda batches: _compute_sample_totals(batches, groves), TOTALS_SCHEMA
    )
    totals_by_tree = totals_df.repartition(
        task_slots(train_df.sparkSession), "tree"
    ).groupBy("tree")
    leaves_df = checkpoint(
        totals_by_tree.applyInArrow(
            lambda table: _compute_leaves(settings, table), LEAF_SCHEMA
        )
    )
    baseline = col("rest").cast(EXACT_DECIMAL_TYPE)
    value = col("value").cast(EXACT_DECIMAL_TYPE)
    n_trees, baseline_sum = (
        leaves_df.where(isnull("level"))
        .agg(F.count(baseline), F.sum(baseline).cast("double"))
        .first()
    )
    mean = try_divide(
        F.sum(value - baseline).cast("double") + lit(baseline_sum), lit(n_trees)
    )
    clipped_mean = when(
        mean.isNotNull(), least(greatest(mean, F.min("least")), F.max("most"))
    )
    return checkpoint(
        leaves_df.groupBy(col("level").alias(factor_col)).agg(
            clipped_mean.alias("prediction")
        )
    )


def predict_by_level(df: DataFrame, forest_df: DataFrame, factor_col: str) -> DataFrame:
    """Add a ``prediction`` column using a forest returned by ``fit_by_level``."""
    baseline = forest_df.where(isnull(factor_col)).first()
    prediction = coalesce("prediction", lit(baseline and baseline.prediction))
    return join_dimension(df, forest_df, factor_col).withColumn(
        "prediction", prediction
    )


def _compute_sample_totals(
    batches: Iterator[pa.RecordBatch], groves: Sequence[Grove]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per tree, holding its sample size and label sum for each level."""
    if not (all_batches := list(batches)):
        return
    levels = pa.Table.from_batches(all_batches)["level"].unique()
    codes_by_batch = [
        pc.index_in(batch["level"], levels).to_numpy() for batch in all_batches
    ]
    label_bounds = pc.min_max(pa.Table.from_batches(all_batches)["label"]).as_py()
    for grove in groves:
        counts, sums = np.zeros((2, grove.n_trees, len(levels)))
        for batch, codes in zip(all_batches, codes_by_batch):
            labels = np.rint(batch["label"].to_numpy() * FIXED_POINT_SCALE)
            for tree, sample_counts in enumerate(
                grove.times_drawn(batch["draw"].to_numpy())
            ):
                counts[tree] += np.bincount(codes, sample_counts, len(levels))
                sums[tree] += np.bincount(codes, sample_counts * labels, len(levels))
        levels_column = pa.repeat(
            pa.ListArray.from_arrays([0, len(levels)], levels)[0], grove.n_trees
        )
        bound_columns = [
            np.full(grove.n_trees, bound) for bound in label_bounds.values()
        ]
        columns = [
            grove.tree_salts.view(np.int64),
            levels_column,
            list(counts),
            list(sums),
            *bound_columns,
        ]
        yield pa.record_batch(
            columns, ["tree", "levels", "n", "total", "least", "most"]
        )


def _compute_leaves(settings: ForestSettings, totals: pa.Table) -> pa.Table:
    """Return one tree's ``value`` for each level it splits off, plus a null row with the mean of the ``rest``."""
    flat_levels = pc.list_flatten(totals["levels"])
    levels = flat_levels.unique().drop_null().sort()
    codes = pc.index_in(flat_levels, levels).fill_null(0).to_numpy()
    counts, sums = (
        np.bincount(codes, pc.list_flatten(totals[name]).to_numpy())
        for name in ("n", "total")
    )
    means, baseline = _fit_level_means(
        settings, totals["tree"][0].as_py() % 2**64, counts, sums / FIXED_POINT_SCALE
    )
    constants = {
        "rest": baseline,
        "least": pc.min(totals["least"]).as_py(),
        "most": pc.max(totals["most"]).as_py(),
    }
    leaf_columns = {
        "level": levels.take(pa.array([*means, None], pa.int64())),
        "value": pa.array([*means.values(), baseline], pa.float64()),
    }
    return pa.table(
        leaf_columns
        | {
            name: pa.array([value] * (len(means) + 1), pa.float64())
            for name, value in constants.items()
        }
    )


def _fit_level_means(
    settings: ForestSettings, seed: int, counts: np.ndarray, sums: np.ndarray
) -> tuple[dict[int, float], float | None]:
    """Fit one tree and return its predictions for the levels it splits off, and a baseline for all other levels.

    Level 0 has no indicator. Splitting on an indicator moves that level into its own leaf, so the tree is a chain.
    Growth stops when none of a node's randomly sampled candidates gives a valid split.
    """
    rng = np.random.default_rng(seed)
    n_indicators = len(counts) - 1
    means, n, total = {}, counts.sum(), sums.sum()
    for _ in islice(count(), settings.max_depth):
        gains = {
            level: (sums[level] - counts[level] * total / n) ** 2
            / (counts[level] * (n - counts[level]))
            for level in 1
            + rng.choice(
                n_indicators, settings.candidate_count(n_indicators), replace=False
            )
            if settings.min_leaf <= counts[level] <= n - settings.min_leaf
            and level not in means
        }
        if n < settings.min_split or not gains:
            break
        level = max(gains, key=gains.get)
        means[level], n, total = (
            sums[level] / counts[level],
            n - counts[level],
            total - sums[level],
        )
    return means, total / n if n else None
