"""Exact order statistics, computed without collecting a group's values into one task or the driver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    lit,
    posexplode,
    when,
)

from starcast.operators.ordering import BUCKET_COL, with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from flagging a value exactly on a Tukey fence as an outlier.
FENCE_TOLERANCE = 1e-9
SEARCH_BINS = 1024


def _value_at_rank(rank: Column, value_col: str) -> Column:
    """Return an aggregate expression for the value at a 1-based rank, counting duplicates."""
    return F.max(
        when(
            (col("running_n") - col("n") < rank) & (rank <= col("running_n")),
            col(value_col),
        )
    )


def _interpolate_quantile(probability: float, value_col: str) -> Column:
    position = 1 + (col("total_n") - 1) * probability
    lower = _value_at_rank(floor(position), value_col)
    upper = _value_at_rank(ceil(position), value_col)
    return lower + F.max(position - floor(position)) * (upper - lower)


def compute_boxplot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``n``, interpolated quartiles, 1.5 IQR whiskers and ``n_outliers`` for each group.

    Rows are first aggregated to value counts, and the distinct values are ranked across many tasks. Nulls are ignored.
    """
    counts = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("n"))
    )
    ranked = with_running_totals(counts, group_col, [value_col], {"n": col("n")})
    quartiles = ranked.groupBy(group_col).agg(
        collect_set(BUCKET_COL).alias(BUCKET_COL),
        *[
            _interpolate_quantile(p, value_col).alias(name)
            for name, p in QUARTILES.items()
        ]
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    is_inlier = col(value_col).between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    stats = (
        ranked.select(group_col, BUCKET_COL, value_col, "n")
        .join(
            quartiles.withColumn(BUCKET_COL, explode(BUCKET_COL)),
            [group_col, BUCKET_COL],
        )
        .groupBy(group_col, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )
    return stats.select(
        group_col, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, np.ndarray]:
    """Compute the inclusive upper edges of at most ``max_bins`` bins per numeric column, omitting the last bin's edge.

    Edges are derived from value counts, which can be merged in any order and are ranked across many tasks. With at most
    ``max_bins`` distinct values, each gets its own bin. Otherwise a value is binned by the mean of its relative ranks
    among the rows and among the distinct values, so a dominant value still leaves half of the bins for the others. Only
    ranks are used, so bin assignment is invariant to shifting or scaling a column. Null and NaN are ignored.
    """
    if not columns:
        return {}
    values = df.select(
        posexplode(array(*columns).cast("array<double>")).alias("position", "value")
    ).dropna()
    counts = values.groupBy("position", "value").agg(F.count("*").alias("n"))
    ranked = with_running_totals(
        counts, "position", ["value"], {"n": col("n"), "values": lit(1)}
    )

    def count_full_bins(n_rows: Column, n_values: Column) -> Column:
        return floor(
            (
                n_rows * max_bins / col("total_n")
                + n_values * max_bins / col("total_values")
            )
            / 2
        )

    n_rows = col("running_n")
    n_values = col("running_values")
    fills_bin = count_full_bins(n_rows, n_values) > count_full_bins(
        n_rows - col("n"), n_values - 1
    )
    is_edge = (fills_bin | (col("total_values") <= max_bins)) & (
        n_values < col("total_values")
    )
    positions, edges = (
        column.to_numpy()
        for column in ranked.where(is_edge).select("position", "value").toArrow()
    )
    return {
        column: np.sort(edges[positions == position])
        for position, column in enumerate(columns)
    }


def exact_median(
    df: DataFrame, value: Column, initial_range: tuple[float, float]
) -> float | None:
    """Compute the exact median of a finite-valued column, averaging the two middle values if the row count is even.

    Each pass builds a fixed-size histogram, and the next searches only the bin containing the median. The search starts
    with ``initial_range``: a good estimate saves passes, and a wrong one costs only one extra pass.
    """
    low, high = initial_range
    while True:
        in_range_bin = (
            floor((value - low) / (high - low) * SEARCH_BINS) if high > low else lit(0)
        )
        bin_index = (
            when(value < low, -1)
            .when(value > high, SEARCH_BINS + 1)
            .otherwise(in_range_bin)
        )
        histogram = sorted(
            df.groupBy(bin_index.alias("slot"))
            .agg(F.count("*"), F.min(value), F.max(value))
            .collect()
        )
        total = sum(count for _, count, _, _ in histogram)
        if total == 0:
            return None
        median_bounds = [
            _narrow_to_rank(histogram, rank)
            for rank in ((total + 1) // 2, total // 2 + 1)
        ]
        if all(lower == upper for lower, upper in median_bounds):
            return (median_bounds[0][0] + median_bounds[1][0]) / 2
        low = median_bounds[0][0]
        high = median_bounds[1][1]


def _narrow_to_rank(histogram: list, rank: int) -> tuple[float, float]:
    """Return the tightest bounds the histogram gives for the value at a 1-based rank."""
    for _, count, bin_min, bin_max in histogram:
        if rank <= count:
            return (bin_max if rank == count else bin_min), (
                bin_min if rank == 1 else bin_max
            )
        rank -= count
    raise ValueError("The rank lies beyond the values.")
