"""Approximate aggregations using mergeable sketches: a single pass, with fixed-size state per group and task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from starcast.operators.quantiles import QUARTILES

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The frequent-items sketch has a maximum error of 3.5 / n_counters, as a fraction of the group total.
FREQUENT_SKETCH_ERROR = 3.5


def approximate_quartiles(
    df: DataFrame, group_col: str, value_col: str, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate each group's quartiles to a relative ``rank_error``, with exact ``n``, ``lowest`` and ``highest``."""
    quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(group_col).agg(
        count(value_col).alias("n"),
        F.min(value_col).alias("lowest"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max(value_col).alias("highest"),
    )


def approximate_distinct_counts(
    df: DataFrame, scope_col: str, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact ``n_occurrences`` and estimated ``approx_distinct`` per group, for each scope and an "all" rollup.

    The rollup merges the per-scope sketches, so each row is hashed only once.
    """
    sketches = df.groupBy(scope_col, *group_cols).agg(
        count(value_col).alias("n"),
        hll_sketch_agg(value_col, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    exploded = sketches.withColumn(
        "scope", explode(array(col(scope_col).cast("string"), lit("all")))
    )
    return exploded.groupBy("scope", *group_cols).agg(
        F.sum("n").alias("n_occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def find_frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_support: float, max_error: float
) -> DataFrame:
    """Find all values making up at least ``min_support`` of their group, with ``approx_count`` and the exact ``total``.

    Count error is at most ``max_error`` of the group total, so no value below ``min_support - 2 * max_error`` is reported.
    """
    max_items = math.ceil(1 / (min_support - 2 * max_error))
    n_counters = max(max_items, math.ceil(FREQUENT_SKETCH_ERROR / max_error))
    sketch = call_function(
        "approx_top_k", col(value_col), lit(max_items), lit(n_counters)
    )
    candidates = df.groupBy(group_col).agg(
        count(value_col).alias("total"), sketch.alias("top")
    )
    return candidates.select(
        group_col, inline("top").alias(value_col, "approx_count"), "total"
    ).where(col("approx_count") >= (min_support - max_error) * col("total"))
