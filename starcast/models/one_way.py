"""Least squares regression on one dummy-encoded string column of any cardinality.

The solution follows from the group means, so it needs one group-by aggregation and no design matrix.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from starcast.functions.significance import p_value
from starcast.models.least_squares import INTERCEPT, TERM_SCHEMA
from starcast.operators.metrics import safe_divide
from starcast.runtime import checkpoint, create_local_df


def _double_or_null(value: float) -> Column:
    return lit(None if math.isnan(value) else float(value)).cast("double")


def fit_one_way_regression(df: DataFrame, label_col: str, factor_col: str) -> DataFrame:
    """Fit the model and return one ``TERM_SCHEMA`` row per level, with ``n``, ``r_squared`` and ``f_statistic``.

    The first level in sort order is the baseline: its mean is the intercept, and other estimates are relative to it.
    """
    size, mean = col("size"), col("mean")
    level_stats_df = checkpoint(
        df.groupBy(factor_col).agg(
            count("*").alias("size"),
            avg(label_col).alias("mean"),
            (var_pop(label_col) * count("*")).alias("squares"),
        )
    )
    n, n_levels, grand_mean, ss_within, baseline = level_stats_df.agg(
        F.sum(size),
        count("*"),
        F.sum(size * mean) / F.sum(size),
        F.sum("squares"),
        F.min(struct(factor_col, size, mean)),
    ).first()
    if not n_levels:
        return create_local_df(
            df.sparkSession,
            [],
            f"{TERM_SCHEMA}, n bigint, r_squared double, f_statistic double",
        )
    ss_between = level_stats_df.agg(F.sum(size * F.pow(mean - grand_mean, 2))).first()[
        0
    ]
    residual_variance = safe_divide(ss_within, n - n_levels)

    is_baseline = col(factor_col) == baseline[factor_col]
    inverse_sizes = 1 / baseline["size"] + when(is_baseline, 0).otherwise(1 / size)
    estimates_df = level_stats_df.select(
        when(is_baseline, INTERCEPT)
        .otherwise(concat(lit(f"{factor_col}="), factor_col))
        .alias("term"),
        when(is_baseline, mean).otherwise(mean - baseline["mean"]).alias("estimate"),
        sqrt(_double_or_null(residual_variance) * inverse_sizes).alias("std_error"),
    )
    return estimates_df.withColumn(
        "t_value", try_divide("estimate", "std_error")
    ).select(
        "*",
        p_value("t_value", n - n_levels).alias("p_value"),
        lit(n).cast("bigint").alias("n"),
        _double_or_null(safe_divide(ss_between, ss_between + ss_within)).alias(
            "r_squared"
        ),
        _double_or_null(
            safe_divide(safe_divide(ss_between, n_levels - 1), residual_variance)
        ).alias("f_statistic"),
    )
