"""Group-based imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct

from starcast.operators.joins import join_dimension


def fill_from_group(
    df: DataFrame,
    column: str,
    group_col: str,
    order_by: Sequence[Column | str],
    default: str,
) -> DataFrame:
    """Fill nulls in ``column`` with the group's first non-null value by ``order_by``, falling back to ``default``.

    Uses a partial aggregate and a skew-safe join, because a window would send a whole group to one task.
    """
    non_null = df.dropna(subset=[column, group_col])
    fill_values = non_null.groupBy(group_col).agg(
        min_by(column, struct(*order_by)).alias("_donor")
    )
    return (
        join_dimension(df, fill_values, group_col)
        .withColumn(column, coalesce(column, "_donor", lit(default)))
        .drop("_donor")
    )
