"""Frequency tables, crosstabs and grid aggregations."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from starcast.functions.missing import is_present
from starcast.operators.ordering import with_running_totals


def value_counts(
    df: DataFrame, columns: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Return the count ``n`` of each non-null value in several columns of the same type, in one scan."""
    unpivoted = df.select(*columns).unpivot([], list(columns), name_col, value_col)
    return (
        unpivoted.where(isnotnull(value_col))
        .groupBy(name_col, value_col)
        .agg(count("*").alias("n"))
    )


def rank_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and rank of each string column's non-missing values. Ties are broken by value."""
    counts = value_counts(df, columns, "field", "value").where(is_present("value"))
    ranked = with_running_totals(
        counts, "field", [desc("n"), "value"], {"values": lit(1), "rows": col("n")}
    )
    share = col("n") / col("total_rows")
    return ranked.select(
        "field",
        "value",
        "n",
        share.alias("share"),
        col("running_values").alias("rank_no"),
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank_no``. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= k)


def build_crosstab(
    df: DataFrame, grid: DataFrame, row_keys: Sequence[str], share_col: str
) -> DataFrame:
    """Count the records in each cell of ``grid``, including empty cells, with each count's share of its row total."""
    counts = df.groupBy(*grid.columns).agg(count("*").alias("n"))
    crosstab = grid.join(counts, grid.columns, "left").fillna({"n": 0})
    return crosstab.withColumn(
        share_col, try_divide("n", F.sum("n").over(Window.partitionBy(*row_keys)))
    )


def aggregate_ratings_by_grid_cell(
    businesses: DataFrame, cell_degrees: float
) -> DataFrame:
    """Compute the business count and mean star rating for each non-empty latitude/longitude grid cell."""
    geolocated = businesses.where(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    return geolocated.groupBy(
        floor(col("latitude") / cell_degrees).alias("lat_cell"),
        floor(col("longitude") / cell_degrees).alias("lon_cell"),
    ).agg(count("*").alias("n"), avg("stars").alias("mean_stars"))


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, with each table's name in a leading ``label_col``. Missing columns are null."""
    labelled = [
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
