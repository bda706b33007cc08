"""Data profiling: missing values, uninformative columns and duplicate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from starcast.functions.missing import all_present, is_present

MAX_MISSING_FRACTION = 0.5


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and null and empty counts, in one scan. NaN counts as null."""
    null_exprs, empty_exprs = [], []
    for name, data_type in df.dtypes:
        quoted = _quote_identifier(name)
        null_exprs.append(
            f"count_if({quoted} IS NULL OR {f'isnan({quoted})' if data_type in ('double', 'float') else 'false'})"
        )
        empty_exprs.append(
            f"count_if({quoted} = '')" if data_type == "string" else "0L"
        )
    names, types = zip(*df.dtypes)
    stats = arrays_zip(
        lit(list(names)).alias("column_name"),
        sequence(lit(1), lit(len(names))).alias("column_no"),
        lit(list(types)).alias("data_type"),
        expr(f"array({', '.join(null_exprs)})").alias("n_null"),
        expr(f"array({', '.join(empty_exprs)})").alias("n_empty"),
    )
    profile = df.agg(count("*").alias("n_rows"), stats.alias("figures")).select(
        "n_rows", inline("figures")
    )
    missing_fraction = try_divide(col("n_null") + col("n_empty"), "n_rows").alias(
        "missing_share"
    )
    return profile.select(
        "column_name",
        "column_no",
        "data_type",
        "n_rows",
        "n_null",
        "n_empty",
        missing_fraction,
    )


@dataclass(frozen=True)
class ColumnScreeningResult:
    """Feature screening result for one column. ``verdict`` is "keep", "mostly_missing" or "single_valued"."""

    name: str
    n_missing: int
    n_levels: int
    n_levels_complete: int
    n_complete: int
    verdict: str


def screen_columns(
    df: DataFrame,
    columns: Sequence[str],
    max_missing_fraction: float = MAX_MISSING_FRACTION,
) -> list[ColumnScreeningResult]:
    """Flag string columns that are mostly missing or constant across the complete rows.

    A row is complete if it has a value in every column that is not mostly missing.
    """
    profile = profile_columns(df.select(*columns)).collect()
    missing_counts = {row.column_name: row.n_null + row.n_empty for row in profile}
    n_rows = profile[0].n_rows
    usable_cols = [
        name
        for name in columns
        if missing_counts[name] <= max_missing_fraction * n_rows
    ]
    row_values = df.select(
        all_present(usable_cols).alias("complete"), array(*columns).alias("cells")
    )
    level_stats = (
        row_values.select("complete", posexplode("cells").alias("position", "level"))
        .where(is_present("level"))
        .groupBy("position", "level")
        .agg(count_if("complete").alias("n_complete"))
        .groupBy("position")
        .agg(count("*"), count_if(col("n_complete") > 0), F.sum("n_complete"))
    )
    stats_by_column = {
        columns[position]: counts for position, *counts in level_stats.collect()
    }
    n_complete = (
        stats_by_column.get(usable_cols[0], (0, 0, 0))[2] if usable_cols else n_rows
    )
    results = []
    for name in columns:
        n_levels, n_levels_complete, _ = stats_by_column.get(name, (0, 0, 0))
        verdict = (
            "mostly_missing"
            if name not in usable_cols
            else "keep" if n_levels_complete > 1 else "single_valued"
        )
        results.append(
            ColumnScreeningResult(
                name,
                missing_counts[name],
                n_levels,
                n_levels_complete,
                n_complete,
                verdict,
            )
        )
    return results


def apply_screening(
    df: DataFrame, results: Sequence[ColumnScreeningResult]
) -> DataFrame:
    """Keep the complete rows and drop the columns that failed screening."""
    is_complete = all_present(
        result.name for result in results if result.verdict != "mostly_missing"
    )
    return df.where(is_complete).drop(
        *[result.name for result in results if result.verdict != "keep"]
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*keys).count().where(col("count") > 1)


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a loaded table with its source. NaN counts as null.

    ``control_sum`` is the sum of string lengths, absolute values of finite numbers, or dates as days since 1970.
    """
    value_structs = []
    for name, data_type in df.dtypes:
        column = col(_quote_identifier(name))
        if data_type == "string":
            amount = length(column)
        elif data_type == "date":
            amount = unix_date(column)
        else:
            # Adding zero normalises -0.0 to 0.0.
            column, abs_value = when(~isnan(column), column + 0), F.abs(
                column.cast("double")
            )
            amount = when(abs_value < float("inf"), abs_value)
        value_structs.append(
            struct(
                column.cast("string").alias("value"),
                amount.cast("double").alias("amount"),
            )
        )
    grouped = df.select(
        posexplode(array(value_structs)).alias("position", "cell")
    ).groupBy("position", "cell.value")
    counts = grouped.agg(count("*").alias("n"), F.sum("cell.amount").alias("amount"))
    # Pad with zero-count rows so that every column appears in the result even if the table is empty.
    padding = df.sparkSession.range(len(value_structs)).selectExpr(
        "int(id) AS position", "0L AS n", "0D AS amount"
    )
    totals = (
        counts.unionByName(padding, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(isnull("value"), col("n"))).alias("n_null"),
            count("value").alias("n_distinct"),
            F.sum("amount").alias("control_sum"),
        )
    )
    names, types = (lit(list(labels))[col("position")] for labels in zip(*df.dtypes))
    return totals.select(
        names.alias("column_name"), types.alias("data_type"), *totals.columns[1:]
    )
