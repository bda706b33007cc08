"""Parallel record reader for CSV files with multi-line quoted fields.

Spark's multi-line reader assigns a whole file to one task, because a split cannot tell whether it starts inside
quotes. This module reads the files as plain text, which is splittable. Each split tracks opening and closing quotes
for both possible initial quote states, and a prefix scan over the preceding splits determines the actual state.
Only the lines of multi-line records are then shuffled for reassembly.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    every,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.operators.joins import broadcast_if_small
from starcast.runtime import materialise

# An opening quote is only recognised at the start of a field, so a stray quote elsewhere cannot corrupt other records.
CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
CLOSED_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"
# A split starts either outside or inside quotes. Each line's counts and flags are computed for both states.
QUOTE_STATES = ("outside", "inside")
LINE_SCHEMA = "line_no bigint, " + ", ".join(
    f"records_{state} bigint, continues_{state} boolean, is_open_{state} boolean"
    for state in QUOTE_STATES
)
# Cap the record size, since an unclosed quote would turn the rest of the file into a single record.
MOST_RECORD_BYTES = 64 << 20


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or directory and return its data records and distinct headers.

    Each record has its ``file``, a 1-based ``record_no`` within that file, its ``first_line`` number, and a ``layout``
    hash of its ``header``. Records end in LF or CRLF, and blank lines between them are skipped. ``reason`` is set for
    malformed records. A record larger than ``MOST_RECORD_BYTES`` is malformed and is returned as one row per line.
    """
    lines = materialise(_read_lines(spark, path))
    splits = materialise(_splits(lines))

    def select_by_state(prefix: str) -> Column:
        return when(col("starts_inside"), col(f"{prefix}_inside")).otherwise(
            col(f"{prefix}_outside")
        )

    numbered_lines = lines.join(
        broadcast_if_small(splits.drop("header")), ["file", "split"]
    ).select(
        "file",
        "layout",
        (col("records_before") + select_by_state("records") - 1).alias("record_no"),
        (col("lines_before") + col("line_no")).alias("first_line"),
        col("line").alias("record"),
        "size",
        select_by_state("is_open").alias("is_open"),
        (select_by_state("continues") | select_by_state("is_open")).alias("is_part"),
    )
    single_line_df = numbered_lines.where(~col("is_part") & ~_is_blank("record"))
    records = single_line_df.unionByName(
        _merge_multiline_records(numbered_lines.where("is_part")),
        allowMissingColumns=True,
    ).where("record_no > 0")
    text = left("record", length("record") - col("record").endswith("\r").cast("int"))
    headers = splits.select("layout", "header").dropna().distinct()
    return (
        records.select(
            "file", "layout", "record_no", "first_line", text.alias("record"), "reason"
        ),
        headers,
    )


def _is_blank(col_name: str) -> Column:
    return col(col_name).isin("", "\r")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file``, its ``split`` offset and the ``LINE_SCHEMA`` columns within that split."""
    text = spark.read.text(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path), lineSep="\n")
    lines = text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    line = col("line")
    counts_udf = arrow_udf(_compute_running_counts, LINE_SCHEMA).asNondeterministic()
    opens_quote = line.contains('"') & ~line.rlike(CLOSED_LINE_PATTERN)
    stays_open = ~line.contains('"') | ~concat(lit('"'), line).rlike(
        CLOSED_LINE_PATTERN
    )
    lines = lines.withColumn(
        "counts",
        counts_udf(
            xxhash64("file", "split"), _is_blank("line"), opens_quote, stays_open
        ),
    )
    header = when(
        (col("split") == 0) & (col("counts.records_outside") == 1) & ~_is_blank("line"),
        line,
    )
    return lines.select(
        "file",
        "split",
        "line",
        "counts.*",
        octet_length(line).alias("size"),
        header.alias("header"),
    )


def _compute_running_counts(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Compute the running counts and quote flags of ``LINE_SCHEMA`` within each split.

    ``opens_quote`` and ``stays_open`` indicate whether a line ends inside quotes when it starts outside or inside
    them, respectively.
    """
    current_split = None
    for columns in batches:
        splits, is_blank, opens_quote, stays_open = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        split_results = []
        for start, end in pairwise(
            [0, *(1 + np.flatnonzero(splits[1:] != splits[:-1])), len(splits)]
        ):
            if splits[start] != current_split:
                current_split = splits[start]
                n_lines = 0
                n_records = 0
                was_open = np.array([[False], [True]])
            is_open = _ends_inside_quotes(
                was_open, opens_quote[start:end], stays_open[start:end]
            )
            is_continuation = np.hstack([was_open, is_open[:, :-1]])
            record_counts = n_records + np.cumsum(
                ~is_continuation & ~is_blank[start:end], axis=1
            )
            state_arrays = (
                array[state]
                for state in range(len(QUOTE_STATES))
                for array in (record_counts, is_continuation, is_open)
            )
            split_results.append(
                [n_lines + np.arange(1, end - start + 1), *state_arrays]
            )
            n_lines = n_lines + end - start
            n_records = record_counts[:, -1:]
            was_open = is_open[:, -1:]
        yield pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*split_results))), LINE_SCHEMA.split()[::2]
        )


def _ends_inside_quotes(
    was_open: np.ndarray, opens_quote: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside quotes, using the parity of state toggles since the last reset.

    A line resets the state if it ends in the same quote state regardless of how it starts.
    """
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
    )
    return (
        np.where(last_reset < 0, was_open, (opens_quote ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )


def _splits(lines: DataFrame) -> DataFrame:
    """Compute each split's line and record offsets, and derive ``starts_inside`` as in ``_ends_inside_quotes``."""
    splits = lines.groupBy("file", "split").agg(
        F.max("line_no").alias("n_lines"),
        *[
            F.max(f"records_{state}").alias(f"records_{state}")
            for state in QUOTE_STATES
        ],
        *[max_by(f"is_open_{state}", "line_no").alias(state) for state in QUOTE_STATES],
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggles = (col("outside") & ~col("inside")).cast("int")
    reset_offset = when(
        col("outside") == col("inside"),
        col("outside").cast("int") + F.sum(toggles).over(file_window),
    )
    parity = zeroifnull(
        last("settled", ignorenulls=True).over(preceding_window)
    ) + zeroifnull(F.sum(toggles).over(preceding_window))
    split_states = splits.withColumn("settled", reset_offset).withColumn(
        "starts_inside", parity % 2 == 1
    )
    n_records = when(col("starts_inside"), col("records_inside")).otherwise(
        col("records_outside")
    )
    split_offsets = split_states.select(
        "file",
        "split",
        "starts_inside",
        zeroifnull(F.sum("n_lines").over(preceding_window)).alias("lines_before"),
        zeroifnull(F.sum(n_records).over(preceding_window)).alias("records_before"),
    )
    headers = (
        lines.dropna(subset="header")
        .groupBy("file")
        .agg(min_by("header", "line_no").alias("header"))
    )
    return split_offsets.join(headers.withColumn("layout", xxhash64("header")), "file")


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Concatenate each record's lines into one row. Sizes are checked first so no task collects an oversized record."""
    record_keys = ["file", "layout", "record_no"]
    sizes = fragments.groupBy(*record_keys).agg(F.sum(col("size") + 1).alias("size"))
    oversized_df = materialise(
        sizes.where(col("size") > MOST_RECORD_BYTES).select(*record_keys)
    )
    lines = sort_array(collect_list(struct("first_line", "record")))
    merged_df = (
        fragments.join(broadcast_if_small(oversized_df), record_keys, "left_anti")
        .groupBy(*record_keys)
        .agg(
            F.min("first_line").alias("first_line"),
            array_join(lines["record"], "\n").alias("record"),
            when(every("is_open"), "unclosed quote").alias("reason"),
        )
    )
    if oversized_df.isEmpty():
        return merged_df
    rejected_df = fragments.join(
        broadcast_if_small(oversized_df), record_keys, "left_semi"
    ).withColumn("reason", lit("record too long"))
    return merged_df.unionByName(rejected_df.select(*merged_df.columns))
