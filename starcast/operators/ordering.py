"""Row numbers and running totals over tables too large for one task to sort.

Rows are range-partitioned into buckets by the sort key. A window function runs within each bucket, and the totals of
the preceding buckets are added from a small table of offsets.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from starcast.runtime import checkpoint, run_concurrently, create_local_df, task_slots

BUCKET_COL = "_bucket"
BUCKETS_PER_SLOT = 8
SAMPLES_PER_BUCKET = 8


def choose_bucket_count(df: DataFrame) -> int:
    """Return a bucket count large enough for hash partitioning to distribute buckets evenly across the cluster."""
    return BUCKETS_PER_SLOT * task_slots(df.sparkSession)


def collect_bucket_offsets(bucketed: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """Return sorted ``(bucket, row offset)`` pairs for the non-empty buckets, and the total row count."""
    sizes = sorted(bucketed.groupBy(BUCKET_COL).count().collect())
    *offsets, total = accumulate((size for _, size in sizes), initial=0)
    return [(bucket, offset) for (bucket, _), offset in zip(sizes, offsets)], total


def with_row_number_by_bucket(
    bucketed: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers. ``BUCKET_COL`` must have bounded cardinality and be non-decreasing in ``order_by``."""
    offsets = create_local_df(
        bucketed.sparkSession,
        collect_bucket_offsets(bucketed)[0],
        f"{BUCKET_COL} bigint, _offset bigint",
    )
    ranked = bucketed.withColumn(
        output_col, row_number().over(Window.partitionBy(BUCKET_COL).orderBy(*order_by))
    )
    numbered = ranked.join(broadcast(offsets), BUCKET_COL).withColumn(
        output_col, col("_offset") + col(output_col)
    )
    return numbered.drop(BUCKET_COL, "_offset")


def with_row_number(
    df: DataFrame, index_col: str, output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by a unique, non-null numeric ``index_col``.

    Bucket bounds and sizes are computed from the index column alone, so full rows are read and shuffled once. The
    bounds only affect load balancing. They are literals in the plan, so bucket assignment is stable across task retries.
    """
    n_buckets = choose_bucket_count(df)
    index_df = df.select(col(index_col).cast("double"))
    sample = index_df.sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(index_df.count(), 1)), seed=0
    )
    bounds = {0.0, *sorted(row[0] for row in sample.collect())[::SAMPLES_PER_BUCKET]}
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(bounds), math.inf],
        inputCol=index_col,
        outputCol=BUCKET_COL,
    )
    return with_row_number_by_bucket(
        bucketizer.transform(df).withColumn(BUCKET_COL, col(BUCKET_COL).cast("bigint")),
        [index_col],
        output_col,
    )


def join_by_position(left: DataFrame, right: DataFrame, index_col: str) -> DataFrame:
    """Join two DataFrames by row position, each ordered by its own ``index_col``. Unmatched rows are dropped."""
    left_numbered, right_numbered = run_concurrently(
        left.sparkSession,
        lambda: with_row_number(left, index_col, "_position"),
        lambda: with_row_number(right, index_col, "_position").drop(index_col),
    )
    return left_numbered.join(right_numbered, "_position").drop("_position")


def with_running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, per non-null ``group_col``, for groups of any size.

    Rows are range-partitioned, so a large group spans many buckets. Range bounds are sampled, so a checkpoint fixes
    each row's ``BUCKET_COL`` before the buckets are aggregated. The column is kept as a salt for downstream joins.
    """
    bucketed = checkpoint(
        df.repartitionByRange(group_col, *order_by).withColumn(
            BUCKET_COL, spark_partition_id()
        )
    )
    return with_running_totals_by_bucket(bucketed, group_col, order_by, measures)


def with_running_totals_by_bucket(
    bucketed: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    """Like ``with_running_totals``, for input that is already bucketed and materialised.

    Within each group, ``BUCKET_COL`` must be non-decreasing in ``order_by``.
    """
    group_window = Window.partitionBy(group_col)
    running_window = (
        Window.partitionBy(group_col, BUCKET_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_totals = bucketed.groupBy(group_col, BUCKET_COL).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = bucket_totals.select(
        group_col,
        BUCKET_COL,
        *[
            (F.sum(name).over(group_window.orderBy(BUCKET_COL)) - col(name)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return bucketed.join(offsets, [group_col, BUCKET_COL]).withColumns(running_totals)
