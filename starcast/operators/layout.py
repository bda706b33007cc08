"""Size estimation and repartitioning helpers."""

from pyspark.sql import DataFrame

from starcast.runtime import get_max_parallelism, task_slots

# Spark's minimum split size for a file scan.
MIN_SPLIT_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to be split across all cores. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def repartition_deterministically(
    df: DataFrame, key: str, n_rows: int, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Repartition evenly so that partition contents and row order depend only on a unique ``key``.

    Iterative model fits use this layout so that floating-point sums do not depend on the storage order.
    """
    n_partitions = max(
        min(task_slots(df.sparkSession), get_max_parallelism(df.sparkSession)),
        n_rows // rows_per_task,
    )
    return df.repartition(n_partitions, key).sortWithinPartitions(key)
