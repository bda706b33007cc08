"""Feature drift metrics between the training and test sets.

Both metrics take rows of ``feature``, ``source`` ("train" or "test"), ``value`` and ``n`` (the value's frequency).
They return counts, ``distance`` and ``n_unseen`` per feature; the last two are null unless both datasets have a non-null
value. Counts are aggregated by value first, so very frequent values do not skew later stages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, try_divide, when

from starcast.operators.joins import broadcast_if_small
from starcast.operators.ordering import with_running_totals
from starcast.runtime import checkpoint

DATASETS = ("train", "test")


def number_drift(values: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance and count the test values outside the training range."""
    cumulative_df = with_running_totals(
        _count_values_by_dataset(values),
        "feature",
        ["value"],
        {dataset: col(dataset) for dataset in DATASETS},
    )
    train_cdf, test_cdf = (
        try_divide(f"running_{dataset}", f"total_{dataset}") for dataset in DATASETS
    )
    is_out_of_range = (col("running_train") == 0) | (
        col("running_train") - col("train") == col("total_train")
    )
    return _build_drift_report(
        cumulative_df, F.max(F.abs(train_cdf - test_cdf)), is_out_of_range
    )


def level_drift(values: DataFrame) -> DataFrame:
    """Compute the total variation distance and count the test values whose category is unseen in training."""
    counts_df = _count_values_by_dataset(values)
    totals_df = counts_df.groupBy("feature").agg(
        *[F.sum(dataset).alias(f"total_{dataset}") for dataset in DATASETS]
    )
    train_share, test_share = (
        try_divide(dataset, f"total_{dataset}") for dataset in DATASETS
    )
    distance = F.sum(F.abs(train_share - test_share)) / 2
    return _build_drift_report(
        counts_df.join(broadcast_if_small(totals_df), "feature"),
        distance,
        col("train") == 0,
    )


def _count_values_by_dataset(values: DataFrame) -> DataFrame:
    """Count each distinct feature value per dataset. Null counts go in separate columns."""

    def sum_counts(dataset: str, is_null: bool) -> Column:
        return F.sum(
            when(
                (col("source") == dataset) & (isnull("value") == is_null), col("n")
            ).otherwise(0)
        )

    non_null_counts = [
        sum_counts(dataset, False).alias(dataset) for dataset in DATASETS
    ]
    null_counts = [
        sum_counts(dataset, True).alias(f"null_{dataset}") for dataset in DATASETS
    ]
    return checkpoint(
        values.groupBy("feature", "value").agg(*non_null_counts, *null_counts)
    )


def _build_drift_report(
    counts_df: DataFrame, distance: Column, is_unseen: Column
) -> DataFrame:
    has_both_datasets = (F.sum("train") > 0) & (F.sum("test") > 0)
    return counts_df.groupBy("feature").agg(
        *[F.sum(dataset).alias(f"n_{dataset}") for dataset in DATASETS],
        *[F.sum(f"null_{dataset}").alias(f"null_{dataset}") for dataset in DATASETS],
        when(has_both_datasets, distance).alias("distance"),
        when(has_both_datasets, F.sum(when(is_unseen, col("test")).otherwise(0))).alias(
            "n_unseen"
        ),
    )
