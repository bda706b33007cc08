"""Streaming aggregations of sentiment and rating deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, rint, trunc, try_divide, when

from starcast.functions.ratings import has_valid_stars
from starcast.functions.text import words
from starcast.operators.layout import repartition_if_small
from starcast.operators.sentiment import compute_text_statistics
from starcast.operators.users import compute_author_deviations
from starcast.plans.reviews.sentiment import load_word_scores, tokenise_tips
from starcast.runtime import create_local_df
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables
from starcast.streaming.runner import run_available_now

TIPS_SCHEMA = "business_id string, tip_count bigint, n_matched bigint, sentiment double"
MONTHLY_TABLE = "monthly_sentiment"
MONTHLY_SCHEMA = "month_start date, stars int, n_reviews bigint, n_words bigint, n_scored bigint, sentiment_sum double"


def stream_tip_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the tip count and tip sentiment for each business.

    Each micro-batch is joined to the lexicon separately, so its frequent words can be salted if the lexicon is too
    large to broadcast. The batch aggregates are then merged into the stored aggregates.
    """
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    sentiment_table = KeyedTable(
        outputs, "current_tip_sentiment", ["business_id"], _merge_tip_aggregates
    )
    sentiment_table.start_from(create_local_df(spark, [], TIPS_SCHEMA))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats_df = compute_text_statistics(
            tokenise_tips(batch_df), ["business_id"], load_word_scores(tables)
        )
        sentiment_table.merge(
            stats_df.withColumnRenamed("n_documents", "tip_count").drop("n_words"),
            batch_id,
        )

    tips_df = tables.stream("tips").select("business_id", "text")
    run_available_now(
        tips_df.writeStream.foreachBatch(merge_batch), outputs, sentiment_table.name
    )
    return sentiment_table.current()


def _merge_tip_aggregates(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates. Scores are integers, so rounding recovers exact sums and batching cannot affect the mean."""
    weighted_mean = try_divide(
        F.sum(rint(col("sentiment") * col("n_matched"))), F.sum("n_matched")
    )
    counts = [F.sum(name).alias(name) for name in ("tip_count", "n_matched")]
    return parts.groupBy(*keys).agg(*counts, weighted_mean.alias("sentiment"))


def stream_reviewer_deviation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean deviation from business ratings for each user in ``reviewers``.

    Each micro-batch is joined to the ratings separately, so only the business keys skewed in that batch are salted.
    The batch aggregates are then merged into the stored aggregates.
    """
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    deviation_table = KeyedTable(
        outputs, "current_deviations", ["user_id"], _merge_deviation_aggregates
    )
    deviation_table.start_from(
        create_local_df(spark, [], "user_id string, n_reviews bigint, deviation double")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        deviations_df = compute_author_deviations(
            batch_df, tables.read("business_train")
        )
        deviation_table.merge(
            deviations_df.join(tables.read("reviewers"), "user_id", "left_semi"),
            batch_id,
        )

    reviews_df = tables.stream("review_train").select(
        "row_id", "user_id", "business_id", "stars"
    )
    run_available_now(
        reviews_df.writeStream.foreachBatch(merge_batch), outputs, deviation_table.name
    )
    return deviation_table.current()


def _merge_deviation_aggregates(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    weighted_mean = F.sum(col("deviation") * col("n_reviews")) / F.sum("n_reviews")
    return parts.groupBy(*keys).agg(
        F.sum("n_reviews").alias("n_reviews"), weighted_mean.alias("deviation")
    )


def stream_monthly_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate review count, word count and sentiment by month and star rating, including late-arriving reviews.

    Averaging per-review means requires chained aggregations, which Structured Streaming supports only by dropping
    late rows. Instead, each micro-batch is added to the stored totals. The table has five rows per month, and each
    version records its batch ID so that replayed batches are skipped.
    """
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    if not outputs.has(MONTHLY_TABLE):
        outputs.write_table(
            MONTHLY_TABLE, create_local_df(spark, [], MONTHLY_SCHEMA), last_batch=-1
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > outputs.manifest(MONTHLY_TABLE)["last_batch"]:
            combined_df = _compute_review_totals(
                batch_df, load_word_scores(tables)
            ).unionByName(outputs.read_table(MONTHLY_TABLE))
            keys = combined_df.columns[:2]
            sum_columns = combined_df.columns[2:]
            totals_df = combined_df.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in sum_columns]
            )
            outputs.write_table(MONTHLY_TABLE, totals_df, last_batch=batch_id)

    reviews_df = tables.stream("review_train").where(
        has_valid_stars() & isnotnull("review_date")
    )
    run_available_now(
        reviews_df.select(
            "row_id", "review_date", "stars", "text"
        ).writeStream.foreachBatch(merge_batch),
        outputs,
        MONTHLY_TABLE,
    )
    mean_sentiment = try_divide("sentiment_sum", "n_scored").alias("mean_sentiment")
    return outputs.read_table(MONTHLY_TABLE).select(
        "month_start", "stars", "n_reviews", "n_words", mean_sentiment
    )


def _compute_review_totals(
    reviews_df: DataFrame, word_scores_df: DataFrame
) -> DataFrame:
    """Compute each review's contribution to the monthly totals, with the columns of ``MONTHLY_SCHEMA``."""
    tokenised_df = repartition_if_small(reviews_df).withColumn("words", words("text"))
    return compute_text_statistics(
        tokenised_df, ["row_id", "review_date", "stars"], word_scores_df
    ).select(
        trunc("review_date", "month").alias("month_start"),
        "stars",
        col("n_documents").alias("n_reviews"),
        "n_words",
        when(isnotnull("sentiment"), col("n_documents")).alias("n_scored"),
        (col("sentiment") * col("n_documents")).alias("sentiment_sum"),
    )
