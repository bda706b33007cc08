"""Streaming inference on new reviews using a saved classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.models.review_classifier import ReviewClassifier
from starcast.models.review_features import digest
from starcast.operators.joins import join_dimension
from starcast.operators.stacking import roll_up
from starcast.plans.reviews.features import SUMMARY_INPUT_COLUMNS, ReviewSummaries
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables
from starcast.streaming.runner import run_available_now, sync_aggregate_table

MODEL_NAME = "review_classifier"
SCORES_TABLE = "review_scores"


def stream_review_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score new unrated reviews with a saved classifier and update the mean prediction for each business.

    The classifier is fitted and saved on the first call only. One streaming query writes the scores to Spark's
    exactly-once file sink, and a second reads that output to update the means.
    """
    outputs = OutputFolder(spark, out_dir)
    if not outputs.has(MODEL_NAME):
        summaries = ReviewSummaries(spark, data_dir)
        ReviewClassifier.fit(summaries.train).save(
            outputs, MODEL_NAME, summaries.kept_stems
        )
    classifier, vocabulary = ReviewClassifier.load(outputs, MODEL_NAME)

    features_df = digest(
        RawTables(spark, data_dir).stream("review_test").select(*SUMMARY_INPUT_COLUMNS),
        vocabulary,
    )
    predictions_df = classifier.predict(features_df).select(
        "row_id", "business_id", "predicted_stars"
    )
    scores_dir = str(outputs.root / SCORES_TABLE)
    run_available_now(
        predictions_df.writeStream.format("parquet").option("path", scores_dir),
        outputs,
        SCORES_TABLE,
    )

    ratings_df = roll_up(
        spark.readStream.schema(predictions_df.schema).parquet(scores_dir)
    )
    means_df = sync_aggregate_table(
        ratings_df, outputs, "current_predicted_ratings", ["business_id"]
    )
    scores_df = spark.read.schema(predictions_df.schema).parquet(scores_dir)
    return join_dimension(scores_df, means_df, "business_id").select(
        *predictions_df.columns, col("mean_pred").alias("business_mean")
    )
