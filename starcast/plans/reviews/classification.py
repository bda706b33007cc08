"""Jobs that train the star classifier on all reviews of rated businesses, then apply or inspect it."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull

from starcast.functions.ratings import STAR_CLASSES, has_valid_stars
from starcast.models.review_classifier import ReviewClassifier, TrainingReviews
from starcast.models.review_features import STANDARD_EXTRAS
from starcast.operators.metrics import exact_match
from starcast.plans.reviews.features import ReviewSummaries
from starcast.runtime import checkpoint, create_local_df
from starcast.sources.outputs import OutputFolder

EXTRA_TEXT_FEATURES = ("cool_flag",)
WEIGHT_COLUMNS_DDL = ", ".join(
    [*(f"w{stars} double" for stars in STAR_CLASSES), "is_kept boolean"]
)


def review_star_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every review's stars and class probabilities from its denoised sentiment terms, cool flag and length."""
    summaries = ReviewSummaries(spark, data_dir)
    classifier = ReviewClassifier.fit(summaries.train)
    probability_columns = [f"p{stars}" for stars in STAR_CLASSES]
    predictions = classifier.predict(summaries.both)
    scored = checkpoint(
        predictions.select(
            "source", "row_id", "stars", "predicted_stars", *probability_columns
        )
    )
    report = {
        "penalty": classifier.model.penalty,
        "in_sample_accuracy": scored.where(has_valid_stars())
        .agg(avg(exact_match("predicted_stars")))
        .first()[0],
        "cv_deviance_by_penalty": classifier.model.cv_deviances,
    }
    OutputFolder(spark, out_dir).write_report("classifier_report", report)
    return scored


def classifier_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's per-class weights in the review classifier and whether the feature was selected."""
    classifier = ReviewClassifier.fit(ReviewSummaries(spark, data_dir).train)
    model = classifier.model
    feature_names = classifier.encoder.feature_names(classifier.extras)
    rows = [
        (*row, model.penalty)
        for row in _iter_weight_rows(
            feature_names, model.classes, model.weights, model.intercepts
        )
    ]
    return create_local_df(
        spark, rows, f"feature string, {WEIGHT_COLUMNS_DDL}, penalty double"
    )


def classifier_lasso_path(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the lasso path over 100 decreasing penalties, showing when each term enters and which penalty is best."""
    training = TrainingReviews.of(
        ReviewSummaries(spark, data_dir).train, STANDARD_EXTRAS
    )
    path = training.path(STANDARD_EXTRAS)
    feature_names = training.encoder.feature_names(STANDARD_EXTRAS)
    best_step = {
        "step": path.best + 1,
        "penalty": path.penalties[path.best],
        "cv_deviance": path.cv_deviances[path.best],
    }
    OutputFolder(spark, out_dir).write_report("classifier_path_report", best_step)
    rows = []
    for index, penalty in enumerate(path.penalties):
        metrics = path.objectives[index], path.cv_deviances[index], index == path.best
        weight_rows = _iter_weight_rows(
            feature_names, path.classes, path.weights[index], path.intercepts[index]
        )
        rows += [
            (index + 1, name, penalty, *weights, *metrics)
            for name, *weights in weight_rows
        ]
    schema = f"step int, feature string, penalty double, {WEIGHT_COLUMNS_DDL}, objective double, cv_deviance double"
    return create_local_df(spark, rows, f"{schema}, is_min boolean")


def _iter_weight_rows(
    feature_names: Sequence[str],
    classes: Sequence[int],
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> Iterator[tuple]:
    """Yield the name and ``WEIGHT_COLUMNS_DDL`` values of each feature and the intercept. Missing classes get null."""
    for name, feature_weights in zip(
        [*feature_names, "(intercept)"],
        np.vstack([weights.T, intercepts]).tolist(),
        strict=True,
    ):
        yield name, *map(dict(zip(classes, feature_weights)).get, STAR_CLASSES), any(
            feature_weights
        )


def classifier_penalty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review classifier's cross-validated deviance for each candidate penalty, flagging the selected one."""
    model = ReviewClassifier.fit(ReviewSummaries(spark, data_dir).train).model
    rows = [
        (penalty, deviance, penalty == model.penalty)
        for penalty, deviance in model.cv_deviances.items()
    ]
    return create_local_df(
        spark, rows, "penalty double, cv_deviance double, is_chosen boolean"
    )


def review_text_rating_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict business ratings from reviews alone by classifying each unrated review and averaging per business."""
    summaries = ReviewSummaries(spark, data_dir)
    unrated = summaries.of("test").where(isnotnull("business_id"))
    scored = ReviewClassifier.fit(summaries.train, EXTRA_TEXT_FEATURES).predict(unrated)
    ratings = checkpoint(
        scored.groupBy("business_id").agg(
            count("*").alias("n_reviews"),
            *[
                count_if(col("predicted_stars") == stars).alias(f"n{stars}")
                for stars in STAR_CLASSES
            ],
            avg("predicted_stars").alias("mean_pred"),
        )
    )
    OutputFolder(spark, out_dir).write_csv(
        "text_ratings", ratings.select("business_id", "mean_pred")
    )
    return ratings
