"""Analyses of how tip and count features improve on aggregated review predictions in a linear stacking model."""

from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count, count_if, inline

from starcast.functions.missing import is_finite
from starcast.functions.ratings import has_valid_stars
from starcast.models.huber import huber_regression
from starcast.models.least_squares import (
    DIAGNOSTICS,
    INTERCEPT,
    LinearFit,
    added_variable_points,
    added_variable_residuals,
    build_coefficient_table,
    least_squares,
    compute_r_factor,
)
from starcast.operators.businesses import with_tip_count
from starcast.operators.metrics import mse
from starcast.operators.sampling import is_holdout, is_train
from starcast.operators.stacking import roll_up, stack_terms, with_sentiment
from starcast.operators.tabulation import union_with_label
from starcast.plans.reviews.classification import EXTRA_TEXT_FEATURES
from starcast.plans.reviews.experiments import ReviewHoldout
from starcast.plans.reviews.sentiment import business_tip_sentiment
from starcast.runtime import cached, checkpoint, run_concurrently, create_local_df
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables

REGRESSION_METHODS = {"ols": least_squares, "huber": huber_regression}
STACK_VARIANTS = {
    "sentiment": ["sentiment"],
    "review_count": ["review_count"],
    "all": ["sentiment", "review_count", "tip_count"],
}


def _build_oracle_stack_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated businesses with tip sentiment, using their true mean review stars to simulate a perfect classifier."""
    tables = RawTables(spark, data_dir)
    rated = (
        tables.read("business_train")
        .where(is_finite("stars"))
        .select("business_id", "stars", "review_count")
    )
    reviewed = rated.join(
        roll_up(tables.read("review_train").where(has_valid_stars()), "stars"),
        "business_id",
    )
    return with_sentiment(reviewed, business_tip_sentiment(spark, data_dir))


def rating_stack_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS stack to test whether tip sentiment, review count and tip count improve on oracle review predictions."""
    businesses = _build_oracle_stack_inputs(spark, data_dir).dropna(
        subset="review_count"
    )
    inputs = with_tip_count(businesses, RawTables(spark, data_dir).read("tips"))
    fit = least_squares(inputs, "stars", stack_terms(STACK_VARIANTS["all"]))
    return build_coefficient_table(spark, {"stack": fit}, ["mse"]).drop("model")


def rating_stack_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stack with Huber regression to downweight businesses whose rating is inconsistent with their reviews."""
    inputs = checkpoint(
        _build_oracle_stack_inputs(spark, data_dir).select(
            "stars", "mean_pred", "sentiment"
        )
    )
    with cached(inputs):
        fit = huber_regression(inputs, "stars", stack_terms(["sentiment"]))
    estimates = zip([INTERCEPT, *fit.terms], fit.estimates)
    rows = [(term, estimate, fit.n, fit.scale, fit.mse) for term, estimate in estimates]
    return create_local_df(
        spark, rows, "term string, estimate double, n bigint, scale double, mse double"
    )


def rating_stack_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's residual and influence in the OLS stack to help identify stale ratings."""
    inputs = checkpoint(_build_oracle_stack_inputs(spark, data_dir))
    fit = least_squares(inputs, "stars", stack_terms(["sentiment"]))
    return fit.diagnose(inputs, "stars").select("business_id", "stars", *DIAGNOSTICS)


def _compute_partial_residuals(businesses: DataFrame, extra_feature: str) -> DataFrame:
    """Compute added-variable residuals for ``extra_feature`` and ``mean_pred``, each controlling for the other."""
    inputs = checkpoint(
        businesses.select("business_id", "stars", "mean_pred", extra_feature)
    )
    residuals_by_feature = {}
    for feature, control in permutations([extra_feature, "mean_pred"]):
        stars_residual, feature_residual = added_variable_residuals(
            inputs, "stars", feature, [control]
        )
        residuals_by_feature[feature] = inputs.withColumns(
            {"stars_residual": stars_residual, "feature_residual": feature_residual}
        )
    return union_with_label("feature", residuals_by_feature).select(
        "business_id", "feature", "stars_residual", "feature_residual"
    )


def stack_added_variable_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute added-variable residuals for tip sentiment and mean review stars, each controlling for the other."""
    inputs = _build_oracle_stack_inputs(spark, data_dir).withColumns(
        stack_terms(["sentiment"])
    )
    return _compute_partial_residuals(inputs, "sentiment")


def review_count_added_variable_residuals(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute added-variable residuals for review count and mean review stars, each controlling for the other."""
    return _compute_partial_residuals(
        _build_oracle_stack_inputs(spark, data_dir).dropna(subset="review_count"),
        "review_count",
    )


def _build_trained_stack_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated businesses with their ``split``, counts, tip sentiment and the trained classifier's mean prediction."""
    experiment = ReviewHoldout.of(spark, data_dir)
    rated = experiment.businesses.where(is_finite("stars")).dropna(
        subset="review_count"
    )
    reviewed = rated.join(
        roll_up(experiment.classifier(EXTRA_TEXT_FEATURES).predict(experiment.reviews)),
        "business_id",
    )
    inputs = with_sentiment(reviewed, business_tip_sentiment(spark, data_dir))
    return checkpoint(with_tip_count(inputs, RawTables(spark, data_dir).read("tips")))


def trained_stack_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report significance tests, residuals and added-variable data for two stacks fitted on classifier predictions."""
    businesses = _build_trained_stack_inputs(spark, data_dir)
    fits = {}
    points = {}
    for model in ("sentiment", "review_count"):
        terms = stack_terms(STACK_VARIANTS[model])
        r_factor = compute_r_factor(businesses.where(is_train()), "stars", terms)
        fits[model] = LinearFit.solve(r_factor, terms)
        fitted = businesses.withColumn("fitted", fits[model].prediction())
        points[model] = fitted.select(
            "*", inline(added_variable_points(r_factor, "stars", terms))
        )
    coefficients = build_coefficient_table(spark, fits, []).drop("n")
    report = {
        model: {
            "n": fit.n,
            "r_squared": fit.r_squared,
            "coefficients": {
                term: dict(zip(coefficients.columns[2:], stats))
                for term, *stats in fit.term_rows()
            },
        }
        for model, fit in fits.items()
    }
    OutputFolder(spark, out_dir).write_report("trained_stack_report", report)
    residuals = union_with_label("model", points).withColumn(
        "residual", col("stars") - col("fitted")
    )
    stat_columns = [
        "term_value",
        "fitted",
        "residual",
        "stars_residual",
        "term_residual",
        *coefficients.columns[2:],
    ]
    joined = residuals.join(broadcast(coefficients), ["model", "term"])
    return joined.select(
        "model", "business_id", "term", "split", "stars", *stat_columns
    )


def stack_count_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on held-out businesses whether tip sentiment and count features improve the OLS and Huber stacks."""
    configs = [
        (variant, method) for variant in STACK_VARIANTS for method in REGRESSION_METHODS
    ]
    with cached(_build_trained_stack_inputs(spark, data_dir)) as businesses:

        def fit_predict(variant: str, method: str) -> Column:
            terms = stack_terms(STACK_VARIANTS[variant])
            return REGRESSION_METHODS[method](
                businesses.where(is_train()), "stars", terms
            ).prediction()

        predictions = run_concurrently(
            spark, *[partial(fit_predict, *config) for config in configs]
        )
        predictions_by_config = {("text_only", "none"): col("mean_pred")} | dict(
            zip(configs, predictions)
        )
        n_businesses, n_holdout, *mse_pairs = businesses.agg(
            count("*"),
            count_if(is_holdout()),
            *[
                array(
                    mse(prediction, where=is_train()),
                    mse(prediction, where=is_holdout()),
                )
                for prediction in predictions_by_config.values()
            ],
        ).first()
    rows = [
        (*config, n_businesses, n_holdout, *mse_pair)
        for config, mse_pair in zip(predictions_by_config, mse_pairs)
    ]
    schema = """variant string, method string, n_businesses bigint, n_holdout bigint, train_mse double,
        holdout_mse double"""
    return create_local_df(spark, rows, schema)
