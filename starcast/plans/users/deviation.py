"""Compute each user's deviation from business ratings and model it from user profile features."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.least_squares import (
    DIAGNOSTICS,
    LinearFit,
    Triangle,
    build_coefficient_table,
    least_squares,
    terms_from_columns,
)
from starcast.models.penalised import fold_triangles, lasso_path, ridge_path
from starcast.operators.metrics import mse
from starcast.operators.sampling import is_holdout, is_train, with_split
from starcast.operators.users import (
    PREDICTORS,
    compute_author_deviations,
    user_deviations,
    build_user_features,
)
from starcast.runtime import checkpoint
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables


def reviewer_deviation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the deviation of each user's star ratings from the business ratings and write it to CSV."""
    tables = RawTables(spark, data_dir)
    deviations = checkpoint(
        user_deviations(
            *map(tables.read, ("reviewers", "review_train", "business_train"))
        )
    )
    OutputFolder(spark, out_dir).write_csv(
        "user_deviations", deviations.select("user_id", "deviation")
    )
    return deviations


def reviewer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric user features: deviation, profile metrics, elite years, friends and days of membership."""
    tables = RawTables(spark, data_dir)
    deviations = compute_author_deviations(
        tables.read("review_train"), tables.read("business_train")
    )
    return build_user_features(tables.read("reviewers"), deviations)


def reviewer_deviation_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating deviation on the profile features and return the coefficients with significance tests."""
    fit = least_squares(
        reviewer_features(spark, data_dir), "deviation", terms_from_columns(PREDICTORS)
    )
    return build_coefficient_table(
        spark, {"profile": fit}, ["r_squared", "residual_sd"]
    ).drop("model")


def reviewer_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's residual, leverage and influence in the regression of deviation on the profile features."""
    users = checkpoint(reviewer_features(spark, data_dir))
    fit = least_squares(users, "deviation", terms_from_columns(PREDICTORS))
    return fit.diagnose(users, "deviation").select("user_id", "deviation", *DIAGNOSTICS)


def _compute_fold_factors(users: DataFrame) -> list[Triangle]:
    return fold_triangles(users, "user_id", "deviation", terms_from_columns(PREDICTORS))


def reviewer_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge coefficients and cross-validated error of the deviation model over 100 penalties."""
    return ridge_path(
        _compute_fold_factors(checkpoint(reviewer_features(spark, data_dir))),
        terms_from_columns(PREDICTORS),
    ).table(spark)


def reviewer_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path, showing the selected profile features and cross-validated error at each penalty."""
    return lasso_path(
        _compute_fold_factors(checkpoint(reviewer_features(spark, data_dir))),
        terms_from_columns(PREDICTORS),
    ).table(spark)


def reviewer_deviation_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit OLS, ridge and lasso models of user deviation in one pass, report holdout MSE and return the predictions."""
    users = with_split(checkpoint(reviewer_features(spark, data_dir)), "user_id")
    terms = terms_from_columns(PREDICTORS)
    folds = _compute_fold_factors(users.where(is_train()))
    ols = LinearFit.solve(sum(folds, Triangle.empty(len(terms))), terms)
    ridge = ridge_path(folds, terms)
    lasso = lasso_path(folds, terms)
    pred_cols = {
        "ols_pred": ols.prediction(),
        "ridge_pred": ridge.prediction(),
        "lasso_pred": lasso.prediction(),
    }
    predictions = users.withColumns(pred_cols).select(
        "user_id", "deviation", "split", *pred_cols
    )
    errors = (
        predictions.where(is_holdout())
        .agg(*[mse(name, "deviation").alias(name) for name in pred_cols])
        .first()
    )
    OutputFolder(spark, out_dir).write_report(
        "deviation_model_report",
        {
            "holdout_mse": errors.asDict(),
            "ols": ols.coefficients(),
            "ridge": ridge.report(),
            "lasso": lasso.report(),
        },
    )
    return predictions
