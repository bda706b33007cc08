"""Least-squares regressions of ratings on business features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starcast.functions.hours import has_valid_span
from starcast.functions.missing import is_finite, is_present
from starcast.models.least_squares import (
    DIAGNOSTICS,
    LinearFit,
    build_coefficient_table,
    least_squares,
    terms_from_columns,
)
from starcast.models.one_way import fit_one_way_regression
from starcast.operators.businesses import attach_attributes, observed_hours
from starcast.operators.encoding import build_indicator_columns, collect_model_levels
from starcast.operators.profiling import apply_screening
from starcast.plans.businesses.listings import screen_attributes
from starcast.runtime import checkpoint, run_concurrently
from starcast.sources.tables import RawTables


def _read_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("business_train").where(is_finite("stars"))


def _select_observed_hours(businesses: DataFrame) -> DataFrame:
    return businesses.where(has_valid_span("hours")).select(
        "business_id", observed_hours().alias("hours"), "stars"
    )


def city_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on city. Each coefficient is the difference in mean rating from the first (reference) city."""
    return fit_one_way_regression(
        _read_rated_businesses(spark, data_dir).where(is_present("city")),
        "stars",
        "city",
    )


def hours_and_status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate regressions of rating on observed weekly hours and on ``is_open``."""
    rated_businesses = _read_rated_businesses(spark, data_dir)
    hours_fit, status_fit = run_concurrently(
        spark,
        lambda: least_squares(
            _select_observed_hours(rated_businesses),
            "stars",
            terms_from_columns(["hours"]),
        ),
        lambda: least_squares(
            rated_businesses.where(isnotnull("is_open")),
            "stars",
            terms_from_columns(["is_open"]),
        ),
    )
    return build_coefficient_table(
        spark, {"hours": hours_fit, "is_open": status_fit}, ["r_squared"]
    )


def hours_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's residual, leverage and influence in the regression of rating on observed weekly hours."""
    businesses = checkpoint(
        _select_observed_hours(_read_rated_businesses(spark, data_dir))
    )
    return least_squares(businesses, "stars", terms_from_columns(["hours"])).diagnose(
        businesses, "stars"
    )


def _fit_attribute_regression(tables: RawTables) -> tuple[LinearFit, DataFrame]:
    """Regress stars on the screened attributes, and return the fitted model and its training data."""
    attributes = tables.read_as_stored("attributes_train")
    screening_results, business_attributes = run_concurrently(
        tables.spark,
        lambda: screen_attributes(attributes),
        lambda: attach_attributes(tables.read("business_train"), attributes),
    )
    train = checkpoint(
        apply_screening(business_attributes, screening_results).where(
            is_finite("stars")
        )
    )
    levels = collect_model_levels(
        train, [result.name for result in screening_results if result.verdict == "keep"]
    )
    return (
        least_squares(train, "stars", build_indicator_columns(levels, drop_first=True)),
        train,
    )


def attribute_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each screened attribute level's effect on rating, relative to the first (reference) level."""
    fit, _ = _fit_attribute_regression(RawTables(spark, data_dir))
    return build_coefficient_table(
        spark, {"attributes": fit}, ["deviance", "aic"]
    ).drop("model")


def attribute_regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's residual, leverage and influence in the regression of rating on attributes."""
    fit, train = _fit_attribute_regression(RawTables(spark, data_dir))
    return fit.diagnose(train, "stars").select("business_id", "stars", *DIAGNOSTICS)
