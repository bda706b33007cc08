"""Build the business feature table from raw listings.

The first half of the module defines the pipeline steps, including validation and side outputs. The jobs in the second
half each run one step; ``plans.preparation_run`` chains the same steps through persisted tables.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull

from starcast.functions.missing import is_present
from starcast.models.trees.level_forest import fit_by_level, predict_by_level
from starcast.models.trees.settings import ForestSettings
from starcast.operators import businesses as ops
from starcast.operators.businesses import BUSINESS_KEY
from starcast.operators.ordering import with_row_number
from starcast.operators.profiling import find_duplicate_keys
from starcast.operators.tabulation import union_with_label
from starcast.runtime import checkpoint, run_concurrently
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import CORE_ATTRIBUTES
from starcast.sources.tables import SOURCES, RawTables

HOURS_FILE_SCHEMA = "row_no bigint, business_id string, hours double"
HOURS_FOREST = ForestSettings(trees=500, candidates=2, min_split=6, min_leaf=1, seed=12)

log = logging.getLogger(__name__)


def combine(tables: RawTables, outputs: OutputFolder) -> DataFrame:
    """Return one cleaned row per business, and report duplicate row IDs and neighborhood imputation counts."""
    businesses = tables.businesses()
    imputed = ops.fill_neighborhoods(
        ops.clean_listings(
            businesses.withColumn("was_known", is_present("neighborhood"))
        )
    )
    columns = [
        *BUSINESS_KEY,
        "city",
        "state",
        "postal_code",
        "neighborhood",
        "category",
        "review_count",
        "stars",
    ]
    combined, n_duplicate_ids = run_concurrently(
        tables.spark,
        lambda: checkpoint(imputed.select(*columns, "was_known")),
        find_duplicate_keys(businesses, ["source", "row_id"]).count,
    )
    is_unknown = col("neighborhood") == ops.UNKNOWN_NEIGHBORHOOD
    n_missing_before, n_missing_after = (
        combined.where(~col("was_known")).agg(count("*"), count_if(is_unknown)).first()
    )
    if n_duplicate_ids:
        log.warning(
            "%d values of row_id occur more than once in a business table.",
            n_duplicate_ids,
        )
    outputs.write_report(
        "combined_business_report",
        {
            "repeated_row_ids": n_duplicate_ids,
            "missing_neighborhoods_before": n_missing_before,
            "missing_neighborhoods_after": n_missing_after,
        },
    )
    return combined.select(*columns)


def measure_hours(tables: RawTables, outputs: OutputFolder) -> DataFrame:
    """Compute weekly hours for businesses with opening hours, and write one row-numbered CSV per source."""

    def process_source(source: str) -> DataFrame:
        hours = checkpoint(
            with_row_number(
                ops.compute_weekly_hours(tables.businesses([source])), "row_id"
            )
        )
        outputs.write_csv(
            f"weekly_hours_{source}", hours.select("row_no", "business_id", "hours")
        )
        return hours.select(*BUSINESS_KEY, "row_no", "open_days", "hours")

    train_hours, test_hours = run_concurrently(
        tables.spark, *[partial(process_source, source) for source in SOURCES]
    )
    return train_hours.unionByName(test_hours)


def fit_hours_model(businesses: DataFrame) -> DataFrame:
    """Fit a random forest on the rated businesses and return its predicted weekly hours per category."""
    train = businesses.where(ops.is_rated_source() & isnotnull("observed_hours"))
    return fit_by_level(
        train, "business_id", "observed_hours", "category", HOURS_FOREST
    )


def with_complete_hours(
    businesses: DataFrame, hours_model: DataFrame | None = None
) -> DataFrame:
    """Set ``hours`` to ``observed_hours``, imputing nulls with ``hours_model`` (fitted on ``businesses`` if None)."""
    predictions = predict_by_level(
        businesses,
        fit_hours_model(businesses) if hours_model is None else hours_model,
        "category",
    )
    return predictions.withColumn(
        "hours", coalesce("observed_hours", "prediction")
    ).drop("prediction")


def impute_hours(listings: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Join the saved hours files to the listings, impute missing hours, and write the imputed values as CSV."""
    hours_by_source = {
        source: outputs.read_csv(f"weekly_hours_{source}", HOURS_FILE_SCHEMA)
        for source in SOURCES
    }
    saved_hours = union_with_label("source", hours_by_source)
    joined = listings.select(*BUSINESS_KEY, "category").join(
        saved_hours.withColumnRenamed("hours", "observed_hours"), BUSINESS_KEY, "left"
    )
    is_imputed = isnull("observed_hours").alias("is_imputed")
    hours = checkpoint(
        with_complete_hours(joined).select(
            *BUSINESS_KEY, "category", "observed_hours", is_imputed, "hours"
        )
    )
    outputs.write_csv(
        "predicted_hours", hours.where("is_imputed").select("business_id", "hours")
    )
    return hours


def total_checkins(tables: RawTables, outputs: OutputFolder) -> DataFrame:
    """Compute check-in totals per business and write them as CSV."""
    totals = checkpoint(ops.sum_checkins(tables.read_texts("checkins")))
    outputs.write_csv(
        "business_checkins", totals.select("business_id", "total_checkins")
    )
    return totals


def clean_attributes(tables: RawTables, outputs: OutputFolder) -> DataFrame:
    """Return rated businesses with all core attributes, and report row count mismatches and incomplete businesses."""
    businesses = tables.read("business_train")
    attributes = tables.read("attributes_train")
    business_attributes, n_businesses, n_attribute_rows = run_concurrently(
        tables.spark,
        lambda: checkpoint(ops.attach_attributes(businesses, attributes)),
        businesses.count,
        attributes.count,
    )
    if n_businesses != n_attribute_rows:
        log.warning(
            "%d businesses but %d attribute rows: the surplus is dropped.",
            n_businesses,
            n_attribute_rows,
        )
    row_counts = {"businesses": n_businesses, "attribute_rows": n_attribute_rows}
    outputs.write_report(
        "attribute_pairing_report",
        row_counts | {"counts_match": n_businesses == n_attribute_rows},
    )
    outputs.write_table(
        "incomplete_attributes", ops.incomplete_attributes(business_attributes)
    )
    return ops.filter_complete_attributes(business_attributes)


def assemble_features(
    tables: RawTables,
    listings: DataFrame,
    hours: DataFrame,
    checkins: DataFrame,
    attributes: DataFrame,
) -> DataFrame:
    """Build the feature table after validating that the hours join cannot drop or duplicate businesses."""
    ops.validate_one_row_per_business(listings, hours, "hours")
    listing_columns = [
        *BUSINESS_KEY,
        "city",
        "state",
        "category",
        "review_count",
        "stars",
    ]
    features = listings.select(*listing_columns).join(
        hours.select(*BUSINESS_KEY, "observed_hours", "hours"), BUSINESS_KEY
    )
    features = ops.with_attributes(features, attributes, tables.read("attributes_test"))
    features = ops.with_checkins(
        ops.with_tip_count(features, tables.read("tips")), checkins
    )
    metric_columns = ["observed_hours", "hours", "tip_count", "total_checkins"]
    return features.select(
        *listing_columns, *metric_columns, "has_attributes", *CORE_ATTRIBUTES
    )


def prepare_listings_with_observed_hours(businesses: DataFrame) -> DataFrame:
    """Clean the listings and replace the raw opening-hours list with ``observed_hours``."""
    return (
        ops.clean_listings(businesses)
        .withColumn("observed_hours", ops.observed_hours())
        .drop("hours")
    )


def prepare_listings_with_imputed_hours(businesses: DataFrame) -> DataFrame:
    """Clean raw listings and impute missing hours. A checkpoint avoids reparsing between fitting and imputation."""
    return with_complete_hours(
        checkpoint(prepare_listings_with_observed_hours(businesses))
    )


def combined_business_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union rated and unrated businesses, assign one category each, and impute neighborhoods by postal code."""
    return combine(RawTables(spark, data_dir), OutputFolder(spark, out_dir))


def business_weekly_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute weekly hours and open days from each opening-hours list, and write the hours files."""
    return measure_hours(RawTables(spark, data_dir), OutputFolder(spark, out_dir))


def missing_hours_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return weekly hours for every business, imputing missing values from its category."""
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    measure_hours(tables, outputs)
    return impute_hours(ops.clean_listings(tables.businesses()), outputs)


def checkin_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum each business's check-in list, and write the totals file."""
    return total_checkins(RawTables(spark, data_dir), OutputFolder(spark, out_dir))


def clean_business_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join attributes to businesses by row position, since they have no join key, and write the complete rows."""
    outputs = OutputFolder(spark, out_dir)
    return outputs.write_table(
        "clean_business_attributes",
        clean_attributes(RawTables(spark, data_dir), outputs),
    )


def business_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table: location, category, hours, attributes, tips and check-ins per business."""
    tables = RawTables(spark, data_dir)
    hours, business_attributes = run_concurrently(
        spark,
        lambda: checkpoint(
            prepare_listings_with_imputed_hours(tables.businesses()).select(
                *BUSINESS_KEY, "observed_hours", "hours"
            )
        ),
        lambda: ops.attach_attributes(
            tables.read("business_train"), tables.read("attributes_train")
        ),
    )
    checkins = ops.sum_checkins(tables.read_texts("checkins"))
    listings = ops.clean_listings(tables.businesses())
    features = assemble_features(
        tables,
        listings,
        hours,
        checkins,
        ops.filter_complete_attributes(business_attributes),
    )
    return OutputFolder(spark, out_dir).write_table("business_feature_table", features)
