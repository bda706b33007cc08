"""Exploratory analysis of business listings: locations, opening hours and attributes."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, posexplode

from starcast.functions.hours import elapsed_minutes, parse_opening_spans
from starcast.functions.missing import is_finite, is_present
from starcast.operators.businesses import (
    BUSINESS_KEY,
    attach_attributes,
    incomplete_attributes,
    compute_weekly_hours,
    with_tip_count,
)
from starcast.operators.profiling import (
    ColumnScreeningResult,
    apply_screening,
    screen_columns,
)
from starcast.operators.tabulation import (
    rank_value_frequencies,
    aggregate_ratings_by_grid_cell,
    union_with_label,
    value_counts,
)
from starcast.runtime import create_local_df
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables

MAP_CELL_DEGREES = 0.25
CITY_CELL_DEGREES = 1 / 64


def opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the opening-hours lists into one typed row per span, with its elapsed minutes."""
    businesses = RawTables(spark, data_dir).businesses()
    spans = businesses.select(
        *BUSINESS_KEY, posexplode(parse_opening_spans("hours")).alias("pos", "span")
    )
    elapsed = elapsed_minutes(col("span")).alias("elapsed_minutes")
    return spans.select(*BUSINESS_KEY, (col("pos") + 1).alias("pos"), "span.*", elapsed)


def elapsed_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly opening hours per business, counting the full duration of overnight and 24-hour spans."""
    return compute_weekly_hours(
        RawTables(spark, data_dir).businesses(), elapsed_minutes
    ).drop("row_id")


def location_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities and neighborhoods by business count."""
    return rank_value_frequencies(
        RawTables(spark, data_dir).businesses(), ["city", "neighborhood"]
    )


def geo_rating_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business count and mean stars on a coarse global grid and a fine grid for the most frequent city."""
    tables = RawTables(spark, data_dir)
    city_counts = tables.businesses().where(is_present("city")).groupBy("city").count()
    top_city = city_counts.orderBy(desc("count"), "city").limit(1)
    rated_businesses = tables.read("business_train").where(is_finite("stars"))
    top_city_businesses = rated_businesses.join(
        broadcast(top_city), "city", "left_semi"
    )
    grids = {
        "all": aggregate_ratings_by_grid_cell(rated_businesses, MAP_CELL_DEGREES),
        "top_city": aggregate_ratings_by_grid_cell(
            top_city_businesses, CITY_CELL_DEGREES
        ),
    }
    return union_with_label("scope", grids)


def screen_attributes(attributes: DataFrame) -> list[ColumnScreeningResult]:
    """Return the screening result for every attribute column except ``row_id``."""
    return screen_columns(
        attributes, [name for name in attributes.columns if name != "row_id"]
    )


def attribute_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Screen attributes for modelling and write the selected columns, excluding rows with missing values."""
    attributes = RawTables(spark, data_dir).read_as_stored("attributes_train")
    screening_results = screen_attributes(attributes)
    OutputFolder(spark, out_dir).write_table(
        "screened_attributes", apply_screening(attributes, screening_results)
    )
    schema = """attribute string, n_missing bigint, n_levels bigint, n_levels_complete bigint, n_complete bigint,
        verdict string"""
    return create_local_df(spark, map(astuple, screening_results), schema)


def attribute_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each attribute to show which levels have enough data for modelling."""
    attributes = (
        RawTables(spark, data_dir).read_as_stored("attributes_train").drop("row_id")
    )
    return value_counts(attributes, attributes.columns, "attribute", "level").where(
        is_present("level")
    )


def incomplete_attribute_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rated businesses excluded from the attribute models, with their missing core attributes."""
    tables = RawTables(spark, data_dir)
    return incomplete_attributes(
        attach_attributes(
            tables.read("business_train"), tables.read("attributes_train")
        )
    )


def tip_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by source and tip count, including those with zero tips."""
    tables = RawTables(spark, data_dir)
    businesses = with_tip_count(tables.businesses(), tables.read("tips"))
    return businesses.groupBy("source", "tip_count").agg(
        count("*").alias("n_businesses")
    )
