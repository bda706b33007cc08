"""Transformations from raw business listings to model features, keyed by ``source`` and ``business_id``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    lit,
    size,
    when,
)

from starcast.functions.hours import (
    clock_gap_minutes,
    has_valid_span,
    parse_opening_spans,
    total_hours,
)
from starcast.functions.lists import (
    parse_checkin_counts,
    checkin_total,
    primary_category,
)
from starcast.functions.missing import all_present, blank_to_null, is_finite
from starcast.operators.filling import fill_from_group
from starcast.operators.ordering import join_by_position
from starcast.sources.schemas import CORE_ATTRIBUTES

BUSINESS_KEY = ["source", "business_id"]
UNKNOWN_NEIGHBORHOOD = "Unknown"


def is_rated_source() -> Column:
    return col("source") == "train"


def clean_listings(businesses_df: DataFrame) -> DataFrame:
    """Convert blank location fields to null and add each business's primary ``category``."""
    location_columns = {
        name: blank_to_null(name)
        for name in ("city", "state", "postal_code", "neighborhood")
    }
    return businesses_df.withColumns(
        location_columns | {"category": primary_category("categories")}
    )


def fill_neighborhoods(listings_df: DataFrame) -> DataFrame:
    """Fill missing neighborhoods with the first known value for the postal code, preferring rated businesses."""
    order_by = [~is_rated_source(), "row_id", "business_id"]
    return fill_from_group(
        listings_df, "neighborhood", "postal_code", order_by, UNKNOWN_NEIGHBORHOOD
    )


def observed_hours() -> Column:
    """Return a listing's weekly opening hours, or null if it has no valid time span."""
    return when(has_valid_span("hours"), total_hours(parse_opening_spans("hours")))


def compute_weekly_hours(
    businesses_df: DataFrame,
    span_minutes: Callable[[Column], Column] = clock_gap_minutes,
) -> DataFrame:
    """Compute ``open_days`` and weekly ``hours`` for businesses with a valid span. A day listed twice counts twice."""
    spans_df = businesses_df.where(has_valid_span("hours")).select(
        *BUSINESS_KEY, "row_id", parse_opening_spans("hours").alias("spans")
    )
    metrics = {"open_days": size("spans"), "hours": total_hours("spans", span_minutes)}
    return spans_df.withColumns(metrics).drop("spans")


def sum_checkins(checkins_df: DataFrame) -> DataFrame:
    """Compute each business's ``total_checkins`` (excluding the first in each time slot) and ``raw_checkins``."""
    counts_df = checkins_df.select(
        "business_id", parse_checkin_counts("time_slots").alias("counts")
    )
    return counts_df.select(
        "business_id",
        checkin_total("counts").alias("total_checkins"),
        checkin_total("counts", 0).alias("raw_checkins"),
    )


def attach_attributes(businesses_df: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Add ``business_id`` and ``stars`` to the attribute rows by row position, since they have no join key."""
    return join_by_position(
        businesses_df.select("row_id", "business_id", "stars"), attributes_df, "row_id"
    ).drop("row_id")


def filter_complete_attributes(attributes_df: DataFrame) -> DataFrame:
    """Return the rated businesses that have all core attributes."""
    complete_df = attributes_df.where(is_finite("stars") & all_present(CORE_ATTRIBUTES))
    return complete_df.select("business_id", "stars", *CORE_ATTRIBUTES)


def incomplete_attributes(attributes_df: DataFrame) -> DataFrame:
    """Return the businesses with missing core attributes, along with the count and names of those attributes."""
    missing_names = array_compact(
        array(*[when(blank_to_null(name).isNull(), name) for name in CORE_ATTRIBUTES])
    )
    return attributes_df.where(~all_present(CORE_ATTRIBUTES)).select(
        "business_id",
        size(missing_names).alias("n_missing"),
        array_join(missing_names, " ").alias("missing_attributes"),
    )


def with_attributes(
    businesses_df: DataFrame, rated_df: DataFrame, unrated_df: DataFrame | None = None
) -> DataFrame:
    """Add ``has_attributes`` and the core attributes, which are either all present or all null."""
    attributes_df = rated_df.select(
        lit("train").alias("source"), "business_id", *CORE_ATTRIBUTES
    )
    if unrated_df is not None:
        complete_df = unrated_df.where(all_present(CORE_ATTRIBUTES))
        attributes_df = attributes_df.unionByName(
            complete_df.select(
                lit("test").alias("source"), "business_id", *CORE_ATTRIBUTES
            )
        )
    joined_df = businesses_df.join(
        attributes_df.withColumn("has_attributes", lit(True)), BUSINESS_KEY, "left"
    )
    return joined_df.fillna({"has_attributes": False})


def with_tip_count(businesses_df: DataFrame, tips_df: DataFrame) -> DataFrame:
    """Add ``tip_count``. Tips are aggregated first so that businesses with many tips do not skew the join."""
    counts_df = tips_df.groupBy("business_id").agg(count("*").alias("tip_count"))
    return businesses_df.join(counts_df, "business_id", "left").fillna({"tip_count": 0})


def with_checkins(businesses_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add ``total_checkins``, defaulting to 0 when missing."""
    joined_df = businesses_df.join(
        totals_df.select("business_id", "total_checkins"), "business_id", "left"
    )
    return joined_df.fillna({"total_checkins": 0})


def validate_one_row_per_business(
    businesses_df: DataFrame, derived_df: DataFrame, description: str
) -> None:
    """Raise ``ValueError`` with an offending key unless ``derived_df`` has exactly one row for every business."""
    counts_df = (
        businesses_df.select(*BUSINESS_KEY)
        .join(derived_df.groupBy(*BUSINESS_KEY).count(), BUSINESS_KEY, "left")
        .fillna({"count": 0})
    )
    invalid_row = counts_df.where(col("count") != 1).first()
    if invalid_row is not None:
        raise ValueError(
            f"Every business needs exactly one row of {description}: {invalid_row.asDict()}"
        )
