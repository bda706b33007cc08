"""Data profiling and key integrity checks for the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_count,
    when,
)

from starcast.functions.lists import list_entries
from starcast.functions.missing import is_present
from starcast.operators.businesses import (
    BUSINESS_KEY,
    is_rated_source,
    compute_weekly_hours,
)
from starcast.operators.profiling import profile_columns
from starcast.operators.tabulation import union_with_label
from starcast.runtime import run_concurrently
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import SOURCES, RawTables

PROFILED_TABLES = (
    "business_train",
    "business_test",
    "attributes_train",
    "review_train",
    "review_test",
    "tips",
    "checkins",
    "reviewers",
)
PREVIEW_ROWS = 6


def raw_table_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each raw column's type, null count and empty count, and write previews of the business tables."""
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)

    def profile_table(name: str) -> DataFrame:
        table = tables.read_as_stored(name)
        if name.startswith("business_"):
            outputs.write_csv(
                f"{name}_preview", table.orderBy("row_id").limit(PREVIEW_ROWS)
            )
        return profile_columns(table)

    profiles = run_concurrently(
        spark, *[partial(profile_table, name) for name in PROFILED_TABLES]
    )
    return union_with_label("table_name", dict(zip(PROFILED_TABLES, profiles)))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business IDs, review IDs and user-business pairs across the train and test sources."""
    tables = RawTables(spark, data_dir)
    business_keys = tables.businesses().unpivot(
        "source", "business_id", "key_name", "key_value"
    )
    reviews = tables.reviews().withColumn(
        "user_business", concat("user_id", lit(" "), "business_id")
    )
    review_keys = reviews.unpivot(
        "source", ["review_id", "user_business"], "key_name", "key_value"
    )
    return (
        business_keys.unionByName(review_keys)
        .where(isnotnull("key_value"))
        .groupBy("key_name", "key_value")
        .agg(
            count_if(is_rated_source()).alias("n_train"),
            count_if(~is_rated_source()).alias("n_test"),
        )
        .where(col("n_train") + col("n_test") > 1)
    )


def unlisted_business_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business IDs referenced by reviews, tips or check-ins but missing from the corresponding business table."""
    tables = RawTables(spark, data_dir)
    references = union_with_label(
        "table_name",
        {
            name: tables.read(name).select("business_id")
            for name in ("review_train", "review_test", "tips", "checkins")
        },
    )
    counts = (
        references.dropna()
        .groupBy("table_name", "business_id")
        .agg(count("*").alias("n_rows"))
    )
    listings = (
        tables.businesses()
        .groupBy("business_id")
        .agg(
            bool_or(is_rated_source()).alias("rated"),
            bool_or(~is_rated_source()).alias("unrated"),
        )
    )
    in_any_table = col("rated") | col("unrated")
    in_expected_table = (
        when(col("table_name") == "review_train", col("rated"))
        .when(col("table_name") == "review_test", col("unrated"))
        .otherwise(in_any_table)
    )
    joined = counts.join(listings, "business_id", "left").fillna(
        False, ["rated", "unrated"]
    )
    return joined.where(~in_expected_table).select(
        "table_name", "business_id", "n_rows", in_any_table.alias("listed_elsewhere")
    )


def hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts of businesses with raw opening hours against those with fully or partially parsed hours."""
    tables = RawTables(spark, data_dir)

    def reconcile(businesses: DataFrame) -> DataFrame:
        raw_hours_stats = businesses.select(
            *BUSINESS_KEY,
            is_present("hours").alias("stated"),
            (regexp_count("hours", lit(",")) + 1).alias("n_pieces"),
        )
        return raw_hours_stats.join(
            compute_weekly_hours(businesses), BUSINESS_KEY, "left"
        ).agg(
            count("*").alias("n_businesses"),
            count_if("stated").alias("n_stated"),
            count("open_days").alias("n_derived"),
            count_if(col("stated") & isnull("open_days")).alias("n_lost"),
            count_if(col("open_days") < col("n_pieces")).alias("n_partial"),
        )

    counts = union_with_label(
        "source", {source: reconcile(tables.businesses([source])) for source in SOURCES}
    )
    return counts.withColumn("counts_match", col("n_stated") == col("n_derived"))


def list_column_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category, friend, elite year and check-in lists into one row per entry."""
    tables = RawTables(spark, data_dir)

    def unpivot_list_columns(
        table_name: str, id_column: str, columns: list[str]
    ) -> DataFrame:
        df = tables.read(table_name).withColumnRenamed(id_column, "owner_id")
        return df.unpivot("owner_id", columns, "list_name", "listed")

    return (
        unpivot_list_columns("business_train", "business_id", ["categories"])
        .unionByName(unpivot_list_columns("reviewers", "user_id", ["friends", "elite"]))
        .unionByName(unpivot_list_columns("checkins", "business_id", ["time_slots"]))
        .select(
            "list_name",
            "owner_id",
            posexplode(list_entries("listed")).alias("pos", "entry"),
        )
        .withColumn("pos", col("pos") + 1)
    )
