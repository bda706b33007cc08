"""Feature drift between the train and test sets of businesses and reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from starcast.functions.ratings import vote_sign
from starcast.functions.text import tokens
from starcast.models.review_features import collect_pruned_vocabulary
from starcast.operators import businesses as ops
from starcast.operators.drift import level_drift, number_drift
from starcast.operators.layout import repartition_if_small
from starcast.operators.vocabulary import build_document_term_matrix
from starcast.plans.businesses.feature_sets import load_rated_attributes
from starcast.plans.businesses.preparation import prepare_listings_with_observed_hours
from starcast.plans.reviews.features import ReviewSummaries
from starcast.plans.reviews.sentiment import business_tip_sentiment
from starcast.runtime import checkpoint, run_concurrently, create_local_df
from starcast.sources.schemas import CORE_ATTRIBUTES
from starcast.sources.tables import RawTables

BUSINESS_NUMERIC_FEATURES = ("review_count", "observed_hours", "sentiment")
BUSINESS_CATEGORICAL_FEATURES = ("city", "category", *CORE_ATTRIBUTES)
FEATURES_BY_TYPE = {
    "number": (*BUSINESS_NUMERIC_FEATURES, "n_tokens"),
    "level": (*BUSINESS_CATEGORICAL_FEATURES, "cool_flag", "word", "term"),
}


def train_test_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the training data and the unrated businesses and reviews."""
    tables = RawTables(spark, data_dir)
    summaries = ReviewSummaries(spark, data_dir)
    businesses, reviews = run_concurrently(
        spark,
        lambda: _load_business_features(tables),
        lambda: checkpoint(summaries.both),
    )
    terms = build_document_term_matrix(
        reviews, ["source"], collect_pruned_vocabulary(summaries.train)
    )
    words = repartition_if_small(tables.reviews().select("source", "text")).withColumn(
        "word", explode(tokens("text"))
    )

    numeric_values = _unpivot_features(
        businesses, BUSINESS_NUMERIC_FEATURES, "double"
    ).union(_unpivot_features(reviews, ["n_tokens"], "double"))
    categorical_values = (
        _unpivot_features(businesses, BUSINESS_CATEGORICAL_FEATURES, "string")
        .union(
            _unpivot_features(
                reviews.withColumn("cool_flag", vote_sign("cool")),
                ["cool_flag"],
                "string",
            )
        )
        .union(_unpivot_features(words, ["word"], "string"))
        .union(terms.select("source", lit("term"), "term", "n"))
    )
    drift_metrics = DataFrame.union(
        *run_concurrently(
            spark,
            lambda: number_drift(numeric_values),
            lambda: level_drift(categorical_values),
        )
    )
    feature_types = [
        (feature, kind)
        for kind, features in FEATURES_BY_TYPE.items()
        for feature in features
    ]
    report = create_local_df(spark, feature_types, "feature string, kind string").join(
        drift_metrics, "feature", "left"
    )
    return report.fillna(0, ["n_train", "n_test", "null_train", "null_test"])


def _load_business_features(tables: RawTables) -> DataFrame:
    listings = prepare_listings_with_observed_hours(tables.businesses())
    enriched_listings = ops.with_attributes(
        listings, load_rated_attributes(tables), tables.read("attributes_test")
    )
    features = enriched_listings.join(
        business_tip_sentiment(tables.spark, tables.folder), "business_id", "left"
    )
    return checkpoint(
        features.select(
            "source", *BUSINESS_NUMERIC_FEATURES, *BUSINESS_CATEGORICAL_FEATURES
        )
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], value_type: str
) -> DataFrame:
    typed = df.select("source", *[col(name).cast(value_type) for name in features])
    return typed.unpivot("source", list(features), "feature", "value").withColumn(
        "n", lit(1).cast("bigint")
    )
