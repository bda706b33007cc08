"""Business feature sets used for model training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.missing import is_finite
from starcast.models.trees.grid import FeatureGrid
from starcast.operators import businesses as ops
from starcast.operators.encoding import unpivot_levels, index_levels
from starcast.operators.joins import join_dimension
from starcast.plans.businesses.preparation import prepare_listings_with_imputed_hours
from starcast.runtime import checkpoint, run_concurrently
from starcast.sources.schemas import CORE_ATTRIBUTES
from starcast.sources.tables import RawTables


@dataclass(frozen=True)
class FeatureSet:
    """A subset of the business feature table's columns. Categorical columns are one-hot encoded for modelling."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def uses_attributes(self) -> bool:
        return not set(CORE_ATTRIBUTES).isdisjoint(self.categorical)

    def rows(self, tables: RawTables, sources: Sequence[str] = ("train",)) -> DataFrame:
        """Load businesses with these features, reading only the required tables. Train rows must have a rating."""
        businesses, attributes = run_concurrently(
            tables.spark,
            lambda: prepare_listings_with_imputed_hours(tables.businesses(sources)),
            lambda: load_rated_attributes(tables) if self.uses_attributes else None,
        )
        businesses = businesses.dropna(subset="review_count").where(
            is_finite("stars") | ~ops.is_rated_source()
        )
        if self.uses_attributes:
            test_attributes = (
                tables.read("attributes_test") if "test" in sources else None
            )
            businesses = ops.with_attributes(
                businesses, attributes, test_attributes
            ).where("has_attributes")
        if "tip_count" in self.numeric:
            businesses = ops.with_tip_count(businesses, tables.read("tips"))
        if "total_checkins" in self.numeric:
            businesses = ops.with_checkins(
                businesses, ops.sum_checkins(tables.read_texts("checkins"))
            )
        # Hours are null only if no business reports any. Filling with a constant makes every model ignore the feature.
        return checkpoint(
            businesses.fillna({"hours": 0}).select(
                *ops.BUSINESS_KEY, "stars", *self.numeric, *self.categorical
            )
        )

    def grid(self, df: DataFrame) -> FeatureGrid:
        """Fit the feature grid used by the tree models."""
        return FeatureGrid.fit(df, self.numeric, self.categorical)


BASIC_FEATURES = FeatureSet(("review_count", "hours"), ("city", "category"))
FEATURES_WITH_STATE = FeatureSet(
    BASIC_FEATURES.numeric, (*BASIC_FEATURES.categorical, "state")
)
FEATURES_WITH_ATTRIBUTES = FeatureSet(
    BASIC_FEATURES.numeric, (*BASIC_FEATURES.categorical, *CORE_ATTRIBUTES)
)
FEATURES_WITH_ACTIVITY = FeatureSet(
    (*BASIC_FEATURES.numeric, "tip_count", "total_checkins"),
    FEATURES_WITH_ATTRIBUTES.categorical,
)


def load_rated_attributes(tables: RawTables) -> DataFrame:
    """Load stars and core attributes for rated businesses with no missing core attributes."""
    return ops.filter_complete_attributes(
        ops.attach_attributes(
            tables.read("business_train"), tables.read("attributes_train")
        )
    )


def business_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of categorical levels from the rated businesses and apply it to all businesses."""
    tables = RawTables(spark, data_dir)
    columns = [*FEATURES_WITH_STATE.categorical, *CORE_ATTRIBUTES]
    listings = ops.clean_listings(tables.businesses())
    businesses = ops.with_attributes(
        listings, load_rated_attributes(tables), tables.read("attributes_test")
    )
    businesses = checkpoint(businesses.select(*ops.BUSINESS_KEY, *columns))
    level_index = index_levels(businesses.where(ops.is_rated_source()), columns)
    unpivoted = unpivot_levels(businesses, ops.BUSINESS_KEY, columns)
    return join_dimension(unpivoted, level_index, ["column_name", "level"]).select(
        *ops.BUSINESS_KEY, *level_index.columns
    )
