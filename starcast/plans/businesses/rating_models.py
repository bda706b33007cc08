"""Train business rating models and evaluate them on a holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, explode, lit

from starcast.models.level_lasso import level_lasso_path
from starcast.models.penalised import PenaltyPath
from starcast.models.trees.forest import Forests
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.pruning import RegressionTree
from starcast.models.trees.settings import ForestSettings
from starcast.models.trees.training import train_forests
from starcast.operators.metrics import Confusion, mse, safe_divide
from starcast.operators.sampling import is_holdout, is_train, with_split
from starcast.plans.businesses.feature_sets import (
    BASIC_FEATURES,
    FEATURES_WITH_ACTIVITY,
    FEATURES_WITH_ATTRIBUTES,
    FEATURES_WITH_STATE,
    FeatureSet,
)
from starcast.runtime import (
    checkpoint,
    collect_parameters,
    run_concurrently,
    create_local_df,
)
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables

RATING_FOREST = ForestSettings(trees=500, candidates="third")
CLASS_FOREST = ForestSettings(trees=500, candidates="sqrt")
SUBSAMPLED_RATING_FOREST = ForestSettings(
    trees=2000, candidates=5, sampling="subsample", min_split=20, min_leaf=7
)
SUBSAMPLED_CLASS_FOREST = ForestSettings(
    trees=500, candidates=5, sampling="subsample", min_split=20, min_leaf=7
)
CONDITIONAL_RATING_FOREST = replace(SUBSAMPLED_RATING_FOREST, conditional=True)
CONDITIONAL_CLASS_FOREST = replace(SUBSAMPLED_CLASS_FOREST, conditional=True)

# Activity features excluded from each ablation variant.
EXCLUDED_FEATURES = {
    "neither": ("tip_count", "total_checkins"),
    "tips": ("total_checkins",),
    "checkins": ("tip_count",),
    "both": (),
}


def collect_rating_classes(df: DataFrame) -> list[float]:
    """Collect the distinct ratings in ascending order."""
    distinct_ratings = collect_parameters(
        df.select("stars").distinct(), "distinct ratings"
    )
    return sorted(row.stars for row in distinct_ratings)


@dataclass(frozen=True)
class BusinessHoldout:
    """A 70/30 train/holdout split of the businesses for a feature set."""

    features: FeatureSet
    rows: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, features: FeatureSet
    ) -> "BusinessHoldout":
        return cls(
            features,
            with_split(features.rows(RawTables(spark, data_dir)), "business_id"),
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where(is_train())

    @property
    def holdout(self) -> DataFrame:
        return self.rows.where(is_holdout())

    @cached_property
    def grid(self) -> FeatureGrid:
        return self.features.grid(self.rows)

    def grow(
        self, *settings: ForestSettings, classes: Sequence[float] | None = None
    ) -> Forests:
        return train_forests(
            self.train, "business_id", "stars", self.grid, settings, classes
        )

    def lasso(self) -> PenaltyPath:
        return level_lasso_path(
            self.train,
            "business_id",
            "stars",
            self.features.numeric,
            self.features.categorical,
        )

    def forest_predictions(self, settings: ForestSettings) -> DataFrame:
        """Train a forest and return every business with its ``split``, plus a ``prediction`` for holdout rows."""
        columns = ["business_id", "stars", "split"]
        scored = self.grow(settings).predict(self.holdout, "business_id", columns)
        predictions = checkpoint(scored.select(*columns, "prediction"))
        return predictions.unionByName(
            self.train.select(*columns), allowMissingColumns=True
        )

    def class_table(self, settings: ForestSettings) -> DataFrame:
        """Train a forest classifier on the ratings and return its holdout confusion matrix."""
        classes = collect_rating_classes(self.rows)
        predictions = self.grow(settings, classes=classes).predict(
            self.holdout, "business_id", ["stars"]
        )
        confusion = Confusion.count(predictions, "stars", "prediction", classes)
        n_rows = self.rows.count()
        row_shares = safe_divide(confusion.counts, confusion.members[:, None])
        cells = zip(product(classes, classes), confusion.counts.flat, row_shares.flat)
        rows = [(*pair, n, share, n_rows) for pair, n, share in cells]
        schema = (
            "actual double, predicted double, n bigint, row_share double, n_rows bigint"
        )
        return create_local_df(self.rows.sparkSession, rows, schema)


def _evaluate_holdout(predictions: DataFrame) -> dict[str, float]:
    holdout = predictions.where(is_holdout())
    return (
        holdout.agg(
            count("*").alias("n_holdout"), mse("prediction").alias("holdout_mse")
        )
        .first()
        .asDict()
    )


def business_forest_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a random forest on 70% of the rated businesses and write its holdout predictions."""
    outputs = OutputFolder(spark, out_dir)
    predictions = BusinessHoldout.of(
        spark, data_dir, FEATURES_WITH_ACTIVITY
    ).forest_predictions(RATING_FOREST)
    holdout_predictions = predictions.where(is_holdout()).select(
        "business_id", "prediction"
    )
    train_ids = predictions.where(is_train()).select("business_id")
    run_concurrently(
        spark,
        lambda: outputs.write_report(
            "forest_holdout_report", _evaluate_holdout(predictions)
        ),
        lambda: outputs.write_csv("forest_predictions", holdout_predictions),
        lambda: outputs.write_csv("forest_training_businesses", train_ids),
    )
    return predictions


def tip_and_checkin_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether tip counts, check-ins or both reduce the random forest's holdout error."""
    experiment = BusinessHoldout.of(spark, data_dir, FEATURES_WITH_ACTIVITY)
    feature_subsets = [
        tuple(name for name in experiment.grid.names if name not in excluded)
        for excluded in EXCLUDED_FEATURES.values()
    ]
    forests = experiment.grow(
        *[replace(RATING_FOREST, features=subset) for subset in feature_subsets]
    )
    variants = lit(list(EXCLUDED_FEATURES))
    columns = ["variant", "business_id", "stars", "split"]
    scored = forests.predict(experiment.holdout, "business_id", columns[1:])
    scored = checkpoint(
        scored.withColumn("variant", variants[col("forest")]).select(
            *columns, "prediction"
        )
    )
    train_mean = lit(experiment.train.agg(avg("stars")).first()[0])
    mse_by_variant = scored.groupBy("variant").agg(
        mse("prediction").alias("holdout_mse"), mse(train_mean).alias("baseline_mse")
    )
    train_by_variant = experiment.train.withColumn("variant", explode(variants)).select(
        *columns
    )
    return scored.unionByName(train_by_variant, allowMissingColumns=True).join(
        broadcast(mse_by_variant), "variant", "left"
    )


def subsampled_forest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict holdout ratings with a large forest that samples without replacement."""
    predictions = BusinessHoldout.of(
        spark, data_dir, BASIC_FEATURES
    ).forest_predictions(SUBSAMPLED_RATING_FOREST)
    OutputFolder(spark, out_dir).write_report(
        "subsampled_forest_report", _evaluate_holdout(predictions)
    )
    return predictions


def conditional_inference_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict holdout ratings with a forest that selects features by permutation tests to avoid cardinality bias."""
    predictions = BusinessHoldout.of(
        spark, data_dir, FEATURES_WITH_ATTRIBUTES
    ).forest_predictions(CONDITIONAL_RATING_FOREST)
    OutputFolder(spark, out_dir).write_report(
        "conditional_forest_report", _evaluate_holdout(predictions)
    )
    return predictions


def forest_rating_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix for a random forest that treats each half-star rating as a class."""
    return BusinessHoldout.of(spark, data_dir, FEATURES_WITH_ATTRIBUTES).class_table(
        CLASS_FOREST
    )


def subsampled_forest_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix for a forest classifier that samples without replacement."""
    return BusinessHoldout.of(spark, data_dir, FEATURES_WITH_ATTRIBUTES).class_table(
        SUBSAMPLED_CLASS_FOREST
    )


def conditional_forest_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix for a forest classifier that selects features by permutation tests."""
    return BusinessHoldout.of(spark, data_dir, FEATURES_WITH_ATTRIBUTES).class_table(
        CONDITIONAL_CLASS_FOREST
    )


def business_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso regularisation path fitted on the training split, with cross-validated error."""
    return (
        BusinessHoldout.of(spark, data_dir, FEATURES_WITH_ACTIVITY).lasso().table(spark)
    )


def business_lasso_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a cross-validated lasso as a sparse linear baseline, using the random forest's features and split."""
    experiment = BusinessHoldout.of(spark, data_dir, FEATURES_WITH_ACTIVITY)
    lasso_path = experiment.lasso()
    predictions = experiment.rows.select(
        "business_id", "stars", "split", lasso_path.prediction().alias("prediction")
    )
    OutputFolder(spark, out_dir).write_report(
        "business_lasso_report", _evaluate_holdout(predictions) | lasso_path.report()
    )
    return predictions


def _compare_models(name: str, experiment: BusinessHoldout) -> list[tuple]:
    """Return one metrics row per model. The forests share training passes; the tree and lasso train concurrently."""
    train = experiment.train
    holdout = experiment.holdout
    grid = experiment.grid

    def evaluate_forests() -> dict[int, float]:
        predictions = experiment.grow(RATING_FOREST, SUBSAMPLED_RATING_FOREST).predict(
            holdout, "business_id", ["stars"]
        )
        return dict(predictions.groupBy("forest").agg(mse("prediction")).collect())

    mse_by_forest, tree, lasso, (n_train, train_mean) = run_concurrently(
        train.sparkSession,
        evaluate_forests,
        lambda: RegressionTree.fit(train, "business_id", "stars", grid),
        experiment.lasso,
        train.agg(count("*"), avg("stars")).first,
    )
    prediction_columns = lit(train_mean), tree.prediction(), lasso.prediction()
    n_holdout, baseline_mse, tree_mse, lasso_mse = holdout.agg(
        count("*"), *map(mse, prediction_columns)
    ).first()
    mse_by_model = {
        "forest": mse_by_forest.get(0),
        "subsampled_forest": mse_by_forest.get(1),
        "tree": tree_mse,
        "lasso": lasso_mse,
    }
    return [
        (name, model, n_train + n_holdout, n_train, holdout_mse, baseline_mse)
        for model, holdout_mse in mse_by_model.items()
    ]


def business_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout MSE for two forests, a tree and a lasso across the basic, state and attribute feature sets."""
    state_experiment, attribute_experiment = run_concurrently(
        spark,
        *[
            partial(BusinessHoldout.of, spark, data_dir, features)
            for features in (FEATURES_WITH_STATE, FEATURES_WITH_ATTRIBUTES)
        ]
    )
    experiments = {
        "basic": BusinessHoldout(BASIC_FEATURES, state_experiment.rows),
        "state": state_experiment,
        "attributes": attribute_experiment,
    }
    results = run_concurrently(
        spark, *[partial(_compare_models, *item) for item in experiments.items()]
    )
    schema = "feature_set string, model string, n_rows bigint, n_train bigint, holdout_mse double, baseline_mse double"
    return create_local_df(spark, (row for rows in results for row in rows), schema)
