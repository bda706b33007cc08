"""Tests for tree training against a brute-force reference, and for random forest invariants."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, pmod, signum, when

from starcast.models.trees import crowns, scoring, training
from starcast.models.trees.forest import Forests
from starcast.models.trees.grid import BINS_CONF_KEY, NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import Grove, splitmix64
from starcast.models.trees.growth import merge_duplicate_visits
from starcast.models.trees.histograms import RowBlock
from starcast.models.trees.level_forest import fit_by_level, predict_by_level
from starcast.models.trees.nodes import Nodes
from starcast.models.trees.settings import ForestSettings
from starcast.models.trees.training import train_forests
from starcast.operators.encoding import build_indicator_columns
from starcast.runtime import checkpoint, create_local_df
from starcast.sources.outputs import OutputFolder
from tests.support.comparing import rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=60, max_depth=4)
SINGLE_TREE_SETTINGS = ForestSettings(
    trees=1, candidates="all", sampling="all", max_depth=3, min_split=20, min_leaf=7
)


@pytest.fixture(scope="module")
def points():
    """Sample data whose label depends on ``size`` and one colour; ``noise`` is high-cardinality and uninformative."""
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(
        {
            "id": range(600),
            "size": rng.integers(-10, 15, 600),
            "noise": rng.integers(0, 30, 600),
        }
    )
    pdf["colour"] = rng.choice(np.array(["red", "green", "blue", None]), 600)
    pdf["y"] = (
        np.round(
            64 * (pdf["size"] / 8 + (pdf.colour == "red") + rng.normal(0, 0.4, 600))
        )
        / 64
    )
    return pdf


@pytest.fixture(scope="module")
def df(spark, points):
    schema = "id bigint, size bigint, noise bigint, colour string, y double"
    return create_local_df(spark, points.itertuples(index=False), schema)


@pytest.fixture(scope="module")
def grid(df):
    return FeatureGrid.fit(df, ["size", "noise"], ["colour"])


def predictions(df, forests, forest_index: int = 0, **options) -> np.ndarray:
    predictions_pdf = forests.predict(df, "id", ["id"], **options).toPandas()
    return (
        predictions_pdf[predictions_pdf.forest == forest_index]
        .sort_values("id")
        .prediction.to_numpy()
    )


def get_root_splits(forests) -> list[np.ndarray]:
    """Return the root split cell of every tree, as one array per forest."""
    root_cells = [[] for _ in forests.settings]
    for grove, piece in zip(
        forests.groves, sorted(forests.pieces.collect()), strict=True
    ):
        root_cells[grove.forest].extend(
            Nodes.from_bytes(piece.structure, piece.sums).split_cell[: grove.n_trees]
        )
    return list(map(np.array, root_cells))


def brute_force_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree by trying every threshold of every feature, and return each row's leaf means."""
    split_masks = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    split_masks = [mask for mask in split_masks if 7 <= mask.sum() <= len(mask) - 7]
    means = np.tile(targets.mean(axis=0), (len(targets), 1))
    if depth and len(targets) >= 20 and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: sum(
                child.sum() * targets[child].var(axis=0).sum()
                for child in (mask, ~mask)
            ),
        )
        for child in (left_mask, ~left_mask):
            means[child] = brute_force_tree(features[child], targets[child], depth - 1)
    return means


def test_regression_tree_matches_brute_force(df, grid, points):
    features = pd.get_dummies(points[["size", "noise", "colour"]]).to_numpy(float)
    tree = train_forests(df, "id", "y", grid, [SINGLE_TREE_SETTINGS])
    np.testing.assert_allclose(
        predictions(df, tree),
        brute_force_tree(features, points[["y"]].to_numpy(), 3)[:, 0],
    )


def test_classification_tree_matches_brute_force_and_predicts_original_labels(
    df, grid, points
):
    features = pd.get_dummies(points[["size", "noise", "colour"]]).to_numpy(float)
    classes = [1.0, 4.0, 4.5]
    labelled_df = df.withColumn(
        "y", when(col("y") < 0, 1.0).when(col("y") < 1, 4.0).otherwise(4.5)
    )
    tree = train_forests(labelled_df, "id", "y", grid, [SINGLE_TREE_SETTINGS], classes)
    probabilities = brute_force_tree(
        features, np.eye(3)[np.digitize(points.y, [0, 1])], 3
    )
    np.testing.assert_array_equal(
        predictions(df, tree), np.take(classes, probabilities.argmax(axis=1))
    )


def test_forest_matches_mllib_within_seed_variation(df, grid):
    feature_array = array(
        "size",
        "noise",
        *[
            indicator.cast("double")
            for indicator in build_indicator_columns(grid.levels).values()
        ],
    )
    features_df = df.withColumn("features", array_to_vector(feature_array))
    train_df = features_df.where("id < 400").coalesce(1)
    holdout_df = features_df.where("id >= 400").orderBy("id")
    mllib_regressor = RandomForestRegressor(
        labelCol="y", numTrees=60, maxDepth=4, minInstancesPerNode=5
    )
    models = [
        mllib_regressor.setFeatureSubsetStrategy("3").setSeed(seed).fit(train_df)
        for seed in (1, 2000, 30_000)
    ]
    expected = np.array(
        [
            [row.prediction for row in model.transform(holdout_df).collect()]
            for model in models
        ]
    )
    actual = predictions(
        holdout_df,
        train_forests(
            train_df, "id", "y", grid, [replace(SMALL_FOREST_SETTINGS, candidates=3)]
        ),
    )
    assert (
        np.abs(actual - expected).mean()
        < 1.5 * np.abs(np.roll(expected, 1, axis=0) - expected).mean()
    )


@pytest.mark.parametrize("classes", [None, [-1.0, 0.0, 1.0]])
def test_forest_is_invariant_to_partitioning_and_joint_training(
    df, grid, monkeypatch, classes
):
    df = df.withColumn("y", signum("y")) if classes else df
    settings = ForestSettings(trees=30, candidates=3)
    single_forest = train_forests(df, "id", "y", grid, [settings], classes)
    monkeypatch.setattr(training, "BRANCHES_PER_WAVE", 600)
    monkeypatch.setattr(training, "VISITS_PER_GROVE", 1)
    monkeypatch.setattr(training, "PLOT_BYTES", 40_000)
    monkeypatch.setattr(crowns, "LEVELS_PER_NOTE", 2)
    monkeypatch.setattr(crowns, "NODES_PER_RANGE", 16)
    monkeypatch.setattr(crowns, "CELLS_PER_MERGE", 1000)
    joint_forests = train_forests(
        df.repartition(5),
        "id",
        "y",
        grid,
        [replace(settings, seed=1), settings],
        classes,
        rows_per_task=250,
    )
    for out_of_bag in (False, True):
        expected = predictions(df, single_forest, out_of_bag=out_of_bag)
        np.testing.assert_array_equal(
            predictions(df, joint_forests, 1, out_of_bag=out_of_bag), expected
        )
    assert joint_forests.importances()[1] == pytest.approx(
        single_forest.importances()[0]
    )
    assert (predictions(df, single_forest) != predictions(df, joint_forests)).any()


def test_small_tree_splits_top_levels_across_tasks_and_distributes_subtrees(
    df, grid, monkeypatch
):
    monkeypatch.setattr(training, "task_slots", lambda _: 4)
    top_piece, *subtree_pieces = sorted(
        train_forests(
            df, "id", "y", grid, [replace(SINGLE_TREE_SETTINGS, max_depth=6)]
        ).pieces.collect()
    )
    assert len(subtree_pieces) > 1
    top_nodes = Nodes.from_bytes(top_piece.structure, top_piece.sums)
    assert top_nodes.sums[0, top_nodes.split_cell < 0].max() <= df.count() / 4


def test_tree_depth_is_unlimited_by_default(spark):
    # Each split separates only one categorical level from the rest, so the tree degenerates into a chain.
    df = spark.range(800).select(
        "id", (col("id") % 80).cast("string").alias("kind"), (col("id") % 80).alias("y")
    )
    settings = ForestSettings(trees=1, candidates="all", sampling="all")
    tree = train_forests(df, "id", "y", FeatureGrid.fit(df, [], ["kind"]), [settings])
    np.testing.assert_array_equal(predictions(df, tree), np.arange(800) % 80)


def test_seeded_forest_is_reproducible_across_releases(spark):
    size, kind = col("id") * 7 % 25, col("id") % 4
    df = spark.range(600).select(
        "id", size, kind.cast("string"), size / 8 + kind + col("id") % 11 / 4
    )
    df = df.toDF("id", "size", "kind", "y")
    settings = ForestSettings(trees=60, candidates=2)
    forest = train_forests(
        df, "id", "y", FeatureGrid.fit(df, ["size"], ["kind"]), [settings]
    )
    expected = [
        1.8643393054022455,
        3.063743551960215,
        4.809731731761713,
        6.473979119327851,
    ]
    assert list(predictions(df.where("id < 4"), forest)) == expected


def test_saved_forest_predictions_match_for_batched_and_shuffled_scoring(
    spark, df, grid, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "VISITS_PER_GROVE", 1)
    folds_df = df.withColumn("fold", col("id") % 3)
    outputs = OutputFolder(spark, str(tmp_path))
    settings = [SMALL_FOREST_SETTINGS, replace(SMALL_FOREST_SETTINGS, held_out_fold=1)]
    forests = train_forests(folds_df.where("id < 250"), "id", "y", grid, settings)
    expected = rows(forests.predict(folds_df, "id", ["id"], out_of_bag=True))
    forests.save(outputs, "forest")
    monkeypatch.setattr(scoring, "WAVE_BYTES", 25_000)
    for max_batches in (6, 0):
        monkeypatch.setattr(scoring, "MOST_WAVES", max_batches)
        assert (
            rows(
                Forests.load(outputs, "forest").predict(
                    folds_df, "id", ["id"], out_of_bag=True
                )
            )
            == expected
        )


def test_merges_rows_with_identical_remaining_features(grid):
    cells = np.column_stack(
        [
            1 + np.arange(300) % 3,
            grid.first_cells[1] + np.arange(300) % 30,
            np.full(300, NODE_TOTAL_CELL),
        ]
    )
    row_hashes = splitmix64(np.arange(300, dtype=np.uint64))
    batch = pa.record_batch(
        {"draw": row_hashes, "fold": [0] * 300, "label": [2.0] * 300}
    )
    block, (grove,) = RowBlock(batch, cells, None), Grove.plant(
        ForestSettings(trees=4, features=("size",))
    )
    distinct_rows, merged_visits = merge_duplicate_visits(
        grove, grid, block, visits := block.sample(grove)
    )
    assert len(distinct_rows) == 3 and len(merged_visits.keys) == 3 * 4
    assert merged_visits.sums.sum(axis=1).tolist() == [
        visits.tags.sum(),
        2 * visits.tags.sum(),
    ]


def test_out_of_bag_prediction_has_no_label_leakage(df, grid, points):
    perturbed_df = df.withColumn("y", when(col("id") == 0, 50.0).otherwise(col("y")))
    before, after = (
        predictions(
            df,
            train_forests(train_df, "id", "y", grid, [SMALL_FOREST_SETTINGS]),
            out_of_bag=True,
        )
        for train_df in (df, perturbed_df)
    )
    assert before[0] == after[0] and (before != after).any()
    assert np.mean((before - points.y) ** 2) < 0.5 * points.y.var()


def test_holding_out_fold_matches_filtering_out_its_rows(df, grid):
    folds_df = df.withColumn("fold", col("id") % 3)
    holdout_forest = train_forests(
        folds_df, "id", "y", grid, [replace(SMALL_FOREST_SETTINGS, held_out_fold=1)]
    )
    filtered_forest = train_forests(
        folds_df.where("fold <> 1"), "id", "y", grid, [SMALL_FOREST_SETTINGS]
    )
    np.testing.assert_array_equal(
        predictions(folds_df, holdout_forest),
        predictions(folds_df.where("fold = 1"), filtered_forest),
    )


def test_permutation_tests_avoid_high_cardinality_bias(spark):
    rng = np.random.default_rng(10)
    feature_cols = [f"{prefix}{i}" for prefix in ("fine", "coarse") for i in range(40)]
    values = np.column_stack(
        [
            rng.integers(0, 30, (300, 40)),
            rng.integers(0, 2, (300, 40)),
            rng.integers(0, 9, 300),
        ]
    )
    noise_df = create_local_df(
        spark,
        np.column_stack([values, range(300)]),
        " bigint, ".join([*feature_cols, "y", "id bigint"]),
    )
    stump_settings = ForestSettings(
        trees=400, candidates=5, sampling="subsample", max_depth=1
    )
    grid = FeatureGrid.fit(noise_df, feature_cols, [])
    greedy_rate, conditional_rate = (
        np.mean(grid.feature_of_cell[cells] < 40)
        for cells in get_root_splits(
            train_forests(
                noise_df,
                "id",
                "y",
                grid,
                [stump_settings, replace(stump_settings, conditional=True)],
            )
        )
    )
    assert greedy_rate > 0.7 and 0.35 < conditional_rate < 0.65


def test_conditional_split_selects_most_correlated_feature_and_best_threshold(spark):
    bump = np.arange(400) % 20
    trend = np.arange(400) // 20
    y = 4.0 * (np.abs(bump - 9.5) < 5) + (trend > 12)
    df = create_local_df(
        spark,
        zip(range(400), bump, trend, y),
        "id bigint, bump bigint, trend bigint, y double",
    )
    grid = FeatureGrid.fit(df, ["bump", "trend"], [])
    stump_settings = replace(SINGLE_TREE_SETTINGS, max_depth=1)
    trees = train_forests(
        df, "id", "y", grid, [stump_settings, replace(stump_settings, conditional=True)]
    )
    assert [grid.describe(cells[0])[:2] for cells in get_root_splits(trees)] == [
        ("bump", 4),
        ("trend", 12),
    ]


@pytest.mark.parametrize(
    ("sampling", "mean", "most"), [("bootstrap", 1, 12), ("subsample", 0.632, 1)]
)
def test_samples_have_expected_size_and_are_independent(sampling, mean, most):
    sample_counts = Grove.plant(ForestSettings(sampling=sampling))[0].times_drawn(
        splitmix64(np.arange(40_000, dtype=np.uint64))
    )
    assert [sample_counts.mean(), (sample_counts > 0).mean()] == pytest.approx(
        [mean, 0.632], abs=0.005
    ) and sample_counts.max() <= most
    np.testing.assert_allclose(
        np.corrcoef(sample_counts), np.eye(len(sample_counts)), atol=0.03
    )


def test_bins_have_approximately_equal_frequency(spark):
    skewed_df = spark.range(1, 20_001).select(
        F.pow("id", 3).alias("x"), lit(0).alias("constant")
    )
    bin_edges = FeatureGrid.fit(skewed_df, ["x", "constant"], [], bins=10).cuts
    np.testing.assert_allclose(
        np.cbrt(bin_edges["x"]), np.arange(2000, 20_000, 2000), rtol=0.01
    )
    assert len(bin_edges["constant"]) == 0


def test_predictions_are_invariant_to_feature_shift_scale_and_row_order(spark):
    x = pmod(F.hash("id"), lit(700))
    df = spark.range(1500).select(
        "id", x.alias("x"), (floor(x / 50) % 3 + col("id") % 2).alias("y")
    )
    results = [
        predictions(
            input_df,
            train_forests(
                input_df,
                "id",
                "y",
                FeatureGrid.fit(input_df, ["x"], []),
                [ForestSettings(trees=10)],
            ),
        )
        for input_df in (
            df,
            df.withColumn("x", col("x") / 1000 - 12_345).repartition(3, "y"),
        )
    ]
    np.testing.assert_array_equal(*results)


def test_dominant_value_does_not_collapse_other_bins(spark):
    capped_df = spark.range(50_000).select(
        least("id", lit(100)).alias("x"), lit(None).cast("int").alias("none")
    )
    bin_edges = FeatureGrid.fit(capped_df, ["x", "none"], [], bins=10).cuts
    assert list(bin_edges["x"]) == [20, 40, 60, 80] and len(bin_edges["none"]) == 0


def test_session_config_sets_bin_count(spark):
    session = spark.newSession()
    session.conf.set(BINS_CONF_KEY, "2000")
    assert len(FeatureGrid.fit(session.range(1000), ["id"], []).cuts["id"]) == 999


def test_level_forest_recovers_level_means_and_maps_unseen_to_first_level(spark):
    train_rows = [(i, "abc"[i % 3], 10.0 * (i % 3) + i % 2) for i in range(300)]
    train_df = create_local_df(spark, train_rows, "id int, kind string, y double")
    test_df = create_local_df(spark, zip(["a", "b", "c", "new", None]), "kind string")
    forest = fit_by_level(
        train_df, "id", "y", "kind", ForestSettings(100, candidates=2)
    )
    actual = dict(predict_by_level(test_df, forest, "kind").collect())
    assert actual == pytest.approx(
        {"a": 0.5, "b": 10.5, "c": 20.5, "new": 0.5, None: 0.5}, abs=0.05
    )
    assert actual["a"] == actual["new"] == actual[None]
    untrained_predictions_df = predict_by_level(
        test_df,
        fit_by_level(train_df.limit(0), "id", "y", "kind", SMALL_FOREST_SETTINGS),
        "kind",
    )
    assert {row.prediction for row in untrained_predictions_df.collect()} == {None}
