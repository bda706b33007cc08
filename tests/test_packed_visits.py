"""Test that regression forest optimizations avoid redundant work without changing the trees."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.models.trees import growth, packed_visits, training
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.grove import FeatureSampler, Grove
from starcast.models.trees.histograms import Histogram
from starcast.models.trees.settings import ForestSettings
from starcast.plans.businesses.preparation import prepare_listings_with_imputed_hours
from starcast.sources.tables import RawTables
from tests.test_crown_counts import make_random_block

FOREST_SETTINGS = ForestSettings(trees=25)


def grow_trees(grid, block, settings):
    (tree_group,) = Grove.plant(settings)
    visits = block.sample(tree_group)
    tree_ids = np.arange(tree_group.n_trees)
    sums = Histogram.count(visits.nodes, None, block.amounts(tree_group, visits)).sums
    roots = growth.Front(tree_ids, tree_ids, tree_group.tree_salts, 0 * tree_ids, sums)
    return growth.grow_to_leaves(
        tree_group, grid, FeatureSampler(tree_group, grid), block, visits, roots
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"conditional": True},
        {"sampling": "subsample", "candidates": 5},
        {"features": ("x",)},
        {"max_depth": 3},
    ],
)
def test_packed_and_sorted_visits_produce_identical_trees(monkeypatch, changes):
    args = *make_random_block(600, None), replace(FOREST_SETTINGS, **changes)
    with monkeypatch.context() as patch:
        patch.setattr(packed_visits, "VISITS_PER_STEP", 700)
        patch.setattr(growth, "Columns", None)
        packed_result = grow_trees(*args)
    monkeypatch.setattr(packed_visits, "WORD_BITS", 0)
    monkeypatch.setattr(growth, "VISITS_PER_STEP", 300)
    assert packed_result.to_bytes() == grow_trees(*args).to_bytes()


def test_packed_layout_rejects_labels_with_inexact_sums():
    layout = packed_visits.BitFieldLayout(make_random_block(1, None)[0])
    assert [
        layout.suit(np.array([3.5, label]), 1000, 10) for label in (-1, 0.1, 1e15)
    ] == [True, False, False]


def test_shuffle_batches_share_top_levels_and_blocks_are_balanced_across_cores(
    spark, monkeypatch
):
    df = spark.range(300).select(
        "id", (col("id") % 17).alias("x"), (col("id") % 34).alias("y")
    )
    calls = []
    original_grow = training.grow_crowns
    settings = [ForestSettings(trees=75, max_depth=3)]
    monkeypatch.setattr(training, "task_slots", lambda _: 2)
    monkeypatch.setattr(training, "VISITS_PER_GROVE", 1)
    with training.binned(
        df, "id", "y", FeatureGrid.fit(df, ["x"], []), rows_per_task=120
    ) as table:
        expected = sorted(table.grow(settings).predict(df, "id", ["id"]).collect())
        monkeypatch.setattr(training, "VISITS_PER_SHIPMENT", 1)
        monkeypatch.setattr(
            training,
            "grow_crowns",
            lambda *args: calls.append(args) or original_grow(*args),
        )
        assert (
            sorted(table.grow(settings).predict(df, "id", ["id"]).collect()) == expected
        )
    assert len(calls) == 1 and table.n_blocks == 4


def test_opening_hours_are_not_reparsed_after_fit(spark, made_up):
    assert not prepare_listings_with_imputed_hours(
        RawTables(spark, str(made_up)).businesses()
    ).inputFiles()
