"""Tests that subtree histograms are computed in small batches of nodes."""

import numpy as np
import pytest

from starcast.models.trees import growth
from starcast.models.trees.grove import FeatureSampler, Grove
from starcast.models.trees.histograms import Histogram
from starcast.models.trees.settings import ForestSettings
from tests.test_crown_counts import track_key_counts, make_random_block


@pytest.mark.parametrize(
    ("n_classes", "conditional"), [(None, False), (None, True), (3, False)]
)
def test_small_batches_grow_identical_trees_with_bounded_key_counts(
    monkeypatch, n_classes, conditional
):
    grid, block = make_random_block(600, n_classes)
    (tree_group,) = Grove.plant(ForestSettings(trees=25, conditional=conditional))
    samples = block.sample(tree_group)
    tree_ids = np.arange(25)
    totals = block.by_class(
        Histogram.count(
            block.keyed(samples.nodes, samples.rows),
            None,
            block.amounts(tree_group, samples),
        )
    )
    roots = growth.Front(
        tree_ids, tree_ids, tree_group.tree_salts, 0 * tree_ids, totals.sums
    )
    expected = growth.grow_to_leaves(
        tree_group, grid, FeatureSampler(tree_group, grid), block, samples, roots
    )

    monkeypatch.setattr(growth, "VISITS_PER_STEP", 300)
    key_counts = track_key_counts(monkeypatch)
    actual = growth.grow_to_leaves(
        tree_group, grid, FeatureSampler(tree_group, grid), block, samples, roots
    )
    assert actual.to_bytes() == expected.to_bytes() and len(actual.split_cell) > 500
    assert max(key_counts) <= len(samples.rows)
