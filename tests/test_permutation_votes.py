"""Test tree traversal for permutation importance when rows must be shuffled to the partitions holding the trees."""

import numpy as np

from starcast.models.trees import scoring
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.nodes import Nodes, Visits
from starcast.models.trees.training import train_forests


def test_traversal_forks_once_for_repeated_splits_on_same_feature():
    tree = Nodes(
        np.array([1, 2, 0, 3, 0, 0, 0]),
        np.array([1, 3, 0, 5, 0, 0, 0]),
        np.ones((2, 7)),
    )
    grid = FeatureGrid({"x": np.arange(3.0)}, {})
    root_visits = Visits.at_roots(np.full((1, 1), scoring.ORIGINAL_VERSION))
    leaf_visits = scoring.descend_with_permutations(
        tree, grid, np.array([[4]]), np.array([[1]]), root_visits
    )
    assert sorted(zip(leaf_visits.tags, leaf_visits.nodes)) == [(1, 5), (2, 5), (3, 2)]
