"""Tests for tree traversal over large numbers of rows."""

import numpy as np

from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.nodes import Nodes, Visits
from tests.test_tree_memory import measure_peak_memory


def test_traversal_peak_memory_is_under_twice_the_result_size():
    stump = Nodes(np.array([1, 0, 0]), np.array([1, 0, 0]), np.ones((2, 3)))
    grid = FeatureGrid({"x": np.zeros(1)}, {})
    bins = 1 + np.arange(500_000)[:, None] % 2
    visits = Visits.at_roots(np.ones((1, 500_000), bool))
    leaf_visits, peak = measure_peak_memory(lambda: stump.descend(grid, bins, visits))
    assert (
        leaf_visits.nodes == 3 - bins[:, 0]
    ).all() and peak < 2 * leaf_visits.nodes.nbytes
