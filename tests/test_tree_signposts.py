"""Traversal advances several levels at a time, so rows at a terminal node must stay there."""

import numpy as np

from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.nodes import Nodes


def test_rows_stay_at_leaves_and_subtree_placeholders():
    grid = FeatureGrid({"x": np.arange(300.0)}, {"kind": ["a", "b"]})
    nodes = Nodes(
        np.array([280, -2, 303, 0, 0]), np.array([1, 7, 3, 0, 0]), np.ones((1, 5))
    )
    bins = np.array([[1, 303], [280, 302], [280, 0], [281, 303]])
    split_table = nodes.signposts(grid)
    node_ids = np.zeros(len(bins), int)
    for _ in range(5):
        splits = split_table.at(node_ids)
        node_ids = splits.child + splits.matches(bins.ravel(), 2 * np.arange(len(bins)))
    assert node_ids.tolist() == [4, 3, 3, 1]
