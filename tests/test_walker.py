"""Tests for bit-packed traversal of trained trees and in-place vote accumulation."""

import numpy as np
import pytest

from starcast.models.trees import scoring, walking
from starcast.models.trees.nodes import Nodes, Visits
from tests.test_crown_counts import make_random_block
from tests.test_packed_visits import FOREST_SETTINGS, grow_trees


@pytest.mark.parametrize("word_bits", [0, walking.WORD_BITS])
def test_traversal_with_permuted_feature_matches_reference(monkeypatch, word_bits):
    grid, block = make_random_block(200, None)
    nodes = grow_trees(grid, block, FOREST_SETTINGS)
    permuted_cells = block.cells[::-1]
    root_visits = Visits.at_roots(np.ones((1, 200), np.uint8))
    monkeypatch.setattr(walking, "WORD_BITS", word_bits)
    monkeypatch.setattr(walking, "VISITS_PER_STEP", 70)
    traverser = walking.TreeTraverser(nodes, grid, block.cells, permuted_cells)
    monkeypatch.setattr(Nodes, "signposts", None)
    votes = (leaf_visits := traverser.walk(root_visits)).where(leaf_visits.tags & 1)
    assert len(votes.rows) > 400
    for row, leaf, tag in zip(*votes):
        node = 0
        while split := nodes.split_cell[node]:
            cells = (
                permuted_cells
                if 2 * grid.feature_of_cell[split] + 3 == tag
                else block.cells
            )
            node = nodes.first_child[node] + grid.all_matches(cells, split)[row]
        assert node == leaf


@pytest.mark.parametrize("most_sums", [0, 1000])
def test_accumulator_retains_rows_with_zero_sum_or_no_votes(monkeypatch, most_sums):
    monkeypatch.setattr(scoring, "MOST_SUMS_IN_PLACE", most_sums)
    monkeypatch.setattr(scoring, "VOTES_PER_MERGE", 2)
    accumulator = scoring._VoteAccumulator(50, 2, np.array([40]))
    accumulator.add(np.array([7, 3, 7]), np.array([[1.0, 1, 1], [2, 4, 3]]))
    accumulator.add(np.array([3]), np.array([[-1.0], [-4]]))
    assert [array.tolist() for array in accumulator.totals()] == [
        [3, 7, 40],
        [[0, 2, 0], [0, 5, 0]],
    ]


def test_leaf_values_are_rounded_to_even():
    values = np.append(
        np.random.default_rng(15).normal(size=1000),
        [0, 1 + 2**-34, -1 - 3 * 2**-34, 2 - 2**-40],
    )
    mantissas, exponents = np.frexp(values)
    np.testing.assert_array_equal(
        scoring._round_leaf_values(values),
        np.ldexp(np.rint(mantissas * 2**34), exponents - 34),
    )


def test_leads_to_leaf_excludes_nodes_ending_only_in_subtree_placeholders():
    top_nodes = Nodes(
        np.array([1, 1, -1, -1, -1, 2, 0, -1]),
        np.array([2, 4, 0, 1, 2, 6, 0, 3]),
        np.ones((2, 8)),
    )
    assert np.flatnonzero(top_nodes.leads_to_leaf()).tolist() == [1, 5, 6]
