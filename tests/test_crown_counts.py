"""Tests that histograms for the upper tree levels aggregate low-cardinality columns together."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.models.trees import crowns
from starcast.models.trees.grid import NODE_TOTAL_CELL, FeatureGrid
from starcast.models.trees.grove import Grove, splitmix64
from starcast.models.trees.histograms import Histogram, RowBlock
from starcast.models.trees.settings import ForestSettings


def make_random_block(
    n_rows: int, n_classes: int | None
) -> tuple[FeatureGrid, RowBlock]:
    """Build a grid and a random block with one numeric, one high-cardinality and twelve binary columns.

    About 10% of the categorical values are missing.
    """
    rng = np.random.default_rng(11)
    n_bins = [256, 70, *[2] * 12]
    levels = {
        f"c{i}": list(map(str, range(cardinality)))
        for i, cardinality in enumerate(n_bins[1:])
    }
    bin_ids = np.cumsum([1, *n_bins[:-1]]) + rng.integers(
        0, n_bins, (n_rows, len(n_bins))
    )
    bin_ids[:, 1:] *= rng.random((n_rows, len(levels))) < 0.9
    batch = pa.record_batch(
        {
            "draw": splitmix64(np.arange(n_rows, dtype=np.uint64)),
            "label": rng.integers(0, 3, n_rows),
        }
    )
    return FeatureGrid({"x": np.arange(255.0)}, levels), RowBlock(
        batch, bin_ids.astype(np.int32), n_classes
    )


def track_key_counts(monkeypatch) -> list[int]:
    """Return a list that records the number of keys passed to each ``Histogram.count`` call."""
    key_counts, original = [], Histogram.count
    monkeypatch.setattr(
        Histogram,
        "count",
        lambda keys, *args: key_counts.append(len(keys)) or original(keys, *args),
    )
    return key_counts


@pytest.mark.parametrize("features", [None, ("x",)])
@pytest.mark.parametrize("n_classes", [None, 3])
def test_low_cardinality_columns_share_an_aggregation_pass(
    monkeypatch, n_classes, features
):
    (grid, block), (tree_group,) = make_random_block(3000, n_classes), Grove.plant(
        ForestSettings(trees=4, features=features)
    )
    samples = block.sample(tree_group)
    key_counts = track_key_counts(monkeypatch)
    actual = crowns._build_feature_histograms(grid, tree_group, block, samples)
    assert key_counts.count(len(samples.rows)) <= 5

    in_bin = np.zeros((3000, grid.n_cells))
    labels = block.rows["label"].to_numpy()
    in_bin[np.arange(3000)[:, None], grid.limited_to(features, block.cells)] = in_bin[
        :, NODE_TOTAL_CELL
    ] = 1
    row_stats = [1, *(np.eye(3)[labels].T if n_classes else [labels])]
    expected = np.array(
        [(block.times_drawn(tree_group) * stat @ in_bin).ravel() for stat in row_stats]
    )
    np.testing.assert_array_equal(actual.keys, np.flatnonzero(expected[0]))
    np.testing.assert_array_equal(actual.sums, expected[:, actual.keys])
