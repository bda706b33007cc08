"""Low-cardinality columns share a single lookup of each node's candidate features."""

import numpy as np
import pytest

from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.grove import FeatureSampler, Grove
from starcast.models.trees.growth import Columns
from starcast.models.trees.settings import ForestSettings


@pytest.mark.parametrize("n_classes", [None, 3])
def test_shared_bitmask_matches_per_column_lookup(n_classes):
    rng = np.random.default_rng(6)
    sizes = [40, *[3] * 20]
    grid = FeatureGrid(
        {}, {f"c{i}": list(map(str, range(size))) for i, size in enumerate(sizes)}
    )
    bins = grid.first_cells[
        np.cumsum([0, *sizes[:-1]]) + rng.integers(0, sizes, (500, len(sizes)))
    ]
    bins, labels = bins * (rng.random(bins.shape) < 0.9), rng.integers(
        0, n_classes or 1, len(bins)
    )
    (grove,) = Grove.plant(ForestSettings(trees=25))
    sampler = FeatureSampler(grove, grid)
    nodes = rng.integers(0, 25, 20_000)
    rows = rng.integers(0, 500, 20_000)
    subsets = sampler.subsets(np.arange(25), grove.tree_salts)
    keys, key_visits = Columns(
        grid, np.column_stack([bins, labels]), n_classes, sampler
    ).keys(subsets, nodes, rows)
    visits, columns = sampler.include(
        subsets[nodes, None], sampler.places[bins[rows]]
    ).nonzero()
    expected = (nodes[visits] * grid.n_cells + bins[rows[visits], columns]) * (
        n_classes or 1
    ) + labels[rows[visits]]
    assert sorted(zip(key_visits.tolist(), keys.tolist())) == sorted(
        zip(visits.tolist(), expected.tolist())
    )
