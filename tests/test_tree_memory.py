"""Tests for per-task peak memory during tree training."""

import tracemalloc

import numpy as np
import pyarrow as pa

from starcast.functions.arrays import encode_binary_array
from starcast.models.trees import crowns
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.grove import Grove, splitmix64
from starcast.models.trees.histograms import RowBlock
from starcast.models.trees.routing import Routes
from starcast.models.trees.settings import ForestSettings

N_ROWS = 5000


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_counting_peak_memory(n_columns: int, n_classes: int | None) -> int:
    grid = FeatureGrid({f"x{i}": np.arange(2.0) for i in range(n_columns)}, {})
    bins = (grid.first_cells[:-1] + np.arange(N_ROWS)[:, None] % 3).astype(np.int32)
    row_hashes = splitmix64(np.arange(N_ROWS, dtype=np.uint64))
    labels = np.arange(N_ROWS) % (n_classes or 5)
    block = RowBlock(
        pa.record_batch({"draw": row_hashes, "fold": [0] * N_ROWS, "label": labels}),
        bins,
        n_classes,
    )
    (grove,) = Grove.plant(ForestSettings(trees=25))
    visits = block.sample(grove)
    histograms, peak = measure_peak_memory(
        lambda: crowns._build_feature_histograms(grid, grove, block, visits)
    )
    assert histograms.sums[0].sum() == (1 + n_columns) * visits.tags.sum()
    return peak


def test_histogram_memory_does_not_scale_with_column_count():
    assert measure_counting_peak_memory(20, None) < 1.5 * measure_counting_peak_memory(
        2, None
    )


def test_receive_does_not_copy_all_routing_entries():
    routes = Routes({}, np.ones(1000, int), np.arange(1000) // 10, 1)
    entries = np.tile(2 * np.arange(1000, dtype=np.uint16) + 1, N_ROWS)
    batch = pa.record_batch(
        {
            "piece": [1] * N_ROWS,
            "tickets": encode_binary_array(entries, 1000 * np.arange(N_ROWS + 1)),
        }
    )
    sizes, peak = measure_peak_memory(
        lambda: [
            np.bincount(visits.nodes).tolist() for _, visits in routes.receive(batch)
        ]
    )
    assert sizes == [[N_ROWS] * 10] * 100 and peak < entries.nbytes


def test_histogram_memory_does_not_scale_with_class_count():
    assert measure_counting_peak_memory(2, 20) < 1.5 * measure_counting_peak_memory(
        2, 2
    )
