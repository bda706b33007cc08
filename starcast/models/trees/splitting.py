"""Histogram-based split selection for open nodes."""

import numpy as np

from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.histograms import Histogram
from starcast.models.trees.settings import ForestSettings

MIN_GAIN = 1e-10


class _Segments:
    """Aggregations over runs of consecutive equal labels. Every method returns one value per element."""

    def __init__(self, labels: np.ndarray):
        is_start = np.ones(len(labels), bool)
        np.not_equal(labels[1:], labels[:-1], out=is_start[1:])
        self.starts = np.flatnonzero(is_start)
        self._numbers = is_start.astype(np.intp).cumsum() - 1

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1).take(
            self._numbers, axis=-1
        )

    def running_total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(values, axis=-1, include_initial=True)
        return prefix_sums[..., 1:] - prefix_sums.take(
            self.starts.take(self._numbers), axis=-1
        )

    def is_largest(self, values: np.ndarray) -> np.ndarray:
        maxima = np.full(len(self.starts), -np.inf)
        np.maximum.at(maxima, self._numbers, values)
        return values == maxima.take(self._numbers)


def choose_splits(
    settings: ForestSettings,
    grid: FeatureGrid,
    node_sums: np.ndarray,
    histogram: Histogram,
) -> Histogram:
    """Return the best split's cell and the sums of its matching rows for each node that has a valid split.

    Every non-empty cell is a candidate split. Its gain is the reduction in squared error, which for class
    indicators is the reduction in Gini impurity. Ties go to the first split.
    """
    nodes, cells = histogram.nodes_and_cells(grid.n_cells)
    ranks = cells - grid.lowest_of_cell.take(cells)
    by_feature = _Segments(histogram.keys - ranks)
    candidates = Histogram(histogram.keys, by_feature.running_total(histogram.sums))
    is_valid = (
        np.minimum(candidates.sums[0], node_sums[0].take(nodes) - candidates.sums[0])
        >= settings.min_leaf
    )
    splits = candidates.where(is_valid)

    split_nodes = splits.keys // grid.n_cells
    responses = slice(1, 2 if settings.min_gain else None)
    by_node = _Segments(split_nodes)
    totals = node_sums.take(split_nodes, axis=1)
    n = totals[0]
    n_matching = splits.sums[0]
    means = totals[responses] / totals[0]
    gain_scale = n / np.maximum(n_matching * (n - n_matching), 1)
    gains_by_response = (
        np.square(splits.sums[responses] - n_matching * means) * gain_scale
    )
    scores = gains = gains_by_response.sum(axis=0)
    if settings.conditional:
        precisions = 1 / np.maximum(means, MIN_GAIN) if len(means) > 1 else 1
        associations = _compute_association_statistics(
            histogram.sums, ranks + 1, node_sums.take(nodes, axis=1), by_feature
        )
        test_statistics = (associations.compress(is_valid, axis=1) * precisions).sum(
            axis=0
        )
        can_split = _Segments(splits.keys - ranks[is_valid]).total(gains) > MIN_GAIN
        scores = by_node.is_largest(np.where(can_split, test_statistics, -1)) * (
            gains_by_response * precisions
        ).sum(axis=0)

    best_splits = splits.where(
        by_node.is_largest(scores) & (settings.min_gain > 0 or gains > MIN_GAIN)
    )
    return best_splits.where(np.diff(best_splits.keys // grid.n_cells, prepend=-1) > 0)


def _compute_association_statistics(
    sums: np.ndarray, ranks: np.ndarray, totals: np.ndarray, by_feature: _Segments
) -> np.ndarray:
    """Return each response's squared covariance with a feature's bin ranks, divided by its permutation variance.

    The moments follow Strasser and Weber (1999), up to a factor shared by all features of a node. Those features
    all have the same degrees of freedom, so the largest statistic has the smallest p-value.
    """
    n, counts = totals[0], sums[0]
    rank_sum = by_feature.total(counts * ranks)
    rank_sum_of_squares = by_feature.total(counts * ranks**2) - rank_sum**2 / n
    covariances = by_feature.total(sums[1:] * ranks) - rank_sum * totals[1:] / n
    return covariances**2 / np.maximum(rank_sum_of_squares, MIN_GAIN)
