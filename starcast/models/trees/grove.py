"""Row and feature sampling for groves: groups of trees from one forest that are trained, stored and scored together.

All randomness is hash-based: a row's weight in a tree derives from its key, and a node's candidate features from its
path. A tree is therefore deterministic regardless of grove size, task placement or recomputation.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.settings import SAMPLE_COUNT_PROBABILITIES, ForestSettings
from starcast.operators.sampling import SEED, seeded_hash

# Number of consecutive trees that share a pool of random feature subsets, and the approximate size of that pool.
TREES_PER_SUBSET_POOL = 25
NUM_FEATURE_SUBSETS = 1 << 16
# Approximate number of hashes computed per batch, small enough to stay in the CPU cache.
DRAWS_PER_STEP = 30_000


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash (Steele, Lea and Flood 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def row_sampling_hash(key: str) -> Column:
    """Build the per-row hash from which each tree derives how many times the row is sampled."""
    return seeded_hash(key, SEED, "trees").alias("draw")


@dataclass(frozen=True)
class Grove:
    """A group of trees from one forest. ``forest`` is that forest's index among those trained together."""

    forest: int
    settings: ForestSettings
    tree_salts: np.ndarray

    @classmethod
    def plant(
        cls, *forests: ForestSettings, size: int = TREES_PER_SUBSET_POOL
    ) -> list["Grove"]:
        """Split each forest into groves of ``size`` trees, the last of which may be smaller.

        ``size`` must be a multiple of ``TREES_PER_SUBSET_POOL``.
        """
        groves = []
        for forest_id, settings in enumerate(forests):
            forest_salt = splitmix64(np.array([settings.seed], np.uint64))
            salts = splitmix64(forest_salt + np.arange(settings.trees, dtype=np.uint64))
            groves += [
                cls(forest_id, settings, salts[start : start + size])
                for start in range(0, settings.trees, size)
            ]
        return groves

    @property
    def n_trees(self) -> int:
        return len(self.tree_salts)

    def times_drawn(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return how many times each tree samples each row, with shape (trees, rows), using multiply-shift hashing."""
        thresholds = [
            int(cdf * 2**32)
            for cdf in np.cumsum(SAMPLE_COUNT_PROBABILITIES[self.settings.sampling])[
                :-1
            ]
        ]
        counts = np.zeros((self.n_trees, len(row_hashes)), np.uint8)
        batch_size = DRAWS_PER_STEP // (len(row_hashes) + 1) + 1
        for start in range(0, self.n_trees, batch_size):
            hashed = (
                self.tree_salts[start : start + batch_size, None] | np.uint64(1)
            ) * row_hashes.view(np.uint64)
            uniform = np.right_shift(hashed, 32, out=hashed).astype(np.uint32)
            for threshold in thresholds:
                counts[start : start + batch_size] += (uniform >= threshold).view(
                    np.uint8
                )
        return counts


def lottery(salt: np.uint64, n_features: int, n_chosen: int) -> np.ndarray:
    """Generate a pool of random feature subsets, one boolean mask per row.

    Each mask is tiled twice, so that all its rotations are available as contiguous slices.
    """
    sort_keys = splitmix64(
        salt + np.arange(max(NUM_FEATURE_SUBSETS, 16 * n_features), dtype=np.uint64)
    )
    return np.tile(
        sort_keys[len(sort_keys) % n_features :].reshape(-1, n_features).argsort(axis=1)
        < n_chosen,
        2,
    )


class FeatureSampler:
    """Samples candidate split features for a grove's nodes. Callers with many groves can pass a cached ``lottery``."""

    def __init__(
        self, grove: Grove, grid: FeatureGrid, build_subset_pool: Callable = lottery
    ):
        is_usable = grid.is_among(grove.settings.features)
        self._n_usable = max(int(is_usable.sum()), 1)
        n_chosen = grove.settings.candidate_count(self._n_usable)
        pools = [
            build_subset_pool(salt, self._n_usable, n_chosen)
            for salt in grove.tree_salts[::TREES_PER_SUBSET_POOL]
        ]
        self._n_subsets = pools[0].size // 2
        self._flags = np.append(pools, False)
        feature_offsets = np.append(
            np.where(is_usable, is_usable.cumsum() - 1, len(self._flags)),
            len(self._flags),
        )
        self.places = feature_offsets.take(grid.feature_of_cell)

    def subsets(self, trees: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the start offset of the subset mask selected by each node's salt."""
        subset, rotation = np.divmod(
            (salts % np.uint64(self._n_subsets)).astype(np.intp), self._n_usable
        )
        return (
            2
            * (
                trees // TREES_PER_SUBSET_POOL * self._n_subsets
                + subset * self._n_usable
            )
            + rotation
        )

    def include(
        self, subset_offsets: np.ndarray, feature_offsets: np.ndarray
    ) -> np.ndarray:
        """Return whether each subset contains a cell's feature, given that cell's offset from ``self.places``."""
        return self._flags.take(subset_offsets + feature_offsets, mode="clip")
