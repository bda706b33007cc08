"""Hyperparameters for forest training."""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np

from starcast.operators.sampling import SEED

# Probabilities that a row appears 0, 1, 2, ... times in a tree's sample. "bootstrap" uses Poisson counts, which are
# the limit of sampling with replacement and need no coordination between partitions. Counts above the maximum are too
# rare to sample with a 32-bit random value.
MAX_SAMPLE_COUNT = 12
SAMPLE_COUNT_PROBABILITIES = {
    "bootstrap": [
        math.exp(-1) / math.factorial(count) for count in range(MAX_SAMPLE_COUNT + 1)
    ],
    "subsample": [0.368, 0.632],
    "all": [0.0, 1.0],
}


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a single forest.

    - ``candidates``: the number of features considered at each split, or a named rule for deriving it.
    - ``max_depth``: the maximum tree depth. None lets every tree grow until no node can split.
    - ``min_split`` and ``min_leaf``: the minimum number of rows needed to split a node, and in each of its children.
    - ``conditional``: select the feature by a permutation test before choosing its threshold (Hothorn, Hornik and
      Zeileis 2006), which avoids bias toward features with many split points.
    - ``min_gain``: for regression trees that will be pruned. A node is split as long as its own squared error is at
      least this value, however small the gain of the next split.
    - ``features``: the names of the features to restrict training to.
    - ``held_out_fold``: exclude rows with this ``fold`` from training, and predict only those rows.
    """

    trees: int = 500
    candidates: int | Literal["third", "sqrt", "all"] = "third"
    sampling: Literal["bootstrap", "subsample", "all"] = "bootstrap"
    max_depth: int | None = None
    min_split: int = 10
    min_leaf: int = 5
    conditional: bool = False
    min_gain: float = 0.0
    seed: int = SEED
    features: tuple[str, ...] | None = None
    held_out_fold: int | None = None

    def candidate_count(self, n_features: int) -> int:
        counts_by_rule = {
            "third": n_features // 3,
            "sqrt": math.isqrt(n_features),
            "all": n_features,
        }
        return min(
            max(counts_by_rule.get(self.candidates, self.candidates), 1), n_features
        )

    def may_split(self, sums: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Flag splittable nodes. Stopping below ``min_gain`` is safe: no subtree can gain more than its root's error."""
        is_splittable = (sums[0] >= self.min_split) & (
            depths < (self.max_depth or np.inf)
        )
        if self.min_gain:
            is_splittable &= (
                sums[2] - sums[1] ** 2 / np.maximum(sums[0], 1) >= self.min_gain
            )
        return is_splittable
