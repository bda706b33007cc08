"""Test that each task accumulates a Gram matrix of moderate width in place."""

import numpy as np

from starcast.models import gram
from starcast.models.sparse import sum_by_key
from tests.support.vectors import make_sparse_features_df


def test_products_are_preaggregated_per_task_before_merging_by_key(spark, monkeypatch):
    def sum_by_unique_key(*parts):
        if any(len(np.unique(keys)) < len(keys) for keys, _ in parts):
            raise ValueError("Single products were merged by their keys.")
        return sum_by_key(*parts)

    monkeypatch.setattr(gram, "sum_by_key", sum_by_unique_key)
    matrix = np.random.default_rng(3).poisson(0.05, (400, 300)).astype(float)
    gram_matrices = gram.Gram.of(
        make_sparse_features_df(spark, matrix),
        300,
        lambda batch, _: np.array([np.ones(len(batch)), batch["id"]]),
    )
    for index, weights in enumerate([np.ones(400), np.arange(400)]):
        actual = gram_matrices.choose(index, list(range(300))).times(np.eye(300))
        np.testing.assert_array_equal(actual, matrix.T * weights @ matrix)
