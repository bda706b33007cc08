"""Helpers for building a tall-and-skinny dataset and counting model evaluations during fitting."""

import numpy as np

from tests.support.vectors import make_sparse_features_df


def make_tall_df(spark):
    """Return a DataFrame with a noisy three-class label ``y``, and an identity projection basis."""
    rng = np.random.default_rng(8)
    matrix = rng.poisson(0.5, (12_000, 8)).astype(float)
    labels = (
        matrix @ rng.normal(size=(8, 3)) / 3 + rng.gumbel(size=(len(matrix), 3))
    ).argmax(axis=1)
    return make_sparse_features_df(spark, matrix, y=labels), np.eye(8)


def track_model_counts(monkeypatch, softmax) -> list[int]:
    """Return a list that records the number of models evaluated per row on each pass over the data."""
    model_counts = []

    def make_spy(evaluate):
        return lambda df, weights, *args: model_counts.append(
            weights.shape[-3]
        ) or evaluate(df, weights, *args)

    for name in ("losses_and_gradients", "losses_and_gradients_by_fold"):
        monkeypatch.setattr(softmax, name, make_spy(getattr(softmax, name)))
    return model_counts
