"""Tests that out-of-fold scoring evaluates each row only with the model that held it out."""

import numpy as np

from starcast.models.multinomial import lasso, softmax
from tests.support.vectors import make_sparse_features_df


def test_batch_is_scored_once_regardless_of_fold_count(spark, monkeypatch):
    scored_batches = []

    def score_once(batch, *params):
        if any(batch is previous for previous in scored_batches):
            raise ValueError("These rows were scored before.")
        scored_batches.append(batch)
        return softmax.probabilities(batch, *params)

    monkeypatch.setattr(lasso, "probabilities", score_once)
    rng = np.random.default_rng(9)
    matrix = rng.poisson(0.4, (60, 5)) / 2
    fold_fits = [(rng.normal(size=(3, 5)), rng.normal(size=3)) for _ in range(4)]
    probs_col = lasso.MultinomialModel(
        [1, 2, 3], *fold_fits[0], 1.0, {}, fold_fits
    ).probabilities(np.asarray, "id")
    rows = (
        make_sparse_features_df(spark, matrix)
        .select("id", lasso._assign_fold("id", 4), probs_col)
        .collect()
    )
    assert len(rows) == 60
    for row_id, fold, actual in rows:
        exp_logits = np.exp(fold_fits[fold][0] @ matrix[row_id] + fold_fits[fold][1])
        np.testing.assert_allclose(actual, exp_logits / exp_logits.sum(), rtol=1e-12)
