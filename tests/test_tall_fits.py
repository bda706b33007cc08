"""Cross-validation optimised for tall tables finds the same model with fewer model evaluations."""

import numpy as np
import pytest

from starcast.models.multinomial import lasso, softmax
from tests.support.tall import track_model_counts, make_tall_df


def test_tall_fit_matches_baseline_with_fewer_evaluations(spark, monkeypatch):
    (df, basis), model_counts = make_tall_df(spark), track_model_counts(
        monkeypatch, softmax
    )
    baseline = lasso.fit_multinomial_lasso(df, "id", "y", basis)
    baseline_evaluations = sum(model_counts)
    monkeypatch.setattr(lasso, "FEWEST_ROWS_TO_BRANCH", 0)
    tall_fit = lasso.fit_multinomial_lasso(df, "id", "y", basis)
    assert tall_fit.penalty == baseline.penalty
    assert tall_fit.cv_deviances == pytest.approx(baseline.cv_deviances, abs=1e-4)
    np.testing.assert_allclose(tall_fit.weights, baseline.weights, atol=2e-3)
    for (weights, _), (expected, _) in zip(
        tall_fit.fold_fits, baseline.fold_fits, strict=True
    ):
        assert np.linalg.norm(weights - expected) < 0.1 * np.linalg.norm(
            baseline.weights - expected
        )
    assert sum(model_counts) - baseline_evaluations < baseline_evaluations / 2
