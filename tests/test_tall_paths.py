"""On tall tables, folds warm-start from the full-data fits and converge to the same result as independent fits."""

import numpy as np
import pytest

from starcast.models.multinomial import lasso, path, softmax
from tests.support.tall import track_model_counts, make_tall_df


@pytest.mark.parametrize("fold_tolerance", [path.FOLD_TOLERANCE, 1e-7])
def test_tall_path_matches_baseline_with_fewer_evaluations(
    spark, monkeypatch, fold_tolerance
):
    monkeypatch.setattr(path, "STEPS", 5)
    monkeypatch.setattr(path, "FOLD_TOLERANCE", fold_tolerance)
    (df, basis), model_counts = make_tall_df(spark), track_model_counts(
        monkeypatch, softmax
    )
    baseline = path.fit_multinomial_lasso_path(df, "id", "y", basis)
    baseline_evaluations = sum(model_counts)
    monkeypatch.setattr(lasso, "FEWEST_ROWS_TO_BRANCH", 0)
    tall_fit = path.fit_multinomial_lasso_path(df, "id", "y", basis)
    np.testing.assert_allclose(tall_fit.objectives, baseline.objectives, rtol=2e-5)
    # Scoring each fold with a model trained on it (data leakage) would be off by about 0.003.
    np.testing.assert_allclose(
        tall_fit.cv_deviances[2:], baseline.cv_deviances[2:], atol=3e-4
    )
    assert sum(model_counts) - baseline_evaluations < baseline_evaluations / 2
