"""Tests that forecasts match the specified stacking ensembles of their inputs and approximate held-out ratings."""

import numpy as np
import pandas as pd
import pytest

SCORING_INPUTS = (
    "business_test",
    "review_test",
    "attributes_test",
    "tips",
    "sentiment_lexicon",
    "stop_words",
)


@pytest.fixture
def hidden_stars(tables):
    """Return the ground-truth ratings of the synthetic test businesses, which are omitted from their input table."""
    return pd.DataFrame(tables["business_test"]).set_index("business_id").stars


@pytest.mark.parametrize("model", ["sentiment", "review_count"])
def test_stacked_models_match_dense_least_squares(job, model):
    result = job("trained_stack_report")
    report = result.frame("model", "term", "business_id").loc[model]
    design = report.term_value.unstack("term")
    businesses = report.loc["intercept"]
    is_train = businesses.split == "train"

    def residualise(target: pd.Series, predictors: pd.DataFrame) -> pd.Series:
        return (
            target
            - predictors @ np.linalg.lstsq(predictors[is_train], target[is_train])[0]
        )

    residuals = residualise(businesses.stars, design)
    residual_variance = (residuals[is_train] ** 2).sum() / (is_train.sum() - 3)
    variances = (
        residual_variance
        * np.linalg.inv(design[is_train].T @ design[is_train]).diagonal()
    )
    for term, estimate, variance in zip(
        design,
        np.linalg.lstsq(design[is_train], businesses.stars[is_train])[0],
        variances,
    ):
        term_rows = report.loc[term]
        other_terms = design.drop(columns=term)
        expected = [
            residuals,
            residualise(businesses.stars, other_terms),
            residualise(design[term], other_terms),
        ]
        np.testing.assert_allclose(
            term_rows[["residual", "stars_residual", "term_residual"]].T,
            expected,
            atol=1e-9,
        )
        np.testing.assert_allclose(
            term_rows[["estimate", "std_error"]].iloc[0], [estimate, np.sqrt(variance)]
        )
    metrics = job("stack_count_ablation").frame("variant", "method").loc[model, "ols"]
    np.testing.assert_allclose(
        (residuals**2).groupby(is_train).mean(),
        [metrics.holdout_mse, metrics.train_mse],
    )
    assert (
        result.outputs.read_report("trained_stack_report")[model]["n"] == is_train.sum()
    )
