"""Test that ridge and lasso paths satisfy their optimality conditions on the row-level data."""

import numpy as np
import pytest
from starcast.operators.users import PREDICTORS
from tests.support import plain
from tests.support.comparing import run_sql_statement


@pytest.fixture
def users(made_up):
    return (
        run_sql_statement(made_up, "reviewer_features")
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )


@pytest.mark.parametrize(
    ("name", "start"), [("reviewer_ridge_path", 1000), ("reviewer_lasso_path", 1)]
)
def test_path_is_optimal_at_every_step_and_flags_min_and_1se(job, users, name, start):
    x = users[list(PREDICTORS)].to_numpy(float)
    y = users.deviation.to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    path = job(name).frame("step", "term")
    steps = path.xs("intercept", level="term")
    np.testing.assert_allclose(
        steps.penalty,
        start * np.abs(z.T @ y).max() / len(y) * 1e-4 ** (np.arange(100) / 99),
    )
    for step, penalty in steps.penalty.items():
        coefficients = path.loc[step].coefficient[["intercept", *PREDICTORS]].to_numpy()
        residuals = y - plain.with_intercept(x) @ coefficients
        slopes = coefficients[1:] * x.std(axis=0)
        neg_gradient = z.T @ residuals / len(y)
        subgradient = (
            slopes
            if start > 1
            else np.where(
                slopes == 0, np.clip(neg_gradient / penalty, -1, 1), np.sign(slopes)
            )
        )
        np.testing.assert_allclose(
            [residuals.mean(), *neg_gradient], [0, *(penalty * subgradient)], atol=1e-9
        )
        assert steps.train_mse[step] == pytest.approx(np.mean(residuals**2))
    best = steps.cv_mse.idxmin()
    assert list(steps.index[steps.is_min]) == [best]
    assert list(steps.index[steps.is_1se]) == [
        (steps.cv_mse <= steps.cv_mse[best] + steps.cv_se[best]).idxmax()
    ]


def test_deviation_models_are_linear_and_fitted_on_train_split(job, users):
    result = job("reviewer_deviation_models")
    actual = result.frame("user_id")
    design = plain.with_intercept(users[list(PREDICTORS)].to_numpy())
    is_train = (actual.split == "train").to_numpy()
    assert is_train.sum() == int(0.7 * len(users) + 0.5)
    np.testing.assert_allclose(
        actual.ols_pred,
        design @ np.linalg.lstsq(design[is_train], users.deviation[is_train])[0],
    )
    report = result.outputs.read_report("deviation_model_report")
    for model in ("ridge", "lasso"):
        predicted = actual[f"{model}_pred"]
        np.testing.assert_allclose(
            predicted,
            design @ list(report[model]["lowest_error"]["coefficients"].values()),
        )
        assert predicted[is_train].mean() == pytest.approx(
            users.deviation[is_train].mean()
        )
        holdout_errors = (predicted - users.deviation)[~is_train]
        assert report["holdout_mse"][predicted.name] == pytest.approx(
            (holdout_errors**2).mean()
        )
