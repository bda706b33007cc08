"""Test that the multinomial lasso satisfies its optimality conditions on dense data."""

import numpy as np
import pytest

from starcast.models.multinomial import path
from starcast.models.multinomial.lasso import (
    CLOSE_DEVIANCE_MARGIN,
    fit_multinomial_lasso,
)
from starcast.operators.sampling import SEED, seeded_hash, with_folds
from tests.support import plain
from tests.support.vectors import make_sparse_features_df

CLASSES = [1, 4, 5]


@pytest.fixture(scope="module")
def problem():
    """Return 20 count features and their labels. Three features are informative and the last is always zero."""
    rng = np.random.default_rng(8)
    matrix = rng.poisson(0.4, (1500, 20)) * (np.arange(20) < 19)
    labels = np.take(
        CLASSES, np.argmax(1.5 * matrix[:, :3] + rng.gumbel(size=(1500, 3)), axis=1)
    )
    return matrix.astype(float), labels


@pytest.mark.parametrize(("grouped", "rank"), [(True, 20), (True, 12), (False, 20)])
def test_fit_is_optimal_at_lowest_deviance_penalty(spark, problem, grouped, rank):
    matrix, labels = problem
    components = np.linalg.svd(matrix, full_matrices=False)[2][:rank]
    projector = components.T @ components
    model = fit_multinomial_lasso(
        make_sparse_features_df(spark, matrix, y=labels),
        "id",
        "y",
        components.T,
        5,
        grouped,
    )
    features = (matrix @ projector)[:, :19]
    residuals = (labels[:, None] == CLASSES) - plain.softmax(
        features @ model.weights[:, :19].T + model.intercepts
    )
    subgradients = (
        residuals.T
        @ ((features - features.mean(axis=0)) / features.std(axis=0))
        / len(labels)
        / model.penalty
    )
    norms = np.linalg.norm(model.weights[:, :19], axis=0)

    assert model.classes == CLASSES
    assert (
        min(model.cv_deviances)
        < model.penalty
        == min(model.cv_deviances, key=model.cv_deviances.get)
    )
    assert not model.weights[:, 19].any()
    np.testing.assert_allclose(residuals.mean(axis=0), 0, atol=1e-3)
    np.testing.assert_allclose(model.weights.sum(axis=0), 0, atol=1e-12)
    if grouped:
        active = np.flatnonzero(norms)
        np.testing.assert_allclose(
            subgradients[:, active], model.weights[:, active] / norms[active], atol=0.05
        )
        assert (np.linalg.norm(subgradients[:, norms == 0], axis=0) < 1.05).all()
        assert 0 < np.count_nonzero(norms) < 19
    else:
        assert np.abs(subgradients).max() < 1.05
        assert (np.abs(subgradients[:, norms > 0]).max(axis=0) > 0.95).all()


def test_fit_is_independent_of_partitioning(spark, problem):
    df = make_sparse_features_df(spark, problem[0], y=problem[1])
    first, second = (
        fit_multinomial_lasso(input_df, "id", "y", np.eye(20), 3)
        for input_df in (df, df.repartition(3))
    )
    np.testing.assert_allclose(first.weights, second.weights, atol=1e-7)


def fit_reference_model(
    design: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a multinomial group lasso by proximal gradient descent, iterating well past convergence."""
    coefficients = np.zeros((design.shape[1], targets.shape[1]))
    for _ in range(500):
        coefficients -= (
            design.T @ (plain.softmax(design @ coefficients) - targets) / len(design)
        )
        coefficients[1:] *= 1 - penalty / np.linalg.norm(
            coefficients[1:], axis=1, keepdims=True
        ).clip(penalty)
    return coefficients


@pytest.mark.parametrize("meaningful", [True, False])
def test_penalty_and_weights_match_reference_cross_validation(
    spark, problem, meaningful
):
    matrix = problem[0][:, :19]
    labels = problem[1] if meaningful else problem[1][::-1]
    df = make_sparse_features_df(spark, matrix, y=labels)
    folds = np.array(
        [
            row[0] % 5
            for row in df.orderBy("id")
            .select(seeded_hash("id", SEED, "folds"))
            .collect()
        ]
    )
    design = plain.with_intercept((matrix - matrix.mean(axis=0)) / matrix.std(axis=0))
    targets = labels[:, None] == CLASSES

    def predict_out_of_fold(penalty: float) -> np.ndarray:
        logits = np.zeros(targets.shape)
        for holdout in (folds == fold for fold in range(5)):
            logits[holdout] = design[holdout] @ fit_reference_model(
                design[~holdout], targets[~holdout], penalty
            )
        return plain.softmax(logits)

    model = fit_multinomial_lasso(df, "id", "y", np.eye(19), 5)
    expected = {
        penalty: -2 * np.log(predict_out_of_fold(penalty)[targets]).mean()
        for penalty in model.cv_deviances
    }
    assert model.cv_deviances == pytest.approx(expected, abs=CLOSE_DEVIANCE_MARGIN)
    assert model.penalty == min(expected, key=expected.get)
    slopes = fit_reference_model(design, targets, model.penalty)[1:]
    np.testing.assert_allclose(model.weights, slopes.T / matrix.std(axis=0), atol=0.005)
    out_of_fold = [
        row[1]
        for row in sorted(
            df.select("id", model.probabilities(np.asarray, "id")).collect()
        )
    ]
    np.testing.assert_allclose(
        out_of_fold, predict_out_of_fold(model.penalty), atol=0.005
    )


def test_regularization_path_matches_reference_at_every_step(
    spark, problem, monkeypatch
):
    monkeypatch.setattr(path, "STEPS", 12)
    (matrix, labels), targets = problem, problem[1][:, None] == CLASSES
    df = make_sparse_features_df(spark, matrix, y=labels)
    stds = matrix[:, :19].std(axis=0)
    fold_masks = with_folds(df, "id", {"fold": 3}).toPandas().sort_values(
        "id"
    ).fold.to_numpy() == [[1], [2], [3]]
    design = plain.with_intercept((matrix[:, :19] - matrix[:, :19].mean(axis=0)) / stds)

    def log_losses(logits: np.ndarray) -> np.ndarray:
        return -np.log(plain.softmax(logits)[targets])

    result = path.fit_multinomial_lasso_path(df, "id", "y", np.eye(20), 3)
    max_penalty = np.linalg.norm(design[:, 1:].T @ targets / len(design), axis=1).max()
    np.testing.assert_allclose(
        result.penalties, max_penalty * np.geomspace(1, 1e-4, 12), rtol=1e-6
    )
    assert (
        not result.weights[0].any()
        and result.weights[1].any()
        and not result.weights[..., 19].any()
    )
    for step, penalty in enumerate(result.penalties):
        weights = result.weights[step]
        reference = fit_reference_model(design, targets, penalty)
        objective = log_losses(matrix @ weights.T + result.intercepts[step]).mean()
        objective += penalty * np.linalg.norm(weights[:, :19] * stds, axis=0).sum()
        optimum = (
            log_losses(design @ reference).mean()
            + penalty * np.linalg.norm(reference[1:], axis=1).sum()
        )
        assert result.objectives[step] == pytest.approx(
            objective, rel=1e-6
        ) and objective == pytest.approx(optimum, rel=1e-4)
        losses = [
            log_losses(
                design
                @ fit_reference_model(design[~holdout], targets[~holdout], penalty)
            )[holdout]
            for holdout in fold_masks
        ]
        assert result.cv_deviances[step] == pytest.approx(
            2 * np.concatenate(losses).mean(), abs=CLOSE_DEVIANCE_MARGIN
        )


@pytest.mark.parametrize("labels", [[4, 4, 4], [1, 5, 5], [1, 2, 3]])
def test_fit_handles_tiny_datasets(spark, labels):
    model = fit_multinomial_lasso(
        make_sparse_features_df(spark, np.eye(3), y=np.array(labels)),
        "id",
        "y",
        np.eye(3),
    )
    assert model.classes == sorted(set(labels))
    assert (
        np.isfinite(model.weights).all()
        and np.isfinite(model.intercepts).all()
        and model.penalty > 0
    )
