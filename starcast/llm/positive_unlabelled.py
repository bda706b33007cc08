"""Positive-unlabelled (PU) logistic regression with the non-negative risk estimator (Kiryo et al., 2017).

Given the class ``prior`` (the fraction of positives), the loss on the unobserved negatives is the loss on all rows
minus the positives' contribution. Overfitting can push that estimate below zero, so it is clipped at zero:

    risk = prior * E_trusted[loss(+)] + max(0, E_all[loss(-)] - prior * E_trusted[loss(-)])

For the logistic loss this is the maximum of two convex functions, and Newton's method minimises it in a few passes.
Every pass scans all rows. Each row has a ``features`` array and a ``trusted`` flag that marks labelled positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, floor, least, lit

from starcast.operators.summaries import add_each, aggregate_batches

STEP_SIZES = (2.0, 1.0, 0.5, 0.2, 0.05, 0.01)
TOLERANCE = 1e-5
BISECTION_STEPS = 40
SCORE_BINS = 1000
CONFIDENCE = 0.9


@dataclass(frozen=True)
class LogisticModel:
    """Feature weights, with the intercept last, and the class prior used to fit them."""

    weights: np.ndarray
    prior: float

    def score(self) -> Column:
        """Return the predicted probability that a row is positive."""
        *coefficients, intercept = self.weights.tolist()
        margin = sum(
            (col("features")[index] * coef for index, coef in enumerate(coefficients)),
            lit(intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_positive_unlabelled(
    df: DataFrame, n_features: int, prior: float | None = None, penalty: float = 1.0
) -> LogisticModel | None:
    """Fit a model by minimising the risk plus a ridge penalty. Return None if no row is trusted.

    The penalty is inversely proportional to the number of trusted rows. If ``prior`` is not given, it is estimated from
    the scores of an initial model that separates trusted rows from the rest.
    """
    n_rows, n_trusted = df.agg(count("*"), count_if("trusted")).first()
    if not n_trusted:
        return None
    objective = _Objective(
        df, n_rows, n_trusted, np.r_[np.ones(n_features), 0.01] * penalty / n_trusted
    )
    weights = np.zeros(n_features + 1)
    if prior is None:
        ranking_model = objective.minimise(n_trusted / n_rows, weights)
        prior = _estimate_best_bin_prior(df, ranking_model)
        weights = ranking_model.weights
    return objective.minimise(prior, weights)


def _estimate_best_bin_prior(df: DataFrame, ranking_model: LogisticModel) -> float:
    """Estimate the class prior with best bin estimation (Garg et al., 2021).

    The estimate is the fraction of all rows above a score threshold divided by the fraction of trusted rows above it.
    This equals the prior when only positives exceed the threshold. The threshold with the lowest upper confidence bound
    is used.
    """
    score_bin = floor(
        least(ranking_model.score() / (2 * ranking_model.prior), lit(1.0)) * SCORE_BINS
    )
    bin_counts = (
        df.groupBy(score_bin.alias("bin"))
        .agg(count("*"), count_if("trusted"))
        .collect()
    )
    counts_above = np.array(sorted(bin_counts, reverse=True))[:, 1:].cumsum(axis=0)
    overall_fraction, trusted_fraction = (
        counts_above[counts_above[:, 1] > 0] / counts_above[-1]
    ).T
    error_margin = np.sqrt(np.log(4 / (1 - CONFIDENCE)) / (2 * counts_above[-1])).sum()
    return float(
        (overall_fraction / trusted_fraction)[
            np.argmin((overall_fraction + error_margin) / trusted_fraction)
        ]
    )


@dataclass(frozen=True)
class _RiskEvaluation:
    """The penalised risk at ``weights``, with the values, gradients and Hessians of its positive and negative terms."""

    weights: np.ndarray
    risk: float
    values: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray


@dataclass(frozen=True)
class _Objective:
    rows: DataFrame
    n_rows: int
    n_trusted: int
    ridge: np.ndarray

    def minimise(self, prior: float, initial_weights: np.ndarray) -> LogisticModel:
        """Run Newton's method with a line search until no step size lowers the risk by more than ``TOLERANCE``."""
        current = self._best_of(prior, [initial_weights])
        while True:
            direction = self._newton_direction(current)
            best = self._best_of(
                prior,
                [current.weights + step_size * direction for step_size in STEP_SIZES],
            )
            if not best.risk < current.risk - TOLERANCE:
                return LogisticModel(
                    (best if best.risk < current.risk else current).weights, prior
                )
            current = best

    def _best_of(
        self, prior: float, candidate_weights: list[np.ndarray]
    ) -> _RiskEvaluation:
        loss_sums = aggregate_batches(
            self.rows.select("features", "trusted"),
            lambda batch: _compute_loss_sums(batch, candidate_weights),
            add_each,
        )
        trusted_weight = prior / self.n_trusted
        term_coefficients = np.array(
            [[trusted_weight, 0, 0], [0, -trusted_weight, 1 / self.n_rows]]
        )
        values, gradients, hessians = (
            np.einsum("pl,tl...->tp...", term_coefficients, total)
            for total in loss_sums
        )
        risks = (
            values[:, 0]
            + np.maximum(values[:, 1], 0)
            + np.square(candidate_weights) @ self.ridge / 2
        )
        best_index = np.argmin(risks)
        return _RiskEvaluation(
            candidate_weights[best_index],
            risks[best_index],
            values[best_index],
            gradients[best_index],
            hessians[best_index],
        )

    def _newton_direction(self, evaluation: _RiskEvaluation) -> np.ndarray:
        """Return the Newton step that weights the negative term most, up to 1, without pushing it below zero."""
        low, high = 0.0, 1.0
        for _ in range(BISECTION_STEPS):
            term_weights = np.array([1, (low + high) / 2])
            hessian = np.tensordot(term_weights, evaluation.hessians, 1) + np.diag(
                self.ridge
            )
            direction = -np.linalg.solve(
                hessian,
                term_weights @ evaluation.gradients + self.ridge * evaluation.weights,
            )
            stays_non_negative = (
                evaluation.values[1] + evaluation.gradients[1] @ direction >= 0
            )
            low, high = (
                (term_weights[1], high)
                if stays_non_negative
                else (low, term_weights[1])
            )
        return direction


def _compute_loss_sums(
    batch: pa.RecordBatch, candidate_weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the summed values, gradients and Hessians of three losses for each candidate weight vector.

    The losses treat trusted rows as positive, trusted rows as negative, and all rows as negative, in that order.
    """
    features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
    design_matrix = np.column_stack([features, np.ones(batch.num_rows)])
    trusted_matrix = design_matrix[np.asarray(batch["trusted"])]
    losses = [
        [
            _negative_class_loss(matrix, weights)
            for matrix in (-trusted_matrix, trusted_matrix, design_matrix)
        ]
        for weights in candidate_weights
    ]
    return tuple(
        np.array(
            [[loss[order] for loss in candidate_losses] for candidate_losses in losses]
        )
        for order in range(3)
    )


def _negative_class_loss(
    design_matrix: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    margins = design_matrix @ weights
    losses = np.logaddexp(0, margins)
    probabilities = np.exp(margins - losses)
    return (
        losses.sum(),
        probabilities @ design_matrix,
        (design_matrix.T * (probabilities * (1 - probabilities))) @ design_matrix,
    )
