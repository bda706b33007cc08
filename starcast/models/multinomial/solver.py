"""Proximal Newton solver (Lee, Sun and Saunders 2014) that fits many penalised models using one shared Hessian."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from starcast.models.acceleration import AndersonAccelerator
from starcast.models.convergence import ConvergenceMonitor
from starcast.models.multinomial import softmax
from starcast.models.multinomial.design import Design

PATIENCE = 100
# Compute the Hessian once the models have moved away from their initial values, then refresh it only occasionally.
FIRST_HESSIAN_PASS = 4
PASSES_PER_HESSIAN = 20
# Fraction of the initial Hessian added as damping, for rows where the reference model is confident but others are not.
CURVATURE_FLOOR = 0.01

# A fold model is warm-started from a fit that saw its held-out rows. To limit leakage, it trains until its expected
# improvement falls to this fraction of the initial value.
UNLEARNED_SHARE = 0.02
MIN_IMPROVEMENT = 1e-7

OBJECTIVE_NOISE = 1e-7
BACKTRACK_FACTOR = 1 / 3

ADMM_ITERATIONS = 10
OVER_RELAXATION = 1.7
MIN_ADMM_RHO = 1e-3


class Candidate:
    """A model being trained, with its penalty, held-out fold and optimiser state.

    ``trial`` is the next point to evaluate, ``accepted`` is the best point so far, and ``solution`` is the sparse
    solution of the latest proximal subproblem.
    """

    def __init__(self, penalty: float, fold: int, n_rows: float, start: np.ndarray):
        self.penalty = penalty
        self.fold = fold
        self.n_rows = n_rows
        self.trial = self.accepted = self.solution = start
        self.multipliers = np.zeros_like(start)
        self.objective = self.promised_gain = self.held_out_loss = math.inf
        self.step_share = 1.0
        self.accelerator = AndersonAccelerator()
        self.is_branch, self.first_gain = False, None

    def branch(self, fold: int, n_rows: float) -> "Candidate":
        """Create a candidate that holds out ``fold``, warm-started from this candidate's solution."""
        fold_fit = Candidate(self.penalty, fold, n_rows, self.solution)
        fold_fit.multipliers, fold_fit.is_branch = self.multipliers, True
        return fold_fit

    def promise(self, expected_gain: float) -> None:
        self.promised_gain = expected_gain
        if self.first_gain is None:
            self.first_gain = expected_gain

    def is_unsettled(self, tolerance: float) -> bool:
        if self.is_branch and self.first_gain is not None:
            tolerance = min(
                tolerance, max(UNLEARNED_SHARE * self.first_gain, MIN_IMPROVEMENT)
            )
        return self.promised_gain > tolerance

    def consider(self, objective: float, held_out_loss: float) -> bool:
        """Accept the trial point if the objective is no worse; otherwise backtrack without Anderson acceleration."""
        if objective <= self.objective + OBJECTIVE_NOISE:
            self.accepted, self.objective, self.held_out_loss = (
                self.trial,
                objective,
                held_out_loss,
            )
            self.step_share = 1.0
            return True
        self.step_share *= BACKTRACK_FACTOR
        self.trial = self.accepted + self.step_share * (self.solution - self.accepted)
        return False


class Solver:
    """Trains any number of candidates on a cached DataFrame, with one pass over the data per step."""

    def __init__(
        self, rows: DataFrame, design: Design, typical_penalty: float, grouped: bool
    ):
        self.rows = rows
        self.design = design
        self.grouped = grouped
        self.passes = 0
        self.admm_iterations = ADMM_ITERATIONS
        self._hessian = design.null_curvatures
        self._hessian_pass = FIRST_HESSIAN_PASS
        self.tune(typical_penalty)

    def tune(self, typical_penalty: float) -> None:
        """Set the ADMM penalty parameter rho. Previously trained candidates must not be resumed afterwards."""
        # With many features per direction, each coefficient moves less, so the soft thresholds must shrink to match.
        n_features, n_directions = self.design.directions.shape
        self._stiffness = max(typical_penalty, MIN_ADMM_RHO) * max(
            1, n_features / n_directions / 2
        )
        self._invert_hessian()

    def renew_hessian(self) -> None:
        """Schedule the Hessian to be recomputed on the next pass."""
        self._hessian_pass = self.passes

    def train(
        self, candidates: Sequence[Candidate], reference: Candidate, tolerance: float
    ) -> None:
        """Train until every expected improvement is within ``tolerance``, computing Hessians at ``reference``."""
        monitor = ConvergenceMonitor("The classifier", PATIENCE)
        while active := [
            candidate for candidate in candidates if candidate.is_unsettled(tolerance)
        ]:
            monitor.note(sum(candidate.promised_gain for candidate in active))
            gradients = self._evaluate(active)
            if self.passes == self._hessian_pass:
                self._hessian_pass += PASSES_PER_HESSIAN
                self._measure_hessian(reference)
                for candidate in candidates:
                    candidate.accelerator.forget()
            if gradients:
                self._step(list(gradients), np.stack(list(gradients.values())))
            self.passes += 1

    def branch_off(
        self, full_fits: Sequence[Candidate], train_sizes: Mapping[int, float]
    ) -> list[dict[int, Candidate]]:
        """For each converged full-data fit, return a dict of that fit and its cross-validation fits, keyed by fold.

        ``train_sizes`` maps each fold to its training row count. All fold fits start from their full-data fit's
        solution, so one pass that evaluates only the full-data fits gives each its first step.
        """
        cv_fits = [
            {
                fold: parent if fold == parent.fold else parent.branch(fold, size)
                for fold, size in train_sizes.items()
            }
            for parent in full_fits
        ]
        if positions := [
            (fit.fold, i)
            for i, fits in enumerate(cv_fits)
            for fit in fits.values()
            if fit.is_branch
        ]:
            weights = self.design.sparse_weights(
                np.stack([parent.solution for parent in full_fits])
            )
            losses, gradients = softmax.losses_and_gradients_by_fold(
                self.rows, np.stack([weights] * (max(train_sizes) + 1))
            )
            index = tuple(zip(*positions))
            fold_fits = [cv_fits[i][fold] for fold, i in positions]
            train_losses, train_gradients = (
                (sums.sum(axis=0) - sums)[index] for sums in (losses, gradients)
            )
            accepted_gradients = self._consider(
                fold_fits, train_losses, losses[index], train_gradients
            )
            self._step(
                fold_fits, np.stack([accepted_gradients[fit] for fit in fold_fits])
            )
        return cv_fits

    def score_held_out(self, cv_fits: Sequence[Mapping[int, Candidate]]) -> None:
        """Compute each fold fit's held-out loss at its ``solution``, in one pass that scores only its held-out fold."""
        if not (folds := [fold for fold, fit in cv_fits[0].items() if fit.is_branch]):
            return
        solutions = np.array(
            [[fits[fold].solution for fits in cv_fits] for fold in folds]
        )
        weights = np.zeros((max(folds) + 1, *solutions.shape[1:]), np.float32)
        weights[folds] = self.design.sparse_weights(solutions)
        for fits, losses in zip(
            cv_fits,
            softmax.losses_and_gradients_by_fold(self.rows, weights)[0].T.tolist(),
        ):
            for fold in folds:
                fits[fold].held_out_loss = losses[fold]

    def _sizes(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each feature's L2 norm across classes for the group lasso, or absolute values for the plain lasso."""
        return (
            np.linalg.norm(coefficients, axis=-2, keepdims=True)
            if self.grouped
            else np.abs(coefficients)
        )

    def _evaluate(self, candidates: Sequence[Candidate]) -> dict[Candidate, np.ndarray]:
        """Evaluate all trial points in one pass and return the mean-loss gradients at the accepted ones."""
        weights = self.design.sparse_weights(
            np.stack([candidate.trial for candidate in candidates])
        )
        folds = np.array([candidate.fold for candidate in candidates])
        return self._consider(
            candidates, *softmax.losses_and_gradients(self.rows, weights, folds)
        )

    def _consider(
        self,
        candidates: Sequence[Candidate],
        losses: np.ndarray,
        held_out_losses: np.ndarray,
        sparse_gradients: np.ndarray,
    ) -> dict[Candidate, np.ndarray]:
        gradients = self.design.coefficient_gradients(sparse_gradients)
        accepted_gradients = {}
        for candidate, loss, held_out_loss, gradient in zip(
            candidates, losses, held_out_losses, gradients
        ):
            norm = self._sizes(candidate.trial)[:, :-1].sum(dtype=np.float64)
            if candidate.consider(
                loss / candidate.n_rows + candidate.penalty * norm, float(held_out_loss)
            ):
                accepted_gradients[candidate] = gradient / candidate.n_rows
        return accepted_gradients

    def _measure_hessian(self, reference: Candidate) -> None:
        weights = self.design.sparse_weights(reference.accepted)
        self._hessian = softmax.compute_hessian_blocks(
            self.rows, weights, self.design.contrasts, self.design.sparse_directions
        )
        for indices, block in self._hessian:
            block /= reference.n_rows
            block[np.diag_indices_from(block)] += (
                CURVATURE_FLOOR * self.design.null_curvatures[indices]
            )
        self._invert_hessian()

    def _invert_hessian(self) -> None:
        if isinstance(self._hessian, np.ndarray):
            self._compliance = 1 / (1 + self._hessian / self._stiffness)
            return
        self._compliance = []
        for indices, block in self._hessian:
            regularised = block / self._stiffness
            regularised[np.diag_indices_from(block)] += 1
            self._compliance.append((indices, _invert_in_place(regularised)))

    def _step(self, candidates: Sequence[Candidate], gradients: np.ndarray) -> None:
        """Minimise each candidate's penalised quadratic model by ADMM (Boyd et al. 2011) and set its next trial."""
        points = np.stack([candidate.accepted for candidate in candidates])
        multipliers = np.stack([candidate.multipliers for candidate in candidates])
        thresholds = np.zeros((len(candidates), 1, points.shape[-1]), np.float32)
        thresholds[:, 0, :-1] = [
            [candidate.penalty / self._stiffness] for candidate in candidates
        ]
        solutions = points
        rhs_offset = points + gradients / self._stiffness
        for _ in range(self.admm_iterations):
            rhs = solutions - multipliers - rhs_offset
            reduced_rhs = self.design.reduced(rhs)
            smooth = (
                points
                + rhs
                - self.design.expanded(
                    reduced_rhs - _symmetric_matmul(reduced_rhs, self._compliance)
                )
            )
            prox_input = (
                solutions + OVER_RELAXATION * (smooth - solutions) + multipliers
            )
            norms = np.maximum(
                self._sizes(prox_input),
                np.maximum(thresholds, np.finfo(np.float32).tiny),
            )
            multipliers = prox_input * (thresholds / norms)
            solutions = prox_input - multipliers
        steps = self.design.reduced(solutions - points)
        residuals = self.design.reduced(smooth - solutions)
        # A small step does not imply convergence while the ADMM primal residual is still large.
        residual_terms = np.vecdot(
            residuals, _symmetric_matmul(residuals, self._hessian)
        )
        for i, (candidate, weighted_step) in enumerate(
            zip(candidates, _symmetric_matmul(steps, self._hessian))
        ):
            candidate.solution, candidate.multipliers = solutions[i], multipliers[i]
            candidate.promise(float(steps[i] @ weighted_step + residual_terms[i]) / 2)
            proposal = candidate.accelerator.propose(
                candidate.solution, steps[i], weighted_step
            )
            candidate.trial = proposal.astype(np.float32)


def _symmetric_matmul(
    vectors: np.ndarray, matrix: np.ndarray | list[tuple]
) -> np.ndarray:
    """Multiply vectors by a symmetric matrix, given as its diagonal or as ``(indices, block)`` diagonal blocks."""
    if isinstance(matrix, np.ndarray):
        return vectors * matrix
    product = np.empty_like(vectors)
    for indices, block in matrix:
        product[:, indices] = vectors.take(indices, axis=1) @ block
    return product


def _invert_in_place(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix blockwise using the Schur complement, several times faster than ``inv``."""
    if len(matrix) <= 64:
        matrix[:] = np.linalg.inv(matrix)
        return matrix
    half = len(matrix) // 2
    top_left = matrix[:half, :half]
    bottom_right = matrix[half:, half:]
    top_right = matrix[:half, half:]
    multiplier = _invert_in_place(top_left) @ top_right
    bottom_right -= top_right.T @ multiplier
    top_right[:] = -multiplier @ _invert_in_place(bottom_right)
    top_left -= top_right @ multiplier.T
    matrix[half:, :half] = top_right.T
    return matrix
