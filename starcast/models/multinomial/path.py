"""Regularisation path, descending from the penalty at which no feature is selected (Friedman et al. 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.models.gram import Gram
from starcast.models.multinomial import softmax
from starcast.models.multinomial.lasso import NUM_FOLDS, NO_FOLD, FoldedRows
from starcast.models.multinomial.solver import Candidate, Solver
from starcast.operators.sampling import with_folds
from starcast.runtime import cached, checkpoint

STEPS = 100
# Ratio of the smallest penalty to the largest. The second value applies when there are more features than rows.
LAST_SHARE, LAST_SHARE_IF_WIDE = 1e-4, 1e-2
# Number of consecutive penalties, each with all its folds, that are trained in the same passes over the data.
PENALTY_BATCH_SIZE = 5
# A fit has converged when its next step is predicted to reduce the objective by less than this fraction.
FINAL_FIT_TOLERANCE = 5e-6
FOLD_TOLERANCE = 5e-5
# With few features selected, the ADMM subproblem is the hard part, so use more iterations and a larger rho than usual.
ADMM_ITERATIONS = 20
ADMM_RHO = 20


@dataclass(frozen=True)
class MultinomialPath:
    """A fitted regularisation path, with one entry per penalty in each array.

    ``weights`` and ``intercepts`` are defined as in ``MultinomialModel``. Each objective is the mean log loss plus the
    penalty times the sum of the L2 norms of each feature's standardised weights.
    """

    classes: Sequence[int]
    penalties: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    objectives: np.ndarray
    cv_deviances: np.ndarray

    @property
    def best(self) -> int:
        """The index of the lowest cross-validated deviance. Ties resolve to the first index."""
        return int(self.cv_deviances.argmin())


def fit_multinomial_lasso_path(
    df: DataFrame,
    key: str,
    label: str,
    basis: np.ndarray,
    folds: int = NUM_FOLDS,
    gram: Gram | None = None,
) -> MultinomialPath:
    """Fit the grouped model of ``fit_multinomial_lasso`` at ``STEPS`` penalties, cross-validated over balanced folds.

    Each fit is warm-started by extrapolating from the previous solutions, so most converge in a few passes.
    """
    folds_df = with_folds(df.select(key, label, "features"), key, {"fold": folds})
    dataset = FoldedRows.of(
        checkpoint(folds_df.withColumn("fold", col("fold") - 1)),
        key,
        label,
        len(basis),
        folds,
    )
    if len(dataset.classes) < 2:
        raise ValueError(
            "A path of penalties needs labelled rows of at least two classes."
        )
    with cached(dataset.rows) as training_df:
        design = dataset.design(basis, gram)
        n = dataset.n_rows
        start = dataset.null_model(design)
        loss, _, gradient = softmax.losses_and_gradients(
            training_df, design.sparse_weights(start[None]), np.array([NO_FOLD])
        )
        max_penalty = (
            float(
                np.linalg.norm(
                    design.coefficient_gradients(gradient)[0, :, :-1], axis=0
                ).max()
            )
            / n
        )
        penalties = max_penalty * np.geomspace(
            1, LAST_SHARE_IF_WIDE if len(basis) > n else LAST_SHARE, STEPS
        )

        solver = Solver(training_df, design, max_penalty, grouped=True)
        solutions, held_out_losses = _solve_path(
            solver, dataset, penalties, start, loss[0] / n
        )
        solutions[0] = start
        weights, intercepts = map(np.array, zip(*map(design.unstandardised, solutions)))
        sparse_weights = np.concatenate(
            [weights @ basis @ basis.T, intercepts[..., None]], axis=2
        )
        losses = softmax.losses_and_gradients(
            training_df, sparse_weights, np.full(STEPS, NO_FOLD)
        )[0]
    has_variance = design.scales[:-1] > 0
    group_norm_sums = (
        np.linalg.norm(weights, axis=1)[:, has_variance]
        / design.scales[:-1][has_variance]
    ).sum(axis=1)
    objectives = losses / n + penalties * group_norm_sums
    return MultinomialPath(
        dataset.classes,
        penalties,
        weights,
        intercepts,
        objectives,
        2 * held_out_losses / n,
    )


def _solve_path(
    solver: Solver,
    dataset: FoldedRows,
    penalties: np.ndarray,
    start: np.ndarray,
    objective: float,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the full-data coefficients and the total held-out loss for each penalty."""
    solver.admm_iterations = ADMM_ITERATIONS
    solutions = []
    held_out_losses = []
    train_sizes = dataset.training_sizes()
    last = second_last = {
        fold: Candidate(penalties[0], fold, size, start)
        for fold, size in train_sizes.items()
    }
    for penalty_batch in batched(penalties.tolist(), PENALTY_BATCH_SIZE):
        fits = [
            {
                fold: _extrapolate_warm_start(
                    second_last[fold], last[fold], penalty, steps_ahead
                )
                for fold in train_sizes
            }
            for steps_ahead, penalty in enumerate(penalty_batch, start=1)
        ]
        full_fits, reference_fit = [by_fold[NO_FOLD] for by_fold in fits], fits[
            len(fits) // 2
        ][NO_FOLD]
        solver.tune(ADMM_RHO * reference_fit.penalty)
        fold_tolerance = FOLD_TOLERANCE * objective
        if dataset.is_tall(solver.design):
            solver.train(full_fits, reference_fit, FINAL_FIT_TOLERANCE * objective)
            fits = solver.branch_off(full_fits, train_sizes)
            all_fits = [fit for by_fold in fits for fit in by_fold.values()]
            solver.train(
                [fit for fit in all_fits if fit.promised_gain > fold_tolerance],
                reference_fit,
                fold_tolerance,
            )
            solver.score_held_out(fits)
        else:
            solver.train(
                [fit for by_fold in fits for fit in by_fold.values()],
                reference_fit,
                fold_tolerance,
            )
            solver.train(full_fits, reference_fit, FINAL_FIT_TOLERANCE * objective)
        solutions += [fit.solution for fit in full_fits]
        held_out_losses += [
            sum(fit.held_out_loss for fit in by_fold.values()) for by_fold in fits
        ]
        (second_last, last), objective = [last, *fits][-2:], full_fits[-1].objective
    return solutions, np.array(held_out_losses)


def _extrapolate_warm_start(
    second_last: Candidate, last: Candidate, penalty: float, steps_ahead: int
) -> Candidate:
    """Return a candidate warm-started by linear extrapolation from the last two solutions.

    Features whose coefficients would cross zero keep their values from the last solution.
    """
    extrapolated = last.solution + steps_ahead * (last.solution - second_last.solution)
    same_direction = np.vecdot(extrapolated, last.solution, axis=0) > 0
    return Candidate(
        penalty,
        last.fold,
        last.n_rows,
        np.where(same_direction, extrapolated, last.solution),
    )
