"""Multinomial lasso training, with the penalty selected by cross-validation."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod

from starcast.functions.arrays import matrix_to_list_array
from starcast.models.gram import Gram
from starcast.models.multinomial.design import Design
from starcast.models.multinomial.softmax import probabilities
from starcast.models.multinomial.solver import Candidate, Solver
from starcast.models.padded import to_padded_layout
from starcast.models.sparse import SparseRows, append_constant_feature
from starcast.operators.layout import repartition_deterministically
from starcast.operators.sampling import SEED, seeded_hash
from starcast.operators.summaries import serialize_batches, coalesce_batches
from starcast.runtime import cached

NUM_FOLDS = 10
NO_FOLD = -1

# Candidate penalties are the gradient norm of an uninformative feature, halved this many times. The search range
# expands while the best candidate is on its boundary and the deviance has not plateaued.
INITIAL_PENALTY_HALVINGS = range(5)
ALL_PENALTY_HALVINGS = range(-3, 11)
DEVIANCE_PLATEAU_TOLERANCE = 0.0005

# A fit has converged when its next step is predicted to reduce the mean log loss by less than the tolerance. All
# penalties are screened at a loose tolerance, then those with a deviance close to the minimum are refined.
SCREENING_TOLERANCE = 1e-4
FINAL_TOLERANCE = 1e-6
CLOSE_DEVIANCE_MARGIN = 0.004

# With this many rows per feature, holding out a fold barely changes a fit, and the cost of a pass scales with the
# number of models. The full-data fits are then trained first and used to warm-start the per-fold fits.
MIN_ROWS_PER_FEATURE_TO_BRANCH = 100
FEWEST_ROWS_TO_BRANCH = 100_000
# One full-data fit is first trained to this tolerance, so the Hessian can be evaluated near the final solutions.
COARSE_SEARCH_TOLERANCE = 1e-3
# More ADMM iterations and a larger rho then solve each step fully, which avoids extra passes over the data.
BRANCHING_ADMM_ITERATIONS = 20
BRANCHING_ADMM_RHO = 16

# From this row count on, it is worth converting to the padded layout once and reusing it in every pass. Each serialized
# batch then holds a single fold and has roughly the size below.
FEWEST_ROWS_TO_LAY_OUT = 100_000
SERIALIZED_BATCH_ROWS = 10_000
SERIALIZED_BATCH_BYTES = 2 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MultinomialModel:
    """A fitted multinomial logistic regression model.

    ``weights``, of shape (classes, features), apply to the unscaled projected features and sum to 0 across classes.
    ``fold_fits`` holds the weights and intercepts fitted with each fold held out, at the same penalty.
    """

    classes: Sequence[int]
    weights: np.ndarray
    intercepts: np.ndarray
    penalty: float
    cv_deviances: dict[float, float]
    fold_fits: Sequence[tuple[np.ndarray, np.ndarray]] = ()

    def probabilities(
        self,
        project: Callable[[np.ndarray], np.ndarray],
        out_of_fold_by: str | None = None,
    ) -> Column:
        """Return an array column with the probability of each of ``classes``, from the unprojected sparse ``features``.

        The projection is symmetric, so ``project`` is applied once to the weights instead of to every row. If
        ``out_of_fold_by`` names the key column used in training, each row is scored by the fit that held it out.
        """
        fits = [(self.weights, self.intercepts)]
        fit_index = lit(0)
        if out_of_fold_by is not None:
            if not self.fold_fits:
                raise ValueError("Only a freshly fitted model can score out of fold.")
            fits = self.fold_fits
            fit_index = _assign_fold(out_of_fold_by, len(self.fold_fits))
        weights, intercepts = zip(*fits)
        weights, intercepts = project(np.array(weights)), np.array(intercepts)
        width = weights.shape[2]
        stacked_weights = np.hstack(weights)

        @arrow_udf("array<double>")
        def class_probabilities(vectors: pa.Array, fit_indices: pa.Array) -> pa.Array:
            indices = fit_indices.to_numpy().astype(np.intp)
            rows = SparseRows.of(vectors).shifted(indices * width)
            return matrix_to_list_array(
                probabilities(rows, stacked_weights, intercepts[indices])
            )

        return class_probabilities("features", fit_index)


@dataclass(frozen=True)
class FoldedRows:
    """Labelled ``rows``, serialized in batches for repeated solver passes, and ``counts`` of shape (folds, classes)."""

    rows: DataFrame
    classes: list[int]
    counts: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, key: str, label: str, width: int, folds: int
    ) -> "FoldedRows":
        """Build from a DataFrame with ``features`` of dimension ``width`` and a zero-based ``fold`` column."""
        count_rows = df.groupBy("fold", label).count().collect()
        classes = sorted({row[label] for row in count_rows})
        if not classes:
            raise ValueError("The classifier needs at least one labelled row.")
        counts = np.zeros((folds, len(classes)))
        for fold, class_label, count in count_rows:
            counts[fold, classes.index(class_label)] = count
        training_df = repartition_deterministically(df, key, int(counts.sum())).select(
            (array_position(lit(classes), col(label)) - 1)
            .cast("tinyint")
            .alias("label"),
            col("fold").cast("smallint"),
            append_constant_feature(width),
        )
        prepare_batches = (
            partial(_pad_batches_by_fold, folds)
            if counts.sum() >= FEWEST_ROWS_TO_LAY_OUT
            else iter
        )
        return cls(serialize_batches(training_df, prepare_batches), classes, counts)

    @property
    def n_rows(self) -> float:
        return float(self.counts.sum())

    @property
    def class_shares(self) -> np.ndarray:
        return self.counts.sum(axis=0) / self.n_rows

    def training_sizes(self) -> dict[int, float]:
        """Return the training row count by held-out fold, with ``NO_FOLD`` for the full dataset.

        Folds that are empty or contain every row are omitted.
        """
        fold_train_sizes = enumerate((self.n_rows - self.counts.sum(axis=1)).tolist())
        return {NO_FOLD: self.n_rows} | {
            fold: size for fold, size in fold_train_sizes if 0 < size < self.n_rows
        }

    def is_tall(self, design: Design) -> bool:
        """Return whether there are enough rows to benefit from warm-starting the per-fold fits from full-data fits."""
        return self.n_rows >= max(
            FEWEST_ROWS_TO_BRANCH, MIN_ROWS_PER_FEATURE_TO_BRANCH * len(design.scales)
        )

    def design(self, basis: np.ndarray, gram: Gram | None) -> Design:
        gram = Gram.of(self.rows, len(basis) + 1) if gram is None else gram
        return Design(gram, basis, self.class_shares)

    def null_model(self, design: Design) -> np.ndarray:
        """Return the coefficients of the intercept-only model, which predicts the class priors."""
        coefficients = np.zeros((len(self.classes), len(design.scales)), np.float32)
        coefficients[:, -1] = np.log(self.class_shares)
        return coefficients


def _pad_batches_by_fold(
    folds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(
        batches, folds * SERIALIZED_BATCH_ROWS, folds * SERIALIZED_BATCH_BYTES
    ):
        fold_ids = batch["fold"].to_numpy()
        yield from (
            to_padded_layout(batch.take(np.flatnonzero(fold_ids == fold)))
            for fold in np.unique(fold_ids)
        )


def _assign_fold(key: str, folds: int) -> Column:
    return pmod(seeded_hash(key, SEED, "folds"), lit(folds))


def fit_multinomial_lasso(
    df: DataFrame,
    key: str,
    label: str,
    basis: np.ndarray,
    folds: int = NUM_FOLDS,
    grouped: bool = True,
    gram: Gram | None = None,
) -> MultinomialModel:
    """Fit ``label``, which has a few integer classes, on ``features`` projected onto an orthonormal ``basis``.

    If ``grouped``, a feature is selected or dropped for all classes together; otherwise each weight is penalised
    independently. To save a pass over the data, supply a precomputed ``gram`` matrix of these rows that includes the
    constant from ``append_constant_feature``.
    """
    folds_df = df.select(key, label, "features", _assign_fold(key, folds).alias("fold"))
    dataset = FoldedRows.of(folds_df, key, label, len(basis), folds)
    if len(dataset.classes) == 1:
        single_class_fit = np.zeros((1, len(basis))), np.zeros(1)
        return MultinomialModel(
            dataset.classes, *single_class_fit, 1.0, {}, [single_class_fit] * folds
        )
    with cached(dataset.rows):
        design = dataset.design(basis, gram)
        best_by_fold, deviances = _cross_validate(dataset, design, grouped)
    best_fit = best_by_fold[NO_FOLD]
    fold_fits = [
        design.unstandardised(best_by_fold.get(fold, best_fit).solution)
        for fold in range(folds)
    ]
    weights, intercepts = design.unstandardised(best_fit.solution)
    return MultinomialModel(
        dataset.classes, weights, intercepts, best_fit.penalty, deviances, fold_fits
    )


def _cross_validate(
    dataset: FoldedRows, design: Design, grouped: bool
) -> tuple[dict[int, Candidate], dict[float, float]]:
    """Return the best penalty's fits, keyed by held-out fold, and the held-out deviance of every penalty evaluated."""
    n = dataset.n_rows
    train_sizes = dataset.training_sizes()
    noise_level = math.sqrt((1 - dataset.class_shares @ dataset.class_shares) / n)
    solver = Solver(dataset.rows, design, noise_level, grouped)
    warm_start_folds = dataset.is_tall(design)

    fits: dict[int, dict[int, Candidate]] = {}

    def train(halvings: Sequence[int], tolerance: float) -> None:
        reference_fit = fits[halvings[len(halvings) // 2]][NO_FOLD]
        solver.train(
            [fit for halving in halvings for fit in fits[halving].values()],
            reference_fit,
            tolerance,
        )
        if warm_start_folds:
            solver.score_held_out([fits[halving] for halving in halvings])

    def cv_deviance(halving: int) -> float:
        return 2 * sum(fit.held_out_loss for fit in fits[halving].values()) / n

    pending, warm_starts = INITIAL_PENALTY_HALVINGS, dict.fromkeys(
        train_sizes, dataset.null_model(design)
    )
    if warm_start_folds:
        coarse_fit = Candidate(
            noise_level / 2 ** pending[len(pending) // 2],
            NO_FOLD,
            n,
            warm_starts[NO_FOLD],
        )
        solver.admm_iterations = BRANCHING_ADMM_ITERATIONS
        solver.tune(BRANCHING_ADMM_RHO * noise_level)
        solver.train([coarse_fit], coarse_fit, COARSE_SEARCH_TOLERANCE)
        solver.renew_hessian()
        warm_starts[NO_FOLD] = coarse_fit.solution
    while pending:
        for halving in pending:
            penalty = noise_level / 2**halving
            fits[halving] = {
                fold: Candidate(penalty, fold, size, warm_starts[fold])
                for fold, size in train_sizes.items()
            }
        if warm_start_folds:
            full_fits = [fits[halving][NO_FOLD] for halving in pending]
            solver.train(full_fits, full_fits[len(full_fits) // 2], FINAL_TOLERANCE)
            fits.update(zip(pending, solver.branch_off(full_fits, train_sizes)))
        train(pending, SCREENING_TOLERANCE)
        min_deviance = min(map(cv_deviance, fits))
        shortlist = [
            halving
            for halving in sorted(fits)
            if cv_deviance(halving) <= min_deviance + CLOSE_DEVIANCE_MARGIN
        ]
        if len(shortlist) > 1:
            train(shortlist, FINAL_TOLERANCE)
        best_halving = min(sorted(fits), key=cv_deviance)
        pending = [
            best_halving + step
            for step in (-1, 1)
            if best_halving + step in ALL_PENALTY_HALVINGS
            and best_halving + step not in fits
            and cv_deviance(best_halving - step) - cv_deviance(best_halving)
            > DEVIANCE_PLATEAU_TOLERANCE
        ]
        warm_starts = {fold: fit.solution for fold, fit in fits[best_halving].items()}

    best_fit = fits[best_halving][NO_FOLD]
    if best_halving in (ALL_PENALTY_HALVINGS[0], ALL_PENALTY_HALVINGS[-1]):
        log.warning(
            "The best penalty, %.2g, is the last one tried; the whole path may hold a better.",
            best_fit.penalty,
        )
    solver.train([best_fit], best_fit, FINAL_TOLERANCE)
    return fits[best_halving], {
        fits[halving][NO_FOLD].penalty: cv_deviance(halving) for halving in sorted(fits)
    }
