"""Single-pass least squares regression with significance tests.

Each task reduces its rows to the R factor of a QR decomposition, and R factors are merged by stacking and factorising
them again (TSQR, Demmel et al. 2012). Unlike the normal equations, this is numerically stable for raw polynomial terms
and detects linearly dependent terms.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, sqrt, struct, when

from starcast.functions.significance import student_p_value
from starcast.operators.metrics import safe_divide
from starcast.operators.summaries import aggregate_batches
from starcast.runtime import create_local_df

INTERCEPT = "intercept"
TERM_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double"
)
DIAGNOSTICS = ("fitted", "residual", "leverage", "std_residual", "cooks_distance")

# A term is linearly dependent if projecting out the earlier terms leaves less than this fraction of its norm.
DEPENDENCE_TOLERANCE = 1e-7
# Residuals this small, relative to the label, are treated as the floating-point error of a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-12
MAX_LEVERAGE = 1 - 1e-12

Terms = Mapping[str, Column]


def terms_from_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return one regression term per column name, with no transformation applied."""
    return {name: col(name) for name in names}


def linear_predictor(terms: Terms, coefficients: Sequence[float]) -> Column:
    """Return the intercept (the first coefficient) plus the sum of each term times its slope.

    A NaN slope is treated as 0; a NaN intercept yields null.
    """
    intercept, *slopes = map(float, coefficients)
    parts = [lit(None if math.isnan(intercept) else intercept).cast("double")]
    parts += [
        term.cast("double") * slope
        for term, slope in zip(terms.values(), slopes, strict=True)
        if abs(slope) > 0
    ]
    # Sum pairwise to keep the expression tree shallow when there are many terms.
    while len(parts) > 1:
        parts = [
            sum(parts[start + 1 : start + 2], parts[start])
            for start in range(0, len(parts), 2)
        ]
    return parts[0]


@dataclass(frozen=True)
class Triangle:
    """Sufficient statistics for least squares: the total row weight and the R factor of [1, terms, label]."""

    weight: float
    matrix: np.ndarray

    @classmethod
    def empty(cls, n_terms: int) -> "Triangle":
        return cls(0.0, np.zeros((0, n_terms + 2)))

    def __add__(self, other: "Triangle") -> "Triangle":
        return Triangle(
            self.weight + other.weight,
            np.linalg.qr(np.vstack([self.matrix, other.matrix]), mode="r"),
        )

    def with_terms(self, indices: Sequence[int]) -> "Triangle":
        """Return the statistics for the same rows, restricted to the terms at ``indices``."""
        return Triangle(
            self.weight, self.matrix[:, [0, *(index + 1 for index in indices), -1]]
        )


def compute_r_factors_by_fold(
    df: DataFrame, label: str, terms: Terms, fold: Column, weight: Column | None = None
) -> dict[int, Triangle]:
    """Compute one R factor per fold, for a small number of folds. The label and terms must be finite."""
    values = array(
        lit(1.0),
        *[term.cast("double") for term in terms.values()],
        col(label).cast("double"),
    )
    weight = lit(1.0) if weight is None else weight.cast("double")
    input_df = df.select(
        fold.alias("fold"), weight.alias("weight"), values.alias("values")
    )

    def factorize_batch(batch: pa.RecordBatch) -> dict[int, tuple]:
        folds = batch["fold"].to_numpy()
        weights = batch["weight"].to_numpy()
        matrix = (
            batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            * np.sqrt(weights)[:, None]
        )
        fold_masks = {int(k): folds == k for k in np.unique(folds)}
        return {
            k: (weights[mask].sum(), np.linalg.qr(matrix[mask], mode="r"))
            for k, mask in fold_masks.items()
        }

    def merge(left: dict[int, tuple], right: dict[int, tuple]) -> dict[int, tuple]:
        merged = {
            k: Triangle(*left[k]) + Triangle(*right[k])
            for k in left.keys() & right.keys()
        }
        return (
            left
            | right
            | {k: (r_factor.weight, r_factor.matrix) for k, r_factor in merged.items()}
        )

    return {
        k: Triangle(*stats)
        for k, stats in sorted(
            (aggregate_batches(input_df, factorize_batch, merge) or {}).items()
        )
    }


def compute_r_factor(
    df: DataFrame, label: str, terms: Terms, weight: Column | None = None
) -> Triangle:
    """Compute the R factor of all rows. ``weight`` is a frequency weight: a row with weight w counts as w rows."""
    return compute_r_factors_by_fold(df, label, terms, lit(0), weight).get(
        0, Triangle.empty(len(terms))
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear regression. Arrays start with the intercept; dependent terms and undefined metrics are NaN."""

    terms: Terms
    estimates: np.ndarray
    inverse_root: np.ndarray
    n: int
    deviance: float
    null_deviance: float

    @classmethod
    def solve(cls, r_factor: Triangle, terms: Terms) -> "LinearFit":
        design = r_factor.matrix[:, :-1]
        label = r_factor.matrix[:, -1]
        independent_cols = _find_independent_columns(design)
        q, r = np.linalg.qr(design[:, independent_cols])
        effects = q.T @ label
        inverse_root = np.zeros((design.shape[1], len(independent_cols)))
        inverse_root[independent_cols] = np.linalg.inv(r)
        estimates = np.full(design.shape[1], np.nan)
        estimates[independent_cols] = np.linalg.solve(r, effects)
        noise_floor = PERFECT_FIT_TOLERANCE**2 * (label @ label)
        residual_ss = np.sum((label - q @ effects) ** 2)
        explained_ss = np.sum(effects[1:] ** 2)
        deviance, explained_deviance = (
            float(ss) if ss > noise_floor else 0.0 for ss in (residual_ss, explained_ss)
        )
        return cls(
            terms,
            estimates,
            inverse_root,
            round(r_factor.weight),
            deviance,
            deviance + explained_deviance,
        )

    @property
    def rank(self) -> int:
        """The number of fitted terms, including the intercept."""
        return self.inverse_root.shape[1]

    @property
    def mse(self) -> float:
        return safe_divide(self.deviance, self.n)

    @property
    def residual_sd(self) -> float:
        return math.sqrt(safe_divide(self.deviance, self.n - self.rank))

    @property
    def r_squared(self) -> float:
        return 1 - safe_divide(self.deviance, self.null_deviance)

    @property
    def aic(self) -> float:
        """The Akaike information criterion under Gaussian errors, counting the error variance as a parameter."""
        if self.deviance == 0:
            return math.nan
        return self.n * (math.log(2 * math.pi * self.deviance / self.n) + 1) + 2 * (
            self.rank + 1
        )

    def coefficients(self) -> dict[str, float]:
        return dict(zip([INTERCEPT, *self.terms], self.estimates.tolist()))

    def term_rows(self) -> list[tuple]:
        """Return one row per term, matching ``TERM_SCHEMA``."""
        std_errors = self.residual_sd * np.linalg.norm(self.inverse_root, axis=1)
        std_errors[np.isnan(self.estimates)] = np.nan
        t_values = safe_divide(self.estimates, std_errors)
        p_values = [student_p_value(t, self.n - self.rank) for t in t_values]
        return list(
            zip(
                [INTERCEPT, *self.terms], self.estimates, std_errors, t_values, p_values
            )
        )

    def prediction(self) -> Column:
        return linear_predictor(self.terms, self.estimates)

    def diagnose(self, df: DataFrame, label: str) -> DataFrame:
        """Add the ``DIAGNOSTICS`` columns to the training rows. Undefined values are null."""
        inverse_root = self.inverse_root

        @arrow_udf("double")
        def leverage(values: pa.Array) -> pa.Array:
            design = values.flatten().to_numpy().reshape(len(values), len(inverse_root))
            return pa.array(np.square(design @ inverse_root).sum(axis=1))

        values = array(lit(1.0), *[term.cast("double") for term in self.terms.values()])
        one_minus_leverage = when(col("leverage") < MAX_LEVERAGE, 1 - col("leverage"))
        residual_sd = lit(self.residual_sd if self.residual_sd > 0 else None)
        return (
            df.withColumn("fitted", self.prediction())
            .withColumn("residual", col(label) - col("fitted"))
            .withColumn("leverage", leverage(values))
            .withColumn(
                "std_residual",
                col("residual") / (residual_sd * sqrt(one_minus_leverage)),
            )
            .withColumn(
                "cooks_distance",
                F.pow("std_residual", 2)
                * col("leverage")
                / (self.rank * one_minus_leverage),
            )
        )


def _find_independent_columns(design: np.ndarray) -> list[int]:
    """Return the indices of the columns that are linearly independent of the preceding columns."""
    independent_cols = []
    basis = np.zeros((len(design), 0))
    for index, column in enumerate(design.T):
        residual = column - basis @ (basis.T @ column)
        residual -= basis @ (basis.T @ residual)
        if np.linalg.norm(residual) > DEPENDENCE_TOLERANCE * np.linalg.norm(column):
            independent_cols.append(index)
            basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    return independent_cols


def least_squares(
    df: DataFrame, label: str, terms: Terms, weight: Column | None = None
) -> LinearFit:
    """Regress ``label`` on an intercept and the terms."""
    return LinearFit.solve(compute_r_factor(df, label, terms, weight), terms)


def fit_least_squares_models(
    df: DataFrame,
    label: str,
    terms: Terms,
    models: Mapping[str, Sequence[str]],
    weight: Column | None = None,
) -> dict[str, LinearFit]:
    """Fit several regressions in a single pass over the same rows, each on its own subset of the terms."""
    r_factor = compute_r_factor(df, label, terms, weight)
    term_names = list(terms)
    fits = {}
    for model, model_terms in models.items():
        model_r_factor = r_factor.with_terms(
            [term_names.index(name) for name in model_terms]
        )
        fits[model] = LinearFit.solve(
            model_r_factor, {name: terms[name] for name in model_terms}
        )
    return fits


def build_coefficient_table(
    spark: SparkSession, fits: Mapping[str, LinearFit], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per ``model`` and term, with ``n`` and the ``LinearFit`` properties named in ``metrics``."""
    rows = [
        (model, *term_row, fit.n, *[getattr(fit, metric) for metric in metrics])
        for model, fit in fits.items()
        for term_row in fit.term_rows()
    ]
    schema_fields = [
        "model string",
        TERM_SCHEMA,
        "n bigint",
        *[f"{metric} double" for metric in metrics],
    ]
    return create_local_df(spark, rows, ", ".join(schema_fields))


def added_variable_residuals(
    df: DataFrame, label: str, feature: str, controls: Sequence[str]
) -> tuple[Column, Column]:
    """Return the residuals of the label and of the feature after regressing each on the controls.

    The slope of the first on the second equals the feature's coefficient in the full regression.
    """
    return tuple(
        col(target)
        - least_squares(df, target, terms_from_columns(controls)).prediction()
        for target in (label, feature)
    )


def added_variable_points(r_factor: Triangle, label: str, terms: Terms) -> Column:
    """Return an array of added-variable plot points, with one struct per term, including the intercept.

    Each struct holds the ``term``, its ``term_value``, and the residuals of the label and of that value after
    regressing each on the other terms.
    """
    values = {INTERCEPT: lit(1.0)} | {
        name: term.cast("double") for name, term in terms.items()
    }
    points = []
    for index, (name, value) in enumerate(values.items()):
        controls = r_factor.matrix[:, :-1] * (np.arange(len(values)) != index)
        independent_cols, coefficients = _find_independent_columns(controls), np.zeros(
            (len(values), 2)
        )
        coefficients[independent_cols] = np.linalg.lstsq(
            controls[:, independent_cols], r_factor.matrix[:, [-1, index]]
        )[0]
        fitted_label, fitted_term = (
            linear_predictor(terms, estimates) for estimates in coefficients.T
        )
        residuals = (col(label) - fitted_label).alias(f"{label}_residual"), (
            value - fitted_term
        ).alias("term_residual")
        points.append(
            struct(lit(name).alias("term"), value.alias("term_value"), *residuals)
        )
    return array(points)
