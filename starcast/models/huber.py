"""Robust regression with the Huber M-estimator, using the median absolute residual to estimate the scale."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starcast.models.acceleration import AndersonAccelerator
from starcast.models.convergence import ConvergenceMonitor
from starcast.models.least_squares import (
    LinearFit,
    Terms,
    linear_predictor,
    compute_r_factor,
)
from starcast.operators.metrics import safe_divide
from starcast.operators.quantiles import exact_median

# Huber's threshold for 95% efficiency under normal errors, and the median absolute deviation of a standard normal.
HUBER_THRESHOLD = 1.345
NORMAL_MAD = 0.6745

TOLERANCE = 1e-9
PATIENCE = 30


@dataclass(frozen=True)
class HuberFit:
    """Fitted model. ``estimates`` start with the intercept and are NaN for collinear terms. ``mse`` is unweighted."""

    terms: Terms
    estimates: np.ndarray
    n: int
    scale: float
    mse: float

    def prediction(self) -> Column:
        return linear_predictor(self.terms, self.estimates)


def huber_regression(
    df: DataFrame, label: str, terms: Terms, threshold: float = HUBER_THRESHOLD
) -> HuberFit:
    """Fit by iteratively reweighted least squares (IRLS). ``df`` is scanned repeatedly, so cache or checkpoint it.

    Each iteration computes the exact median absolute residual and then aggregates weighted moments. Iteration stops
    when the change in fitted values is negligible relative to that median, or when the scale is effectively zero.
    """
    r_factor = compute_r_factor(df, label, terms)
    ols_fit = LinearFit.solve(r_factor, terms)
    if ols_fit.deviance == 0:
        return HuberFit(
            terms,
            ols_fit.estimates,
            ols_fit.n,
            0.0 if ols_fit.n else math.nan,
            ols_fit.mse,
        )
    design = r_factor.matrix[:, :-1]
    labels = r_factor.matrix[:, -1]
    scale_tolerance = TOLERANCE * math.sqrt(ols_fit.mse)
    estimates = np.nan_to_num(ols_fit.estimates)
    accelerator = AndersonAccelerator()
    median = 0.0
    search_radius = 2 * math.sqrt(ols_fit.mse)
    prev_step_norm = math.inf
    # Orthonormalizing the terms makes the normal equations as accurate as a QR decomposition.
    orthonormal_terms = [
        linear_predictor(terms, coefs) for coefs in ols_fit.inverse_root.T
    ]
    monitor = ConvergenceMonitor("Huber", PATIENCE)
    while True:
        residual = col(label) - linear_predictor(terms, estimates)
        abs_residual = F.abs(residual)
        median = exact_median(
            df, abs_residual, (max(median - search_radius, 0.0), median + search_radius)
        )
        if median <= scale_tolerance:
            median = 0.0
            break
        cutoff = threshold * median / NORMAL_MAD
        weight = cutoff / greatest(abs_residual, lit(cutoff))
        new_estimates = estimates + ols_fit.inverse_root @ _fit_weighted_slopes(
            df, residual, orthonormal_terms, weight
        )
        step = design @ (new_estimates - estimates) / math.sqrt(ols_fit.n)
        step_norm = float(np.linalg.norm(step))
        if step_norm <= TOLERANCE * median:
            break
        monitor.note(step_norm)
        if step_norm >= prev_step_norm:
            accelerator.forget()
        estimates = accelerator.propose(new_estimates, step, step)
        search_radius = 10 * step_norm
        prev_step_norm = step_norm
    mse = safe_divide(np.sum((labels - design @ estimates) ** 2), ols_fit.n)
    return HuberFit(
        terms,
        np.where(np.isnan(ols_fit.estimates), np.nan, estimates),
        ols_fit.n,
        median / NORMAL_MAD,
        mse,
    )


def _fit_weighted_slopes(
    df: DataFrame, label: Column, terms: list[Column], weight: Column
) -> np.ndarray:
    """Solve weighted least squares without an intercept, using a single aggregation."""
    names = [f"x{i}" for i in range(len(terms))]
    sum_exprs = [
        f"sum(weight * {left} * {right})"
        for left in names
        for right in [*names, "label"]
    ]
    totals = (
        df.select(weight, label, *terms)
        .toDF("weight", "label", *names)
        .selectExpr(*sum_exprs)
        .first()
    )
    moments = np.reshape(totals, (len(names), -1))
    return np.linalg.solve(moments[:, :-1], moments[:, -1])
