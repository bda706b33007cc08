"""Two-sided p-values for Student's t-distribution, which Spark SQL does not provide."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

MIN_P_VALUE = 1e-9
# Exp-sinh quadrature from 0 to infinity (Takahasi and Mori 1974), which handles both heavy and light tails.
_QUADRATURE_GRID = np.linspace(-4.5, 4.5, 577)
_QUADRATURE_NODES = np.exp(np.pi / 2 * np.sinh(_QUADRATURE_GRID))
_QUADRATURE_WEIGHTS = _QUADRATURE_NODES * np.cosh(_QUADRATURE_GRID)


def _integrate_tail(lower_bound: float, dof: float) -> float:
    """Integrate the t density above ``lower_bound``, up to a factor that depends only on the degrees of freedom."""
    scale = max(lower_bound, 1.0)
    with np.errstate(over="ignore"):
        density = np.exp(
            -(dof + 1)
            / 2
            * np.log1p(np.square(lower_bound + scale * _QUADRATURE_NODES) / dof)
        )
    return scale * float(density @ _QUADRATURE_WEIGHTS)


def student_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value of a t-statistic: NaN if undefined, and 0 if below ``MIN_P_VALUE``."""
    if not (math.isfinite(t) and dof > 0):
        return math.nan
    p = min(_integrate_tail(abs(t), dof) / _integrate_tail(0.0, dof), 1.0)
    return p if p >= MIN_P_VALUE else 0.0


def p_value(t: Column | str, dof: float) -> Column:
    """Apply ``student_p_value`` to a column, returning null where it is undefined."""

    @pandas_udf("double")
    def p_value_udf(values: pd.Series) -> pd.Series:
        return values.map(lambda value: student_p_value(value, dof))

    return p_value_udf(t)
