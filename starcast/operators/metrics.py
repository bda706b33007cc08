"""Evaluation metrics for regression and classification."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when


def squared_error(prediction: Column | str, label: str = "stars") -> Column:
    predicted = col(prediction) if isinstance(prediction, str) else prediction
    return F.pow(predicted - col(label), 2)


def mse(
    prediction: Column | str, label: str = "stars", where: Column | None = None
) -> Column:
    """Return an aggregate expression for the mean squared error over rows matching ``where``, ignoring nulls."""
    error = squared_error(prediction, label)
    return avg(error if where is None else when(where, error))


def exact_match(prediction: Column | str, label: str = "stars") -> Column:
    """Return 1 if the prediction equals the label and 0 if it differs. The mean of this column is the accuracy."""
    return (squared_error(prediction, label) == 0).cast("int")


def safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray | float
) -> np.ndarray | float:
    """Divide element-wise, returning NaN where the denominator is 0."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


@dataclass(frozen=True)
class Confusion:
    """Confusion matrix of actual classes (rows) by predicted classes (columns). Undefined rates are NaN."""

    classes: Sequence[float]
    counts: np.ndarray

    @classmethod
    def count(
        cls,
        df: DataFrame,
        label_col: str,
        prediction_col: str,
        classes: Sequence[float],
    ) -> "Confusion":
        """Build the matrix from the rows whose label and prediction are both in ``classes``."""
        valid_df = df.where(
            col(label_col).isin(*classes) & col(prediction_col).isin(*classes)
        )
        counts = np.zeros((len(classes), len(classes)), np.int64)
        for label, prediction, n in (
            valid_df.groupBy(label_col, prediction_col).count().collect()
        ):
            counts[classes.index(label), classes.index(prediction)] = n
        return cls(classes, counts)

    @property
    def n(self) -> int:
        return int(self.counts.sum())

    @property
    def members(self) -> np.ndarray:
        return self.counts.sum(axis=1)

    @property
    def predictions(self) -> np.ndarray:
        return self.counts.sum(axis=0)

    @property
    def accuracy(self) -> float:
        return safe_divide(self.counts.trace(), self.n)

    @property
    def kappa(self) -> float:
        """Cohen's unweighted kappa: accuracy corrected for the chance agreement expected from the marginals."""
        expected_accuracy = safe_divide(self.members, self.n) @ safe_divide(
            self.predictions, self.n
        )
        return safe_divide(self.accuracy - expected_accuracy, 1 - expected_accuracy)

    @property
    def mse(self) -> float:
        return safe_divide(
            (self.counts * np.subtract.outer(self.classes, self.classes) ** 2).sum(),
            self.n,
        )

    @property
    def precision(self) -> np.ndarray:
        return safe_divide(self.counts.diagonal(), self.predictions)

    @property
    def recall(self) -> np.ndarray:
        return safe_divide(self.counts.diagonal(), self.members)

    @property
    def specificity(self) -> np.ndarray:
        negatives = self.n - self.members
        return safe_divide(
            negatives - (self.predictions - self.counts.diagonal()), negatives
        )
