"""Anderson acceleration (Walker and Ni 2011), which reduces the passes over the data in a fixed-point iteration."""

from collections import deque

import numpy as np

HISTORY_SIZE = 5
DAMPING = 1e-8


class AndersonAccelerator:
    """Extrapolates from recent iterates using the affine combination that minimizes the norm of the combined step."""

    def __init__(self):
        self._history = deque(maxlen=HISTORY_SIZE)

    def forget(self) -> None:
        self._history.clear()

    def propose(
        self, iterate: np.ndarray, step: np.ndarray, weighted_step: np.ndarray
    ) -> np.ndarray:
        """Return the next iterate. ``step @ weighted_step`` is the squared norm of the step that led to ``iterate``."""
        self._history.append((iterate, step, weighted_step))
        iterates, steps, weighted_steps = (
            np.array(values, np.float64) for values in zip(*self._history)
        )
        inner_products = steps @ weighted_steps.T
        norms = np.sqrt(np.maximum(inner_products.diagonal(), np.finfo(float).tiny))
        cosines = inner_products / norms / norms[:, None] + DAMPING * np.eye(len(norms))
        coefficients = np.linalg.solve(cosines, norms.min() / norms) / norms
        return np.tensordot(coefficients / coefficients.sum(), iterates, axes=1)
