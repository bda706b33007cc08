"""Convergence monitoring. Iterative fits run until they reach their tolerance and raise an error if they stall."""

import math

MIN_IMPROVEMENT = 0.01


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit stalls before reaching its tolerance."""


class ConvergenceMonitor:
    """Tracks an error that should converge to zero. Raises after ``patience`` consecutive steps without improvement."""

    def __init__(self, name: str, patience: int):
        self.what, self.patience = name, patience
        self._lowest, self._waited = math.inf, 0

    def note(self, error: float) -> None:
        if error < (1 - MIN_IMPROVEMENT) * self._lowest:
            self._lowest, self._waited = error, 0
            return
        self._waited += 1
        if self._waited >= self.patience:
            raise ConvergenceError(
                f"{self.what} has stalled at {self._lowest:.1e} for {self._waited} steps."
            )
