"""Linear map from the sparse features to the standardised, projected features."""

import numpy as np

from starcast.models.gram import Gram

MIN_VARIANCE = 1e-12
MIN_RELATIVE_SPREAD = 1e-9


class Design:
    """Converts a batch of models between three parameterisations.

    - *Coefficients*, of shape (classes, features + 1), apply to the standardised projected features and a constant.
      The penalty is defined on these.
    - *Sparse weights* produce the same scores from the stored sparse rows.
    - The *reduced* form keeps only the components that affect the loss: class contrasts along the directions in which
      the standardised features have nonzero variance. At the null (intercept-only) model, the Hessian of the mean
      loss is diagonal in this form, with entries ``null_curvatures``.
    """

    def __init__(self, gram: Gram, basis: np.ndarray, class_priors: np.ndarray):
        """``gram`` covers the sparse features and a constant. Features are projected onto the orthonormal ``basis``."""
        augmented_basis = _augment_with_constant(basis, 0)
        moments = augmented_basis.T @ gram.times(augmented_basis)
        moments /= moments[-1, -1]
        variances, eigenvectors = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        )
        # The covariance matrix of the projected features is cov_root @ cov_root.T, which is never materialised.
        cov_root = basis @ (eigenvectors * np.sqrt(np.maximum(variances, 0)))
        feature_variances = np.square(cov_root).sum(axis=1)
        scales = (
            np.where(feature_variances > MIN_VARIANCE, feature_variances, np.inf)[
                :, None
            ]
            ** -0.5
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            (scales * cov_root).T @ (scales * cov_root)
        )
        has_variance = eigenvalues > MIN_RELATIVE_SPREAD * eigenvalues.max(initial=1)
        directions = (
            scales
            * cov_root
            @ (eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance]))
        )
        weights = basis.T @ (scales * directions)
        self.means = basis @ moments[-1, :-1]
        self.scales = np.append(scales, 1)
        self.directions = _augment_with_constant(directions, 0).astype(np.float32)
        self.sparse_directions = _augment_with_constant(
            basis @ weights, -moments[-1, :-1] @ weights
        ).astype(np.float32)
        class_eigenvalues, contrasts = np.linalg.eigh(
            np.diag(class_priors) - np.outer(class_priors, class_priors)
        )
        self.contrasts = contrasts[:, 1:].astype(np.float32)
        self.null_curvatures = (
            np.outer(class_eigenvalues[1:], np.append(eigenvalues[has_variance], 1))
            .ravel()
            .astype(np.float32)
        )

    def reduced(self, coefficients: np.ndarray) -> np.ndarray:
        return _stacked_matmul(
            self.contrasts.T @ coefficients, self.directions
        ).reshape(len(coefficients), -1)

    def expanded(self, reduced: np.ndarray) -> np.ndarray:
        return self.contrasts @ _stacked_matmul(
            reduced.reshape(len(reduced), self.contrasts.shape[1], -1),
            self.directions.T,
        )

    def sparse_weights(self, coefficients: np.ndarray) -> np.ndarray:
        return _stacked_matmul(
            _stacked_matmul(coefficients, self.directions), self.sparse_directions.T
        )

    def coefficient_gradients(self, sparse_gradients: np.ndarray) -> np.ndarray:
        return _stacked_matmul(
            _stacked_matmul(sparse_gradients, self.sparse_directions), self.directions.T
        )

    def unstandardised(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one model's weights and intercepts for the unscaled projected features, centred across classes."""
        scaled = coefficients * self.scales
        scaled -= scaled.mean(axis=0)
        return scaled[:, :-1], scaled[:, -1] - scaled[:, :-1] @ self.means


def _augment_with_constant(
    matrix: np.ndarray, last_row: np.ndarray | float
) -> np.ndarray:
    """Append ``last_row`` and a column for the constant term, which is 1 in the new row and 0 elsewhere."""
    augmented = np.pad(matrix, (0, 1))
    augmented[-1, :-1], augmented[-1, -1] = last_row, 1
    return augmented


def _stacked_matmul(stack: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``stack @ matrix`` as a single matrix product."""
    return np.tensordot(stack, matrix, axes=1)
