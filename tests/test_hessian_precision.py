"""Test that the Hessian of a large batch is computed in its storage precision (float32)."""

import numpy as np

from starcast.models.multinomial import softmax
from starcast.models.sparse import SparseRows
from tests.support.vectors import to_sparse_column, make_sparse_features_df
from tests.test_tree_memory import measure_peak_memory


def test_dense_columns_use_less_memory_in_single_precision():
    rows = SparseRows.of(
        to_sparse_column(
            np.random.default_rng(13).poisson(0.03, (20_000, 48)).astype(float)
        )
    )
    _, peak_bytes = measure_peak_memory(
        lambda: rows.hub_products(np.ones((3, 20_000), np.float32))
    )
    assert peak_bytes < 8 * 48 * 20_000


def test_large_batch_hessian_matches_closed_form(spark):
    rng = np.random.default_rng(14)
    matrix = rng.poisson(4 / np.arange(1, 61), (5000, 60)).astype(float)
    weights, contrasts = (
        rng.normal(0, 0.3, shape).astype(np.float32) for shape in [(3, 60), (3, 2)]
    )
    ((_, actual),) = softmax.compute_hessian_blocks(
        make_sparse_features_df(spark, matrix).coalesce(1),
        weights,
        contrasts,
        np.eye(60),
    )
    exp_logits = np.exp(matrix @ weights.T)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    covariances = (
        contrasts.T @ (probs[:, :, None] * (np.eye(3) - probs[:, None])) @ contrasts
    )
    expected = np.block(
        [[matrix.T * covariances[:, a, b] @ matrix for b in range(2)] for a in range(2)]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5 * expected.max())
