"""Test that the precomputed padded layout for large tables preserves rows and aggregation results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starcast.models import padded
from starcast.models.gram import Gram
from starcast.models.multinomial import lasso, softmax
from starcast.operators.summaries import aggregate_batches
from starcast.runtime import cached
from tests.support.vectors import to_sparse_column, make_sparse_features_df


@pytest.mark.parametrize(
    "means",
    [2 / np.arange(1, 201), np.full(5, 2.0), np.full(50, 0.01), np.zeros(3), [1e9] * 5],
)
def test_padded_layout_preserves_rows_and_matrix_products(means):
    rng = np.random.default_rng(4)
    matrix = rng.poisson(means, (700, len(means))) / 2
    weights = rng.normal(size=(len(means), 90))
    batch = padded.to_padded_layout(
        pa.record_batch({"features": to_sparse_column(matrix), "id": np.arange(700)})
    )
    ids = batch["id"].to_numpy()
    offsets = rng.normal(size=(700, 1))
    actual = padded.read_feature_rows(batch).there_and_back(
        weights, lambda row_idx, scores: np.tanh(scores + offsets[ids[row_idx]])
    )
    np.testing.assert_allclose(
        actual, matrix.T @ np.tanh(matrix @ weights + offsets), atol=1e-9
    )
    assert padded.with_features(batch) == pa.record_batch(
        {"id": ids, "features": to_sparse_column(matrix[ids])}
    )


def test_padded_and_unpadded_folds_have_same_losses_and_gradients(spark, monkeypatch):
    rng = np.random.default_rng(5)
    matrix = rng.poisson(0.5, (900, 6)).astype(float)
    weights = rng.normal(size=(4, 2, 3, 7))
    df = make_sparse_features_df(spark, matrix, y=rng.integers(0, 3, 900)).withColumn(
        "fold", col("id") % 4
    )

    def compute_aggregates():
        with cached(lasso.FoldedRows.of(df, "id", "y", 6, 4).rows) as cached_df:
            return (
                aggregate_batches(
                    cached_df,
                    lambda batch: len(batch) * ("features" in batch.column_names),
                    int.__add__,
                ),
                *softmax.losses_and_gradients(
                    cached_df, weights[0], np.array([lasso.NO_FOLD, 2])
                ),
                *softmax.losses_and_gradients_by_fold(cached_df, weights),
                Gram.of(cached_df, 7).times(np.eye(7)),
            )

    n_unpadded_before, *unpadded_results = compute_aggregates()
    monkeypatch.setattr(lasso, "FEWEST_ROWS_TO_LAY_OUT", 0)
    n_unpadded_after, *padded_results = compute_aggregates()
    assert (n_unpadded_before, n_unpadded_after) == (900, 0)
    for actual, expected in zip(padded_results, unpadded_results, strict=True):
        np.testing.assert_allclose(actual, expected, atol=1e-3)
