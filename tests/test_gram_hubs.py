"""Test that Gram matrices with multiple weight vectors use dense multiplication for the most frequent columns."""

import numpy as np
import pytest

from starcast.models import gram
from tests.support.vectors import make_sparse_features_df


@pytest.mark.parametrize(
    "means", [8 / np.arange(1, 301), np.full(20, 2.0), np.zeros(3)]
)
def test_frequent_columns_skip_elementwise_accumulation(
    spark, settings, monkeypatch, means
):
    matrix = np.random.default_rng(10).poisson(means, (5000, len(means))).astype(float)
    add = gram._added_in_place
    n_products = np.square(np.count_nonzero(matrix, axis=1)).sum() / 2

    def add_with_product_limit(chunks, width):
        chunks = [(high, low, list(products)) for high, low, products in chunks]
        if sum(len(high) for high, _, _ in chunks) > n_products / 3:
            raise ValueError("Most products were added one by one.")
        return add(chunks, width)

    def make_weights(ids):
        return np.array([ids % 2, ids % 7 - 3, ids])

    monkeypatch.setattr(gram, "_added_in_place", add_with_product_limit)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    df = make_sparse_features_df(spark, matrix).coalesce(1)
    gram_matrices = gram.Gram.of(
        df, len(means), lambda batch, _: make_weights(batch["id"].to_numpy())
    )
    for index, weights in enumerate(make_weights(np.arange(5000))):
        actual = gram_matrices.choose(index, list(range(len(means)))).times(
            np.eye(len(means))
        )
        np.testing.assert_array_equal(actual, matrix.T * weights @ matrix)
