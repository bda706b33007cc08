"""Test that Gram matrix products are accumulated in place in small chunks."""

import numpy as np

from starcast.models import gram
from tests.support.vectors import make_sparse_features_df


def test_products_are_accumulated_in_bounded_chunks(spark, monkeypatch):
    matrix = np.random.default_rng(12).poisson(1, (1000, 30)).astype(float)
    add = gram._added_in_place

    def add_with_chunk_size_limit(chunks, width):
        chunks = [(high, low, list(products)) for high, low, products in chunks]
        if any(len(high) > 20_000 for high, _, _ in chunks):
            raise ValueError("A step does not fit into the processor's cache.")
        return add(chunks, width)

    monkeypatch.setattr(gram, "_added_in_place", add_with_chunk_size_limit)
    gram_matrix = gram.Gram.of(make_sparse_features_df(spark, matrix).coalesce(1), 30)
    np.testing.assert_array_equal(gram_matrix.times(np.eye(30)), matrix.T @ matrix)
