"""Tests comparing exact top-k search with brute-force scoring on synthetic vectors."""

import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from starcast.llm import exact_search, exhaustive
from starcast.llm.exact_search import exact_top_k
from starcast.llm.exhaustive import top_k_per_row
from starcast.llm.integer_vectors import quantise_embeddings, to_sparse_columns
from starcast.llm.jobs import highest_inner_products
from starcast.statements import load_sql_statements
from tests.support.comparing import assert_tables_equal, rows

SPARSE_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>, score string, cell string, rank string"
SMALL_SCORES = arrays(
    np.int64,
    array_shapes(min_dims=2, max_dims=2, max_side=9),
    elements=st.integers(-2, 2),
)


def make_sparse_df(spark, records):
    return spark.createDataFrame(
        [(*row, "a", "b", None) for row in records], SPARSE_SCHEMA
    )


def brute_force_top_k(queries, corpus, k, skip_own_id=True):
    results = []
    for query_id, *query_vector in queries:
        query_weights = dict(zip(*query_vector))
        candidates = [
            (
                -sum(
                    query_weights.get(term, 0) * weight
                    for term, weight in zip(terms, weights)
                ),
                vec_id,
            )
            for vec_id, terms, weights in corpus
            if vec_id != query_id or not skip_own_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return sorted(results)


@given(SMALL_SCORES, st.integers(1, 11))
def test_top_k_per_row_matches_stable_sort(scores, k):
    columns, values = top_k_per_row(scores, k)
    np.testing.assert_array_equal(
        columns, np.sort(np.argsort(-scores, axis=1, kind="stable")[:, :k])
    )
    np.testing.assert_array_equal(values, np.take_along_axis(scores, columns, axis=1))


@pytest.mark.parametrize(("largest", "skip_own_id"), [(3, True), (10**8, False)])
def test_matches_brute_force_with_skewed_terms_across_blocks_shards_and_segments(
    spark, monkeypatch, largest, skip_own_id
):
    monkeypatch.setattr(exhaustive, "QUERIES_PER_BLOCK", 40)
    monkeypatch.setattr(exact_search, "SEGMENT_ROWS", 50)
    rng, corpus = random.Random(largest), []
    for vec_id in range(-50, 400):
        terms = list(
            {
                rng.randrange(4),
                *(rng.randrange(-100, 100) << 40 for _ in range(rng.randrange(6))),
            }
        )
        random_vector = terms, [rng.randint(-largest, largest) for _ in terms]
        corpus.append((vec_id, *(random_vector if vec_id % 3 else ([0, 1], [2, 2]))))
    result_df = exact_top_k(
        make_sparse_df(spark, corpus[::5]),
        make_sparse_df(spark, corpus),
        7,
        skip_own_id,
    )
    assert rows(result_df) == brute_force_top_k(corpus[::5], corpus, 7, skip_own_id)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    long_vector = list(range(30_000)), [1] * 30_000
    valid_rows = [
        (1, [], []),
        (2, [5], [-3]),
        (3, [5, 6], [4, 1]),
        (-(2**63), *long_vector),
        (2**63 - 1, *long_vector),
    ]
    invalid_rows = [
        (None, [5], [9]),
        (4, None, [9]),
        (5, [5], None),
        (6, [5, None], [9, 9]),
        (7, [5], [None]),
    ]
    invalid_rows += [(8, [5, 5], [9, 9]), (9, [5], [9, 9])]
    df = make_sparse_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[1], (3, [4], [100])]
    )
    assert rows(exact_top_k(df, df, 10)) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )
    assert (
        exact_top_k(df.limit(0), df).isEmpty()
        and exact_top_k(df, df.limit(0)).isEmpty()
    )


def test_raises_on_score_overflow(spark):
    df = make_sparse_df(spark, [(1, [0], [2**40]), (2, [0], [2**40])])
    with pytest.raises(OverflowError):
        exact_top_k(df, df)


def test_quantisation_rounds_down_and_drops_invalid_embeddings(spark):
    vectors = [
        [0.5, -0.001, 0.001],
        [],
        [0.0],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    df = spark.createDataFrame(
        [*enumerate(vectors), (None, [1.0]), (2, [0.0])],
        "vec_id int, embedding array<float>",
    )
    result_df = quantise_embeddings(df).select("vec_id", *to_sparse_columns("vector"))
    assert rows(result_df) == [(0, [0, 1], [128, -1]), (1, [], []), (2, [], [])]


def test_job_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(
            load_sql_statements()["highest_inner_products"]
        ).to_arrow_table()
    assert_tables_equal(
        highest_inner_products(spark, str(data_dir)).toArrow(), expected
    )
