"""Check stems, vocabularies, feature vectors and spectra against pure Python references and a dense SVD."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from starcast.models import sparse
from starcast.models.gram import Gram
from starcast.models.spectrum import Spectrum
from starcast.operators.vocabulary import PruningThresholds
from starcast.runtime import create_local_df
from tests.support import plain
from tests.support.comparing import run_sql_statement
from tests.support.vectors import to_dense, to_sparse_column, make_sparse_features_df


@pytest.fixture
def reviews(tables):
    """Return all reviews sorted by (source, row_id)."""
    combined = [
        review | {"source": source}
        for source in ("test", "train")
        for review in tables[f"review_{source}"]
    ]
    return sorted(combined, key=lambda review: (review["source"], review["row_id"]))


@pytest.fixture
def kept(tables):
    return plain.get_sentiment_stems(tables["sentiment_lexicon"])


@pytest.fixture
def vocabulary(tables, kept):
    return plain.build_pruned_vocabulary(
        [plain.terms(review["text"], kept) for review in tables["review_train"]]
    )


@pytest.fixture
def matrix(tables, reviews):
    return plain.build_feature_matrix(
        reviews, tables["review_train"], tables["sentiment_lexicon"]
    )


@pytest.fixture
def train_matrix(matrix, reviews):
    return matrix[[review["source"] == "train" for review in reviews]]


def test_pruning_bounds_are_inclusive(spark):
    boundary_cases = [(14, 9), (15, 6), (15, 7), (9999, 4200), (9999, 4201)]
    counts_df = create_local_df(spark, boundary_cases, "term_count int, doc_count int")
    assert sorted(counts_df.where(PruningThresholds().keeps(7000)).collect()) == [
        (15, 7),
        (9999, 4200),
    ]


def test_model_features_and_stored_vectors_match_reference(
    job, made_up, reviews, matrix
):
    result = job("review_model_features")
    raw = pd.DataFrame(reviews)
    actual = result.frame("source", "row_id")
    deviation = raw.user_id.map(
        run_sql_statement(made_up, "reviewer_deviation")
        .to_pandas()
        .set_index("user_id")
        .deviation
    )
    train_deviation = deviation[raw.source == "train"]
    assert list(actual.n_tokens) == [
        len(plain.tokens(review["text"])) for review in reviews
    ]
    np.testing.assert_array_equal(actual.term_total, matrix[:, :-2].sum(axis=1))
    np.testing.assert_array_equal(actual.useful_flag, np.sign(raw.useful.fillna(0)))
    np.testing.assert_allclose(actual[["cool_flag", "length_z"]], matrix[:, -2:])
    np.testing.assert_allclose(
        actual.deviation_z,
        ((deviation - train_deviation.mean()) / train_deviation.std()).fillna(0),
    )
    stored = (
        result.outputs.read_table("review_features")
        .orderBy("source", "row_id")
        .collect()
    )
    np.testing.assert_allclose(
        [to_dense(row.features, matrix.shape[1]) for row in stored], matrix
    )


@pytest.mark.parametrize(
    ("energies", "k"), [([90, 5, 5], 3), ([96, 2, 2], 1), ([0, 0, 0], 0)]
)
def test_energy_threshold_is_exclusive(spark, energies, k):
    assert (
        Spectrum.of(
            Gram.of(make_sparse_features_df(spark, np.diag(np.sqrt(energies))), 3)
        ).k
        == k
    )


def test_chunked_outer_products_sum_to_gram_matrix(monkeypatch):
    monkeypatch.setattr(sparse, "PRODUCTS_PER_STEP", 7)
    rng = np.random.default_rng(6)
    matrix = rng.integers(0, 4, (40, 12)) * (rng.random((40, 1)) < 0.8)
    lower_triangle = np.zeros((12, 12))
    for _, row_indices, col_indices, products in sparse.SparseRows.of(
        to_sparse_column(matrix).slice(3)
    ).outer_products():
        np.add.at(lower_triangle, (row_indices, col_indices), products)
    np.testing.assert_array_equal(lower_triangle, np.tril(matrix[3:].T @ matrix[3:]))


def build_term_count_matrix(data_dir, min_count):
    texts = pq.read_table(f"{data_dir}/review_train.parquet")["text"].to_pylist()
    documents = [plain.terms(text) for text in texts]
    columns = [
        term
        for term, (count, _) in plain.vocabulary(documents).items()
        if count >= min_count
    ]
    return np.array(
        [[document[term] for term in columns] for document in documents], float
    )
