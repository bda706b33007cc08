"""Test that stem and term joins return the same rows whether broadcast or, when too large for that, salted."""

import pytest

from starcast.operators import joins
from starcast.operators.vocabulary import (
    build_document_term_matrix,
    filter_terms_by_stems,
)
from starcast.runtime import create_local_df
from tests.support.comparing import rows


@pytest.fixture(params=[False, True], ids=["broadcast", "salted"])
def is_large(request, monkeypatch):
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: not request.param)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    return request.param


def is_salted(df) -> bool:
    return "_salt" in df._jdf.queryExecution().optimizedPlan().toString()


def test_filter_terms_by_stems_handles_skewed_stems(spark, is_large):
    matching = [
        "good",
        "bad good",
        *(f"good w{i}" for i in range(30)),
        *(f"w{i} bad" for i in range(30)),
    ]
    vocabulary = create_local_df(
        spark,
        [(term, len(term)) for term in [*matching, "w1", "w1 w2"]],
        "term string, n int",
    )
    result_df = filter_terms_by_stems(
        vocabulary,
        create_local_df(spark, [("good",), ("bad",), ("unused",)], "stem string"),
    )
    assert rows(result_df) == sorted((term, len(term)) for term in matching)
    assert is_salted(result_df) == is_large


def test_document_term_matrix_handles_skewed_terms(spark, is_large):
    records = [
        (doc_id, ["good"] * (1 + doc_id % 3) + ["food"] * (doc_id == 7))
        for doc_id in range(40)
    ]
    documents = create_local_df(spark, records, "id int, stems array<string>")
    result_df = build_document_term_matrix(documents, ["id"], ["good", "good food"])
    expected = [(doc_id, "good", 1, 1 + doc_id % 3) for doc_id in range(40)] + [
        (7, "good food", 2, 1)
    ]
    assert rows(result_df) == sorted(expected)
    assert is_salted(result_df) == is_large
