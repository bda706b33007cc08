"""Tests for extracting and counting terms over batches of documents."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from starcast.functions.text import split_terms
from starcast.operators.vocabulary import count_terms, with_term_counts
from starcast.runtime import create_local_df

DOCUMENTS = [[], ["a", "b", "a", "b"], ["é"], [], ["b", "a"], ["a"], []]
EXPECTED_TERM_COUNTS = [
    Counter([*stems, *map(" ".join, pairwise(stems))]) for stems in DOCUMENTS
]


@pytest.mark.parametrize(
    "some", [slice(0), slice(1), slice(2, 3), slice(2, None), slice(None)]
)
def test_bigrams_do_not_cross_document_boundaries(some):
    doc_ids, terms = split_terms(pa.array(DOCUMENTS)[some])
    expected = [
        (doc_id, term)
        for doc_id, counts in enumerate(EXPECTED_TERM_COUNTS[some])
        for term in counts.elements()
    ]
    assert sorted(zip(doc_ids.tolist(), terms.to_pylist(), strict=True)) == sorted(
        expected
    )


@pytest.mark.parametrize("n_partitions", [1, len(DOCUMENTS)])
def test_term_counts_are_independent_of_partitioning(spark, n_partitions):
    df = create_local_df(
        spark, enumerate(DOCUMENTS), "id int, stems array<string>"
    ).repartitionById(n_partitions, "id")
    totals = [
        (term, n, sum(term in counts for counts in EXPECTED_TERM_COUNTS))
        for term, n in sum(EXPECTED_TERM_COUNTS, Counter()).items()
    ]
    assert sorted(count_terms(df).collect()) == sorted(totals)
    for vocabulary in ([], ["b a", "é", "a b", "a"]):
        for doc_id, (indices, values) in (
            with_term_counts(df, vocabulary).select("id", "term_counts").collect()
        ):
            expected = [
                (index, EXPECTED_TERM_COUNTS[doc_id][term])
                for index, term in enumerate(vocabulary)
                if term in EXPECTED_TERM_COUNTS[doc_id]
            ]
            assert list(zip(indices, values)) == expected
