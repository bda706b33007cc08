"""Approximate jobs match the exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import plain
from tests.support.comparing import run_sql_statement


@pytest.fixture(params=["made up", "sample"])
def folder(request, made_up, sample_root):
    return made_up if request.param == "made up" else sample_root / "sf0.01"


def test_quartiles_are_observed_values_within_rank_error(job, folder):
    exact = run_sql_statement(folder, "review_sentiment").to_pandas()
    estimates = job("approx_sentiment_quartiles", folder).frame("stars")
    assert list(estimates.index) == [1, 2, 3, 4, 5]
    for stars, row in estimates.iterrows():
        values = exact.sentiment[exact.stars == stars]
        assert (row.n, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert np.isclose(values, row[name], atol=1e-12).any()
            assert (values < row[name] - 1e-12).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= row[name] + 1e-12).sum() >= (quantile - 0.001) * row.n - 1


def test_distinct_term_counts_are_within_three_percent(job, folder):
    exact = {}
    for review in pq.read_table(f"{folder}/review_train.parquet").to_pylist():
        words = plain.words(review["text"])
        for scope in (str(review["stars"]), "all") if review["stars"] else ():
            for n_words in (1, 2, 3):
                exact.setdefault((scope, n_words), Counter()).update(
                    zip(*(words[shift:] for shift in range(n_words)))
                )
    estimates = job("approx_distinct_terms", folder).frame("scope", "n_words")
    assert set(estimates.index) == set(exact)
    for key, term_counts in exact.items():
        assert estimates.n_occurrences[key] == term_counts.total()
        assert estimates.approx_distinct[key] == pytest.approx(
            len(term_counts), rel=0.03
        )


def test_reports_all_frequent_phrases_and_excludes_rare_phrases(job, folder):
    exact = (
        run_sql_statement(folder, "ngram_counts_by_stars")
        .to_pandas()
        .query("n_words == 2")
        .set_index(["stars", "phrase"])
        .n
    )
    totals = exact.groupby("stars").transform("sum")
    actual = job("approx_frequent_phrases", folder).frame("stars", "phrase")
    assert (
        set(exact.index[exact >= 0.002 * totals])
        <= set(actual.index)
        <= set(exact.index[exact >= 0.001 * totals])
    )
    assert (actual.class_total == totals[actual.index]).all()
    assert (
        (actual.approx_count - exact[actual.index]).abs() <= 0.0004 * actual.class_total
    ).all()
