"""Tests for positive-unlabelled risk minimisation on known mixtures and for held-out classifier accuracy."""

import random

import numpy as np
import pandas as pd
import pytest

from starcast.llm.jobs import document_quality, load_trusted_documents
from starcast.llm.positive_unlabelled import fit_positive_unlabelled
from starcast.llm.quality import score_quality
from starcast.runtime import create_local_df
from tests.llm.conftest import get_expected_documents, make_random_text


def table(spark, features, is_trusted):
    return create_local_df(
        spark, zip(features, is_trusted), "features array<double>, trusted boolean"
    ).coalesce(2)


def test_recovers_prior_and_classes_without_negative_labels(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < 0.4
    features = rng.normal(size=(4000, 2)) + 5 * is_positive[:, None] * [1, 0]
    train_df = table(spark, features, is_positive & (rng.random(4000) < 0.3))
    model = fit_positive_unlabelled(train_df, 2)
    scores = np.array(train_df.select(model.score()).collect()).ravel()
    assert (
        model.prior == pytest.approx(0.4, abs=0.04)
        and np.mean((scores > 0.5) == is_positive) > 0.97
    )


def test_fit_minimises_clipped_risk_when_unclipped_risk_would_be_negative(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(120, 12))
    is_trusted = np.arange(120) < 10
    prior = 0.6
    penalty = 0.05
    features[is_trusted] += 1
    weights = fit_positive_unlabelled(
        table(spark, features, is_trusted), 12, prior, penalty
    ).weights

    def compute_risks(candidate_weights: np.ndarray) -> tuple[float, float]:
        margins = features @ candidate_weights[:-1] + candidate_weights[-1]
        negative_risk = (
            np.logaddexp(0, margins).mean()
            - prior * np.logaddexp(0, margins[is_trusted]).mean()
        )
        ridge = (
            penalty
            / 10
            * (
                candidate_weights[:-1] @ candidate_weights[:-1]
                + 0.01 * candidate_weights[-1] ** 2
            )
            / 2
        )
        return (
            prior * np.logaddexp(0, -margins[is_trusted]).mean()
            + max(negative_risk, 0)
            + ridge,
            negative_risk,
        )

    assert compute_risks(weights)[1] == pytest.approx(0, abs=0.01)
    assert all(
        compute_risks(weights + delta)[0] > compute_risks(weights)[0] - 1e-4
        for delta in rng.normal(0, 0.03, (500, 13))
    )


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    scored = document_quality(spark, str(data_dir)).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert not {
        row.doc_id for row in load_trusted_documents(spark, str(data_dir)).collect()
    } & set(held_out.doc_id)


def test_scores_edge_case_rows_once_and_penalises_low_quality_suffix(
    spark, documents, odd_rows
):
    # Uppercase texts simulate low-quality documents.
    corpus = (
        odd_rows
        + [(n, make_random_text(n, 80)) for n in range(150)]
        + [(n, make_random_text(n, 80).upper()) for n in range(150, 200)]
    )
    corpus.append(
        (200, f"{make_random_text(0, 3000)} {make_random_text(1, 9000).upper()}")
    )
    trusted_df = create_local_df(
        spark, zip([*range(60), 0, None, 5555]), "doc_id bigint"
    )
    scored = score_quality(documents(corpus), trusted_df).collect()
    scores = dict(scored)
    assert sorted(doc_id for doc_id, _ in scored) == list(
        get_expected_documents(corpus)
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1001] == scores[1002] == scores[1003]
    )
    assert (
        max(scores[n] for n in range(150, 201)) < 0.5
        and min(scores[n] for n in range(150)) > 0.7
    )


def test_distinguishes_gibberish_from_prose_by_spelling_alone(spark, documents):
    def make_gibberish(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(2, 9)))
            for _ in range(80)
        )

    # These synthetic texts share no vocabulary, so each one is unseen by the model.
    corpus = [
        (n, make_random_text(n, 80) if n < 200 else make_gibberish(n))
        for n in range(240)
    ]
    scores = dict(
        score_quality(documents(corpus), spark.range(100).toDF("doc_id")).collect()
    )
    assert (
        max(scores[n] for n in range(200, 240)) < 0.5
        and min(scores[n] for n in range(200)) > 0.7
    )


@pytest.mark.parametrize("corpus", [[], [(1, "text"), (2, None)]])
def test_all_documents_pass_when_trusted_set_is_empty(documents, corpus):
    assert dict(score_quality(documents(corpus), documents([])).collect()) == {
        doc_id: 1.0 for doc_id, _ in corpus
    }
