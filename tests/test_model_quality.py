"""Test that the models outperform a naive baseline on the largest sample."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from starcast.runtime import run_concurrently
from tests.support import plain

HOLDOUT_FORESTS = (
    "business_forest_holdout",
    "subsampled_forest_ratings",
    "subsampled_forest_classes",
)


@pytest.fixture(scope="module")
def run_on_sample(spark, job, sample_root):
    def run(names):
        results = run_concurrently(
            spark, *[partial(job, name, sample_root / "sf0.1") for name in names]
        )
        return {name: result.frame() for name, result in zip(names, results)}

    return run


@pytest.fixture(scope="module")
def lexicon(sample_root):
    return (
        pd.read_parquet(sample_root / "sf0.1/sentiment_lexicon.parquet")
        .set_index("word")
        .score
    )


@pytest.fixture(scope="module")
def tone(sample_root, lexicon):
    """Return the mean lexicon sentiment score of the words in each unrated business's reviews."""
    reviews = pd.read_parquet(sample_root / "sf0.1/review_test.parquet").set_index(
        "business_id"
    )
    return (
        reviews.text.fillna("")
        .map(plain.tokens)
        .explode()
        .map(lexicon)
        .groupby(level=0)
        .mean()
    )


def error(df: pd.DataFrame, prediction, label: str = "stars") -> float:
    return ((prediction - df[label]) ** 2).mean()


def class_correlation(confusion: pd.DataFrame) -> float:
    return np.corrcoef(
        confusion.actual.repeat(confusion.n), confusion.predicted.repeat(confusion.n)
    )[0, 1]


def split_train_holdout(df: pd.DataFrame) -> list[pd.DataFrame]:
    return [df[df.split == split] for split in ("train", "holdout")]


def test_forests_generalize_to_holdout_businesses(run_on_sample):
    results = run_on_sample(HOLDOUT_FORESTS)
    for name, max_mse_ratio in {
        "business_forest_holdout": 0.9,
        "subsampled_forest_ratings": 1,
    }.items():
        train, holdout = split_train_holdout(results[name])
        assert error(holdout, holdout.prediction) < max_mse_ratio * error(
            holdout, train.stars.mean()
        )
    assert class_correlation(results["subsampled_forest_classes"]) > 0.2
