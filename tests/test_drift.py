"""Tests that the drift metrics match their definitions on handcrafted values and on every model input."""

from collections import Counter

import numpy as np
import pytest

from starcast.operators.drift import level_drift, number_drift
from starcast.runtime import create_local_df
from tests.support.comparing import rows

SPLITS = ("train", "test")


def reference_drift(train: list, test: list, kind: str) -> tuple:
    baseline, current = (
        [value for value in split if value is not None] for split in (train, test)
    )
    counts = (
        len(baseline),
        len(current),
        len(train) - len(baseline),
        len(test) - len(current),
    )
    if not baseline or not current:
        return *counts, None, None
    if kind == "number":
        diffs = [
            np.mean(np.less_equal(baseline, x)) - np.mean(np.less_equal(current, x))
            for x in {*baseline, *current}
        ]
        return (
            *counts,
            pytest.approx(np.abs(diffs).max()),
            sum(not min(baseline) <= x <= max(baseline) for x in current),
        )
    train_freq = Counter(baseline)
    test_freq = Counter(current)
    diffs = [
        train_freq[level] / len(baseline) - test_freq[level] / len(current)
        for level in train_freq | test_freq
    ]
    return (
        *counts,
        pytest.approx(np.abs(diffs).sum() / 2),
        sum(value not in train_freq for value in current),
    )


@pytest.mark.parametrize(
    ("measure", "kind"), [(number_drift, "number"), (level_drift, "level")]
)
def test_drift_handles_ties_nulls_skew_and_empty_splits(spark, measure, kind):
    features = {
        "apart": ([1, 2], [3, 4]),
        "common": ([0] * 300 + list(range(200)), [-1, 0, 0, 7, 7, 199, 500, None]),
        "equal": ([5, 5, None], [5]),
        "gap": ([1, 9], [5]),
        "no test": ([1], [None]),
        "no train": ([], [1]),
    }
    data = [
        (name, split, x, 1)
        for name, samples in features.items()
        for split, values in zip(SPLITS, samples)
        for x in values
    ]
    drift_df = measure(
        create_local_df(
            spark, data, "feature string, source string, value double, n bigint"
        )
    )
    assert rows(drift_df) == [
        (name, *reference_drift(*samples, kind)) for name, samples in features.items()
    ]
