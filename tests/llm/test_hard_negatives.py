"""Tests comparing hard-negative mining with brute-force scoring on synthetic vectors."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starcast.llm import exhaustive, hard_negatives, strassen
from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.strassen import strassen_matmul
from tests.support.comparing import rows


def labelled(spark, records, label_type="int"):
    schema = f"vec_id bigint, embedding array<double>, label {label_type}, vector string, score string, matches string"
    return spark.createDataFrame([(*row, "a", "b", None) for row in records], schema)


def brute_force_negatives(records, is_anchor):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in records
    }
    triplets = []
    for anchor, _, anchor_label in (row for row in records if is_anchor(row[0])):
        candidates = [
            (
                sum(map(int.__mul__, vectors[anchor], vectors[candidate])),
                candidate,
                label,
            )
            for candidate, _, label in records
        ]
        candidates.sort(key=lambda entry: (-entry[0], entry[1]))
        for positive_score, positive, _ in [
            entry
            for entry in candidates
            if entry[2] == anchor_label and entry[1] != anchor
        ][:5]:
            negatives = [
                entry
                for entry in candidates
                if entry[2] != anchor_label
                and 50 * positive_score <= 100 * entry[0] <= 95 * positive_score
            ]
            for rank, (negative_score, negative, _) in enumerate(
                negatives[:3], start=1
            ):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, negative_score)
                )
    return sorted(triplets)


@settings(deadline=None)
@given(
    st.tuples(*[st.integers(0, 13)] * 3), st.integers(1, 4), st.sampled_from([5, 2**62])
)
def test_strassen_matches_numpy_matmul_for_any_shape(dims, base_case_size, max_value):
    rng = np.random.default_rng(dims)
    left = rng.integers(-max_value, max_value, dims[:2])
    right = rng.integers(-max_value, max_value, dims[1:])
    np.testing.assert_array_equal(
        strassen_matmul(left, right, base_case_size), left @ right
    )


def test_strassen_uses_seven_multiplications_per_recursion_level(monkeypatch):
    calls, original_einsum = [], np.einsum
    monkeypatch.setattr(
        strassen.np, "einsum", lambda *args: calls.append(1) or original_einsum(*args)
    )
    strassen_matmul(np.ones((128, 128), np.int64), np.ones((128, 1024), np.int64))
    assert len(calls) == 7**2


@pytest.mark.parametrize(("step", "width"), [(1 / 256, 5), (1 / 256, 67), (1e6, 4)])
def test_handles_ties_duplicate_vectors_and_large_scores_across_tiles(
    spark, monkeypatch, step, width
):
    monkeypatch.setattr(exhaustive, "QUERIES_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 35)
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", 37)
    rng = random.Random(width)
    vectors = [
        [step * (rng.randint(-2, 3) if vec_id % 3 else 1) for _ in range(width)]
        for vec_id in range(400)
    ]
    records = [
        (vec_id - 20, vector, rng.choice([0, 0, 1, 2, vec_id % 40]))
        for vec_id, vector in enumerate(vectors)
    ]
    expected = brute_force_negatives(records, lambda vec_id: vec_id % 2 == 0)
    assert (
        expected
        and rows(mine_hard_negatives(labelled(spark, records), col("vec_id") % 2 == 0))
        == expected
    )


def test_score_window_bounds_are_inclusive(spark):
    candidates = [(score, [score / 256], 1) for score in (49, 50, 95, 96)]
    df = labelled(spark, [(0, [1 / 256], 0), (1, [100 / 256], 0), *candidates])
    assert rows(mine_hard_negatives(df, col("vec_id") == 0)) == [
        (0, 1, 1, 95, 100, 95),
        (0, 1, 2, 50, 100, 50),
    ]


def test_handles_edge_case_rows_and_string_labels(spark):
    valid_rows = [
        (1, [1.0, 1.0], "a"),
        (2, [1.0], "a"),
        (3, [0.7], ""),
        (4, [], "a"),
        (5, [0.0], ""),
        (6, [-1.0], "a"),
    ]
    valid_rows += [
        (7, [-0.7], "alone"),
        (-(2**63), [0.6] * 5000, ""),
        (2**63 - 1, [0.3] * 5000, ""),
    ]
    invalid_rows = [
        (None, [0.8], ""),
        (8, None, ""),
        (9, [0.8], None),
        (10, [0.8, None], ""),
        (11, [0.8, math.inf], ""),
    ]
    df = labelled(
        spark,
        [
            *valid_rows,
            *invalid_rows,
            (12, [math.nan], "a"),
            valid_rows[2],
            (2, [0.1], ""),
        ],
        "string",
    )
    assert rows(mine_hard_negatives(df, lit(True))) == brute_force_negatives(
        valid_rows, lambda _: True
    )
    assert mine_hard_negatives(df.limit(0), lit(True)).isEmpty()
    with pytest.raises(ValueError):
        mine_hard_negatives(df, lit(True), window=(95, 50))
