"""Test the distributed operators against single-machine reference results on skewed input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, explode, spark_partition_id, when

from starcast.operators import joins, summaries
from starcast.operators.businesses import validate_one_row_per_business
from starcast.operators.encoding import Scaling
from starcast.operators.filling import fill_from_group
from starcast.operators.joins import join_dimension, salted_join
from starcast.operators.metrics import Confusion
from starcast.operators.ngrams import term_counts, remove_stop_words
from starcast.operators.ordering import (
    with_row_number,
    join_by_position,
    with_running_totals,
)
from starcast.operators.quantiles import compute_boxplot_stats, exact_median
from starcast.operators.sampling import with_folds, with_split
from starcast.operators.sentiment import compute_mean_sentiment, compute_text_statistics
from starcast.operators.vocabulary import apply_stem_table
from starcast.runtime import create_local_df
from tests.support.comparing import rows


def test_row_numbers_are_consecutive_despite_index_gaps(spark):
    index = [-(2**63), -5, 0, *range(10, 5000, 3), *range(2**62, 2**62 + 50), 2**63 - 1]
    shuffled = random.Random(1).sample(index, len(index))
    numbered = with_row_number(
        create_local_df(spark, zip(shuffled), "id bigint").repartition(5), "id"
    )
    assert rows(numbered) == [
        (value, row_number) for row_number, value in enumerate(index, start=1)
    ]
    assert with_row_number(spark.range(0), "id").count() == 0


def test_join_by_position_drops_unmatched_rows(spark):
    left = create_local_df(
        spark, [(30, "c"), (10, "a"), (20, "b")], "id bigint, letter string"
    )
    right = create_local_df(
        spark, [(7, "second"), (-1, "first")], "id bigint, place string"
    )
    assert rows(join_by_position(left, right, "id")) == [
        (10, "a", "first"),
        (20, "b", "second"),
    ]


def test_running_totals_accumulate_across_bucket_boundaries(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).withColumn(
        "group", when(col("id") % 3 == 0, 0).otherwise(col("id") % 7)
    )
    totals = with_running_totals(
        df, "group", [desc("id")], {"ids": col("id")}
    ).toPandas()
    for _, group in totals.sort_values("id", ascending=False).groupby("group"):
        assert list(group.running_ids) == list(group.id.cumsum())
        assert set(group.total_ids) == {group.id.sum()}


@pytest.mark.parametrize(
    ("n", "n_train"), [(0, 0), (1, 1), (2, 1), (5, 4), (1001, 701)]
)
def test_split_has_exact_size_and_is_independent_of_partitioning(spark, n, n_train):
    assignments = rows(with_split(spark.range(n), "id"))
    assert Counter(split for _, split in assignments) == Counter(
        train=n_train, holdout=n - n_train
    )
    assert (
        rows(with_split(spark.range(n).orderBy(desc("id")).repartition(3), "id"))
        == assignments
    )


def test_split_respects_train_count_and_seed(spark):
    first, second = (
        rows(with_split(spark.range(400), "id", n_train=70, seed=seed))
        for seed in (1, 2)
    )
    assert (
        [split for _, split in first].count("train")
        == [split for _, split in second].count("train")
        == 70
    )
    assert first != second


def test_folds_are_balanced_random_and_reproducible(spark):
    folds = rows(with_folds(spark.range(2003), "id", {"fold": 10}))
    assert set(Counter(fold for _, fold in folds).values()) == {200, 201}
    assert 0.05 < np.mean(np.diff([fold for _, fold in folds]) == 0) < 0.15
    assert (
        rows(with_folds(spark.range(2003).repartition(7), "id", {"fold": 10})) == folds
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 80)
    facts = spark.range(3000).select(key.alias("key"), "id")
    dimension = spark.range(50).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    salted = salted_join(facts, dimension, ["key"], how, rows_per_salt=40)
    assert (
        rows(salted)
        == rows(join_dimension(facts, dimension, "key", how))
        == rows(facts.join(dimension, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts = spark.range(8000).withColumn(
        "key", when(col("id") < 7000, 0).otherwise(col("id"))
    )
    joined = salted_join(
        facts, spark.range(8000).toDF("key"), ["key"], "left", rows_per_salt=50
    )
    assert (
        max(
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


@pytest.fixture
def nothing_fits_a_broadcast(settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_join_dimension_distributes_identical_rows_across_partitions(spark):
    facts = spark.range(8000, numPartitions=32).select(
        (col("id") / 8000).cast("bigint").alias("key")
    )
    joined = join_dimension(facts, spark.range(10).toDF("key"), "key")
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert joined.columns == ["key"]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_text_operators_handle_word_lists_too_large_to_broadcast(spark):
    records = [("b", "good good and hot soup".split())] * 200 + [
        ("b", ["bad"]),
        ("c", ["soup"]),
        ("d", []),
    ]
    documents = create_local_df(spark, records, "id string, words array<string>")
    stop_words = create_local_df(spark, [("and",), ("and",), (None,)], "word string")
    lexicon = create_local_df(
        spark, [("good", 3), ("bad", -3)], "word string, score int"
    )
    content_words = remove_stop_words(
        documents.select(explode("words").alias("word")), stop_words
    )
    assert rows(content_words.groupBy("word").count()) == [
        ("bad", 1),
        ("good", 400),
        ("hot", 200),
        ("soup", 201),
    ]
    ngram_counts = term_counts(documents.drop("id"), (1, 2), stop_words, lexicon)
    assert rows(ngram_counts) == [
        (1, "bad", 1),
        (1, "good", 400),
        (2, "good good", 200),
    ]
    assert rows(compute_mean_sentiment(documents, ["id"], lexicon)) == [
        ("b", 401, 1197 / 401)
    ]
    stats = rows(compute_text_statistics(documents, ["id"], lexicon))
    assert stats == [
        ("b", 201, 1001, 401, 1197 / 401),
        ("c", 1, 1, 0, None),
        ("d", 1, 0, 0, None),
    ]


def test_nulls_are_filled_with_first_non_null_value_in_group(spark):
    places = [
        (1, "A", None),
        (2, "A", "North"),
        (3, "A", "South"),
        (4, "B", None),
        (5, None, None),
        (6, None, "East"),
    ]
    filled = fill_from_group(
        create_local_df(spark, places, "id int, zip string, hood string"),
        "hood",
        "zip",
        ["id"],
        "?",
    )
    assert [hood for _, hood in rows(filled.select("id", "hood"))] == [
        "North",
        "North",
        "South",
        "?",
        "?",
        "East",
    ]


def test_boxplot_stats_match_numpy(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(2)
    groups = {
        1: rng.standard_cauchy(4001),
        2: rng.integers(0, 3, 100) * 1.0,
        3: np.array([7.0]),
        4: np.array([1.0, 2]),
    }
    df = create_local_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )
    for key, n, *stats in rows(compute_boxplot_stats(df, "key", "x")):
        q1, median, q3 = np.quantile(groups[key], [0.25, 0.5, 0.75])
        inliers = groups[key][np.abs(groups[key] - (q1 + q3) / 2) <= 2 * (q3 - q1)]
        assert n == len(groups[key])
        assert stats == pytest.approx(
            [q1, median, q3, min(inliers), max(inliers), n - len(inliers)]
        )


@pytest.mark.parametrize("likely", [(0.0, 1.0), (1e9, 1e9), (-1e12, 1e12)])
def test_median_is_exact_regardless_of_range_hint(spark, likely):
    rng = np.random.default_rng(3)
    for values in (
        rng.lognormal(0, 6, 20_000),
        rng.normal(size=7),
        np.array([2.0] * 50 + [9.0] * 50),
        np.zeros(3),
    ):
        assert exact_median(
            create_local_df(spark, zip(values), "x double"), col("x"), likely
        ) == np.median(values)
    assert exact_median(spark.range(0), col("id"), likely) is None


def test_multilevel_tree_aggregation_preserves_partition_order(spark, monkeypatch):
    monkeypatch.setattr(summaries, "FAN_IN", 2)
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert summaries.aggregate_batches(
        df, lambda batch: batch["id"].to_pylist(), list.__add__
    ) == list(range(100))
    assert summaries.aggregate_batches(df.where("id < 0"), len, int.__add__) is None


def test_ngrams_do_not_span_stop_words(spark):
    documents = create_local_df(
        spark,
        [("good and hot soup".split(),), (["alone"],), ([],)],
        "words array<string>",
    )
    stop_words = create_local_df(spark, [("and",), ("and",)], "word string")
    assert rows(term_counts(documents, (2, 3), stop_words)) == [(2, "hot soup", 1)]


def test_sentiment_averages_over_word_occurrences_not_documents(spark):
    records = [("b", ["good", "good"]), ("b", ["bad"]), ("c", ["soup"])]
    tips = create_local_df(spark, records, "id string, words array<string>")
    lexicon = create_local_df(
        spark, [("good", 3), ("bad", -3)], "word string, score int"
    )
    assert rows(compute_mean_sentiment(tips, ["id"], lexicon)) == [("b", 3, 1.0)]


def test_custom_stem_table_preserves_token_order(spark):
    documents = create_local_df(
        spark, [(1, "Mice ran, mice hid"), (2, None)], "id int, text string"
    )
    stem_table = create_local_df(
        spark, [("mice", "mouse"), ("ran", "run")], "word string, stem string"
    )
    assert rows(apply_stem_table(documents, "id", stem_table)) == [
        (1, ["mouse", "run", "mouse", "hid"]),
        (2, []),
    ]


def test_scaling_is_fitted_on_training_rows_only(spark):
    test_df = create_local_df(spark, [(4,), (None,)], "id int")
    assert rows(
        test_df.select(Scaling.fit(spark.range(1, 4), "id").apply(col("id")))
    ) == [(0.0,), (2.0,)]
    assert rows(test_df.select(Scaling.fit(spark.range(1), "id").apply(col("id")))) == [
        (0.0,),
        (0.0,),
    ]


def test_confusion_matrix_metrics():
    confusion = Confusion([1, 2, 5], np.array([[20, 5, 0], [10, 15, 0], [0, 0, 0]]))
    assert [confusion.accuracy, confusion.kappa, confusion.mse] == pytest.approx(
        [0.7, 0.4, 0.3]
    )
    np.testing.assert_allclose(confusion.precision, [2 / 3, 0.75, np.nan])
    np.testing.assert_allclose(confusion.recall, [0.8, 0.6, np.nan])
    np.testing.assert_allclose(confusion.specificity, [0.6, 0.8, 1])


@pytest.mark.parametrize("ids", [["a"], ["a", "b", "b"]])
def test_missing_or_duplicate_business_raises(spark, ids):
    def make_df(business_ids):
        return create_local_df(
            spark,
            [("train", business_id) for business_id in business_ids],
            "source string, business_id string",
        )

    with pytest.raises(ValueError, match="exactly one row of hours"):
        validate_one_row_per_business(make_df(["a", "b"]), make_df(ids), "hours")
