"""Upper tree levels are identical whether they are trained with row sets or with per-row traversal."""

import pytest
from pyspark.sql.functions import col

from starcast.models.trees import crowns, training
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.settings import ForestSettings


@pytest.fixture(scope="module")
def df(spark):
    size, kind = col("id") * 7 % 25, col("id") % 4
    return (
        spark.range(701)
        .select("id", size, kind.cast("string"), size / 3 + kind)
        .toDF("id", "size", "kind", "y")
    )


def test_row_sets_match_per_row_traversal_without_storing_node_ids(df, monkeypatch):
    args = (
        df,
        "id",
        "y",
        FeatureGrid.fit(df, ["size"], ["kind"]),
        [ForestSettings(10, candidates=3, max_depth=4)],
    )
    monkeypatch.setattr(crowns, "LEVELS_PER_NOTE", 2)
    with monkeypatch.context() as patch:
        patch.setattr(crowns, "_with_noted_nodes", None)
        row_set_forests = training.train_forests(*args, rows_per_task=150)
    monkeypatch.setattr(crowns, "MOST_SIFTED_NODES", 0)
    per_row_forests = training.train_forests(*args, rows_per_task=150)
    assert sorted(row_set_forests.pieces.collect()) == sorted(
        per_row_forests.pieces.collect()
    )


def test_small_table_block_count_is_capped_at_default_parallelism(
    spark, df, monkeypatch
):
    monkeypatch.setattr(training, "task_slots", lambda _: 1000)
    with training.binned(df, "id", "y", FeatureGrid.fit(df, ["size"], [])) as table:
        assert table.n_blocks == max(spark.sparkContext.defaultParallelism, 2)
