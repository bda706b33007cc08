"""Tests for output folders, keyed tables, the metrics log and shared storage."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from starcast.operators import joins
from starcast.runtime import (
    SHUFFLE_CLEANUP_KEY,
    checkpoint,
    collect_bounded,
    run_concurrently,
    create_local_df,
    get_shared_dir,
    materialise,
)
from starcast.sources import keyed_table
from starcast.sources.keyed_table import KeyedTable, keep_last_by
from starcast.sources.outputs import OutputFolder
from tests.support.comparing import rows


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def test_new_version_replaces_previous_without_deleting_it(spark, outputs):
    outputs.write_table("numbers", spark.range(3))
    first_version_path = Path(str(outputs.location("numbers")))
    outputs.write_table("numbers", spark.range(5), note="second")
    assert outputs.read_table("numbers").count() == 5
    assert outputs.manifest("numbers")["note"] == "second"
    assert spark.read.parquet(str(first_version_path)).count() == 3


def test_failed_write_is_not_visible_to_readers(spark, outputs):
    outputs.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        outputs.write_table(
            "numbers",
            spark.range(9).where(assert_true(col("id") < 8, "stopped").isNull()),
        )
    assert outputs.read_table("numbers").count() == 3
    assert outputs.write_table("numbers", spark.range(4)).count() == 4


def test_reading_missing_output_raises(outputs):
    assert not outputs.has("numbers")
    with pytest.raises(FileNotFoundError):
        outputs.read_table("numbers")


def test_reports_are_valid_json(outputs):
    outputs.write_report("figures", {"mse": 0.5, "nested": {"undefined": math.nan}})
    assert outputs.read_report("figures") == {"mse": 0.5, "nested": {"undefined": None}}


def test_current_file_points_to_latest_csv_version(spark, outputs, tmp_path):
    for n_rows in (3, 5):
        outputs.write_csv("numbers", spark.range(n_rows))
    current_path = tmp_path / "numbers" / (tmp_path / "numbers/CURRENT").read_text()
    assert spark.read.csv(str(current_path), header=True).count() == 5


def test_keyed_table_merge_is_order_independent_and_idempotent(spark, outputs):
    table = KeyedTable(outputs, "things", ["id"], keep_last_by("revision"))
    schema = "id string, revision int, value string"
    newer = [("a", 2, None), ("c", 1, "only")]
    older = [("a", 1, "old"), ("a", None, "oldest"), (None, None, "base")]
    table.start_from(create_local_df(spark, [], schema))
    for batch_id, updates in [
        (0, newer),
        (1, older),
        (1, [("a", 9, "replayed")]),
        (2, newer),
        (3, older),
        (4, []),
    ]:
        table.merge(create_local_df(spark, updates, schema), batch_id)
    assert rows(outputs.read_table("things")) == [
        (None, None, "base"),
        ("a", 2, None),
        ("c", 1, "only"),
    ]


def test_merge_rewrites_only_affected_buckets_until_rebucketing(
    spark, outputs, monkeypatch
):
    table = KeyedTable(outputs, "things", ["id"])
    table.start_from(spark.range(100).withColumn("value", lit(0)))
    initial_parts = set(outputs.parts("things"))
    table.merge(spark.range(1).withColumn("value", lit(1)), 0)
    assert len(initial_parts - set(outputs.parts("things"))) == 1
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 500)
    table.merge(spark.range(100, 101).withColumn("value", lit(2)), 1)
    assert len(outputs.parts("things")) > len(initial_parts)
    assert rows(table.current()) == [
        (0, 1),
        *[(key, 0) for key in range(1, 100)],
        (100, 2),
    ]


def test_small_batches_write_small_deltas_until_compaction(spark, outputs, tmp_path):
    def sum_totals(df, keys):
        return df.groupBy(*keys).agg(F.sum("total").alias("total"))

    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    table = KeyedTable(outputs, "things", ["id"], sum_totals)
    expected = Counter(range(50_000))
    table.start_from(
        materialise(spark.range(50_000).withColumn("total", lit(1).cast("bigint")))
    )
    batches = [[None, *range(0, 51_000, step)] for step in (1000, 2500, 5000)]
    for batch_id, keys in enumerate([*batches, range(25_000, 75_000)]):
        assert count_stored_rows() < 50_250 and len(outputs.parts("things")) <= 4 + 2
        table.merge(
            create_local_df(
                spark, [(key, 1) for key in keys], "id bigint, total bigint"
            ),
            batch_id,
        )
        expected.update(keys)
        assert (
            dict(zip(*outputs.read_table("things").toArrow().to_pydict().values()))
            == expected
        )
        assert table.current().count() == len(expected)
    assert all(keyed_table.BUCKET_COLUMN in part for part in outputs.parts("things"))


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    assert joins.fits_broadcast(spark.range(5000))
    assert not joins.fits_broadcast(
        spark.range(3).selectExpr("array(struct(repeat('x', 50000))) AS wide")
    )


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))
    assert checkpoint_dir in str(OutputFolder(spark).root)
    assert any(Path(checkpoint_dir).rglob("rdd-*/part-*"))
    assert checkpointed_df.count() == 3


def test_cluster_requires_shared_dir_config():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(4).count, spark.range(2).count) == [4, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(4).count, lambda: 1 / 0)


def test_concurrent_materialise_preserves_session_config(spark, settings):
    settings({SHUFFLE_CLEANUP_KEY: "false"})
    run_concurrently(spark, *[lambda: materialise(spark.range(3))] * 6)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
