"""Streaming jobs match the batch result regardless of micro-batch boundaries, arrival order and restarts."""

from datetime import datetime
from functools import partialmethod
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from starcast.catalogue import JOBS
from starcast.models.review_classifier import ReviewClassifier
from starcast.operators import joins
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import REVIEW_SCHEMA
from starcast.sources.tables import RawTables
from tests.support import plain
from tests.support.comparing import assert_tables_equal, run_sql_statement
from tests.support.made_up import add_file, write_tables

OUTPUT_TABLE_BY_JOB = {
    "stream_tip_sentiment": "current_tip_sentiment",
    "stream_reviewer_deviation": "current_deviations",
}


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr(
        RawTables, "stream", partialmethod(RawTables.stream, files_per_batch=1)
    )


class StreamHarness:
    """Runs a streaming job on an input directory where one table's rows arrive in three files."""

    def __init__(self, spark, base_dir, tables, table, job):
        self.folder, self.table = base_dir / "in", table
        self.waiting = [tables[table][start::3] for start in range(3)]
        self.outputs = OutputFolder(spark, str(base_dir / "out"))
        self.run = lambda: JOBS[job](
            spark, str(self.folder), str(base_dir / "out")
        ).toArrow()
        write_tables(
            self.folder,
            {name: rows for name, rows in tables.items() if name != table},
            files=1,
        )

    def deliver(self) -> None:
        add_file(self.folder, self.table, self.waiting.pop())

    def stop_after(self, target_class: type, method_name: str) -> None:
        """Run the job and inject a failure after a write, before the stream commits the micro-batch."""
        original_write = getattr(target_class, method_name)

        def write_and_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("stopped")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(target_class, method_name, write_and_fail)
            self.run()


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("stream_tip_sentiment", "tips", (KeyedTable, "merge")),
        ("stream_reviewer_deviation", "review_train", (KeyedTable, "merge")),
        ("stream_monthly_sentiment", "review_train", (OutputFolder, "write_table")),
    ],
)
def test_aggregates_match_batch_result_after_each_run_and_replay(
    spark, tables, tmp_path, name, table, write
):
    harness = StreamHarness(spark, tmp_path, tables, table, name)
    harness.deliver()
    assert_tables_equal(harness.run(), run_sql_statement(harness.folder, name))
    harness.deliver()
    harness.stop_after(*write)
    harness.deliver()
    assert_tables_equal(harness.run(), run_sql_statement(harness.folder, name))
    assert_tables_equal(harness.run(), run_sql_statement(harness.folder, name))
    if name in OUTPUT_TABLE_BY_JOB:
        assert_tables_equal(
            harness.outputs.read_table(OUTPUT_TABLE_BY_JOB[name]).toArrow(),
            run_sql_statement(harness.folder, name),
        )


@pytest.mark.parametrize(
    ("name", "key"),
    [("stream_reviewer_deviation", "business_id"), ("stream_tip_sentiment", "word")],
)
def test_stream_uses_salted_join_for_table_too_large_to_broadcast(
    spark, made_up, tmp_path, monkeypatch, name, key
):
    salted_join_spy = Mock(wraps=joins._join_by_salts)
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "_join_by_salts", salted_join_spy)
    assert_tables_equal(
        JOBS[name](spark, made_up, str(tmp_path)).toArrow(),
        run_sql_statement(made_up, name),
    )
    assert any(
        "business_id" in call.args[0].columns and call.args[2] == [key]
        for call in salted_join_spy.call_args_list
    )


def test_upsert_keeps_latest_export_of_each_review(spark, job, tables, tmp_path):
    records, n_rejected = plain.parse_csv_records(
        tables["csv_files"], "review", REVIEW_SCHEMA
    )
    initial_rows = [
        review | {"exported_at": datetime.min, "file_id": None}
        for review in tables["review_train"]
    ]
    sorted_rows = sorted(
        initial_rows + records,
        key=lambda row: (row["exported_at"], row["file_id"], row["row_id"] or -99),
    )
    baseline = job("stream_review_upsert").table
    expected = {
        row["review_id"]: {name: row[name] for name in baseline.column_names}
        for row in sorted_rows
    }
    assert baseline.sort_by("review_id").to_pylist() == [
        expected[review_id] for review_id in sorted(expected)
    ]
    assert (
        expected["r1"]["file_id"],
        expected["r2"]["text"],
        expected["new1"]["file_id"],
    ) == (3, None, 5)

    harness = StreamHarness(
        spark, tmp_path, tables, "csv_files", "stream_review_upsert"
    )
    harness.deliver()
    harness.run()
    harness.deliver()
    harness.stop_after(KeyedTable, "merge")
    harness.deliver()
    add_file(harness.folder, "csv_files", tables["csv_files"])
    assert_tables_equal(harness.run(), baseline)
    assert (
        harness.outputs.read_table("current_reviews_quarantine").count() == n_rejected
    )
    assert_tables_equal(
        harness.outputs.read_table("current_reviews")
        .select(baseline.column_names)
        .toArrow(),
        baseline,
    )


def test_each_review_is_scored_once_by_the_saved_model(
    spark, job, tables, tmp_path, monkeypatch
):
    expected = (
        job("review_star_classifier")
        .frame("source", "row_id")
        .loc["test"]
        .predicted_stars
    )
    harness = StreamHarness(
        spark, tmp_path, tables, "review_test", "stream_review_scoring"
    )
    harness.deliver()
    assert harness.run().num_rows == 100
    monkeypatch.delattr(ReviewClassifier, "fit")
    harness.deliver()
    harness.stop_after(KeyedTable, "merge")
    harness.deliver()
    scores = harness.run().to_pandas().set_index("row_id").sort_index()
    pd.testing.assert_series_equal(scores.predicted_stars, expected)
    means = scores.groupby("business_id").predicted_stars.transform("mean")
    pd.testing.assert_series_equal(scores.business_mean, means, check_names=False)
    assert (
        harness.outputs.read_table("current_predicted_ratings").count()
        == scores.business_id.nunique()
    )
