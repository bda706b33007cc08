"""Test that the preparation pipeline is resumable and idempotent."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from starcast.plans.preparation_run import STAGES, resumable_preparation_run
from starcast.sources.outputs import OutputFolder
from tests.support.comparing import assert_tables_equal, rows
from tests.support.made_up import add_file, write_tables


def get_stage_versions(outputs: OutputFolder) -> dict[str, str]:
    return {name: str(outputs.location(name)) for name in STAGES if outputs.has(name)}


@pytest.mark.parametrize("stage", STAGES)
def test_stage_output_matches_standalone_job(job, stage):
    run = job("resumable_preparation_run")
    standalone = job(stage)
    assert_tables_equal(run.outputs.read_table(stage).toArrow(), standalone.table)
    assert list(run.frame("stage").loc[stage]) == [
        standalone.table.num_rows,
        standalone.frame()[STAGES[stage].key].nunique(),
    ]


def test_run_resumes_from_stage_that_failed_mid_write(
    spark, job, made_up, tmp_path, monkeypatch
):
    outputs = OutputFolder(spark, str(tmp_path))
    stage = STAGES["checkin_totals"]

    def build_with_failure(*inputs):
        return stage.build(*inputs).where(
            assert_true(col("business_id") != "b100", "stopped").isNull()
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(
            STAGES, "checkin_totals", replace(stage, build=build_with_failure)
        )
        resumable_preparation_run(spark, made_up, str(tmp_path))
    partial_versions = get_stage_versions(outputs)
    assert "combined_business_table" in partial_versions and not {
        "checkin_totals",
        "business_feature_table",
    } & set(partial_versions)

    assert (
        rows(resumable_preparation_run(spark, made_up, str(tmp_path)))
        == job("resumable_preparation_run").tuples()
    )
    final_versions = get_stage_versions(outputs)
    assert partial_versions.items() < final_versions.items()
    resumable_preparation_run(spark, made_up, str(tmp_path))
    assert get_stage_versions(outputs) == final_versions


def test_single_stage_reruns_when_input_changes(spark, tables, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"checkins": tables["checkins"]})
    out_dir = str(tmp_path / "out")
    assert rows(
        resumable_preparation_run(spark, data_dir, out_dir, "checkin_totals")
    ) == [("checkin_totals", 259, 259)]
    add_file(tmp_path / "in", "checkins", [{"business_id": "late", "time_slots": "[]"}])
    assert rows(
        resumable_preparation_run(spark, data_dir, out_dir, "checkin_totals")
    ) == [("checkin_totals", 260, 260)]


def test_single_stage_requires_valid_name_and_upstream_outputs(
    spark, made_up, tmp_path
):
    with pytest.raises(ValueError, match="no stage"):
        resumable_preparation_run(spark, made_up, str(tmp_path), "tidy_up")
    with pytest.raises(FileNotFoundError, match="combined_business_table"):
        resumable_preparation_run(
            spark, made_up, str(tmp_path), "business_feature_table"
        )


def test_all_input_validation_errors_are_reported_before_writing(
    spark, tables, tmp_path
):
    del tables["checkins"], tables["tips"]
    data_dir = write_tables(tmp_path / "in", tables)
    pq.write_table(pa.table({"business_id": [1]}), tmp_path / "in/checkins.parquet")
    error_pattern = "business_id should be string but is bigint.*time_slots should be string but is absent.*tips is absent"
    with pytest.raises(ValueError, match=error_pattern):
        resumable_preparation_run(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
