"""Tests for the command-line interface."""

import pytest

from starcast.catalogue import JOBS
from starcast.cli import main
from starcast.sources.outputs import OutputFolder
from tests.support.comparing import assert_tables_equal


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_alongside_job_outputs(spark, job, made_up, tmp_path, capsys):
    main(
        [
            "run",
            "checkin_totals",
            "--input",
            made_up,
            "--output",
            str(tmp_path),
            "--show",
            "2",
        ]
    )
    outputs = OutputFolder(spark, str(tmp_path))
    assert_tables_equal(
        outputs.read_table("results/checkin_totals").toArrow(),
        job("checkin_totals").table,
    )
    assert outputs.has("business_checkins")
    assert "raw_checkins" in capsys.readouterr().out


def test_rejects_stage_option_for_non_preparation_job(made_up, tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "checkin_totals",
                "--input",
                made_up,
                "--output",
                str(tmp_path),
                "--stage",
                "first",
            ]
        )
