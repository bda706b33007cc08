"""Tests for loading folders of CSV files. The malformed records are synthetic."""

import math
from datetime import date

import pytest

from starcast.catalogue import JOBS
from starcast.cli import main
from starcast.operators.profiling import compute_control_totals
from starcast.plans.exchange.csv_deliveries import load_csv_folders
from starcast.sources.csv_format import write_csv
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables
from tests.support.comparing import assert_tables_equal, rows

SAMPLE_SCHEMAS = {
    "things": {"row_id": "bigint", "name": "string", "size": "int", "day": "date"}
}
SOURCE_TABLES = (
    "tips",
    "checkins",
    "reviewers",
    "attributes_train",
    "sentiment_lexicon",
    "stop_words",
)


def test_tables_round_trip_and_are_valid_job_input(spark, job, made_up, tmp_path):
    tables = RawTables(spark, made_up)
    out_dir = str(tmp_path / "out")
    for name in SOURCE_TABLES:
        write_csv(tables.read(name), str(tmp_path / name))
    main(["load-csv", "--input", str(tmp_path), "--output", out_dir])
    for name in SOURCE_TABLES:
        expected_df = tables.read(name).replace(["", "NA"], None)
        assert_tables_equal(
            RawTables(spark, out_dir).read(name).toArrow(), expected_df.toArrow()
        )
    assert_tables_equal(
        JOBS["business_tip_sentiment"](spark, out_dir).toArrow(),
        job("business_tip_sentiment").table,
    )


def test_load_handles_mixed_headers_quarantines_malformed_records_and_is_idempotent(
    spark, tmp_path
):
    files = {
        "a.csv": ',name,size,day\n1," x\r\n""y""\\",5,2020-01-02\n2,NA,five,2020-02-30\n3,short\n',
        "b [1].csv": '\N{ZERO WIDTH NO-BREAK SPACE}"size","other","name"\r\n7,,"NA"\r\n8,a,b,surplus\r\n"",z,last',
        "header only.csv": "name\n",
        "empty.csv": "",
    }
    (tmp_path / "things").mkdir()
    for name, text in files.items():
        (tmp_path / "things" / name).write_bytes(text.encode())
    for _ in range(2):
        totals_df = load_csv_folders(
            spark, str(tmp_path), str(tmp_path / "out"), SAMPLE_SCHEMAS
        )
    outputs = OutputFolder(spark, str(tmp_path / "out"))
    assert rows(outputs.read_table("things")) == [
        (None, None, 7, None),
        (None, "last", None, None),
        (1, ' x\r\n"y"\\', 5, date(2020, 1, 2)),
        (2, None, None, None),
    ]
    rejects = [
        (row.file[-5:], row.record.strip())
        for row in outputs.read_table("things_quarantine").collect()
    ]
    assert sorted(rejects, key=lambda reject: reject[1]) == [
        ("a.csv", "3,short"),
        ("D.csv", "8,a,b,surplus"),
    ]
    assert outputs.read_report("csv_load_report") == {
        "things": {"loaded": 4, "quarantined": 2, "bad_values": 2}
    }
    assert ("things", "size", "int", 4, 2, 2, 12.0) in rows(totals_df)


def test_control_totals_handle_edge_case_values_and_empty_input(spark):
    values = [
        ("é🙂", -2.0, date(1970, 1, 11)),
        ("É🙂", math.nan, None),
        (None, math.inf, None),
        ("", 0.0, None),
    ]
    df = spark.createDataFrame(
        [*values, ("", -0.0, None)], "s string, x double, d date"
    )
    expected = [
        ("d", "date", 5, 4, 1, 10),
        ("s", "string", 5, 1, 3, 4),
        ("x", "double", 5, 1, 3, 2),
    ]
    assert rows(compute_control_totals(df)) == expected
    assert [row[2:] for row in rows(compute_control_totals(df.limit(0)))] == [
        (0, 0, 0, 0)
    ] * 3


def test_raises_when_input_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_folders(spark, str(tmp_path))
