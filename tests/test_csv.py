"""Tests for CSV ingestion and export, using Python's CSV reader as the reference."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from starcast.plans.exchange.csv_jobs import review_csv_export, review_csv_ingest
from starcast.sources.csv_bodies import accepted, parse_csv_bodies, get_rejected_records
from starcast.sources.csv_format import read_csv, write_csv
from starcast.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA
from tests.support import plain
from tests.support.comparing import rows

INGEST_CASES = [
    ("review_csv_ingest", "review", REVIEW_SCHEMA, "ingested_reviews_quarantine"),
    (
        "business_csv_ingest",
        "business",
        BUSINESS_SCHEMA,
        "ingested_businesses_quarantine",
    ),
]


@pytest.mark.parametrize(("name", "entity", "columns", "quarantine"), INGEST_CASES)
@pytest.mark.parametrize("sample", [False, True])
def test_ingest_matches_reference_parser(
    job, made_up, sample_root, sample, name, entity, columns, quarantine
):
    folder = sample_root / "sf0.1" if sample else Path(made_up)
    expected, n_rejected = plain.parse_csv_records(
        pq.read_table(folder / "csv_files.parquet").to_pylist(), entity, columns
    )
    result = job(name, folder)
    column_names = result.table.column_names
    actual = Counter(tuple(record.values()) for record in result.table.to_pylist())
    assert actual == Counter(
        tuple(record[column] for column in column_names) for record in expected
    )
    assert result.outputs.read_table(quarantine).count() == n_rejected > 0


def test_quarantine_includes_file_position_and_reason(job):
    quarantine_df = job("review_csv_ingest").outputs.read_table(
        "ingested_reviews_quarantine"
    )
    assert rows(quarantine_df.drop("record")) == [
        (3, 3, "review_id is missing"),
        (3, 4, "field count differs from header"),
        (3, 5, "field count differs from header"),
    ]


@pytest.mark.parametrize("run", [review_csv_ingest, review_csv_export])
def test_rerun_does_not_duplicate_rows(spark, job, made_up, run):
    first_result = job(run.__name__)
    assert (
        run(spark, made_up, str(first_result.outputs.root)).count()
        == first_result.table.num_rows
    )


def test_resolves_columns_by_header_name_for_files_on_disk(spark, tmp_path):
    # Synthetic files; the second is deliberately truncated inside a quoted field.
    (tmp_path / "a.csv").write_text(',id,size\n1,x,5\n2,"y\n""z""",6\n')
    (tmp_path / "b.csv").write_text(',size,id\n1,7,w\n2,8,"cut off')
    files_df = spark.read.text(str(tmp_path), wholetext=True).selectExpr(
        "_metadata.file_path", "value AS body"
    )
    parsed_df = parse_csv_bodies(files_df, {"id": "string", "size": "int"}, "id")
    assert rows(accepted(parsed_df).select("id", "size")) == [
        ("w", 7),
        ("x", 5),
        ('y\n"z"', 6),
    ]
    assert [
        row.reason for row in get_rejected_records(parsed_df, "file_path").collect()
    ] == ["unclosed quote"]


def test_large_field_with_many_quotes_is_not_truncated(spark):
    files_df = spark.createDataFrame(
        [(1, ',id\n1,"' + 'a""\n,' * 200_000 + '"\n')], "file_id int, body string"
    )
    assert (
        accepted(parse_csv_bodies(files_df, {"id": "string"}, "id"))
        .select(length("id"))
        .first()[0]
        == 800_000
    )


def test_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a,b",
        "#x",
        "\ufeffa",
        "\0",
        " NA",
        "😀",
    ]
    df = spark.createDataFrame(
        list(enumerate([*texts, "", "NA", None])), "number int, text string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert rows(read_csv(spark, str(tmp_path / "out"), df.schema)) == list(
        enumerate([*texts, None, None, None])
    )
