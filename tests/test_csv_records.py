"""Tests that reading one large CSV file in many input splits matches Python's CSV reader. The records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col

from starcast.cli import main
from starcast.plans.exchange.csv_deliveries import load_csv_file, load_csv_folders
from starcast.sources import csv_records
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables
from tests.support.comparing import rows
from tests.support.plans import shuffled_records

COLUMNS = {"row_id": "bigint", "first": "string", "second": "string"}
HEADER = "row_id,first,second"
CSV_FRAGMENTS = [
    '"',
    '""',
    '",',
    ',"',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    "NA",
    "#",
    "é🙂",
    " ",
    "word",
]
CSV_FRAGMENTS += [f"\n{HEADER}\n", '\n7,"looks like",a record\n']


def parse_sequentially(text: str) -> list[tuple]:
    """Parse the text sequentially and return the record number, starting line and fields of each data record."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    first_line = 1
    for fields in reader:
        if fields:
            records.append(
                (
                    len(records),
                    first_line,
                    *(None if field in ("", "NA") else field for field in fields),
                )
            )
        first_line = reader.line_num + 1
    return records[1:]


def make_edge_case_csv(n_records: int) -> str:
    rng, records = random.Random(4), [HEADER + "\n"]
    for row_id in range(n_records):
        texts = [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 3, 8, 8, 200])))
            for _ in range(2)
        ]
        fields = [
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n#') else text
            for text in texts
        ]
        records.append(
            ",".join([str(row_id), *fields]) + rng.choice(["\n", "\r\n", "\n\n"])
        )
    return "".join(records).rstrip("\r\n")


@pytest.fixture
def load(spark, tmp_path, settings):
    def load_csv_text(text: str, split_bytes: int) -> tuple[list[tuple], list[tuple]]:
        (tmp_path / "one [1].csv").write_bytes(text.encode())
        settings(
            {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            }
        )
        loaded_df = load_csv_file(
            spark,
            str(tmp_path / "one [1].csv"),
            "things",
            str(tmp_path / "out"),
            COLUMNS,
        )
        settings({"spark.sql.files.maxPartitionBytes": 1 << 20})
        rejected_df = (
            OutputFolder(spark, str(tmp_path / "out"))
            .read_table("things_quarantine")
            .drop("file")
        )
        return rows(loaded_df.withColumn("row_id", col("row_id").cast("string"))), rows(
            rejected_df
        )

    return load_csv_text


@pytest.mark.parametrize("split_bytes", [997, 1 << 20])
def test_records_and_positions_are_independent_of_split_size(load, split_bytes):
    text = make_edge_case_csv(120)
    assert load(text, split_bytes) == (parse_sequentially(text), [])


def test_reads_file_in_parallel_without_shuffling_single_line_records(
    spark, tmp_path, settings
):
    (tmp_path / "big.csv").write_text(
        HEADER + "\n" + '1,"a",b\n' * 20_000 + '2,"c\nd",e\n'
    )
    settings({"spark.sql.files.maxPartitionBytes": 16_000})
    assert (
        csv_records._read_lines(spark, str(tmp_path / "big.csv")).rdd.getNumPartitions()
        >= 10
    )
    with shuffled_records(spark) as shuffle_counts:
        records_df, _ = csv_records.read_records(spark, str(tmp_path / "big.csv"))
        assert len(records_df.toArrow()) == 20_001
    assert sum(shuffle_counts) < 100


def test_malformed_records_do_not_affect_valid_records(load):
    text = f'{HEADER}\n1,5" nail,a\n2,short\n3,"b\nc",d,surplus\n4,e,f\n5,"never\nclosed,g\n'
    assert load(text, 1 << 20) == (
        [(1, 2, "1", '5" nail', "a"), (4, 6, "4", "e", "f")],
        [
            (2, 3, "field count differs from header", "2,short"),
            (3, 4, "field count differs from header", '3,"b\nc",d,surplus'),
            (5, 7, "unclosed quote", '5,"never\nclosed,g'),
        ],
    )


def test_oversized_record_is_quarantined_line_by_line(load, monkeypatch):
    monkeypatch.setattr(csv_records, "MOST_RECORD_BYTES", 100)
    loaded, rejected = load(f'{HEADER}\n1,"a\nb",c\n2,"open\n' + "more\n" * 50, 1 << 20)
    assert loaded == [(1, 2, "1", "a\nb", "c")]
    assert [row[:3] for row in rejected] == [
        (2, line, "record too long") for line in range(4, 55)
    ]


@pytest.mark.parametrize("text", ["", HEADER])
def test_empty_or_header_only_file_loads_no_rows(load, text):
    assert load(text, 1 << 20) == ([], [])


def test_single_file_loads_via_cli_and_folder_loader(spark, tmp_path):
    path = tmp_path / "stop_words.csv"
    out_dir = str(tmp_path / "out")
    path.write_text("list_name,word\nshort,the\n")
    main(
        [
            "load-csv-file",
            "--input",
            str(path),
            "--table",
            "stop_words",
            "--output",
            out_dir,
        ]
    )
    assert rows(RawTables(spark, out_dir).read("stop_words")) == [("the",)]
    assert {
        row.n_rows for row in load_csv_folders(spark, str(tmp_path), out_dir).collect()
    } == {1}
