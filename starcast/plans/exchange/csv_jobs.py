"""Jobs that ingest raw CSV exports into typed tables and export reviews to CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, when

from starcast.operators.layout import repartition_if_small
from starcast.operators.ordering import with_row_number
from starcast.runtime import cached
from starcast.sources.csv_bodies import accepted, parse_csv_bodies, get_rejected_records
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, to_ddl
from starcast.sources.tables import RawTables

EXPORTED_REVIEW_COLUMNS = {"row_no": "bigint", **REVIEW_SCHEMA}


def parse_review_files(files: DataFrame) -> DataFrame:
    """Parse the review files in ``files``, returning both valid and malformed records."""
    return parse_csv_bodies(
        repartition_if_small(files.where(col("entity") == "review")),
        REVIEW_SCHEMA,
        "review_id",
    )


def _write_with_quarantine(
    outputs: OutputFolder, name: str, parsed: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Write valid records to ``name`` and rejected records to its quarantine table, overwriting both."""
    with cached(parsed):
        outputs.write_table(f"{name}_quarantine", get_rejected_records(parsed))
        return outputs.write_table(
            name, accepted(parsed).select("file_id", *columns, "bad_values")
        )


def review_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw review CSV files into a typed table and quarantine malformed records with a rejection reason."""
    parsed = parse_review_files(RawTables(spark, data_dir).read("csv_files"))
    return _write_with_quarantine(
        OutputFolder(spark, out_dir), "ingested_reviews", parsed, list(REVIEW_SCHEMA)
    )


def business_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw train and test business CSV files into one typed table. Only train files have a stars column."""
    files = (
        RawTables(spark, data_dir)
        .read_texts("csv_files")
        .where(col("entity") == "business")
    )
    source = (
        when(array_contains("header", "stars"), "train")
        .otherwise("test")
        .alias("source")
    )
    index_column, *data_columns = BUSINESS_SCHEMA
    parsed = parse_csv_bodies(files, BUSINESS_SCHEMA, "business_id")
    return _write_with_quarantine(
        OutputFolder(spark, out_dir),
        "ingested_businesses",
        parsed,
        [index_column, source, *data_columns],
    )


def review_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the rated reviews to CSV with consecutive row numbers, then read the export back and return it.

    Overwrites any previous export in the same output folder.
    """
    outputs = OutputFolder(spark, out_dir)
    numbered = with_row_number(
        RawTables(spark, data_dir).read("review_train"), "row_id"
    )
    outputs.write_csv("review_export", numbered.select(*EXPORTED_REVIEW_COLUMNS))
    index_column, *data_columns = REVIEW_SCHEMA
    return outputs.read_csv("review_export", to_ddl(EXPORTED_REVIEW_COLUMNS)).select(
        index_column, "row_no", *data_columns
    )
