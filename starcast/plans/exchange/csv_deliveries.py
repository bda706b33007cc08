"""Jobs that ingest CSV files into the typed tables used by downstream jobs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, zeroifnull

from starcast.operators.profiling import compute_control_totals
from starcast.operators.tabulation import union_with_label
from starcast.runtime import cached, run_concurrently
from starcast.sources.csv_folders import parse_csv
from starcast.sources.files import Location
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import TABLE_SCHEMAS

RECORD_POSITION_COLUMNS = ("record_no", "first_line")


def load_csv_folders(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    schemas: Mapping[str, dict[str, str]] = TABLE_SCHEMAS,
) -> DataFrame:
    """Load each table in ``schemas`` found at ``<csv_dir>/<table>/`` or ``<table>.csv`` and return control totals.

    Existing tables are overwritten, and ``out_dir`` can then be used as the input directory of any job. Malformed
    records go to ``<table>_quarantine``. ``csv_load_report`` counts these records and the values that failed to cast.
    """
    outputs = OutputFolder(spark, out_dir)
    entries = Location(spark, csv_dir).names()
    paths = {
        table: f"{csv_dir}/{name}"
        for table in schemas
        for name in (f"{table}.csv", table)
        if name in entries
    }
    if not paths:
        raise FileNotFoundError(
            f"{csv_dir} has no folder or file that is named after a table."
        )
    if ambiguous_tables := [
        table for table in paths if table in entries and f"{table}.csv" in entries
    ]:
        raise ValueError(
            f"{csv_dir} has both a folder and a file for {', '.join(ambiguous_tables)}."
        )
    counts = run_concurrently(
        spark,
        *[
            partial(_load_csv_table, outputs, paths[table], table, schemas[table])
            for table in paths
        ],
    )
    outputs.write_report("csv_load_report", dict(zip(paths, counts)))
    return union_with_label(
        "table_name",
        {table: compute_control_totals(outputs.read_table(table)) for table in paths},
    )


def load_csv_file(
    spark: SparkSession,
    path: str,
    table: str,
    out_dir: str | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Load a single CSV file of any size into ``table`` and return it. ``columns`` defaults to the table's schema.

    Each task reads at most one split of an uncompressed file. Rows include a 1-based ``record_no`` and
    ``first_line``, the line the record starts on (the header is line 1). Malformed records keep their original
    positions and are quarantined and reported as in ``load_csv_folders``.
    """
    outputs = OutputFolder(spark, out_dir)
    if Location(spark, path).is_folder():
        raise IsADirectoryError(f"{path} is a folder; load_csv_folders reads those.")
    outputs.write_report(
        "csv_load_report",
        {
            table: _load_csv_table(
                outputs,
                path,
                table,
                columns or TABLE_SCHEMAS[table],
                RECORD_POSITION_COLUMNS,
            )
        },
    )
    return outputs.read_table(table)


def _load_csv_table(
    outputs: OutputFolder,
    path: str,
    table: str,
    columns: dict[str, str],
    kept: Sequence[str] = (),
) -> dict:
    with cached(parse_csv(outputs.spark, path, columns)) as parsed:
        is_valid = isnull("reason")
        outputs.write_table(
            f"{table}_quarantine",
            parsed.where(~is_valid).select(
                "file", *RECORD_POSITION_COLUMNS, "reason", "record"
            ),
        )
        outputs.write_table(table, parsed.where(is_valid).select(*kept, "row.*"))
        load_metrics = parsed.agg(
            count_if(is_valid).alias("loaded"),
            count("reason").alias("quarantined"),
            zeroifnull(F.sum(when(is_valid, col("bad_values")))).alias("bad_values"),
        )
        return load_metrics.first().asDict()
