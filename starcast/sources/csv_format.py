"""The CSV dialect for exchanging data with other tools: a header row, doubled quotes and ``NA`` for null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.functions.missing import blank_to_null

NULL_TEXT = "NA"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_TEXT,
    # An explicit separator stops the reader from auto-detecting one and normalising line breaks inside fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with multi-line fields are not splittable, so cap their size to limit the input of each read task.
RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in parallel to a new directory of CSV files."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files in this dialect, failing on any header or value that does not match the schema.

    Empty strings and ``NA`` are read as null. For exports that may be malformed, see ``csv_bodies``.
    """
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
    return df.withColumns(
        {
            name: blank_to_null(name)
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )
