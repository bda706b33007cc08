"""Parse typed rows from a CSV file of any size, or from a directory of CSV files.

Spark's ``from_csv`` maps fields by position, so records are grouped by their file's header and each group is parsed
with its own column order.
"""

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_csv, isnotnull, lit, struct, when

from starcast.runtime import collect_parameters, create_local_df
from starcast.sources.csv_bodies import VALUE_PATTERNS
from starcast.sources.csv_format import CSV_OPTIONS, NULL_TEXT
from starcast.sources.csv_records import read_records
from starcast.sources.schemas import to_ddl

CSV_VALUE_PATTERNS = VALUE_PATTERNS | {
    "double": f"(?:{VALUE_PATTERNS['double']}|NaN|[+-]?Inf(?:inity)?)"
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
RECORD_METADATA_SCHEMA = (
    "file string, record_no bigint, first_line bigint, reason string, record string"
)


def parse_csv(
    spark: SparkSession, path: str, columns: dict[str, str], index: str = "row_id"
) -> DataFrame:
    """Parse a CSV file or directory into one row per record. ``index`` names a column whose header is empty.

    - ``row``: the declared ``columns``, matched by header name. Missing, empty and ``NA`` fields are null.
    - ``bad_values``: the number of values that failed to cast and became null.
    - ``file``, ``record_no`` and ``first_line``: the record's source position. Rejected records are numbered too.
    - ``reason`` and ``record``: the rejection reason and raw text, set only for rejected records.

    Cache or write the full result before selecting from it, otherwise each use parses the records again.
    """
    records, headers = read_records(spark, path)
    parsed_dfs = [
        _parse_with_header(
            records.where(col("layout") == layout), header, columns, index
        )
        for layout, header in sorted(collect_parameters(headers, "different headers"))
    ]
    empty_df = create_local_df(
        spark,
        [],
        f"row struct<{to_ddl(columns)}>, bad_values int, {RECORD_METADATA_SCHEMA}",
    )
    return reduce(DataFrame.unionByName, parsed_dfs, empty_df)


def _parse_with_header(
    records: DataFrame, header: str, columns: dict[str, str], index: str
) -> DataFrame:
    names = [
        name or index
        for name in next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))
    ]
    schema = ", ".join(
        [
            *(f"field{position} string" for position in range(len(names))),
            "misfit string",
        ]
    )
    fields = from_csv(
        "record",
        schema,
        CSV_OPTIONS | {"header": False, "columnNameOfCorruptRecord": "misfit"},
    )

    def get_field(name: str) -> Column:
        field = (
            col(f"fields.field{names.index(name)}")
            if name in names
            else lit(None).cast("string")
        )
        return when(~field.isin("", NULL_TEXT), field)

    def cast_field(name: str) -> Column:
        is_valid = (
            get_field(name).rlike(rf"\A{CSV_VALUE_PATTERNS[columns[name]]}\z")
            if columns[name] in CSV_VALUE_PATTERNS
            else lit(True)
        )
        return when(is_valid, get_field(name).try_cast(columns[name])).alias(name)

    cast_failures = [
        get_field(name).isNotNull() & cast_field(name).isNull()
        for name in columns
        if columns[name] != "string"
    ]
    reason = coalesce(
        "reason", when(isnotnull("fields.misfit"), "field count differs from header")
    )
    return records.withColumn("fields", fields).select(
        struct(*map(cast_field, columns)).alias("row"),
        sum((failure.cast("int") for failure in cast_failures), lit(0)).alias(
            "bad_values"
        ),
        "file",
        "record_no",
        "first_line",
        reason.alias("reason"),
        when(reason.isNotNull(), col("record")).alias("record"),
    )
