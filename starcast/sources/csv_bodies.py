"""Parse typed records from a table that stores one CSV file per row in its ``body`` column.

Spark's CSV reader takes paths, maps columns by position and does not report why a record was rejected. These exports
arrive as column values, have varying schemas and contain malformed records, so they are parsed with Column
expressions. No shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from starcast.sources.csv_format import NULL_TEXT

# A record or field is a sequence of quoted sections and non-delimiter characters.
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?+)++'
FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'

INTEGER_PATTERN = r"[+-]?[0-9]+"
VALUE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, converting empty strings and ``NA`` to null."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN), 1)
    return transform(
        transform(raw_fields, unquote),
        lambda value: when(~value.isin("", NULL_TEXT), value),
    )


def _try_cast_column(name: str, data_type: str) -> Column:
    if data_type == "string":
        return col(name)
    return when(
        col(name).rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"),
        col(name).try_cast(data_type),
    )


def parse_csv_bodies(
    files: DataFrame, columns: dict[str, str], key: str, index: str = "row_id"
) -> DataFrame:
    """Return one row per CSV record, with ``columns`` matched by header name plus the other columns of ``files``.

    ``index`` is the name given to the unnamed first column. Each row also has:

    - ``header``, ``record_no`` and ``record``: the source header, record number and raw text;
    - ``bad_values``: the number of values that failed to cast and became null;
    - ``reason``: the rejection reason, or null if the record is valid.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    records = regexp_extract_all(
        replace("body", lit("\r\n"), lit("\n")), lit(RECORD_PATTERN), 0
    )
    header = transform(
        _fields(get("records", 0)), lambda name: coalesce(name, lit(index))
    )
    records_df = (
        files.select(*passthrough_cols, records.alias("records"))
        .withColumn("header", header)
        .select(
            *passthrough_cols,
            "header",
            posexplode(F.slice("records", 2, size("records"))).alias(
                "offset", "record"
            ),
        )
        # A generator is evaluated once, whereas a plain column would be inlined into every filter on its values.
        .withColumn("fields", explode(array(_fields(col("record")))))
        .withColumns(
            {
                name: get("fields", array_position("header", name).cast("int") - 1)
                for name in columns
            }
        )
    )
    typed_cols = {
        name: _try_cast_column(name, data_type) for name, data_type in columns.items()
    }
    cast_failures = [
        isnotnull(name) & typed_cols[name].isNull()
        for name in columns
        if columns[name] != "string"
    ]
    reason = (
        when(regexp_count("record", lit('"')) % 2 == 1, "unclosed quote")
        .when(size("fields") != size("header"), "field count differs from header")
        .when(typed_cols[key].isNull(), f"{key} is missing")
    )
    return records_df.select(
        *passthrough_cols,
        "header",
        (col("offset") + 1).alias("record_no"),
        "record",
        *[value.alias(name) for name, value in typed_cols.items()],
        sum((failure.cast("int") for failure in cast_failures), lit(0)).alias(
            "bad_values"
        ),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``parse_csv_bodies``."""
    return parsed.where(isnull("reason")).drop("record", "reason")


def get_rejected_records(parsed: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Return the rejected records with their file key, record number, rejection reason and raw text."""
    return parsed.where(isnotnull("reason")).select(
        file_key, "record_no", "reason", "record"
    )
