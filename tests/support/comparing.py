"""Helpers for comparing tables regardless of row order and querying a data directory with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.statements import load_sql_statements


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_sql_statement(data_dir: str | Path, statement_name: str) -> pa.Table:
    """Run one of the library's named SQL statements and return the result."""
    return query(data_dir, load_sql_statements()[statement_name])


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (actual, expected)
    )
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
