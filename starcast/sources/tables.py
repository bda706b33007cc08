"""Readers for the raw Parquet input tables used by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.layout import repartition_if_small
from starcast.operators.tabulation import union_with_label
from starcast.sources.files import Location
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import TABLE_SCHEMAS, to_ddl

SOURCES = ("train", "test")
FILES_PER_BATCH = 1000


class RawTables:
    """Reader for tables at ``<folder>/<table>.parquet``, which may be a single file or a directory.

    If that path does not exist, falls back to the output layout written by ``load_csv_folders``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        raw_path = f"{self.folder}/{table}.parquet"
        outputs = OutputFolder(self.spark, self.folder)
        return (
            raw_path
            if Location(self.spark, raw_path).exists() or not outputs.has(table)
            else str(outputs.location(table))
        )

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.path(table)
        )

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table using the schema inferred from its files, for profiling jobs."""
        return self.spark.read.parquet(self.path(table))

    def read_texts(self, table: str) -> DataFrame:
        """Read a table with expensive per-row processing, repartitioning small inputs to use all cores."""
        return repartition_if_small(self.read(table))

    def businesses(self, sources: Iterable[str] = SOURCES) -> DataFrame:
        """Return the union of rated and unrated businesses, labelled by a ``source`` column."""
        return union_with_label(
            "source", {source: self.read(f"business_{source}") for source in sources}
        )

    def reviews(self, sources: Iterable[str] = SOURCES) -> DataFrame:
        """Return the union of rated and unrated reviews, labelled by a ``source`` column."""
        return union_with_label(
            "source", {source: self.read(f"review_{source}") for source in sources}
        )

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if Location(self.spark, self.path(table)).is_folder():
            return reader.parquet(self.path(table))
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def fingerprint(self, table: str) -> str:
        """Return a fingerprint of the table's files for change detection."""
        return Location(self.spark, self.path(table)).fingerprint()

    def check(self, tables: Iterable[str]) -> None:
        """Validate schemas, raising one ValueError that lists all missing tables, missing columns and type mismatches."""
        errors = []
        for table in tables:
            if not Location(self.spark, self.path(table)).exists():
                errors.append(f"{table} is absent")
                continue
            actual_types = dict(self.read_as_stored(table).dtypes)
            errors += [
                f"{table}.{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
                for name, data_type in TABLE_SCHEMAS[table].items()
                if actual_types.get(name) != data_type
            ]
        if errors:
            raise ValueError("The input tables do not fit: " + "; ".join(errors))
