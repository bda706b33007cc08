"""File system utilities for local, HDFS and object store paths."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the session's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def mounted(self) -> Path | None:
        """Resolve an existing path through any mount table to a local path, or None if it needs a Hadoop client."""
        resolved = self._system.resolvePath(self._path).toUri()
        return Path(resolved.getPath()) if resolved.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def fingerprint(self) -> str:
        """Return a change-detection fingerprint built from the file count, total size and modification time."""
        summary = self._system.getContentSummary(self._path)
        modified = self._system.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"Could not publish {self}.")

    def write_text(self, text: str) -> None:
        """Create or overwrite this file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
