"""Versioned storage for job outputs: tables, CSV files and reports.

Every write goes to a new directory ``<root>/<name>/v<number>`` and is committed by publishing a manifest there.
Readers use the latest committed version. A rerun therefore replaces an output atomically, an interrupted write is
never visible, and earlier versions are never deleted.
"""

import json
import logging
import math
import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.runtime import create_local_df, new_scratch_dir
from starcast.sources import csv_format
from starcast.sources.files import Location

MANIFEST_FILE = "_manifest.json"
POINTER_FILE = "CURRENT"
REPORT_FILE = "report.json"
DELTA_PARTITION = "is_delta=true"

log = logging.getLogger(__name__)


class OutputFolder:
    """Named outputs under one root. Without a root, a new folder under ``spark.checkpoint.dir`` is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_dir(spark))

    def has(self, name: str) -> bool:
        """Return whether a committed version of the output exists."""
        return self._newest(name) is not None

    def location(self, name: str) -> Location:
        """Return the directory of the latest committed version."""
        latest = self._newest(name)
        if latest is None:
            raise FileNotFoundError(
                f"There is no complete output {name} in {self.root}."
            )
        return latest

    def manifest(self, name: str) -> dict[str, Any]:
        """Read the manifest of the latest committed version."""
        return json.loads((self.location(name) / MANIFEST_FILE).read_text())

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Write a Parquet table with ``metadata`` in its manifest, then read it back and return it.

        The ``carried`` metadata key lists partitions (see ``parts``) reused from earlier versions. When it is set, the
        partition columns only determine directory names and are not read back.
        """
        writer = df.write.partitionBy(*partition_by)
        stored_df = df.drop(*partition_by) if "carried" in metadata else df
        self._publish(
            name,
            lambda folder: writer.parquet(str(folder)),
            schema=stored_df.schema.jsonValue(),
            **metadata,
        )
        return self.read_table(name)

    def parts(self, name: str) -> list[str]:
        """List the data directories of the latest committed version, relative to ``<root>/<name>``."""
        folder = self.location(name)
        manifest = self.manifest(name)
        if "carried" not in manifest:
            return [folder.name]
        return [
            *manifest["carried"],
            *(f"{folder.name}/{entry}" for entry in folder.names() if "=" in entry),
        ]

    def read_table(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the latest committed version, optionally restricted to the given ``parts``.

        Each ``DELTA_PARTITION`` directory is upserted in order over the base rows, using the manifest's ``keys``.
        """
        manifest, parts = self.manifest(name), (
            self.parts(name) if parts is None else parts
        )
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.root}/{name}/{part}" for part in parts]
        reader = self.spark.read.schema(schema)
        base_paths = [path for path in paths if not path.endswith(DELTA_PARTITION)]
        df = (
            reader.parquet(*base_paths)
            if base_paths
            else create_local_df(self.spark, [], schema.toDDL())
        )
        for path in (path for path in paths if path.endswith(DELTA_PARTITION)):
            df = upsert_rows(df, reader.parquet(path), manifest["keys"])
        return df

    def write_folder(
        self, name: str, write: Callable[["OutputFolder"], None], **metadata: Any
    ) -> None:
        """Write several related outputs as a single version, with ``metadata`` in its manifest."""
        self._publish(
            name,
            lambda folder: write(OutputFolder(self.spark, str(folder))),
            **metadata,
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files and record the current version's name in ``<root>/<name>/CURRENT`` for external tools."""
        folder = self._publish(
            name, lambda folder: csv_format.write_csv(df, str(folder))
        )
        (self.root / f"{name}/{POINTER_FILE}").write_text(folder.name)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        return csv_format.read_csv(self.spark, str(self.location(name)), schema)

    def write_report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a small set of metrics and write them as a JSON report."""
        text = json.dumps(_replace_non_finite(metrics), indent=2)
        log.info("%s: %s", name, text)
        self._publish(name, lambda folder: (folder / REPORT_FILE).publish_text(text))

    def read_report(self, name: str) -> dict[str, Any]:
        return json.loads((self.location(name) / REPORT_FILE).read_text())

    def _versions(self, name: str) -> list[int]:
        return sorted(
            int(entry[1:])
            for entry in (self.root / name).names()
            if re.fullmatch(r"v\d+", entry)
        )

    def _folder(self, name: str, version: int) -> Location:
        return self.root / f"{name}/v{version:05d}"

    def _newest(self, name: str) -> Location | None:
        folders = (
            self._folder(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (folder for folder in folders if (folder / MANIFEST_FILE).exists()), None
        )

    def _publish(
        self, name: str, write: Callable[[Location], None], **manifest: Any
    ) -> Location:
        folder = self._folder(name, max(self._versions(name), default=0) + 1)
        write(folder)
        (folder / MANIFEST_FILE).publish_text(json.dumps(manifest))
        log.info("Wrote %s", folder)
        return folder


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, matching on ``keys`` with null-safe equality."""
    return target_df.join(
        updates_df,
        [target_df[key].eqNullSafe(updates_df[key]) for key in keys],
        "left_anti",
    ).unionByName(updates_df)


def _replace_non_finite(value: Any) -> Any:
    """Replace NaN and infinity, which JSON cannot represent, with None, recursing into dicts."""
    if isinstance(value, dict):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value
