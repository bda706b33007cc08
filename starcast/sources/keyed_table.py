"""A persistent table with one row per key and exactly-once upserts of streaming micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from starcast.operators.layout import estimate_size_bytes
from starcast.runtime import materialise
from starcast.sources.outputs import DELTA_PARTITION, OutputFolder, upsert_rows

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 4
INITIAL_BATCH_ID = -1
IS_DELTA_COLUMN = DELTA_PARTITION.split("=")[0]
# Deltas are compacted into the buckets once they exceed this fraction of the total bucket size.
MAX_DELTA_FRACTION = 1 / 8

# Takes a DataFrame and its key columns and returns one row per key.
CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_last_by(*order_cols: str) -> CombineFn:
    """Return a function that deduplicates by key, keeping the last row ordered by ``order_cols`` (nulls first).

    Map-side partial aggregation prevents hot keys from causing skew.
    """

    def deduplicate(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
        return (
            rows.groupBy(*keys)
            .agg(F.max(struct(*order_cols, *value_cols)).alias("best"))
            .select(*keys, "best.*")
        )

    return deduplicate


@dataclass(frozen=True)
class KeyedTable:
    """A table hash-bucketed by key, with a few merge-on-read deltas to limit write amplification.

    A small batch is written as a delta. A large batch rewrites the buckets affected by it and by existing deltas.
    Either way, the new version's manifest records the batch ID and the partitions carried over. As a result, an
    interrupted merge is never visible, a replayed batch is skipped, and ``OutputFolder.read_table`` always returns the
    current rows. ``combine`` reduces an existing row and the changes for its key to one row. Without ``combine``, a
    batch must have one row per key, which replaces the existing row.
    """

    outputs: OutputFolder
    name: str
    keys: Sequence[str]
    combine: CombineFn | None = None

    def start_from(self, rows: DataFrame) -> None:
        """Initialise the table from ``rows`` if it does not exist."""
        if not self.outputs.has(self.name):
            n_buckets = _get_bucket_count(estimate_size_bytes(rows))
            self._publish(
                self._dealt(self._combined(rows), n_buckets),
                n_buckets,
                INITIAL_BATCH_ID,
                [],
            )

    def current(self) -> DataFrame:
        return self.outputs.read_table(self.name)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it was already applied, rebucketing the table if it has outgrown its buckets."""
        # A stateful stream commits its state only if the batch is computed, even when it is a replay.
        changes, manifest = materialise(changes), self.outputs.manifest(self.name)
        if batch_id <= manifest["last_batch"]:
            return
        parts = self.outputs.parts(self.name)
        n_buckets = manifest["n_buckets"]
        deltas, buckets = (
            [part for part in parts if part.endswith(DELTA_PARTITION) == is_delta]
            for is_delta in (True, False)
        )
        if self.combine:
            existing_df = self._read(
                self._touched(buckets, changes, n_buckets) + deltas
            )
            matched_df = existing_df.join(
                changes,
                [existing_df[key].eqNullSafe(changes[key]) for key in self.keys],
                "left_semi",
            )
            changes = materialise(self._combined(matched_df.unionByName(changes)))
        sizes = [
            estimate_size_bytes(changes),
            *(self._bytes([delta]) for delta in reversed(deltas)),
        ]
        bucket_bytes = self._bytes(buckets)
        if sum(sizes) <= MAX_DELTA_FRACTION * bucket_bytes:
            # To keep the delta count low, compact recent deltas into the new one while each is at most twice the
            # accumulated size.
            n_retained = len(sizes) - next(
                (n for n in range(1, len(sizes)) if sizes[n] > 2 * sum(sizes[:n])),
                len(sizes),
            )
            delta = upsert_rows(
                self._read(deltas[n_retained:]), changes, self.keys
            ).hint("rebalance")
            self._publish(
                delta.withColumn(IS_DELTA_COLUMN, lit(True)),
                n_buckets,
                batch_id,
                buckets + deltas[:n_retained],
            )
            return
        changes, n_required = upsert_rows(
            self._read(deltas), changes, self.keys
        ), _get_bucket_count(bucket_bytes + sum(sizes))
        buckets_to_rewrite = (
            buckets
            if n_required > n_buckets
            else self._touched(buckets, changes, n_buckets)
        )
        merged_df = upsert_rows(self._read(buckets_to_rewrite), changes, self.keys)
        n_buckets = max(n_required, n_buckets)
        self._publish(
            self._dealt(merged_df, n_buckets),
            n_buckets,
            batch_id,
            sorted(set(buckets) - set(buckets_to_rewrite)),
        )

    def _read(self, parts: Sequence[str]) -> DataFrame:
        return self.outputs.read_table(self.name, parts)

    def _bytes(self, parts: Sequence[str]) -> int:
        paths = [f"{self.outputs.root}/{self.name}/{part}" for part in parts]
        return (
            estimate_size_bytes(
                self.outputs.spark.read.schema("unread int").parquet(*paths)
            )
            if paths
            else 0
        )

    def _touched(
        self, buckets: Sequence[str], changes: DataFrame, n_buckets: int
    ) -> list[str]:
        partition_names = {
            f"{BUCKET_COLUMN}={row[0]}"
            for row in changes.select(self._bucket(n_buckets)).distinct().collect()
        }
        return [part for part in buckets if part.split("/")[-1] in partition_names]

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(n_buckets)).cast("int")

    def _combined(self, rows: DataFrame) -> DataFrame:
        return (
            self.combine(rows, self.keys).select(*rows.columns)
            if self.combine
            else rows
        )

    def _dealt(self, rows: DataFrame, n_buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET_COLUMN, self._bucket(n_buckets)).repartitionById(
            n_buckets, BUCKET_COLUMN
        )

    def _publish(
        self, rows: DataFrame, n_buckets: int, batch_id: int, carried: list[str]
    ) -> None:
        """Write a new table version, partitioned by the last column of ``rows``."""
        metadata = {
            "keys": list(self.keys),
            "last_batch": batch_id,
            "n_buckets": n_buckets,
        }
        self.outputs.write_table(
            self.name, rows, rows.columns[-1:], carried=carried, **metadata
        )


def _get_bucket_count(n_bytes: int) -> int:
    """Return a power-of-two bucket count, so that a table is only rebucketed when it doubles in size."""
    return max(MIN_BUCKETS, 1 << (n_bytes // BUCKET_BYTES).bit_length())
