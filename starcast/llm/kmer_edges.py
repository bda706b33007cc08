"""Duplicate edge detection in a corpus's De Bruijn graph.

Every k-gram of words is an edge, identified by its source position: the document and offset of its first occurrence.
There are as many edges as words, so they are shuffled as compressed payloads (the ``parcel`` column) and only the
duplicates are expanded into rows. Hashes are truncated, so false positives are possible but false negatives are not.

A multi-hop shuffle routes payloads from document chunks through levels of buckets (the ``station`` column), each about
the size of a chunk. Each hop partitions by one digit of the hash, so no sender writes to more than ``FAN_OUT`` buckets,
regardless of corpus size. Only the earliest occurrence of an edge is forwarded, which limits skew: even an edge that
occurs in every document reaches a bucket only once per sender.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, isnull
from xxhash import xxh64_intdigest

from starcast.llm.corpus import iter_text_chunks
from starcast.llm.hashing import hash_words, hash_word_windows
from starcast.runtime import materialise, task_slots

HASH_BITS = 39
FAN_OUT = 512
CHUNKS_PER_TASK = 2
EDGES_PER_TASK = 500_000
PLACE = ["doc_id", "start"]
SOURCE = ["source_id", "source_start"]
MESSAGE_SCHEMA = "station bigint, found_at int, parcel binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"station": pa.int64(), "found_at": pa.int32(), "parcel": pa.binary()}
)
DUPLICATE_SCHEMA = (
    "found_at int, doc_id bigint, start bigint, source_id bigint, source_start bigint"
)


@dataclass(frozen=True)
class Relay:
    """Routing for a multi-hop shuffle. Bucket ids have ``n_hops`` digits; each hop shifts in one from the edge's key."""

    radix: int
    n_hops: int

    @classmethod
    def for_chunks(cls, n_chunks: int) -> "Relay":
        n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_chunks)
        return cls(min(math.ceil(n_chunks ** (1 / n_hops)), FAN_OUT), n_hops)

    @property
    def n_stations(self) -> int:
        return self.radix**self.n_hops

    def pass_on(self, edges: np.ndarray, bucket: int, level: int) -> pa.Table:
        """Build messages routing the distinct (key, doc_id, start) edges, plus one for this level's duplicates."""
        distinct, duplicates = _deduplicate_edges(edges)
        distinct[0], digits = np.divmod(distinct[0], self.radix)
        base_bucket = bucket * self.radix % self.n_stations
        messages = _build_messages(digits.astype(np.uint16), distinct)
        rows = [
            {"station": base_bucket + digit, "parcel": payload}
            for digit, payload in messages
        ]
        rows.append(
            {
                "station": bucket,
                "found_at": level,
                "parcel": _compress_columns(duplicates),
            }
        )
        return pa.Table.from_pylist(rows, MESSAGE_ARROW_SCHEMA)


def find_duplicate_edges(
    texts: DataFrame, k: int, relay: Relay, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return a materialised DataFrame with the ``PLACE`` and ``SOURCE`` columns of each edge occurrence after the first.

    Within their final bucket, edges are compared on ``hash_bits`` bits of their hash.
    """
    n_partitions = get_num_shuffle_partitions(texts.sparkSession, relay.n_stations)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions, "station").groupBy("station")

    emit_messages = partial(
        _emit_edge_messages,
        k=k,
        relay=relay,
        n_keys=min(relay.n_stations << hash_bits, 1 << 63),
    )
    # Sort so that a retried task produces the same chunks.
    messages = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_messages, MESSAGE_SCHEMA
    )
    for level in range(1, relay.n_hops):
        messages = _relay_messages(group_by_bucket(messages), relay, level)
    return _resolve_first_sources(
        materialise(
            group_by_bucket(messages).applyInArrow(
                _collect_duplicate_rows, DUPLICATE_SCHEMA
            )
        ),
        relay.n_hops,
    )


def get_num_shuffle_partitions(spark: SparkSession, n_chunks: int) -> int:
    """Return a partition count for ``n_chunks`` chunks or buckets that keeps task size bounded as the corpus grows."""
    return max(task_slots(spark), n_chunks // CHUNKS_PER_TASK)


def join_edges(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, n_edges: int
) -> DataFrame:
    """Run a shuffle hash join with bounded partitions. ``right`` must have unique keys and at most ``n_edges`` rows."""
    n_partitions = max(
        task_slots(left.sparkSession), math.ceil(n_edges / EDGES_PER_TASK)
    )
    return left.repartition(n_partitions, *keys).join(
        right.repartition(n_partitions, *keys).hint("shuffle_hash"), keys, how
    )


def _resolve_first_sources(duplicates: DataFrame, n_hops: int) -> DataFrame:
    """Replace each source that a later level found to be a duplicate with that duplicate's own source.

    Only one chunk or bucket per level references a given source, so its size bounds the number of rows per join key.
    """
    resolved = duplicates.where(isnull("found_at")).drop("found_at")
    n_edges = duplicates.count()
    first_columns = ["first_id", "first_start"]
    sources = [
        coalesce(first_col, source_col).alias(source_col)
        for first_col, source_col in zip(first_columns, SOURCE)
    ]
    for level in reversed(range(n_hops)):
        unresolved = duplicates.where(col("found_at") == level)
        joined = join_edges(
            unresolved, resolved.toDF(*SOURCE, *first_columns), SOURCE, "left", n_edges
        )
        resolved = resolved.union(materialise(joined.select(*PLACE, *sources)))
    return resolved


def _emit_edge_messages(
    batches: Iterator[pa.RecordBatch], k: int, relay: Relay, n_keys: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        doc_ids, texts = (
            chunk["doc_id"].to_numpy(),
            chunk["text"].cast(pa.large_binary()).to_pylist(),
        )
        windows = hash_word_windows([hash_words(text.split()) for text in texts], k)
        edges = np.stack(
            [
                (windows.hashes % n_keys).view(np.int64),
                doc_ids[windows.rows],
                windows.starts,
            ]
        )
        yield from relay.pass_on(
            edges, xxh64_intdigest(doc_ids[0].tobytes()) % relay.n_stations, 0
        ).to_batches()


def _relay_messages(buckets: GroupedData, relay: Relay, level: int) -> DataFrame:
    def forward_bucket(parcels: pa.Table) -> pa.Table:
        duplicate_messages = parcels.filter(parcels["found_at"].is_valid()).cast(
            MESSAGE_ARROW_SCHEMA
        )
        return pa.concat_tables(
            [
                duplicate_messages,
                relay.pass_on(
                    _unpack_pending_edges(parcels), parcels["station"][0].as_py(), level
                ),
            ]
        )

    return buckets.applyInArrow(forward_bucket, MESSAGE_SCHEMA)


def _collect_duplicate_rows(parcels: pa.Table) -> pa.Table:
    """Return the duplicates forwarded to a final bucket, plus those detected in it, which get a null ``found_at``."""
    duplicate_messages = parcels.filter(parcels["found_at"].is_valid())
    blocks = [
        *(_decompress_columns(payload, 4) for payload in duplicate_messages["parcel"]),
        _deduplicate_edges(_unpack_pending_edges(parcels))[1],
    ]
    levels = pa.array([*duplicate_messages["found_at"].to_pylist(), None], pa.int32())
    block_indices = np.arange(len(blocks)).repeat([block.shape[1] for block in blocks])
    return pa.table(
        [levels.take(block_indices), *np.hstack(blocks)], DUPLICATE_SCHEMA.split()[::2]
    )


def _unpack_pending_edges(parcels: pa.Table) -> np.ndarray:
    """Decompress the edges that have not yet been identified as duplicates."""
    pending_payloads = parcels.filter(parcels["found_at"].is_null())["parcel"]
    return np.hstack(
        [
            np.empty((3, 0), np.int64),
            *(_decompress_columns(payload, 3) for payload in pending_payloads),
        ]
    )


def _deduplicate_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest edge per key, and the position and source position of each duplicate, both in input order."""
    key_codes = pa.array(edges[0]).dictionary_encode().indices.to_numpy()
    non_unique = np.flatnonzero(np.bincount(key_codes)[key_codes] > 1)
    non_unique = non_unique[
        np.lexsort((edges[2, non_unique], edges[1, non_unique], key_codes[non_unique]))
    ]
    is_first = np.diff(key_codes[non_unique], prepend=-1) != 0
    duplicates = non_unique[~is_first]
    sources = non_unique[is_first][is_first.cumsum() - 1][~is_first]
    order = np.argsort(duplicates)
    return np.delete(edges, duplicates, axis=1), np.vstack(
        [edges[1:, duplicates[order]], edges[1:, sources[order]]]
    )


def _build_messages(
    destinations: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield one (destination, compressed payload) pair per destination, preserving the order of its entries."""
    order = np.argsort(destinations, kind="stable")
    for indices in (
        np.split(order, np.flatnonzero(np.diff(destinations[order])) + 1)
        if len(order)
        else ()
    ):
        yield int(destinations[indices[0]]), _compress_columns(columns[:, indices])


def _compress_columns(columns: np.ndarray) -> bytes:
    """Compress integer columns with zstd after delta, zigzag and byte-plane encoding, which keeps positions compact."""
    deltas = np.diff(columns, prepend=0)
    zigzag = np.ascontiguousarray(deltas << 1 ^ deltas >> 63)
    return zstandard.compress(zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_columns(payload: pa.Scalar, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(payload.as_py()), np.uint8
    ).reshape(8, -1)
    zigzag = np.ascontiguousarray(byte_planes.T).view(np.uint64).reshape(n_columns, -1)
    return (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1)
