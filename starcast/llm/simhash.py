"""Near-duplicate detection with SimHash, using exact tile-by-tile comparison of fingerprints.

All fingerprints in a tile have the same popcount. The popcount difference is a lower bound on the Hamming distance,
so tile pairs whose popcounts differ by more than the radius are pruned. The remaining pairs are compared exhaustively
with XOR and popcount.

To keep the number of tile pairs linear in the corpus size, tiles are only compared within buckets of bounded size.
Each fingerprint is replicated to several buckets, chosen so that any two within the radius share at least one.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starcast.llm.components import find_connected_components, compute_star_edges
from starcast.llm.corpus import iter_text_chunks, select_texts
from starcast.operators.joins import salted_join
from starcast.runtime import materialise

FINGERPRINT_BITS = 64
SEED = 42
BUCKET_SIZE = 16_384
TILE_SIZE = 1024
CELL_KEYS = ["shelf", "popcount"]


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Null and blank texts have
    fingerprint zero and are matched like any other. Fingerprints are deduplicated before comparison.
    """
    fingerprints = materialise(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius)
    )
    groups = distinct_fingerprints.join(
        components, col("doc_id") == col("high"), "left"
    )
    groups = groups.select(
        "fingerprint", coalesce("low", "doc_id").alias("component_id")
    )
    return salted_join(fingerprints, groups, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = [
                _compute_simhash(text, shingle_words)
                for text in chunk["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(high, low)`` id edges with the same connected components as all pairs within ``radius`` bits.

    ``bucket_size`` and ``tile_size`` only control how the work is partitioned. A large cell (fingerprints with the
    same bucket and popcount) is split into several tiles.
    """
    bucketed = _assign_buckets(
        distinct_fingerprints, radius, distinct_fingerprints.count() // bucket_size + 1
    )
    cells = materialise(
        bucketed.groupBy(CELL_KEYS).agg(ceil(count("*") / tile_size).alias("n_tiles"))
    )
    tile_assignments = salted_join(bucketed, cells, CELL_KEYS, "inner").withColumn(
        "tile", pmod(xxhash64("doc_id"), "n_tiles")
    )
    tiles = tile_assignments.groupBy(*CELL_KEYS, "tile").agg(
        collect_list(struct("doc_id", "fingerprint")).alias("members")
    )
    probe_tiles = tiles.select(
        "shelf",
        struct("popcount", "tile").alias("home"),
        col("members").alias("visitors"),
        explode(sequence("popcount", col("popcount") + radius)).alias("popcount"),
    )
    candidates = probe_tiles.join(cells, CELL_KEYS).withColumn(
        "tile", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    tile_pairs = candidates.where(col("home") <= struct("popcount", "tile")).join(
        tiles, [*CELL_KEYS, "tile"]
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_tile_edges(left.values, right.values, radius)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(compute_star_edges(*np.concatenate(edges, axis=1))),
                ["high", "low"],
            )

    return tile_pairs.select("visitors", "members").mapInArrow(
        compare_tiles, "high bigint, low bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, n_buckets: int
) -> DataFrame:
    """Add ``popcount`` and explode each fingerprint into one row per bucket (the ``shelf`` column).

    The bits are split into blocks, and a near-duplicate pair differs in at most ``radius`` of them. Each combination
    of all but ``radius`` blocks is hashed to a bucket. Uses the fewest blocks that can address ``n_buckets`` buckets.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    n_blocks = next(
        (
            n
            for n in range(radius + 1, FINGERPRINT_BITS)
            if 2 ** (FINGERPRINT_BITS // n * (n - radius)) >= n_buckets
        ),
        FINGERPRINT_BITS,
    )
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_blocks - radius)], np.uint64
    ).view(np.int64)
    buckets = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_buckets))
        + index * n_buckets
        for index, mask in enumerate(masks.tolist())
    ]
    return distinct_fingerprints.withColumns(
        {"popcount": bit_count("fingerprint"), "shelf": explode(array(buckets))}
    )


def _find_tile_edges(
    left: pa.StructArray, right: pa.StructArray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    (left_ids, left_bits), (right_ids, right_bits) = (
        map(np.asarray, tile.flatten()) for tile in (left, right)
    )
    within_radius = (
        np.bitwise_count((left_bits[:, None] ^ right_bits).view(np.uint64)) <= radius
    )
    rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
    return compute_star_edges(left_ids[rows], right_ids[columns])
