"""Find documents that contain a benchmark item, even if its sentences are reordered or interleaved with other text.

A seed is a token n-gram of the minimum tile length. Documents and items are joined on shared seeds, each candidate pair
is aligned with greedy string tiling, and a pair is flagged based on the fraction of the item that the tiles cover.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starcast.llm.corpus import iter_text_chunks, select_texts
from starcast.llm.hashing import hash_words, hash_word_windows
from starcast.llm.string_tiling import Tile, greedy_string_tiling
from starcast.operators.joins import salted_join
from starcast.runtime import broadcast_state, materialise

TOKEN = re.compile(r"\w+")
# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the CJK ideographs.
UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
MIN_QUOTE_TOKENS = 3
FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 1 << 28
FILTER_SHIFTS = (0, 18, 36)
ITEMS_PER_ROW = 1000
TILING_SCHEMA = (
    "doc_id bigint, item_id bigint, covered bigint, n_tokens bigint, "
    "tiles array<struct<item_start:bigint,doc_start:bigint,length:bigint>>"
)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_tokens: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each document-item pair that meets the thresholds.

    Tiles must cover at least ``min_coverage`` of the item and at least ``min_tokens`` tokens (all of a shorter item),
    so a common phrase alone is not flagged. ``benchmark`` has ``item_id`` and ``text`` and is preprocessed like the
    documents. Tokens are lower-cased runs of letters and digits, or single characters in scripts without spaces, so
    matching ignores case and punctuation.

    An item shorter than ``min_match`` is tiled at its own length. Items of one or two tokens would match almost
    anything, so they only match documents with no other tokens. Texts without tokens, including nulls, never match. A
    very long document is processed by a single task and is rescanned for each candidate item.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1.")

    def meets_threshold(covered: Column) -> Column:
        return (covered / col("n_tokens") >= min_coverage) & (
            covered >= least("n_tokens", lit(min_tokens))
        )

    texts = select_texts(docs)
    items = select_texts(benchmark, "item_id")
    item_seeds = materialise(
        _extract_seeds(items, "item_id", range(1, min_match + 1), min_match)
    )
    widths = [
        row[0]
        for row in item_seeds.select(least("n_tokens", lit(min_match)))
        .distinct()
        .collect()
    ]
    bloom_filter = broadcast_state(docs.sparkSession, _build_bloom_filter(item_seeds))
    min_partial_width = min(min_match, MIN_QUOTE_TOKENS)
    doc_seeds = materialise(
        _extract_seeds(texts, "doc_id", widths, min_partial_width, bloom_filter)
        .select("doc_id", "seed")
        .distinct()
    )
    prefix_seeds = _prefix_filter_seeds(
        item_seeds, doc_seeds, min_match, meets_threshold
    )
    pairs = materialise(
        salted_join(doc_seeds, prefix_seeds, ["seed"], "inner")
        .select("doc_id", "item_id")
        .distinct()
    )
    item_bucket = pmod(xxhash64("item_id"), lit(items.count() // ITEMS_PER_ROW + 1))
    grouped_items = salted_join(pairs, items, ["item_id"], "inner").groupBy(
        "doc_id", item_bucket
    )
    candidates = grouped_items.agg(
        collect_list(struct("item_id", "text")).alias("items")
    )
    overlaps = _tile_candidates(texts.join(candidates, "doc_id"), min_match).where(
        meets_threshold(col("covered"))
    )
    return overlaps.select(
        "doc_id",
        "item_id",
        (col("covered") / col("n_tokens")).alias("coverage"),
        "tiles",
    )


def _hash_tokens(text: str) -> np.ndarray:
    spaced_text = (
        text if text.isascii() else UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
    )
    return hash_words(map(str.encode, TOKEN.findall(spaced_text.lower())))


def _extract_seeds(
    texts: DataFrame,
    key: str,
    widths: Sequence[int],
    min_partial_width: int,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return each ``seed`` of the given widths that passes the filter, with its ``start`` and its text's ``n_tokens``.

    A seed shorter than ``min_partial_width`` is only emitted if it spans the entire text.
    """

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = [_hash_tokens(text) for text in chunk["text"].to_pylist()]
            token_counts = np.array([len(text) for text in tokens])
            for width in widths:
                eligible_tokens = [
                    (
                        text
                        if width >= min_partial_width or len(text) == width
                        else text[:0]
                    )
                    for text in tokens
                ]
                seeds, rows, starts = hash_word_windows(eligible_tokens, width)
                for shift in FILTER_SHIFTS if bloom_filter else ():
                    bits = seeds >> shift & 64 * len(bloom_filter.value) - 1
                    mask = bloom_filter.value[bits >> 6] >> (bits & 63) & 1 == 1
                    seeds = seeds[mask]
                    rows = rows[mask]
                    starts = starts[mask]
                columns = [
                    chunk[key].take(rows),
                    seeds.view(np.int64),
                    starts,
                    token_counts[rows],
                ]
                yield pa.record_batch(columns, [key, "seed", "start", "n_tokens"])

    return texts.mapInArrow(
        extract_from_batches,
        f"{key} bigint, seed bigint, start bigint, n_tokens bigint",
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB as 64-bit words. Saturation only sends more false positives to the join."""
    n_bits = min(
        MAX_FILTER_BITS, FILTER_BITS_PER_SEED << item_seeds.count().bit_length()
    )
    bit_positions = array(
        [
            shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in FILTER_SHIFTS
        ]
    )
    bits = item_seeds.select(explode(bit_positions).alias("bit"))
    nonzero_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint64)


def _prefix_filter_seeds(
    item_seeds: DataFrame,
    doc_seeds: DataFrame,
    min_match: int,
    meets_threshold: Callable[[Column], Column],
) -> DataFrame:
    """Drop each item's most frequent seeds for as long as the dropped seeds alone cannot meet the coverage threshold.

    Any document that meets the threshold shares at least one remaining seed, so common phrases generate no candidate
    pairs and there are no false negatives.
    """
    seed_counts = salted_join(
        item_seeds, doc_seeds.groupBy("seed").count(), ["seed"], "inner"
    )
    by_item = Window.partitionBy("item_id")
    width = least("n_tokens", lit(min_match))
    ranked = seed_counts.withColumn(
        "rank", row_number().over(by_item.orderBy(desc("count"), "start"))
    )
    tokens = ranked.withColumn(
        "token", explode(sequence("start", col("start") + width - 1))
    )
    tokens = tokens.withColumn(
        "is_new",
        col("rank") == F.min("rank").over(Window.partitionBy("item_id", "token")),
    )
    with_coverage = tokens.withColumn(
        "covered", count_if("is_new").over(by_item.orderBy("rank"))
    )
    return (
        with_coverage.where(meets_threshold(col("covered")))
        .select("item_id", "seed")
        .distinct()
    )


def _tile_candidates(candidates: DataFrame, min_match: int) -> DataFrame:
    tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = []
            for doc_id, text, items in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), chunk["items"]
            ):
                doc_tokens = _hash_tokens(text)
                for item in items.as_py():
                    item_tokens = _hash_tokens(item["text"])
                    tiles = greedy_string_tiling(
                        item_tokens, doc_tokens, min(min_match, len(item_tokens))
                    )
                    rows.append(
                        (
                            doc_id,
                            item["item_id"],
                            sum(tile.length for tile in tiles),
                            len(item_tokens),
                            tiles,
                        )
                    )
            *scalar_columns, tilings = zip(*rows)
            yield pa.record_batch(
                [*scalar_columns, pa.array(tilings, tiles_type)],
                TILING_SCHEMA.split()[::2],
            )

    return candidates.select("doc_id", "text", "items").mapInArrow(
        tile_batches, TILING_SCHEMA
    )
