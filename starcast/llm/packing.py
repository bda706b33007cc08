"""Best-fit packing of tokenized documents into training sequences.

Pieces of equal length are interchangeable, so best-fit decreasing runs on the histogram of lengths. The size of the
plan depends on the sequence length rather than the corpus size. Each piece is then assigned a planned slot by its rank
among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.corpus import iter_text_chunks, select_texts
from starcast.llm.tokenizing import TextEncoder
from starcast.operators.ordering import choose_bucket_count
from starcast.runtime import create_local_df, broadcast_state

PIECE_SCHEMA = "doc_id bigint, piece bigint, start bigint, length bigint, ids binary"


class SlotRun(NamedTuple):
    """An assignment of a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents, splitting only those with more than ``capacity`` tokens.

    A null or empty text produces just the end-of-text token.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    broadcast_encoder = broadcast_state(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            pieces = [
                (
                    doc_id,
                    start // capacity,
                    start,
                    min(capacity, len(ids) - start),
                    ids[start:][:capacity].tobytes(),
                )
                for doc_id, ids in zip(
                    chunk["doc_id"].to_pylist(),
                    broadcast_encoder.value.encode(chunk["text"]),
                )
                for start in range(0, len(ids), capacity)
            ]
            yield pa.record_batch(list(zip(*pieces)), PIECE_SCHEMA.split()[::2])

    return (
        select_texts(docs)
        .mapInArrow(tokenize_and_split, PIECE_SCHEMA)
        .withColumn("piece", col("piece").cast("int"))
    )


def plan_slots(histogram: dict[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a histogram of piece lengths, treating sequences with the same layout as one group.

    Each length adds at most three groups, and a sequence holds fewer than sqrt(2 * capacity) distinct lengths. That
    bounds the plan at about 400,000 runs for a capacity of 2048; a few thousand is typical.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens.")
    runs, groups, n_sequences = [], [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := n_pieces - rank:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                group_size = -(-n_remaining // (capacity // length))
                n_sequences += group_size
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(group_size, n_remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, group_size - n_filled),
                )
            rank += n_filled * per_sequence
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` and a unique (``doc_id``, ``piece``) key.

    Sequences are numbered from 0 and filled without gaps. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns are preserved. ``pieces`` is scanned three times, so materialise it first.
    """
    spark = pieces.sparkSession
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", struct("*").alias("row")
    )
    histogram = dict(keyed_pieces.groupBy("length").count().collect())
    plan = create_local_df(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} bigint" for name in SlotRun._fields),
    )
    pieces_with_runs = _rank_within_length(keyed_pieces, histogram).join(
        broadcast(plan), "length"
    )
    return pieces_with_runs.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.length").toDF(
        "sequence_id", "ids", "doc_ids", "lengths"
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a contiguous, 0-based ``rank`` within each length.

    Frequent lengths are salted to avoid skew. Each salt is ranked separately, then offset by the row count of the
    preceding salts.
    """
    rows_per_salt = sum(histogram.values()) // choose_bucket_count(pieces) + 1
    salt_counts = [
        (length, -(-n_pieces // rows_per_salt))
        for length, n_pieces in histogram.items()
    ]
    salt_counts_df = create_local_df(
        pieces.sparkSession, salt_counts, "length bigint, salts bigint"
    )
    salted = pieces.join(broadcast(salt_counts_df), "length").withColumn(
        "salt", pmod(xxhash64("doc_id", "piece"), "salts")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + rank_in_salt - 1
    )
