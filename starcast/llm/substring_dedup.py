"""Remove passages that occur in an earlier document by compacting the De Bruijn graph of word k-mers.

The first join merges consecutive duplicate edges into walks. The graph branches wherever a walk starts or ends. A
second join splits the walks at those junctions into non-branching paths, each of which is always traversed in full.
Each traversal (a visit) is then verified against the text at its offsets, so removal depends on the actual words
rather than on short hashes.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    get,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.corpus import CHUNK_BYTES, even_join, iter_text_chunks, select_texts
from starcast.llm.kmer_edges import (
    HASH_BITS,
    Relay,
    find_duplicate_edges,
    get_num_shuffle_partitions,
)
from starcast.llm.kmer_walks import MAX_WALK_EDGES, merge_edges_into_walks
from starcast.runtime import materialise, task_slots

VISIT_DIGEST_SCHEMA = (
    "doc_id bigint, path bigint, n_edges bigint, digest binary, starts array<bigint>"
)
RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed_spans array<array<bigint>>"
WORD_WITH_SPACE = re.compile(rb"\s*\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Remove every word in an n-gram of ``window`` words that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace and compared without normalisation. N-grams are matched on the original input,
    and repeats within a document are kept. Returns ``doc_id``, the remaining ``text`` with its formatting preserved,
    ``n_words``, ``n_removed`` and ``removed_spans`` as half-open word ranges. ``hash_bits`` only affects performance.

    - Null text is treated as empty, and a text shorter than ``window`` words is unchanged. Empty input returns no rows.
    - Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the maximum text value.
    - Each text is held in full by a single task, at a cost linear in its length. Other columns are never read.
    """
    texts = select_texts(docs)
    spark = docs.sparkSession
    n_chunks = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // CHUNK_BYTES
    edges = find_duplicate_edges(
        texts, window, Relay.for_chunks(max(task_slots(spark), n_chunks)), hash_bits
    )
    visits = split_walks_into_visits(materialise(merge_edges_into_walks(edges)))
    texts = texts.repartition(get_num_shuffle_partitions(spark, n_chunks), "doc_id")
    digests = _verify_visits(materialise(visits), texts, window)
    first_occurrences = digests.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    duplicates = even_join(digests, first_occurrences, ["digest"]).where(
        col("doc_id") > col("owner")
    )
    spans = duplicates.withColumns(
        {"start": explode("starts"), "length": col("n_edges") + window - 1}
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def split_walks_into_visits(walks: DataFrame) -> DataFrame:
    """Split walks at every junction into visits, including those of the source document.

    Returns the ``doc_id``, ``start``, ``n_edges`` and ``path`` of each visit.
    """
    join_keys = ["source_id", "stretch"]
    walk_start = col("source_start")
    walk_end = col("source_start") + col("n_edges")
    walks = walks.withColumn("stretch", floor(walk_start / MAX_WALK_EDGES))
    endpoints = walks.select(
        *join_keys, explode(array(walk_start, walk_end)).alias("junction")
    ).distinct()
    junctions = endpoints.groupBy(join_keys).agg(
        sort_array(collect_list("junction")).alias("junctions")
    )
    segment_indices = sequence(
        array_position("junctions", walk_start),
        array_position("junctions", walk_end) - 1,
    )
    segments = even_join(walks, junctions, join_keys).withColumn(
        "step", explode(segment_indices)
    )
    segment_start = get("junctions", col("step") - 1)
    segment_end = get("junctions", "step")
    duplicate_visits = segments.select(
        "doc_id",
        (col("start") + segment_start - walk_start).alias("start"),
        (segment_end - segment_start).alias("n_edges"),
        struct(col("source_id").alias("doc_id"), segment_start.alias("start")).alias(
            "path"
        ),
    )
    visits = duplicate_visits.unionByName(
        duplicate_visits.select(
            "path.doc_id", "path.start", "n_edges", "path"
        ).distinct()
    )
    return visits.withColumn("path", xxhash64("path"))


def _verify_visits(visits: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Hash the text of each visit. A path with several digests has a hash collision and is rechecked edge by edge."""
    digests = materialise(_hash_visits(visits, texts, window))
    digest_counts = (
        digests.where(col("n_edges") > 1)
        .groupBy("path")
        .agg(count_distinct("digest").alias("variants"))
    )
    colliding_paths = digest_counts.where(col("variants") > 1)
    if colliding_paths.isEmpty():
        return digests
    colliding_visits = digests.join(colliding_paths, "path", "left_semi").withColumn(
        "start", explode("starts")
    )
    edges = colliding_visits.withColumn(
        "start", explode(sequence("start", col("start") + col("n_edges") - 1))
    )
    return digests.unionByName(
        materialise(_hash_visits(edges.withColumn("n_edges", lit(1)), texts, window))
    )


def _hash_visits(visits: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Compute a BLAKE2b digest of each visit's words. Identical visits within a document are grouped into one row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            starts = defaultdict(list)
            for doc_id, text, doc_visits in zip(
                chunk["doc_id"].to_pylist(), chunk["text"], chunk["visits"]
            ):
                words = text.as_buffer().to_pybytes().split()
                for start, n_edges, path in zip(
                    *(
                        field.to_numpy().tolist()
                        for field in doc_visits.values.flatten()
                    )
                ):
                    digest = blake2b(
                        b" ".join(words[start : start + n_edges + window - 1]),
                        digest_size=16,
                    ).digest()
                    starts[doc_id, path, n_edges, digest].append(start)
            yield pa.record_batch(
                [*zip(*starts), list(starts.values())], VISIT_DIGEST_SCHEMA.split()[::2]
            )

    visits_by_doc = visits.groupBy("doc_id").agg(
        collect_list(struct("start", "n_edges", "path")).alias("visits")
    )
    return texts.join(visits_by_doc, "doc_id").mapInArrow(
        hash_batches, VISIT_DIGEST_SCHEMA
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        cleaned_texts, n_words, n_removed, spans = zip(
            *map(_remove_spans_from_text, texts, chunk["spans"])
        )
        columns = [
            pa.array(cleaned_texts, pa.string()),
            n_words,
            n_removed,
            pa.array(spans, pa.list_(pa.list_(pa.int64()))),
        ]
        yield pa.record_batch([chunk["doc_id"], *columns], RESULT_SCHEMA.split()[::2])


def _remove_spans_from_text(
    text: bytes, spans: pa.ListScalar
) -> tuple[bytes, int, int, list]:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    if not spans.is_valid:
        return text, len(text.split()), 0, []
    words = WORD_WITH_SPACE.findall(text)
    starts, lengths = map(np.asarray, spans.values.flatten())
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (starts, starts + lengths)
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    merged_spans = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    return (
        b"".join(compress(words, (~is_removed).tolist())),
        len(words),
        int(is_removed.sum()),
        merged_spans.tolist(),
    )
