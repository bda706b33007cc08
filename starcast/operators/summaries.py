"""Aggregation of matrix-valued statistics, which SQL aggregates cannot represent.

Each task reduces its Arrow batches to a summary whose size depends on the model, not the data. With many tasks, one
``groupBy`` merges the summaries of adjacent partitions, so the driver receives about sqrt(n) summaries for n tasks.
Unlike ``treeReduce``, this merges in partition order, so results are bitwise reproducible.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

FAN_IN = 16
SERIALIZED_BATCH_COL = "_bundle"


def serialize_batches(
    df: DataFrame,
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Serialize each Arrow batch to one compressed binary value, so scans of the cached result skip row conversion.

    ``preprocess`` optionally transforms each partition's batches first.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in preprocess(batches):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {SERIALIZED_BATCH_COL: [sink.getvalue().to_pybytes()]}
            )

    return df.mapInArrow(serialize_partition, f"{SERIALIZED_BATCH_COL} binary")


def deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of ``serialize_batches``. Other batches pass through unchanged."""
    for batch in batches:
        if batch.column_names != [SERIALIZED_BATCH_COL]:
            yield batch
            continue
        for payload in batch[SERIALIZED_BATCH_COL]:
            yield from pa.ipc.open_stream(
                payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_rows`` or ``target_bytes``."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= target_rows or n_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def add_each(left: tuple, right: tuple) -> tuple:
    """Merge two tuples of partial sums by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def aggregate_batches[Summary](
    df: DataFrame,
    summarize_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Aggregate all rows into one summary in a single pass, or return None if there are no rows.

    ``df`` may contain plain rows or the output of ``serialize_batches``.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summarize_batch(batch)
            for batch in deserialize_batches(batches)
            if batch.num_rows
        )
        if (first := next(summaries, None)) is not None:
            payload = pickle.dumps(
                reduce(merge, summaries, first), pickle.HIGHEST_PROTOCOL
            )
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "summary": [payload]}
            )

    def merge_in_order(partials: Iterable[tuple[int, bytes]]) -> Summary:
        return reduce(merge, (pickle.loads(payload) for _, payload in sorted(partials)))

    summary_rdd = df.mapInArrow(summarize_partition, "part bigint, summary binary").rdd
    if summary_rdd.getNumPartitions() > FAN_IN:
        group_size = math.isqrt(summary_rdd.getNumPartitions()) + 1
        summary_rdd = summary_rdd.groupBy(
            lambda row: row.part // group_size, group_size
        ).mapValues(lambda group: pickle.dumps(merge_in_order(group)))
    collected = summary_rdd.collect()
    return merge_in_order(collected) if collected else None
