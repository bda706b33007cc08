"""Document loading and preprocessing helpers shared by the operators, for DataFrames and Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)

from starcast.operators.joins import ROWS_PER_SALT, salted_join
from starcast.operators.layout import repartition_if_small
from starcast.runtime import task_slots

CHUNK_BYTES = 4 << 20
MIN_ROWS_PER_SALT = 1000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_col`` for each key.

    Uniqueness is checked first, so the full rows are only shuffled if there are duplicates.
    """
    keyed_df = df.where(col(key).isNotNull())
    if keyed_df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return keyed_df
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc(order_col), to_json("row"))
    )
    packed_df = keyed_df.select(key, order_col, struct("*").alias("row"))
    return (
        packed_df.withColumn("place", row_number)
        .where(col("place") == 1)
        .select("row.*")
    )


def select_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select ``key`` and ``text``, deduplicated by key, with null texts replaced by empty strings.

    Spark's default Arrow batch size suits short rows; with documents, batches use hundreds of megabytes of off-heap
    memory. This function therefore lowers the session's batch size unless it has been set explicitly.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)
    texts = docs.select(
        col(key).cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return repartition_if_small(deduplicate_by_key(texts, key))


def even_join(facts: DataFrame, dimension: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join materialised ``facts`` to ``dimension``, salting keys that exceed the average rows per task slot."""
    rows_per_slot = facts.count() // task_slots(facts.sparkSession)
    return salted_join(
        facts,
        dimension,
        keys,
        "inner",
        min(max(rows_per_slot, MIN_ROWS_PER_SALT), ROWS_PER_SALT),
    )


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space. Only ASCII whitespace is affected."""
    needs_normalizing = text.contains("  ") | text.rlike(r"[\t-\r]")
    return trim(
        when(needs_normalizing, regexp_replace(text, r"\s{2,}|[\t-\r]", " ")).otherwise(
            text
        )
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``CHUNK_BYTES`` of ``text`` each, to bound a task's memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (lengths.cumsum() - lengths) // CHUNK_BYTES
        _, offsets, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for offset, size in zip(offsets, sizes):
            yield batch.slice(offset, size)
