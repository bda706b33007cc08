"""Pipeline from raw documents to packed training sequences: filter, clean, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output and the input table directory. All but the last return
documents and pass through any extra columns, regardless of their names. Every stage drops rows with a null id,
deduplicates rows by id (keeping the maximum text) and returns an empty result for empty input. A very long text is
processed in full by a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from starcast.llm.corpus import deduplicate_by_key, read_table
from starcast.llm.decontamination import find_benchmark_overlaps
from starcast.llm.jobs import (
    MIN_QUALITY,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    load_trusted_documents,
)
from starcast.llm.line_dedup import remove_recurring_lines
from starcast.llm.packing import split_into_pieces, pack_pieces
from starcast.llm.quality import score_quality
from starcast.llm.simhash import find_simhash_groups
from starcast.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from starcast.runtime import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    A score of exactly ``MIN_QUALITY`` passes. Null text is scored as an empty string but remains null in the output.
    """
    scores = score_quality(docs, load_trusted_documents(spark, sf_dir))
    return _exclude_documents(docs, scores.where(col("score") < MIN_QUALITY))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and recompute the character count.

    The document with the smallest id keeps its lines. No documents are dropped: null text stays null, and a document
    that loses all its lines becomes blank. The next stage treats all blank documents as duplicates, so at most one of
    them is packed.
    """
    cleaned = remove_recurring_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return cleaned.drop(*set(cleaned.columns) - set(docs.columns))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id per SimHash group. Null and blank texts form one group."""
    return _exclude_documents(
        docs, find_simhash_groups(docs).where(col("doc_id") != col("component_id"))
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null and empty texts never match and are kept."""
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's token ids, sequence id and offset in the sequence.

    Null or empty text yields only the end token, and long text is split into pieces. Pieces of equal length are
    assigned to slots in a deterministic order. Extra columns are dropped.
    """
    pieces = split_into_pieces(
        docs, TextEncoder(resolve_tokenizer_path(PACKING_TOKENIZER)), SEQUENCE_TOKENS
    )
    return pack_pieces(materialise(pieces), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate the documents by id and remove the rejected ones with an anti-join.

    The rejected ids are materialised first, so Spark knows their size and the join shuffles the texts only if there
    are too many ids to broadcast.
    """
    return deduplicate_by_key(docs).join(
        materialise(rejected.select("doc_id")), "doc_id", "left_anti"
    )
