"""Jobs that run the corpus operators on ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2, size

from starcast.llm.corpus import read_table, normalize_whitespace
from starcast.llm.decontamination import find_benchmark_overlaps
from starcast.llm.exact_search import exact_top_k
from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.integer_vectors import quantise_embeddings, to_sparse_columns
from starcast.llm.line_dedup import remove_recurring_lines
from starcast.llm.neighbours import find_nearest_neighbours
from starcast.llm.packing import split_into_pieces, pack_pieces
from starcast.llm.prefix_trie import build_prefix_trie
from starcast.llm.pseudonyms import pseudonymise
from starcast.llm.quality import score_quality
from starcast.llm.simhash import find_simhash_groups
from starcast.llm.substring_dedup import remove_repeated_passages
from starcast.llm.token_store import write_token_store
from starcast.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from starcast.runtime import new_scratch_dir, materialise

QUERY_SAMPLE_INTERVAL = 100
EXACT_QUERY_SAMPLE_INTERVAL = 50
MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 2048
STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PSEUDONYM_SECRET_CONFIG_KEY = "spark.starcast.pseudonym.secret"
DEMO_SECRET = "for trial runs only"

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents labelled as high quality, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .where((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"),
        col("vec_id") % QUERY_SAMPLE_INTERVAL == 0,
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five matches by integer inner product for each embedding whose id is divisible by 50."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", *to_sparse_columns("vector")
    )
    return exact_top_k(
        vectors.where(col("vec_id") % EXACT_QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def contrastive_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives, with three hard negatives each, for every embedding whose id is divisible by 50."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"),
        col("vec_id") % EXACT_QUERY_SAMPLE_INTERVAL == 0,
    )


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix of turns, with the conversations that share it and the bytes saved in its subtree."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes.drop(
        "node", "parent"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        load_trusted_documents(spark, data_dir),
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(normalize_whitespace(col("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return remove_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_store_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store, then read it back and return each document's offset and checksum."""
    encoder = TextEncoder(resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir))
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir or new_scratch_dir(spark),
        encoder,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains at least half of the item."""
    overlaps = find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id", "item_id", "coverage", size("tiles").alias("n_tiles")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each text with pseudonyms keyed by ``spark.starcast.pseudonym.secret``."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.",
            PSEUDONYM_SECRET_CONFIG_KEY,
        )
    return pseudonymise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each piece's position and the checksum of its token ids."""
    encoder = TextEncoder(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"), encoder, SEQUENCE_TOKENS
    )
    return pack_pieces(
        materialise(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")),
        SEQUENCE_TOKENS,
    )
