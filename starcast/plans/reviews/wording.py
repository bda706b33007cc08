"""Word and n-gram frequencies in reviews by star rating."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, posexplode, regexp_count

from starcast.functions.ratings import has_valid_stars
from starcast.functions.text import WORD_PATTERN, clean_text, tokens, words
from starcast.operators.ngrams import term_counts, extract_ngrams, remove_stop_words
from starcast.operators.sentiment import filter_polar_entries
from starcast.operators.sketches import (
    approximate_distinct_counts,
    find_frequent_values,
)
from starcast.operators.tabulation import top_k_per_group
from starcast.sources.tables import RawTables

NGRAM_SIZES = (1, 2, 3)
N_TOP_TERMS = 20
FREQUENT_PHRASE_MIN_SUPPORT = 0.002
FREQUENT_PHRASE_ERROR = 0.0004


def load_tokenised_reviews(tables: RawTables) -> DataFrame:
    """Load ``stars`` and tokenised ``words`` for each review with a valid star rating."""
    return (
        tables.read_texts("review_train")
        .where(has_valid_stars())
        .select("stars", words("text").alias("words"))
    )


def count_lexicon_terms(documents: DataFrame, tables: RawTables) -> DataFrame:
    """Count positive and negative lexicon words and the bigrams that contain one, excluding stop words."""
    counts = term_counts(
        documents,
        (1, 2),
        tables.read("stop_words"),
        filter_polar_entries(tables.read("sentiment_lexicon")),
    )
    return counts.select("stars", "term", "n_words", "n")


def _count_content_terms(
    spark: SparkSession, data_dir: str, ngram_sizes: Sequence[int]
) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return term_counts(
        load_tokenised_reviews(tables), ngram_sizes, tables.read("stop_words")
    )


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip line breaks and punctuation from each review and count the remaining words."""
    reviews = RawTables(spark, data_dir).read_texts("review_train")
    cleaned = reviews.select("row_id", clean_text("text").alias("clean_text"))
    return cleaned.withColumn(
        "n_words", coalesce(regexp_count("clean_text", lit(WORD_PATTERN)), lit(0))
    )


def review_content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reviews into one row per token with its 1-based position in the full text, then remove stop words."""
    tables = RawTables(spark, data_dir)
    occurrences = tables.read_texts("review_train").select(
        "row_id", posexplode(tokens("text")).alias("pos", "word")
    )
    return remove_stop_words(occurrences, tables.read("stop_words")).select(
        "row_id", (col("pos") + 1).alias("pos"), "word"
    )


def word_counts_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per star class, excluding stop words."""
    return _count_content_terms(spark, data_dir, (1,)).select(
        "stars", col("term").alias("word"), "n"
    )


def ngram_counts_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and trigrams per star class, excluding those that contain a stop word."""
    return _count_content_terms(spark, data_dir, (2, 3)).select(
        "stars", col("term").alias("phrase"), "n_words", "n"
    )


def top_terms_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words, bigrams and trigrams per star class, excluding stop words."""
    counts = _count_content_terms(spark, data_dir, NGRAM_SIZES)
    top_terms = top_k_per_group(
        counts, ["stars", "n_words"], [desc("n"), "term"], N_TOP_TERMS
    )
    return top_terms.select("stars", "n_words", "rank_no", "term", "n")


def lexicon_terms_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment words and the bigrams that contain one, per star class."""
    tables = RawTables(spark, data_dir)
    return count_lexicon_terms(load_tokenised_reviews(tables), tables)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word, bigram and trigram counts per star class and overall, to size a vocabulary in advance."""
    occurrences = extract_ngrams(
        load_tokenised_reviews(RawTables(spark, data_dir)), NGRAM_SIZES
    )
    return approximate_distinct_counts(occurrences, "stars", ["n_words"], "term")


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that account for at least 0.2% of a star class's bigrams, without counting the long tail."""
    tables = RawTables(spark, data_dir)
    bigrams = extract_ngrams(
        load_tokenised_reviews(tables), (2,), tables.read("stop_words")
    )
    phrases = bigrams.withColumnRenamed("term", "phrase")
    frequent_phrases = find_frequent_values(
        phrases, "stars", "phrase", FREQUENT_PHRASE_MIN_SUPPORT, FREQUENT_PHRASE_ERROR
    )
    return frequent_phrases.withColumnRenamed("total", "class_total")
