"""Lexicon-based sentiment scoring. Documents must have their tokens in the array column ``words``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    explode_outer,
    lit,
    posexplode_outer,
)

from starcast.operators.joins import join_dimension
from starcast.operators.ngrams import remove_stop_words


def filter_polar_entries(lexicon: DataFrame, min_strength: int = 1) -> DataFrame:
    """Return the lexicon entries whose absolute score is at least ``min_strength``."""
    return lexicon.where(F.abs("score") >= min_strength)


def get_word_scores(lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the ``word`` and ``score`` of every lexicon entry that is not a stop word."""
    return remove_stop_words(lexicon.select("word", "score"), stop_words)


def compute_mean_sentiment(
    documents: DataFrame, keys: Sequence[str], scores: DataFrame
) -> DataFrame:
    """Compute the count (``n_matched``) and mean score (``sentiment``) of scored words for each key with a match.

    All occurrences are weighted equally, regardless of document. Only one partial sum per key and task is shuffled.
    """
    # explode_outer stops Spark from adding a non-empty filter that would tokenise every text a second time.
    occurrences = documents.select(*keys, explode_outer("words").alias("word"))
    matched = join_dimension(occurrences, scores, "word", "inner")
    return matched.groupBy(*keys).agg(
        count("*").alias("n_matched"), avg("score").alias("sentiment")
    )


def compute_text_statistics(
    documents: DataFrame, keys: Sequence[str], scores: DataFrame
) -> DataFrame:
    """Like ``compute_mean_sentiment``, but for every key, adding ``n_documents`` and ``n_words``. Supports streaming."""
    occurrences = documents.select(
        *keys, posexplode_outer("words").alias("position", "word")
    )
    return (
        join_dimension(occurrences, scores, "word")
        .groupBy(*keys)
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("n_documents"),
            count("word").alias("n_words"),
            count("score").alias("n_matched"),
            avg("score").alias("sentiment"),
        )
    )
