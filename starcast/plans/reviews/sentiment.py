"""Lexicon-based sentiment scores for reviews and tips, and their distribution by rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starcast.functions.missing import is_finite
from starcast.functions.ratings import has_valid_stars
from starcast.functions.text import tokens, words
from starcast.operators.quantiles import compute_boxplot_stats
from starcast.operators.sentiment import compute_mean_sentiment, get_word_scores
from starcast.operators.sketches import approximate_quartiles
from starcast.sources.tables import RawTables


def load_word_scores(tables: RawTables) -> DataFrame:
    """Load word scores from the sentiment lexicon, excluding stop words."""
    return get_word_scores(tables.read("sentiment_lexicon"), tables.read("stop_words"))


def tokenise_tips(tips: DataFrame) -> DataFrame:
    """Return ``business_id`` and tokenised ``words`` for each tip with a non-null business ID."""
    return tips.where(isnotnull("business_id")).select(
        "business_id", tokens("text").alias("words")
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review by the mean lexicon score of its words. Reviews with no scored words are dropped."""
    tables = RawTables(spark, data_dir)
    documents = tables.read_texts("review_train").withColumn("words", words("text"))
    return compute_mean_sentiment(
        documents, ["row_id", "stars"], load_word_scores(tables)
    )


def review_sentiment_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of review sentiment for each star class."""
    return compute_boxplot_stats(
        review_sentiment(spark, data_dir).where(has_valid_stars()), "stars", "sentiment"
    )


def approx_sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of review sentiment for each star class, avoiding a sort."""
    return approximate_quartiles(
        review_sentiment(spark, data_dir).where(has_valid_stars()), "stars", "sentiment"
    )


def business_tip_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each business by the mean lexicon score of all the words in its tips."""
    tables = RawTables(spark, data_dir)
    return compute_mean_sentiment(
        tokenise_tips(tables.read_texts("tips")),
        ["business_id"],
        load_word_scores(tables),
    )


def tip_sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of tip sentiment per business rating, to show whether it rises with the rating."""
    ratings = (
        RawTables(spark, data_dir)
        .read("business_train")
        .where(is_finite("stars"))
        .select("business_id", "stars")
    )
    return compute_boxplot_stats(
        business_tip_sentiment(spark, data_dir).join(ratings, "business_id"),
        "stars",
        "sentiment",
    )
