"""A single job that runs the full exploratory analysis of reviews and tips."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, nullif

from starcast.functions.ratings import VOTE_COLUMNS, has_valid_stars
from starcast.functions.text import words
from starcast.operators.ngrams import term_counts
from starcast.operators.quantiles import compute_boxplot_stats
from starcast.operators.sentiment import compute_text_statistics
from starcast.plans.reviews import votes_and_length
from starcast.plans.reviews.sentiment import load_word_scores, tip_sentiment_by_rating
from starcast.plans.reviews.wording import NGRAM_SIZES, count_lexicon_terms
from starcast.runtime import checkpoint, run_concurrently
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables


def review_exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all exploratory tables to one folder and return a summary of length, sentiment and votes per star class.

    Reviews are tokenised once and reused across the tables.
    """
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    votes = tables.read("review_train")
    tokenised = tables.read_texts("review_train").withColumn("words", words("text"))
    reviews = checkpoint(tokenised.select("row_id", "stars", *VOTE_COLUMNS, "words"))
    labelled = reviews.where(has_valid_stars())
    text_stats = checkpoint(
        compute_text_statistics(
            labelled, ["row_id", "stars", *VOTE_COLUMNS], load_word_scores(tables)
        )
    )
    documents = labelled.select("stars", "words")
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "tip_sentiment_by_rating": lambda: tip_sentiment_by_rating(spark, data_dir),
        "review_sentiment_by_stars": lambda: compute_boxplot_stats(
            text_stats, "stars", "sentiment"
        ),
        "term_counts_by_stars": lambda: term_counts(
            documents, NGRAM_SIZES, tables.read("stop_words")
        ),
        "lexicon_terms_by_stars": lambda: count_lexicon_terms(documents, tables),
        "review_length_regressions": lambda: votes_and_length.regress_stars_on_length(
            reviews
        ),
        "vote_flag_regressions": lambda: votes_and_length.regress_stars_on_votes(votes),
        "vote_count_frequencies": lambda: votes_and_length.count_votes(votes),
        "stars_by_vote_flag": lambda: votes_and_length.crosstab_stars_and_votes(votes),
        "mean_stars_by_cool_votes": lambda: votes_and_length.average_stars_by_cool_votes(
            votes
        ),
        "star_class_summary": lambda: _summarise_by_stars(text_stats),
    }

    def build_and_write(name: str) -> None:
        outputs.write_table(name, table_builders[name]())

    run_concurrently(
        spark, *[partial(build_and_write, name) for name in table_builders]
    )
    return outputs.read_table("star_class_summary")


def _summarise_by_stars(text_stats: DataFrame) -> DataFrame:
    length = nullif("n_words", lit(0))
    return text_stats.groupBy("stars").agg(
        count("*").alias("n_reviews"),
        count(length).alias("n_with_words"),
        avg(length).alias("mean_length"),
        count("sentiment").alias("n_with_sentiment"),
        avg("sentiment").alias("mean_sentiment"),
        *[count_if(col(vote) != 0).alias(f"n_{vote}") for vote in VOTE_COLUMNS],
    )
