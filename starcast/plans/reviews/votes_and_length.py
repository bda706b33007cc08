"""Analyses of how review votes and length relate to star ratings."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, size

from starcast.functions.ratings import STAR_CLASSES, VOTE_COLUMNS, has_valid_stars
from starcast.functions.text import words
from starcast.models.least_squares import (
    LinearFit,
    build_coefficient_table,
    least_squares,
    fit_least_squares_models,
    terms_from_columns,
)
from starcast.operators.tabulation import build_crosstab, union_with_label, value_counts
from starcast.runtime import checkpoint, run_concurrently, create_local_df
from starcast.sources.tables import RawTables

MAX_COOL_VOTES = 30

LENGTH_POWERS = {"length": 1, "length2": 2, "length3": 3, "sqrt_length": 0.5}
LENGTH_MODELS = {
    "linear": ["length"],
    "quadratic": ["length", "length2"],
    "cubic": ["length", "length2", "length3"],
    "sqrt": ["sqrt_length"],
}


def count_votes(reviews: DataFrame) -> DataFrame:
    return value_counts(reviews, VOTE_COLUMNS, "vote", "votes")


def crosstab_stars_and_votes(reviews: DataFrame) -> DataFrame:
    grid = product(VOTE_COLUMNS, (False, True), STAR_CLASSES)
    cells = create_local_df(
        reviews.sparkSession, grid, "vote string, voted boolean, stars int"
    )
    votes = reviews.where(has_valid_stars()).unpivot(
        "stars", list(VOTE_COLUMNS), "vote", "votes"
    )
    return build_crosstab(
        votes.withColumn("voted", col("votes") != 0), cells, ["vote", "voted"], "share"
    )


def average_stars_by_cool_votes(reviews: DataFrame) -> DataFrame:
    vote_range = reviews.sparkSession.range(1, MAX_COOL_VOTES + 1).select(
        col("id").cast("int").alias("cool")
    )
    reviews_in_range = reviews.where(col("cool").between(1, MAX_COOL_VOTES))
    means = reviews_in_range.groupBy("cool").agg(
        count("stars").alias("n"), avg("stars").alias("mean_stars")
    )
    return vote_range.join(means, "cool", "left").fillna({"n": 0})


def _fit_vote_model(reviews: DataFrame, vote: str) -> tuple[LinearFit, DataFrame]:
    """Regress stars on a vote flag, pre-aggregating identical rows so the fit runs on a few weighted points."""
    grouped = reviews.dropna(subset=["stars", vote]).groupBy(
        (col(vote) > 0).alias("voted"), "stars"
    )
    counts = grouped.agg(count("*").alias("n_reviews"))
    return (
        least_squares(counts, "stars", terms_from_columns(["voted"]), col("n_reviews")),
        counts,
    )


def regress_stars_on_votes(reviews: DataFrame) -> DataFrame:
    """Fit a separate regression of stars on each vote flag."""
    fits, _ = zip(
        *run_concurrently(
            reviews.sparkSession,
            *[partial(_fit_vote_model, reviews, vote) for vote in VOTE_COLUMNS]
        )
    )
    return build_coefficient_table(
        reviews.sparkSession, dict(zip(VOTE_COLUMNS, fits)), ["deviance", "aic"]
    )


def _count_by_length_and_stars(reviews: DataFrame) -> DataFrame:
    rated = reviews.where(isnotnull("stars"))
    return rated.groupBy(size("words").alias("n_words"), "stars").agg(
        count("*").alias("n_reviews")
    )


def _fit_length_models(counts: DataFrame) -> dict[str, LinearFit]:
    terms = {name: F.pow("n_words", power) for name, power in LENGTH_POWERS.items()}
    return fit_least_squares_models(
        counts, "stars", terms, LENGTH_MODELS, col("n_reviews")
    )


def regress_stars_on_length(reviews: DataFrame) -> DataFrame:
    """Fit all ``LENGTH_MODELS`` in a single pass. ``reviews`` must have a ``words`` column."""
    return build_coefficient_table(
        reviews.sparkSession,
        _fit_length_models(_count_by_length_and_stars(reviews)),
        ["deviance", "aic"],
    )


def vote_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of cool and useful vote counts across reviews."""
    return count_votes(RawTables(spark, data_dir).read("review_train"))


def stars_by_vote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate star classes against vote flags, including row proportions and empty cells."""
    return crosstab_stars_and_votes(RawTables(spark, data_dir).read("review_train"))


def mean_stars_by_cool_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review stars for each cool vote count from 1 to 30."""
    return average_stars_by_cool_votes(RawTables(spark, data_dir).read("review_train"))


def vote_flag_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference in stars between reviews with and without cool or useful votes."""
    return regress_stars_on_votes(RawTables(spark, data_dir).read("review_train"))


def vote_flag_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual plot data for each vote model, with the review count at each point."""
    fits = {
        vote: _fit_vote_model(RawTables(spark, data_dir).read("review_train"), vote)
        for vote in VOTE_COLUMNS
    }
    fitted = {
        vote: counts.withColumn("fitted", fit.prediction())
        for vote, (fit, counts) in fits.items()
    }
    return union_with_label("model", fitted).withColumn(
        "residual", col("stars") - col("fitted")
    )


def review_length_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear, quadratic, cubic and square-root regressions of review stars on word count."""
    reviews = RawTables(spark, data_dir).read_texts("review_train")
    return regress_stars_on_length(reviews.withColumn("words", words("text")))


def review_length_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual plot data for each length model, with the review count at each point."""
    reviews = RawTables(spark, data_dir).read_texts("review_train")
    counts = checkpoint(
        _count_by_length_and_stars(reviews.withColumn("words", words("text")))
    )
    fitted = {
        model: counts.withColumn("fitted", fit.prediction())
        for model, fit in _fit_length_models(counts).items()
    }
    return union_with_label("model", fitted).withColumn(
        "residual", col("stars") - col("fitted")
    )
