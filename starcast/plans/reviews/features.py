"""Feature engineering for the review classifier. Transforms are fitted on training reviews and applied to all reviews."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, lit

from starcast.functions.ratings import VOTE_COLUMNS
from starcast.models.review_features import (
    ReviewEncoder,
    collect_sentiment_stems,
    digest,
)
from starcast.operators.tabulation import union_with_label
from starcast.operators.users import user_deviations, with_deviation_z
from starcast.runtime import checkpoint, run_concurrently
from starcast.sources.outputs import OutputFolder
from starcast.sources.tables import RawTables

SUMMARY_INPUT_COLUMNS = ("row_id", "business_id", *VOTE_COLUMNS, "text")


class ReviewSummaries:
    """Review tables preprocessed into the fields the models need. Training reviews are tokenised only once."""

    def __init__(self, spark: SparkSession, data_dir: str, carried: Sequence[str] = ()):
        self.tables = RawTables(spark, data_dir)
        self.kept_stems = collect_sentiment_stems(self.tables.read("sentiment_lexicon"))
        self._columns = [*SUMMARY_INPUT_COLUMNS, *carried]

    def of(self, source: str) -> DataFrame:
        """Return the summaries of one review table. The result is not cached, so it is recomputed on every use."""
        columns = [*self._columns, "stars"] if source == "train" else self._columns
        return digest(
            self.tables.read_texts(f"review_{source}").select(*columns), self.kept_stems
        )

    @cached_property
    def train(self) -> DataFrame:
        return checkpoint(self.of("train"))

    @property
    def both(self) -> DataFrame:
        return union_with_label(
            "source", {"train": self.train, "test": self.of("test")}
        )


def review_model_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write feature vectors from term counts, vote flags, standardised length and author deviation."""
    summaries = ReviewSummaries(spark, data_dir, ["user_id"])
    outputs = OutputFolder(spark, out_dir)
    users, reviews, businesses = map(
        summaries.tables.read, ("reviewers", "review_train", "business_train")
    )
    encoder, deviations = run_concurrently(
        spark,
        lambda: ReviewEncoder.fit(summaries.train),
        lambda: outputs.write_table(
            "author_deviations", user_deviations(users, reviews, businesses)
        ),
    )
    features = encoder.encode(
        with_deviation_z(summaries.both, reviews, deviations)
    ).select(
        "source",
        "row_id",
        "n_tokens",
        aggregate("term_counts.values", lit(0.0), lambda total, n: total + n)
        .cast("bigint")
        .alias("term_total"),
        "cool_flag",
        "useful_flag",
        "length_z",
        "deviation_z",
        "features",
    )
    return outputs.write_table("review_features", features).drop("features")
