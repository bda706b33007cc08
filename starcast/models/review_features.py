"""Encode reviews as sparse feature vectors of sentiment term counts, followed by vote flags and length."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, sqrt, struct

from starcast.functions.ratings import VOTE_COLUMNS, vote_sign
from starcast.functions.stemming import stem_text
from starcast.operators.encoding import Scaling
from starcast.operators.vocabulary import (
    PruningThresholds,
    count_terms,
    extract_sentiment_stems,
    with_term_counts,
)
from starcast.runtime import collect_parameters, run_concurrently

STANDARD_EXTRAS = ("cool_flag", "length_z")


def collect_sentiment_stems(lexicon_df: DataFrame) -> list[str]:
    """Collect the stems of the lexicon's positive and negative single-word entries, sorted by code point."""
    return sorted(
        row.stem
        for row in collect_parameters(
            extract_sentiment_stems(lexicon_df), "sentiment stems"
        )
    )


def digest(reviews_df: DataFrame, kept_stems: Sequence[str]) -> DataFrame:
    """Replace ``text`` with the model inputs ``n_tokens`` and ``stems`` (filtered to ``kept_stems``, in text order)."""
    stemmed_df = reviews_df.withColumn("_digest", stem_text("text", kept_stems))
    fields = {name: col("_digest")[name] for name in ("n_tokens", "stems")}
    return stemmed_df.withColumns(fields).drop("text", "_digest")


def prune_terms(
    stemmed_df: DataFrame, thresholds: PruningThresholds = PruningThresholds()
) -> DataFrame:
    """Return the terms that meet the pruning thresholds, with their occurrence and document counts."""
    return count_terms(stemmed_df).where(thresholds.keeps(stemmed_df.count()))


def collect_pruned_vocabulary(
    stemmed_df: DataFrame, thresholds: PruningThresholds = PruningThresholds()
) -> list[str]:
    """Collect the terms that remain after pruning, sorted by code point.

    Each term must appear in a fixed fraction of all reviews, so the vocabulary stays bounded as the data grows.
    """
    return sorted(
        row.term
        for row in collect_parameters(
            prune_terms(stemmed_df, thresholds).select("term"), "terms"
        )
    )


@dataclass(frozen=True)
class ReviewEncoder:
    """Encodes reviews using a vocabulary and length scaling fitted on training data."""

    vocabulary: Sequence[str]
    length: Scaling

    @classmethod
    def fit(
        cls, stemmed_df: DataFrame, thresholds: PruningThresholds = PruningThresholds()
    ) -> "ReviewEncoder":
        vocabulary, length_scaling = run_concurrently(
            stemmed_df.sparkSession,
            lambda: collect_pruned_vocabulary(stemmed_df, thresholds),
            lambda: Scaling.fit(stemmed_df, sqrt("n_tokens")),
        )
        return cls(vocabulary, length_scaling)

    def feature_names(self, extras: Sequence[str]) -> list[str]:
        """Return the feature names in vector order. Extras are parenthesised to avoid collisions with terms."""
        return [*self.vocabulary, *[f"({name})" for name in extras]]

    def encode(
        self, stemmed_df: DataFrame, extras: Sequence[str] = STANDARD_EXTRAS
    ) -> DataFrame:
        """Add the vote flags, ``length_z``, sparse ``term_counts``, and ``features`` (term counts, then ``extras``).

        ``extras`` can name any numeric columns. No shuffle is needed, so this also works on streaming DataFrames.
        """
        flag_cols = {f"{vote}_flag": vote_sign(vote) for vote in VOTE_COLUMNS}
        length_cols = {"length_z": self.length.apply(sqrt("n_tokens"))}
        encoded_df = with_term_counts(stemmed_df, self.vocabulary).withColumns(
            flag_cols | length_cols
        )
        extra_indices = array(
            *[lit(len(self.vocabulary) + i) for i in range(len(extras))]
        )
        features = struct(
            concat("term_counts.indices", extra_indices).alias("indices"),
            concat("term_counts.values", array(*extras).cast("array<double>")).alias(
                "values"
            ),
        )
        return encoded_df.withColumn("features", features)
