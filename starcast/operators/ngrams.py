"""N-gram extraction and counting. Documents must have their tokens in the array column ``words``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from starcast.functions.missing import all_of
from starcast.functions.text import sliding_windows
from starcast.operators.joins import join_dimension


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is a stop word."""
    return join_dimension(df, stop_words.select("word"), "word", "left_anti")


def _flag_listed_words(
    windows: DataFrame, word_cols: Sequence[str], word_list: DataFrame, suffix: str
) -> DataFrame:
    """Add a ``<word_col>_<suffix>`` flag per word column: true if the word is in ``word_list``, otherwise null."""
    lookup = word_list.select("word").distinct().withColumn("is_listed", lit(True))
    for word_col in word_cols:
        windows = join_dimension(
            windows, lookup.toDF(word_col, f"{word_col}_{suffix}"), word_col
        )
    return windows


def extract_ngrams(
    documents: DataFrame,
    sizes: Sequence[int],
    stop_words: DataFrame | None = None,
    required_words: DataFrame | None = None,
) -> DataFrame:
    """Return one row per n-gram occurrence of each size, with ``n_words``, ``term`` and the other document columns.

    N-grams are built first and then dropped if they contain a stop word or lack a required word, so none spans a
    removed word. All sizes are extracted in a single pass.
    """
    passthrough_cols = [name for name in documents.columns if name != "words"]
    word_cols = [f"w{position}" for position in range(1, max(sizes) + 1)]
    windows = documents.select(
        *passthrough_cols, inline(sliding_windows("words", len(word_cols)))
    )
    if stop_words is not None:
        windows = _flag_listed_words(windows, word_cols, stop_words, "stop").where(
            isnull("w1_stop")
        )
    if required_words is not None:
        windows = _flag_listed_words(windows, word_cols, required_words, "required")
    terms = []
    for size in sizes:
        ngram_cols = word_cols[:size]
        conditions = [isnotnull(ngram_cols[-1])]
        if stop_words is not None:
            conditions += [isnull(f"{word_col}_stop") for word_col in ngram_cols]
        if required_words is not None:
            conditions.append(
                coalesce(
                    *[f"{word_col}_required" for word_col in ngram_cols]
                ).isNotNull()
            )
        terms.append(when(all_of(conditions), concat_ws(" ", *ngram_cols)))
    ngrams = windows.select(
        *passthrough_cols, posexplode(array(*terms)).alias("size_no", "term")
    ).where(isnotnull("term"))
    return ngrams.select(
        *passthrough_cols, get(lit(list(sizes)), "size_no").alias("n_words"), "term"
    )


def term_counts(
    documents: DataFrame,
    sizes: Sequence[int],
    stop_words: DataFrame | None = None,
    required_words: DataFrame | None = None,
) -> DataFrame:
    """Return the count ``n`` of each n-gram from ``extract_ngrams``, grouped by the other document columns."""
    occurrences = extract_ngrams(documents, sizes, stop_words, required_words)
    return occurrences.groupBy(*occurrences.columns).agg(count("*").alias("n"))
