"""Document stemming and vocabulary building. A term is a stemmed unigram or a space-separated stemmed bigram."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from starcast.functions.stemming import stem_text, stems
from starcast.functions.text import split_terms, tokens
from starcast.operators.joins import join_dimension
from starcast.operators.sentiment import filter_polar_entries
from starcast.runtime import create_local_df, broadcast_state, materialise


@dataclass(frozen=True)
class PruningThresholds:
    """Inclusive term count and document frequency thresholds for pruning a vocabulary."""

    min_count: int = 15
    min_document_share: float = 0.001
    max_document_share: float = 0.6

    def keeps(self, n_documents: int) -> Column:
        """Return a predicate for terms within the thresholds. Shares are converted to exact integer counts."""
        min_doc_count = math.ceil(Fraction(str(self.min_document_share)) * n_documents)
        max_doc_count = math.floor(Fraction(str(self.max_document_share)) * n_documents)
        return (col("term_count") >= self.min_count) & col("doc_count").between(
            min_doc_count, max_doc_count
        )


def build_stem_table(documents: DataFrame) -> DataFrame:
    """Build a ``word`` to ``stem`` lookup table from the distinct tokens in the ``text`` column."""
    distinct_words = documents.select(explode(tokens("text")).alias("word")).distinct()
    return distinct_words.withColumn("stem", stems(array("word"))[0])


def apply_stem_table(
    documents: DataFrame, key: str, stem_table: DataFrame
) -> DataFrame:
    """Compute each document's ``stems`` using a ``word`` to ``stem`` lookup table. Unmatched tokens are unchanged."""
    exploded_tokens = documents.select(
        key, posexplode_outer(tokens("text")).alias("position", "word")
    )
    indexed_stem = when(
        isnotnull("word"), struct("position", coalesce("stem", "word").alias("stem"))
    )
    ordered_stems = sort_array(collect_list(indexed_stem)).getField("stem")
    return (
        join_dimension(exploded_tokens, stem_table, "word")
        .groupBy(key)
        .agg(ordered_stems.alias("stems"))
    )


def extract_lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """Convert polar lexicon entries to terms with ``n_words`` and ``n_entries``, using at most the first two stems."""
    entries = filter_polar_entries(lexicon).select(
        F.slice(stem_text("word")["stems"], 1, 2).alias("stems")
    )
    terms = entries.select(
        array_join("stems", " ").alias("term"), size("stems").alias("n_words")
    )
    return (
        terms.where(col("n_words") > 0)
        .groupBy("term", "n_words")
        .agg(count("*").alias("n_entries"))
    )


def extract_sentiment_stems(lexicon: DataFrame) -> DataFrame:
    """Return the distinct ``stem`` values of single-word polar lexicon entries."""
    return (
        extract_lexicon_terms(lexicon)
        .where(col("n_words") == 1)
        .select(col("term").alias("stem"))
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Compute ``term_count`` and ``doc_count`` for every term in the ``stems`` column.

    Counts are pre-aggregated within each batch, so both need only one shuffle of partial sums by term and no shuffle
    by document.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_indices, terms = split_terms(batch["stems"])
            encoded = terms.dictionary_encode()
            term_indices = encoded.indices.to_numpy()
            counts = np.bincount(term_indices), np.bincount(
                _cells(doc_indices, term_indices)[1]
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", "term_count", "doc_count"]
            )

    partial_counts = documents.select("stems").mapInArrow(
        count_batch_terms, "term string, term_count bigint, doc_count bigint"
    )
    return partial_counts.groupBy("term").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in partial_counts.columns[1:]]
    )


def _cells(
    doc_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document index, term index) pairs in ascending order, with their counts."""
    packed_pairs, counts = np.unique(
        doc_indices << 32 | term_indices, return_counts=True
    )
    return packed_pairs >> 32, packed_pairs.astype(np.int32), counts


def filter_terms_by_stems(vocabulary: DataFrame, allowed_stems: DataFrame) -> DataFrame:
    """Keep vocabulary terms whose first or last stem is in ``allowed_stems``, which must have no duplicates."""
    flagged = vocabulary
    stem_lookup = materialise(
        allowed_stems.select("stem", lit(True).alias("is_wanted"))
    )
    for flag_column, direction in (("_first", 1), ("_last", -1)):
        with_join_key = flagged.withColumn(
            "_stem", substring_index("term", " ", direction)
        )
        flagged = join_dimension(
            with_join_key, stem_lookup.toDF("_stem", flag_column), "_stem"
        )
    return flagged.where(coalesce("_first", "_last").isNotNull()).select(
        *vocabulary.columns
    )


def with_term_counts(documents: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``term_counts``, a sparse vector of each vocabulary term's count in ``stems``."""
    broadcast_vocabulary = broadcast_state(
        documents.sparkSession, pa.array(vocabulary, pa.string())
    )

    @arrow_udf("indices array<int>, values array<double>")
    def term_counts(stem_lists: pa.Array) -> pa.Array:
        doc_indices, terms = split_terms(stem_lists)
        term_indices = (
            pc.index_in(terms, broadcast_vocabulary.value).fill_null(-1).to_numpy()
        )
        doc_indices, term_indices, counts = _cells(
            doc_indices[term_indices >= 0], term_indices[term_indices >= 0]
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(stem_lists) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, items)
            for items in (term_indices, counts.astype(np.float64))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

    return documents.withColumn("term_counts", term_counts("stems"))


def build_document_term_matrix(
    documents: DataFrame, keys: Sequence[str], vocabulary: Sequence[str]
) -> DataFrame:
    """Return the non-zero document-term matrix entries as ``keys``, ``term``, 1-based ``term_no`` and count ``n``."""
    indexed_terms = create_local_df(
        documents.sparkSession, enumerate(vocabulary), "position int, term string"
    )
    entries = inline(arrays_zip("term_counts.indices", "term_counts.values")).alias(
        "position", "n"
    )
    matrix = join_dimension(
        with_term_counts(documents, vocabulary).select(*keys, entries),
        indexed_terms,
        "position",
        "inner",
    )
    return matrix.select(
        *keys, "term", (col("position") + 1).alias("term_no"), col("n").cast("int")
    )
