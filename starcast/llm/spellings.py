"""Vocabulary of the words and character trigrams in trusted texts, hashed into a single fixed-size table.

Texts are hashed into two folds, and each text is checked against the other fold's vocabulary. This prevents label
leakage: a trusted text is never checked against itself, so it has no advantage over an equally good unlabelled text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from starcast.llm.corpus import iter_text_chunks
from starcast.llm.hashing import rolling_hashes, hash_words
from starcast.runtime import materialise

BUCKET_BITS = 22
# A bucket is in-vocabulary above this multiple of the mean count, so the table cannot saturate as the corpus grows.
KNOWN_SPELLING_RATIO = 4
OOV_FEATURES = ("unknown word", "unknown run of letters")


def assign_fold(texts: DataFrame) -> DataFrame:
    return texts.withColumn("half", pmod(xxhash64("text"), lit(2)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the distinct words, plus each token's text index and dictionary code."""
    tokens = pc.utf8_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
        words.indices.to_numpy(),
    )


def build_spelling_vocabulary(trusted: DataFrame) -> np.ndarray:
    """Return a boolean array of shape (folds, buckets) that flags the in-vocabulary buckets of each fold."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for fold in range(2):
                words, _, codes = split_words(
                    chunk["text"].filter(pc.equal(chunk["half"], fold))
                )
                word_buckets, trigram_buckets, word_indices = _hash_to_buckets(words)
                buckets, inverse = np.unique(
                    np.append(word_buckets, trigram_buckets), return_inverse=True
                )
                word_counts = np.bincount(codes, minlength=len(words))
                counts = np.bincount(
                    inverse, np.append(word_counts, word_counts[word_indices])
                ).astype(np.int64)
                yield pa.record_batch(
                    {"bucket": buckets + (fold << BUCKET_BITS), "n": counts}
                )

    partial_counts = assign_fold(trusted.select("text")).mapInArrow(
        count_buckets, "bucket bigint, n bigint"
    )
    totals = materialise(partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")))
    vocabulary = np.zeros(2 << BUCKET_BITS, bool)
    mean_count = totals.agg(zeroifnull(F.sum("n"))).first()[0] / len(vocabulary)
    vocabulary[
        totals.where(col("n") > KNOWN_SPELLING_RATIO * mean_count)
        .select("bucket")
        .toArrow()["bucket"]
        .to_numpy()
    ] = True
    return vocabulary.reshape(2, -1)


def flag_oov_words(
    words: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an out-of-vocabulary mask of shape (folds, words) for each of the ``OOV_FEATURES``."""
    word_buckets, trigram_buckets, word_indices = _hash_to_buckets(words)
    has_oov_trigram = [
        np.bincount(word_indices[~is_known[trigram_buckets]], minlength=len(words)) > 0
        for is_known in vocabulary
    ]
    return ~vocabulary[:, word_buckets], np.array(has_oov_trigram)


def _hash_to_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the lowercased letters of each word. Return word buckets, trigram buckets and each trigram's word index."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "").to_pylist()
    word_indices = np.arange(len(letters)).repeat(
        np.fromiter(map(len, letters), np.intp)
    )
    trigram_hashes = rolling_hashes(
        np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32).astype(
            np.uint64
        ),
        3,
    )
    within_word = word_indices[:-2] == word_indices[2:]
    hash_arrays = hash_words(map(str.encode, letters)), trigram_hashes[within_word]
    return (
        *((hashes >> 64 - BUCKET_BITS).astype(np.intp) for hashes in hash_arrays),
        word_indices[2:][within_word],
    )
