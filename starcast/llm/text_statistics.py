"""Language-agnostic style features that distinguish prose from menus, all-caps text, gibberish and repetition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starcast.llm.corpus import iter_text_chunks
from starcast.llm.hashing import rolling_hashes
from starcast.llm.spellings import (
    OOV_FEATURES,
    split_words,
    flag_oov_words,
    assign_fold,
)

# RE2 patterns for word types. The fraction of a text's words that match each pattern is a feature.
WORD_TYPE_PATTERNS = {
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "only marks": r"^[^\pL\pN]+$",
    "with a digit": r"\pN",
    "with a symbol": r"[#$%&*+<=>@\[\\\]^_{|}~]",
    "ending in several marks": r"[\pP\pS]{2}$",
    "overlong": r"^.{30}",
}
REPETITION_FEATURES = (
    "same as the word before",
    "repeat of the commonest word",
    "repeated trigram",
)
# Each fraction also has a rescaled copy that saturates at this value, so text that is only partly junk is detected too.
SATURATION = 0.25
N_FEATURES = (
    2 * (len(WORD_TYPE_PATTERNS) + len(OOV_FEATURES) + len(REPETITION_FEATURES)) + 2
)


def extract_style_features(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return ``doc_id`` and ``features``, an array of ``N_FEATURES`` values in [0, 1] computed over the full text.

    ``vocabulary`` is the broadcast result of ``build_spelling_vocabulary``. The last two features are an inverse
    length measure and a flag for texts with no words.
    """

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features = _compute_features(
                chunk["text"], chunk["half"].to_numpy(), vocabulary.value
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "features": list(features)}
            )

    return assign_fold(texts).mapInArrow(
        featurise_batches, "doc_id bigint, features array<float>"
    )


def _compute_features(
    texts: pa.Array, folds: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    words, text_indices, codes = split_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    type_masks = [
        np.asarray(pc.match_substring_regex(words, pattern))[codes]
        for pattern in WORD_TYPE_PATTERNS.values()
    ]
    type_masks += [
        is_oov[1 - folds[text_indices], codes]
        for is_oov in flag_oov_words(words, vocabulary)
    ]
    type_counts = [
        np.bincount(text_indices[mask], minlength=len(texts)) for mask in type_masks
    ]
    repetitions = [
        _count_repetitions(text_codes)
        for text_codes in np.split(codes.astype(np.uint64), n_words.cumsum()[:-1])
    ]
    fractions = (
        np.column_stack([*type_counts, repetitions]) / np.maximum(n_words, 1)[:, None]
    )
    length_features = (1 + n_words) ** -0.5, n_words == 0
    return np.column_stack(
        [fractions, np.minimum(fractions / SATURATION, 1), *length_features]
    ).astype(np.float32)


def _count_repetitions(codes: np.ndarray) -> tuple[int, int, int]:
    """Return one count for each of the ``REPETITION_FEATURES``."""
    trigrams = np.sort(rolling_hashes(codes, 3))
    max_word_count = np.unique(codes, return_counts=True)[1].max(initial=1)
    return (
        np.count_nonzero(codes[1:] == codes[:-1]),
        max_word_count - 1,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    )
