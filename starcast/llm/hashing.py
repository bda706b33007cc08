"""Word and word n-gram hashing, for use inside executor tasks."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

# Any odd base has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


class WordWindows(NamedTuple):
    """Word n-grams as parallel arrays: the hash, the index of the source text, and the start offset in that text."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``width`` values, in time independent of ``width``."""
    n_windows = len(values) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.cumulative_sum(
        values * np.full(len(values), BASE, np.uint64).cumprod(), include_initial=True
    )
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * np.full(
        n_windows, INVERSE_BASE, np.uint64
    ).cumprod()


def hash_word_windows(texts: list[np.ndarray], width: int) -> WordWindows:
    """Hash every window of ``width`` words within each text. Texts are given as arrays of word hashes."""
    lengths = np.array([len(text) for text in texts])
    window_counts = np.maximum(lengths - width + 1, 0)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    starts = np.arange(len(rows)) - (window_counts.cumsum() - window_counts)[rows]
    return WordWindows(
        rolling_hashes(np.concatenate(texts), width)[
            (lengths.cumsum() - lengths)[rows] + starts
        ],
        rows,
        starts,
    )
