"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from starcast.llm.hashing import rolling_hashes

# Each sequence uses a different sentinel for marked tokens, so they never match again.
MARKED_IN_ITEM, MARKED_IN_DOCUMENT = 0, 1


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until no match of at least ``min_match`` tokens remains.

    Both inputs are token hashes. Ties are broken by earliest position in the item, then in the document. The longest
    match length is found from hashes alone, without enumerating matches, so repetitive texts cost no more than others.
    """
    item, document, tiles, length = item.copy(), document.copy(), [], len(item) + 1
    while length := _longest_match_length(item, document, min_match, length - 1):
        item_hashes = rolling_hashes(item, length)
        doc_hashes = rolling_hashes(document, length)
        positions_by_hash = defaultdict(deque)
        for position in np.flatnonzero(_isin(doc_hashes, item_hashes)).tolist():
            positions_by_hash[doc_hashes[position]].append(position)
        for item_start, item_hash in enumerate(item_hashes):
            item_window = item[item_start : item_start + length]
            candidates = positions_by_hash.get(item_hash)
            while candidates and item_window[0] != MARKED_IN_ITEM:
                doc_window = document[
                    (doc_start := candidates.popleft()) : doc_start + length
                ]
                if (item_window == doc_window).all():
                    item_window[:], doc_window[:] = MARKED_IN_ITEM, MARKED_IN_DOCUMENT
                    tiles.append(Tile(item_start, doc_start, length))
    return tiles


def _longest_match_length(
    item: np.ndarray, document: np.ndarray, min_length: int, max_length: int
) -> int:
    """Return the largest length in ``[min_length, max_length]`` at which the sequences share a rolling hash, or 0."""

    def has_no_match(length: int) -> bool:
        return not _isin(
            rolling_hashes(document, length), rolling_hashes(item, length)
        ).any()

    if min(
        max_length, np.count_nonzero(item != MARKED_IN_ITEM)
    ) < min_length or has_no_match(min_length):
        return 0
    return (
        min_length
        + bisect_left(range(min_length + 1, max_length), True, key=has_no_match)
        if has_no_match(max_length)
        else max_length
    )


def _isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )
