"""Tests comparing string tiling with brute-force search, and the seed join with all-pairs tiling."""

import random
import re
import time

import numpy as np
import pytest

from starcast.llm.decontamination import find_benchmark_overlaps
from starcast.llm.hashing import hash_words
from starcast.llm.string_tiling import greedy_string_tiling
from starcast.runtime import create_local_df
from tests.llm.conftest import get_expected_documents, make_random_text


def hash_text_words(text: str) -> np.ndarray:
    return hash_words(word.encode() for word in re.findall(r"\w+", text.lower()))


def brute_force_tiles(item: list, document: list, min_match: int) -> list[tuple]:
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(document) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == document[doc_start : doc_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        document[doc_start : doc_start + length],
                    ) = ("?" * length, "!" * length)
                    tiles.append((item_start, doc_start, length))
    return tiles


@pytest.fixture
def benchmark(spark):
    return lambda items: create_local_df(
        spark, [(*item, 0) for item in items], "item_id bigint, text string, doc_id int"
    )


def test_running_karp_rabin_matches_brute_force_tiling():
    rng = random.Random(0)
    for _ in range(300):
        item, document = (
            rng.choices("abc", k=rng.randint(0, size)) for size in (25, 50)
        )
        min_match = rng.randint(1, 4)
        tiles = greedy_string_tiling(
            hash_text_words(" ".join(item)),
            hash_text_words(" ".join(document)),
            min_match,
        )
        assert tiles == brute_force_tiles(item, document, min_match)


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(
    documents, benchmark, odd_rows
):
    parts = [make_random_text(seed, 6) for seed in range(4)]
    item = " ".join(parts)
    corpus = odd_rows + [
        (1, f"{make_random_text(10, 5000)} {item}"),
        (2, " and then ".join(reversed(parts))),
        (3, item.upper().replace(" ", "!! ")),
        (4, f"{parts[0]} filler {parts[3]}"),
        (5, f"{parts[1]}, " * 20),
    ]
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "One"),
        (None, make_random_text(1004, 30)),
    ]
    overlaps = find_benchmark_overlaps(documents(corpus), benchmark(items)).collect()
    assert sorted(
        (row.item_id, row.doc_id, row.coverage, len(row.tiles)) for row in overlaps
    ) == [
        (item_id, *overlap)
        for item_id in (1, 2)
        for overlap in [(1, 1.0, 1), (2, 1.0, 4), (3, 1.0, 1), (4, 0.5, 2)]
    ] + [
        (5, 1008, 1.0, 1)
    ]


def test_detects_short_and_cjk_items_but_ignores_common_phrases(documents, benchmark):
    items = [
        (1, "Capital of Peru?"),
        (2, "中国的首都是哪一个城市？请回答。"),
        (3, "At the end of the day who won"),
        (4, "Why not?"),
    ]
    corpus = [
        (1, "Our quiz began: capital of Peru? Nobody knew."),
        (2, "今天的问题中国的首都是哪一个城市？请回答谢谢"),
        (3, "We met at the end of March."),
        (4, "So at the end of the day, who won it?"),
        (5, "Peru has a capital of its own, and why not?"),
        (6, "WHY NOT"),
        (7, "中国的首都很大"),
    ]
    overlaps = find_benchmark_overlaps(documents(corpus), benchmark(items)).collect()
    assert sorted((row.doc_id, row.item_id) for row in overlaps) == [
        (1, 1),
        (2, 2),
        (4, 3),
        (6, 4),
    ]


def test_tiling_is_fast_on_repetitive_text():
    item = hash_text_words("a a a a a b " * 40)
    document = hash_text_words("a a a a c " * 4000)
    start_time = time.process_time()
    assert [tile.length for tile in greedy_string_tiling(item, document, 4)] == [4] * 40
    assert time.process_time() - start_time < 1


def test_pruning_frequent_seeds_preserves_all_matches(documents, benchmark):
    rng = random.Random(1)
    corpus, items = (
        [
            (row_id, "a b a " + " ".join(rng.choices("abcde", k=rng.randint(0, size))))
            for row_id in range(count)
        ]
        for count, size in ((80, 40), (30, 16))
    )
    coverages = {
        (doc_id, item_id): sum(
            tile.length
            for tile in greedy_string_tiling(
                hash_text_words(item), hash_text_words(text), 3
            )
        )
        / len(item.split())
        for doc_id, text in get_expected_documents(corpus).items()
        for item_id, item in items
    }
    overlaps = find_benchmark_overlaps(
        documents(corpus), benchmark(items), 3, 0.6, min_tokens=3
    ).collect()
    expected = {
        pair: coverage for pair, coverage in coverages.items() if coverage >= 0.6
    }
    assert {(row.doc_id, row.item_id): row.coverage for row in overlaps} == expected
    assert 0 < len(overlaps) == len(expected) < len(coverages)


@pytest.mark.parametrize(
    ("corpus", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_overlaps(
    documents, benchmark, corpus, items
):
    assert find_benchmark_overlaps(documents(corpus), benchmark(items)).isEmpty()
