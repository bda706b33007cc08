"""Tests for substring deduplication against a brute-force reference that tracks all n-grams in earlier documents."""

import random

import duckdb
import numpy as np
import pytest

from starcast.llm.corpus import select_texts
from starcast.llm.jobs import repeated_passage_removal
from starcast.llm.kmer_edges import FAN_OUT, Relay, find_duplicate_edges
from starcast.llm.kmer_walks import MAX_WALK_EDGES, merge_edges_into_walks
from starcast.llm.substring_dedup import (
    split_walks_into_visits,
    remove_repeated_passages,
)
from starcast.runtime import create_local_df
from starcast.statements import load_sql_statements
from tests.llm.conftest import get_expected_documents, make_random_text
from tests.support.comparing import assert_tables_equal, rows


def brute_force_dedup(corpus: list[tuple], window: int) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text in get_expected_documents(corpus).items():
        words = text.encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        expected[doc_id] = (
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
            len(words),
            removed_positions,
        )
    return expected


def collect_results(cleaned_df) -> dict[int, tuple]:
    result = {}
    for row in cleaned_df.collect():
        removed_positions = {
            position for span in row.removed_spans for position in range(*span)
        }
        assert row.doc_id not in result and row.n_removed == len(removed_positions)
        result[row.doc_id] = row.text.encode().split(), row.n_words, removed_positions
    return result


def test_matches_brute_force_on_edge_cases_duplicates_and_cycles(documents, odd_rows):
    passage = make_random_text(1, 60)
    long_text = make_random_text(1006, 30_000)
    corpus = odd_rows + [
        (5, f"{make_random_text(2, 9)} {passage}"),
        (3, f"{passage}\n{make_random_text(3, 20)} {passage}"),
        (7, passage.replace(" ", "\t\n")),
        (8, passage.upper()),
        (9, " ".join(passage.split()[:12])),
        (10, "la " * 500),
        (11, "la " * 13 + "end"),
        (2000, long_text.replace(" mi ", " changed ")),
        *[(100 + copy, make_random_text(4, 25)) for copy in range(40)],
    ]
    assert collect_results(
        remove_repeated_passages(documents(corpus))
    ) == brute_force_dedup(corpus, 13)


@pytest.mark.parametrize("hash_bits", [0, 4])
def test_hash_collisions_do_not_affect_results(documents, hash_bits):
    rng = random.Random(hash_bits)
    corpus = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    assert collect_results(
        remove_repeated_passages(documents(corpus), 4, hash_bits)
    ) == brute_force_dedup(corpus, 4)


def test_preserves_whitespace_in_remaining_text(documents):
    cleaned_df = remove_repeated_passages(
        documents([(1, "a b c"), (2, " Title\n\na b c\tand  more\n")]), 3
    )
    assert rows(cleaned_df.select("text", "removed_spans")) == [
        (" Title\n\nand  more\n", [[1, 4]]),
        ("a b c", []),
    ]


def test_paths_end_exactly_where_the_graph_branches(documents):
    texts_df = select_texts(
        documents([(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "x c d e y")])
    )
    visits_df = split_walks_into_visits(
        merge_edges_into_walks(find_duplicate_edges(texts_df, 2, Relay(8, 1)))
    ).select("doc_id", "start", "n_edges")
    assert rows(visits_df) == [
        (1, 0, 2),
        (1, 2, 2),
        (1, 4, 2),
        (2, 0, 2),
        (2, 2, 2),
        (2, 4, 2),
        (3, 1, 2),
    ]


@pytest.mark.parametrize("relay", [Relay(8, 1), Relay(2, 3)])
def test_duplicates_reference_first_occurrence_regardless_of_hop_count(
    documents, relay
):
    rng = random.Random(3)
    first_occurrences = {}
    expected = []
    corpus = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 30))))
        for doc_id in range(80)
    ]
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in corpus):
        for start in range(len(words) - 3):
            if (
                first := first_occurrences.setdefault(
                    tuple(words[start : start + 4]), (doc_id, start)
                )
            ) != (doc_id, start):
                expected.append((doc_id, start, *first))
    assert (
        rows(find_duplicate_edges(select_texts(documents(corpus)), 4, relay))
        == expected
    )


@pytest.mark.parametrize("n_chunks", [100, 12_000, 250_000, 25_000_000])
def test_shuffle_output_per_chunk_does_not_grow_with_corpus_size(n_chunks):
    positions = np.arange(500_000)
    relay = Relay.for_chunks(n_chunks)
    edges = np.stack(
        [
            np.random.default_rng(0).integers(2**62, size=len(positions)),
            *np.divmod(positions, 400),
        ]
    )
    shuffle_records = relay.pass_on(edges, relay.n_stations - 1, 0)
    assert (
        n_chunks <= relay.n_stations < 1.1 * n_chunks
        and max(shuffle_records["station"].to_pylist()) < relay.n_stations
    )
    assert len(shuffle_records) <= FAN_OUT + 1 and shuffle_records.nbytes < 10 * len(
        positions
    )


def test_merges_edges_until_gap_source_change_or_segment_boundary(spark):
    walks = [(2, 0, 1, 7, 3), (2, 3, 0, 10, 1), (2, 4, 1, 11, 2), (2, 6, 1, 11, 1)]
    walks += [
        (3, 5, 1, MAX_WALK_EDGES - 2, 2),
        (3, 7, 1, MAX_WALK_EDGES, MAX_WALK_EDGES),
        (3, 7 + MAX_WALK_EDGES, 1, 2 * MAX_WALK_EDGES, 4),
    ]
    edges = [
        (doc_id, start + i, source_id, source_start + i)
        for doc_id, start, source_id, source_start, n_edges in walks
        for i in range(n_edges)
    ]
    schema = "doc_id bigint, start bigint, source_id bigint, source_start bigint"
    assert rows(merge_edges_into_walks(create_local_df(spark, edges, schema))) == walks


def test_empty_input(documents):
    assert remove_repeated_passages(documents([])).isEmpty()


def test_job_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            load_sql_statements()["repeated_passage_removal"]
        ).to_arrow_table()
    assert_tables_equal(
        repeated_passage_removal(spark, str(data_dir)).toArrow(), expected
    )
