"""Tests for packing invariants and for histogram-based planning against a best-fit decreasing reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starcast.llm.jobs import PACKING_TOKENIZER
from starcast.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from starcast.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from starcast.runtime import create_local_df, materialise
from tests.llm.conftest import get_expected_documents, make_random_text
from tests.llm.test_tokens import reference_token_ids
from tests.support.comparing import rows


def reference_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(slots) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(10))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 3 + 6 * seed), k=400)
    slots = [
        (
            run.first_sequence + rank // run.per_sequence,
            run.first_offset + rank % run.per_sequence * length,
            length,
        )
        for run in plan_slots(Counter(lengths), 64)
        for rank, length in enumerate([run.length] * (run.end_rank - run.first_rank))
    ]
    assert get_contiguous_loads(slots) == reference_best_fit_loads(lengths, 64)


def test_plan_stays_small_for_large_corpus_and_rejects_oversized_pieces():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )
    with pytest.raises(ValueError):
        plan_slots({65: 1}, 64)


def test_splits_and_packs_edge_case_rows_without_losing_tokens(documents, odd_rows):
    corpus = (
        odd_rows
        + [(n, make_random_text(n, n)) for n in range(60)]
        + [(100 + copy, "much copied") for copy in range(200)]
    )
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = get_expected_documents(corpus)
    packed = pack_pieces(
        materialise(
            split_into_pieces(documents(corpus), TextEncoder(tokenizer_path), 128)
        ),
        128,
    ).collect()
    expected = [
        (
            doc_id,
            start // 128,
            start,
            np.array(token_ids[start : start + 128], "<u4").tobytes(),
        )
        for doc_id, token_ids in zip(
            texts, reference_token_ids(tokenizer_path, texts.values())
        )
        for start in range(0, len(token_ids), 128)
    ]
    assert (
        sorted((row.doc_id, row.piece, row.start, row.ids) for row in packed)
        == expected
    )
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert loads == reference_best_fit_loads([len(row.ids) // 4 for row in packed], 128)


def test_preserves_extra_columns_with_conflicting_names(spark):
    schema = "doc_id bigint, piece int, length bigint, rank string, salt string, offset string"
    pieces_df = create_local_df(
        spark, [(1, 0, 3, "a", None, "old"), (2, 0, 5, "b", "c", "old")], schema
    )
    assert rows(pack_pieces(pieces_df, 8)) == [
        (1, 0, 3, "a", None, 0, 5),
        (2, 0, 5, "b", "c", 0, 0),
    ]


def test_assembled_sequences_preserve_piece_order(spark):
    pieces = [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbBBBB"), (3, 0, 2, b"ccccCCCC")]
    packed_df = pack_pieces(
        create_local_df(
            spark, pieces, "doc_id bigint, piece int, length bigint, ids binary"
        ),
        5,
    )
    ((_, token_bytes, doc_ids, lengths),) = rows(assemble_sequences(packed_df))
    assert token_bytes == b"".join(
        pieces[doc_id - 1][3] for doc_id in doc_ids
    ) and lengths == [2, 2, 1]


def test_empty_input(documents):
    assert pack_pieces(
        split_into_pieces(
            documents([]), TextEncoder(resolve_tokenizer_path(PACKING_TOKENIZER)), 8
        ),
        8,
    ).isEmpty()
