"""Tests for the encoder against the ``tokenizers`` library, and round-trip tests for the token store."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starcast.llm import tokenizing
from starcast.llm.jobs import PACKING_TOKENIZER, STORE_TOKENIZER
from starcast.llm.token_store import TokenStore, write_token_store
from starcast.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.conftest import get_expected_documents, make_random_text
from tests.support.comparing import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!-|<1éİΣßx\u0301\u00a0\u0085\x1c\u3000日🙂",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    encoder = TextEncoder(resolve_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    edge_case_strategy = strategies.lists(
        strategies.sampled_from(EDGE_CASE_FRAGMENTS), min_size=20
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(edge_case_strategy | strategies.text(), min_size=1))
    def assert_matches_reference(texts):
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
        ] == expected

    assert encoder.by_fragments
    assert_matches_reference()


def test_other_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(STORE_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(tokenizer_config))
    (token_ids,) = TextEncoder(str(path)).encode(pa.array(["one, two.\nThree"]))
    assert [token_ids.tolist()] == reference_token_ids(str(path), ["one, two.\nThree"])


@pytest.fixture(scope="module")
def corpus(odd_rows):
    return odd_rows + [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(600)]


@pytest.fixture(scope="module")
def folder(documents, corpus, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(
        documents(corpus),
        str(store_dir),
        TextEncoder(resolve_tokenizer_path(STORE_TOKENIZER)),
        8192,
    )
    return store_dir


def test_round_trip_preserves_tokens_and_offsets(spark, folder, corpus):
    texts = get_expected_documents(corpus)
    token_ids = reference_token_ids(
        resolve_tokenizer_path(STORE_TOKENIZER), texts.values()
    )
    offsets = np.cumsum([0, *map(len, token_ids)])
    expected = [
        (*id_and_offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for *id_and_offset, doc_tokens in zip(texts, offsets, token_ids)
    ]
    store = TokenStore(spark, str(folder))
    assert rows(store.read()) == expected
    assert rows(store.read(store.index().where("doc_id = 7"))) == [expected[8]]


def test_shards_are_standard_zstd_in_doc_id_order_and_dictionary_improves_compression(
    spark, folder, corpus
):
    store = TokenStore(spark, str(folder))
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    compressed = b"".join(
        path.read_bytes() for path in sorted(folder.glob("shards/*.zst"))
    )
    token_ids = reference_token_ids(
        resolve_tokenizer_path(STORE_TOKENIZER), get_expected_documents(corpus).values()
    )
    assert (
        decompressor.stream_reader(compressed, read_across_frames=True).read()
        == np.concatenate(token_ids).astype("<u2").tobytes()
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(doc_tokens, "<u2").tobytes()))
        for doc_tokens in token_ids[1:601]
    )
    assert (
        sum(
            row.n_bytes
            for row in store.index().where("doc_id BETWEEN 0 AND 599").collect()
        )
        < 0.9 * size_without_dictionary
    )


def test_rejects_dictionary_mismatch_and_incomplete_store(spark, documents, tmp_path):
    store = write_token_store(
        documents([(1, "one")]),
        str(tmp_path),
        TextEncoder(resolve_tokenizer_path(STORE_TOKENIZER)),
    )
    shard_path = tmp_path / store.index().first().file
    shard_path.write_bytes(
        bytes(40) + shard_path.read_bytes()[40:]
    )  # Deliberately corrupt the shard header.
    with pytest.raises(PythonException, match="another dictionary"):
        store.read().collect()
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path / "index"))


def test_empty_input(documents, tmp_path):
    encoder = TextEncoder(resolve_tokenizer_path(STORE_TOKENIZER))
    assert write_token_store(documents([]), str(tmp_path), encoder).read().isEmpty()
