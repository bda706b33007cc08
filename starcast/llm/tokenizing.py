"""Encode texts as token ids using a Hugging Face ``tokenizers`` file.

The library spends most of its time re-encoding repeated words. To avoid this, texts are split into fragments where the
pre-tokenizer always splits, and each worker tokenizes only uncached fragments. The resulting ids are identical.
"""

import json
import os
import re
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 40 << 20
CACHE_SCHEMA = pa.schema({"fragment": pa.string(), "ids": pa.list_(pa.uint32())})
ENCODE_BATCH_SIZE = 64

# Pre-tokenizer pattern and normalizers used by tokenizers that lowercase text and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

OTHER, LETTER, MARK, SPACE, NEWLINE, RARE_SPACE = range(6)
# Letters up to Cyrillic are stable across Unicode versions, and the ideographic space is the last whitespace character.
LAST_LETTER, LAST_SPACE = chr(0x4FF), chr(0x3000)


def _classify_char(character: str) -> int:
    if character.isspace():
        return {" ": SPACE, "\n": NEWLINE}.get(character, RARE_SPACE)
    if character <= LAST_LETTER and character.lower().isalpha():
        return LETTER
    return MARK if character in '!"#$%&()*,-./:;?' else OTHER


CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(ord(LAST_SPACE) + 2)],
    np.uint8,
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id``. Broadcast it to reuse its cache across tasks."""

    def __init__(self, path: str, end_id: int = 0):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = Tokenizer.from_str(self.definition)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self.by_fragments = _supports_fragment_splitting(json.loads(tokenizer.to_str()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self.by_fragments:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array([*encoding.ids, self.end_id], ID_TYPE)
                for encoding in encodings
            ]
        fragments, fragment_ends = _split_fragments(texts)
        ids = self._memory.ids_of(fragments)
        id_ends = ids.offsets.to_numpy()[fragment_ends]
        return np.split(
            np.insert(ids.values.to_numpy(), id_ends, self.end_id),
            id_ends[:-1] + np.arange(1, len(texts)),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> "_FragmentMemory":
        return _FragmentMemory(self._tokenizer)


class _FragmentMemory:
    """Cache of token ids by fragment, stored as a compact Arrow table. Cleared when it exceeds ``REMEMBERED_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.known = CACHE_SCHEMA.empty_table()
        letters = "".join(map(chr, np.flatnonzero(CHAR_CLASSES == LETTER)))
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.plain_word = re.compile(f" ?[{letters}]+")
        self.spellings = {
            ord(character): "".join(
                part
                for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalize(character)
                )
            )
            for character in f" {letters}"
        }

    def ids_of(self, fragments: pa.Array) -> pa.Array:
        if self.known.nbytes > REMEMBERED_BYTES:
            self.known = CACHE_SCHEMA.empty_table()
        dict_encoded = fragments.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        positions = pc.index_in(self.known["fragment"], distinct)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        uncached = distinct.take(miss_indices)
        new_entries = pa.table(
            [
                uncached,
                list(map(self._tokenize, uncached.to_numpy(zero_copy_only=False))),
            ],
            schema=CACHE_SCHEMA,
        )
        ids = pa.concat_arrays(
            [
                *self.known["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        self.known = pa.concat_tables([self.known, new_entries])
        return ids.take(
            np.argsort(np.append(hit_indices, miss_indices)).take(dict_encoded.indices)
        )

    def _tokenize(self, fragment: str) -> list[int]:
        """Tokenize a fragment. Plain words normalize per character and never split, so they skip the pre-tokenizer."""
        if self.plain_word.fullmatch(fragment):
            return [
                token.id
                for token in self.model.tokenize(fragment.translate(self.spellings))
            ]
        return self.tokenizer.encode(fragment, add_special_tokens=False).ids


def _find_fragment_boundaries(text: str) -> np.ndarray:
    """Return a boolean mask of the characters that start a fragment.

    Fragments start at whitespace after a word, at punctuation after a letter, and at a letter after a single newline.
    """
    char_classes = CHAR_CLASSES.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    before = char_classes[:-1]
    after = char_classes[1:]
    is_boundary = np.zeros(len(char_classes), bool)
    is_boundary[1:] = (before < SPACE) & ((after == SPACE) | (after == NEWLINE)) | (
        before == LETTER
    ) & (after == MARK)
    is_boundary[1:] |= is_boundary[:-1] & (before == NEWLINE) & (after == LETTER)
    return is_boundary


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all texts in order, and the cumulative fragment count at the end of each text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    text_ends = np.cumsum([len(text) for text in encoded])
    is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1][is_char_start] = np.concatenate(
        [
            _find_fragment_boundaries(b"".join(batch).decode())
            for batch in batched(encoded, ENCODE_BATCH_SIZE)
        ]
    )
    is_boundary[0] = is_boundary[text_ends] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_ends)


def _supports_fragment_splitting(definition: dict) -> bool:
    """Return whether no token can span a fragment boundary. Other tokenizers must encode whole texts."""
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    supported_configs = [
        (None, byte_level),
        (
            {"type": "Sequence", "normalizers": WORD_NORMALISERS},
            {
                "type": "Sequence",
                "pretokenizers": [word_split, byte_level | {"use_regex": False}],
            },
        ),
    ]
    is_supported = (
        definition["normalizer"],
        definition["pre_tokenizer"],
    ) in supported_configs
    return is_supported and not any(
        map(_spans_fragment_boundary, definition["added_tokens"])
    )


def _spans_fragment_boundary(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        is_context_sensitive
        or len(added_token["content"].split()) != 1
        or _find_fragment_boundaries("a" + added_token["content"]).any()
    )
