"""Text cleaning, tokenization and n-gram extraction."""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    when,
    zip_with,
)

from starcast.functions.arrays import decode_binary_array, distinct_rows

# Possessive quantifiers prevent recursion in the JVM regex engine, regardless of word length.
WORD_PATTERN = r"[\p{L}\p{N}]++"
TOKEN_PATTERN = rf"{WORD_PATTERN}(?:'{WORD_PATTERN})*+"

# Common characters that Python and the JVM treat identically across Unicode versions. Lower-casing each must preserve
# its byte length and be context-independent, which excludes the dotted I and the Greek capitals.
FAST_PATH_RANGES = (
    (0x0080, 0x012F),
    (0x0131, 0x0233),
    (0x0300, 0x036F),
    (0x03AC, 0x03CE),
    (0x0400, 0x045F),
    (0x1EA0, 0x1EF9),
    (0x2000, 0x206F),
    (0x20A0, 0x20BF),
    (0x2600, 0x2767),
    (0x3000, 0x3003),
    (0x3041, 0x3096),
    (0x30A1, 0x30FC),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
    (0xFE00, 0xFE0F),
    (0x1F300, 0x1FAFF),
)
FAST_PATH_CHAR_CLASS = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in FAST_PATH_RANGES
)
FAST_PATH_TEXT_PATTERN = (
    rf"\A(?>\p{{ASCII}}*)(?>[{FAST_PATH_CHAR_CLASS}]\p{{ASCII}}*)*+\z"
)

# A token's prefix is read as a single 32-bit integer.
PREFIX_BYTES = 4


def replace_line_breaks(text: Column | str, newline: str = "") -> Column:
    """Replace every CR and LF with ``newline``."""
    return replace(replace(text, lit("\r"), lit(newline)), lit("\n"), lit(newline))


def clean_text(text: Column | str, newline: str = "") -> Column:
    """Remove line breaks and collapse each run of spaces and ASCII punctuation into a single space.

    By default, words on either side of a line break are concatenated; pass ``newline=" "`` to keep them separate.
    """
    return regexp_replace(replace_line_breaks(text, newline), r"[\p{Punct} ]++", " ")


def _extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Extract lower-case words for the exploratory jobs, removing line breaks and splitting on apostrophes."""
    return _extract_lowercase_matches(replace_line_breaks(text), WORD_PATTERN)


def tokens(text: Column | str) -> Column:
    """Extract lower-case tokens for the models. ``don't`` is one token, and null text gives an empty array."""
    return _extract_lowercase_matches(text, TOKEN_PATTERN)


def prepare_for_tokenization(text: Column | str) -> Column:
    """Preprocess text so that ``split_tokens`` returns the same result as ``tokens``.

    Only text with characters outside ASCII and ``FAST_PATH_RANGES`` needs the slower regex tokenizer.
    """
    has_non_ascii = (octet_length(text) > length(text)) | ~is_valid_utf8(text)
    pretokenized = when(
        has_non_ascii & ~rlike(text, lit(FAST_PATH_TEXT_PATTERN)),
        array_join(tokens(text), " "),
    )
    return concat(coalesce(pretokenized, text, lit("")), lit(" "))


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize a batch of texts from ``prepare_for_tokenization``, each of which ends in a space."""
    return TokenSpans.of(texts).lists()


class TokenSpans(NamedTuple):
    """Token positions for a batch of texts.

    ``octets`` holds the lower-case UTF-8 bytes, ``bounds`` each token's start and end byte positions, and ``offsets``
    each text's range of tokens.
    """

    octets: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenSpans":
        octets, byte_lengths = decode_binary_array(
            pc.ascii_lower(texts), np.dtype(np.uint8)
        )
        octets = _normalize_multibyte_chars(
            np.append(octets, np.zeros(PREFIX_BYTES, np.uint8))
        )
        is_token_byte = (
            (octets - ord("a") < 26) | (octets - ord("0") < 10) | (octets > 0x7F)
        )
        is_token_byte[1:-1] |= (
            (octets[1:-1] == ord("'")) & is_token_byte[:-2] & is_token_byte[2:]
        )
        bounds = np.flatnonzero(np.diff(is_token_byte, prepend=False))
        offsets = (
            np.searchsorted(
                bounds, np.cumulative_sum(byte_lengths, include_initial=True)
            )
            // 2
        )
        return cls(octets, bounds.reshape(-1, 2), offsets)

    def beginning_with(self, prefix_table: np.ndarray) -> "TokenSpans":
        """Filter tokens by a table from ``build_prefix_table``. Allows false positives but no false negatives."""
        windows = np.ndarray(
            len(self.octets) - PREFIX_BYTES + 1, ">u4", self.octets, strides=1
        )
        prefix_codes = windows[self.bounds[:, 0]].astype(np.uint32)
        prefix_codes = prefix_codes >> 3 & 0x03E003E0 | prefix_codes & 0x001F001F
        match_indices = np.flatnonzero(
            prefix_table.take(prefix_codes >> 6 & 0xFFC00 | prefix_codes & 0x3FF)
        )
        return TokenSpans(
            self.octets,
            self.bounds.take(match_indices, axis=0),
            np.searchsorted(match_indices, self.offsets),
        )

    def lists(self) -> pa.ListArray:
        """Return each text's tokens as a list of strings."""
        buffers = np.append(0, self.bounds).astype(np.int32), self.octets
        gaps_and_tokens = pa.Array.from_buffers(
            pa.string(), self.bounds.size, [None, *map(pa.py_buffer, buffers)]
        )
        return pa.ListArray.from_arrays(
            self.offsets, gaps_and_tokens.take(np.arange(1, self.bounds.size, 2))
        )


def build_prefix_table(prefixes: Iterable[str]) -> np.ndarray:
    """Build a boolean lookup table of possible prefix matches, indexed by the low five bits of each prefix byte."""
    table = np.zeros((32,) * PREFIX_BYTES, bool)
    for prefix in prefixes:
        table[tuple(octet % 32 for octet in prefix.encode()[:PREFIX_BYTES])] = True
    return table


def _normalize_multibyte_chars(octets: np.ndarray) -> np.ndarray:
    """Normalise UTF-8 bytes, preserving length. Calls ``_normalize_char`` once per distinct multibyte character."""
    lead_positions = np.flatnonzero(octets >= 0xC0)
    normalized = octets.copy()
    widths = 2 + (octets[lead_positions] >= 0xE0) + (octets[lead_positions] >= 0xF0)
    for width in np.unique(widths):
        byte_positions = lead_positions[widths == width, None] + np.arange(width)
        distinct, inverse = distinct_rows(octets[byte_positions])
        replacements = b"".join(
            _normalize_char(bytes(character)) for character in distinct.tolist()
        )
        normalized[byte_positions] = np.frombuffer(replacements, np.uint8).reshape(
            -1, width
        )[inverse]
    return normalized


def _normalize_char(encoded: bytes) -> bytes:
    """Lower-case a fast-path character, or replace it with spaces if it is a word separator.

    Other characters are returned unchanged, as the regex tokenizer has already processed them.
    """
    character = encoded.decode()
    if not any(first <= ord(character) <= last for first, last in FAST_PATH_RANGES):
        return encoded
    return (
        character.lower().encode()
        if unicodedata.category(character)[0] in "LN"
        else b" " * len(encoded)
    )


def split_terms(documents: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Compute ``unigrams_and_bigrams`` for an Arrow batch, returning flat arrays of document indices and terms."""
    unigrams = documents.flatten()
    doc_indices = np.arange(len(documents)).repeat(
        documents.value_lengths().fill_null(0)
    )
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    bigrams = pc.binary_join_element_wise(
        unigrams[:-1], unigrams[1:], pa.scalar(" ", unigrams.type)
    ).filter(is_same_doc)
    return np.concatenate(
        [doc_indices, doc_indices[1:][is_same_doc]]
    ), pa.concat_arrays([unigrams, bigrams])


def sliding_windows(items: Column | str, width: int) -> Column:
    """Return a window struct ``(w1, ..., w<width>)`` starting at each item, padded with nulls past the end."""
    shifted = [
        F.slice(items, start, size(items)).alias(f"w{start}")
        for start in range(1, width + 1)
    ]
    return arrays_zip(*shifted)


def unigrams_and_bigrams(unigrams: Column | str) -> Column:
    """Return all unigrams followed by all space-joined bigrams."""
    successors = F.slice(unigrams, 2, size(unigrams))
    bigrams = zip_with(
        unigrams, successors, lambda first, second: concat(first, lit(" "), second)
    )
    return concat(unigrams, array_compact(bigrams))
