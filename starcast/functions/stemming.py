"""English stemming with the Porter2 (Snowball 2) algorithm, applied to Arrow batches of token arrays."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starcast.functions.arrays import replace_list_values
from starcast.functions.text import (
    TokenSpans,
    build_prefix_table,
    prepare_for_tokenization,
)

STEM_CACHE_SIZE = 500_000

# Word lists and suffix tables from the Porter2 specification.
IRREGULAR_WORDS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{
        word: word
        for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
    },
}
POST_PLURAL_EXCEPTIONS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
DOUBLE_CONSONANTS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
VERB_SUFFIXES = ("eed", "eedly", "ed", "edly", "ing", "ingly")
COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {
    "ogi": tuple("l"),
    "li": tuple("cdeghkmnrt"),
    "ion": tuple("st"),
}
R2_SUFFIXES = {"ative", *RESIDUAL_SUFFIXES}

VOWEL = re.compile("[aeiouy]")
CONSONANT_Y = re.compile("(^|[aeiouy])y")
REGION_START = re.compile("[aeiouy][^aeiouy]|$")
R1_START = re.compile(f"^gener|^commun|^arsen|{REGION_START.pattern}")
SHORT_SYLLABLE_ENDING = re.compile(
    "([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
)
# The only stem endings the rules can introduce, e.g. hoping -> hope, tasty -> tasti, possibility -> possibl.
REWRITTEN_STEM_ENDING = re.compile("(?<=b)le?$|(?<=.)[ei]$")
# For words that do not match this pattern, the rules can also change the prefix. Tokenizer output always matches.
PLAIN_WORD = re.compile("[^'Y][^Y]*")


def _split_suffix(word: str, suffixes: Iterable[str]) -> tuple[str, str]:
    """Split a word into its base and longest matching suffix. The suffix is empty if none matches."""
    if not word.endswith(tuple(suffixes)):
        return word, ""
    suffix = max(filter(word.endswith, suffixes), key=len)
    return word.removesuffix(suffix), suffix


def _strip_plural_suffix(word: str) -> str:
    word, _ = _split_suffix(word, ("'", "'s", "'s'"))
    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "s", "us", "ss"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and VOWEL.search(base[:-1]) else word


def _strip_verb_suffix(word: str, r1_start: int) -> str:
    base, suffix = _split_suffix(word, VERB_SUFFIXES)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not VOWEL.search(base):
        return word
    if base.endswith(DOUBLE_CONSONANTS):
        return base[:-1]
    is_short = len(base) <= r1_start and SHORT_SYLLABLE_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(
    word: str, replacements: dict[str, str], r1_start: int, r2_start: int
) -> str:
    base, suffix = _split_suffix(word, replacements)
    region_start = r2_start if suffix in R2_SUFFIXES else r1_start
    if (
        suffix
        and len(base) >= region_start
        and base.endswith(REQUIRED_PRECEDING_LETTERS.get(suffix, ""))
    ):
        return base + replacements[suffix]
    return word


def _strip_final_letter(word: str, r1_start: int, r2_start: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2_start:
        return base
    return (
        base
        if word.endswith("e")
        and len(base) >= r1_start
        and not SHORT_SYLLABLE_ENDING.search(base)
        else word
    )


def stem_word(word: str) -> str:
    """Return the stem of a lower-case token: ``loving`` gives ``love`` and ``tasty`` gives ``tasti``."""
    if len(word) < 3 or word in IRREGULAR_WORDS:
        return IRREGULAR_WORDS.get(word, word)
    word = CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1_start = R1_START.search(word).end()
    r2_start = REGION_START.search(word, r1_start).end()
    word = _strip_plural_suffix(word)
    if word in POST_PLURAL_EXCEPTIONS:
        return word
    word = _strip_verb_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and not VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    for replacements in (COMPOUND_SUFFIXES, DERIVATIONAL_SUFFIXES, RESIDUAL_SUFFIXES):
        word = _replace_suffix(word, replacements, r1_start, r2_start)
    return _strip_final_letter(word, r1_start, r2_start).replace("Y", "y")


def stems(token_arrays: Column | str, keep: Iterable[str] | None = None) -> Column:
    """Stem each non-null token array. If ``keep`` is given, return only the stems it contains.

    Each task stems a distinct word once and Arrow maps the result to all its occurrences, so the Python cost scales
    with the vocabulary size and the corpus is never shuffled.
    """
    allowed_stems = None if keep is None else frozenset(keep)

    @arrow_udf("array<string>")
    def stem_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_build_stemmer(allowed_stems), batches)

    return stem_tokens(token_arrays)


def stem_text(text: Column | str, keep: Iterable[str] | None = None) -> Column:
    """Tokenize and stem text, returning a struct of ``n_tokens`` and ``stems``.

    Both steps run in one UDF, so tokens are never transferred individually. If ``keep`` is given, all tokens are
    counted, but only those whose prefix could produce one of its stems are stemmed.
    """
    allowed_stems = None if keep is None else frozenset(keep)

    @arrow_udf("n_tokens int, stems array<string>")
    def stem_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stem_batch = _build_stemmer(allowed_stems)
        prefix_table = (
            None
            if allowed_stems is None
            else build_prefix_table(_get_stem_prefixes(allowed_stems))
        )
        for spans in map(TokenSpans.of, batches):
            n_tokens = np.diff(spans.offsets).astype(np.int32)
            candidates = (
                spans if prefix_table is None else spans.beginning_with(prefix_table)
            )
            yield pa.StructArray.from_arrays(
                [n_tokens, stem_batch(candidates.lists())], ["n_tokens", "stems"]
            )

    return stem_texts(prepare_for_tokenization(text))


def _get_stem_prefixes(allowed_stems: frozenset[str]) -> list[str]:
    """Return prefixes such that every token with an allowed stem starts with one of them."""
    irregular = [
        word for word, stem in IRREGULAR_WORDS.items() if stem in allowed_stems
    ]
    return irregular + [REWRITTEN_STEM_ENDING.sub("", stem) for stem in allowed_stems]


def _build_stemmer(
    allowed_stems: frozenset[str] | None,
) -> Callable[[pa.ListArray], pa.ListArray]:
    prefix_groups = groupby(
        sorted(_get_stem_prefixes(allowed_stems or frozenset())),
        lambda prefix: prefix[:1],
    )
    prefixes_by_initial = {initial: tuple(group) for initial, group in prefix_groups}

    @lru_cache(STEM_CACHE_SIZE)
    def get_allowed_stem(word: str) -> str | None:
        if (
            allowed_stems is not None
            and not word.startswith(prefixes_by_initial.get(word[:1], ()))
            and PLAIN_WORD.fullmatch(word)
        ):
            return None
        stem = stem_word(word)
        return stem if allowed_stems is None or stem in allowed_stems else None

    def stem_batch(documents: pa.ListArray) -> pa.ListArray:
        encoded = pc.dictionary_encode(documents.values)
        dictionary_stems = pa.array(
            map(get_allowed_stem, encoded.dictionary.to_pylist()),
            documents.type.value_type,
        )
        return replace_list_values(documents, dictionary_stems.take(encoded.indices))

    return stem_batch
