"""Prefix filtering limits stemming to tokens that could produce a target stem."""

from itertools import product

import pyarrow as pa

from starcast.functions import stemming, text

SUFFIXES = [
    *stemming.COMPOUND_SUFFIXES,
    *stemming.DERIVATIONAL_SUFFIXES,
    *stemming.RESIDUAL_SUFFIXES,
    "",
    "y",
    "e",
    "i",
]
ENDINGS = [
    *SUFFIXES,
    *(suffix[:-1] + "y" for suffix in SUFFIXES if suffix.endswith("i")),
]
BASES = ["", "a", "b", "y", "ab", "ay", "hop", "possi", "gener", "agre", "caféa", "7"]
# Synthetic words covering every suffix in the stemming rules.
WORDS = {
    "".join(parts)
    for parts in product(
        BASES, ENDINGS, ["", "s", "es", "s's", "ly", *stemming.VERB_SUFFIXES]
    )
}


def test_every_word_passes_the_prefix_filter_for_its_stem():
    for word in WORDS | {
        word + suffix for word in stemming.IRREGULAR_WORDS for suffix in ("", "s")
    }:
        assert word.startswith(
            tuple(stemming._get_stem_prefixes(frozenset([stemming.stem_word(word)])))
        )


def test_prefix_filtering_matches_stemming_every_token(monkeypatch):
    texts = pa.array([" ", " ".join(sorted(WORDS)) + " ", "Dying, sky ", "a "])
    all_stems = stemming._build_stemmer(None)(text.split_tokens(texts)).to_pylist()
    targets = frozenset(["possibl", "hope", "die", "caféa", "7", "ski"])
    calls = []
    stem_word = stemming.stem_word
    monkeypatch.setattr(
        stemming, "stem_word", lambda word: calls.append(word) or stem_word(word)
    )
    candidates = (
        text.TokenSpans.of(texts)
        .beginning_with(text.build_prefix_table(stemming._get_stem_prefixes(targets)))
        .lists()
    )
    expected = [
        [stem for stem in doc_stems if stem in targets] for doc_stems in all_stems
    ]
    assert stemming._build_stemmer(targets)(candidates).to_pylist() == expected
    assert len(calls) < len(candidates.values) < len(WORDS) / 2
