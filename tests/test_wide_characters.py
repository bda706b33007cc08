"""Tests that accents, typographic marks, common scripts and emoji are tokenised without the slow regex fallback."""

from pyspark.sql.functions import col, concat, lit

from starcast.functions import text
from starcast.functions.stemming import stem_text, stems
from starcast.runtime import create_local_df


def test_common_characters_skip_regex_fallback(spark):
    # Synthetic reviews.
    texts = [
        "CAFÉ—it’s\xa0GOOD 😀",
        "Очень вкусно!",
        "PHỞ, 美味しい。",
        "é, " * 100_000,
    ]
    df = create_local_df(spark, zip(texts), "text string")
    assert df.where(
        text.prepare_for_tokenization("text") == concat("text", lit(" "))
    ).count() == len(texts)


def test_tokenization_matches_regex_for_all_fast_path_characters(spark):
    chars = [
        chr(code_point)
        for first, last in text.FAST_PATH_RANGES
        for code_point in range(first - 1, last + 2)
    ]
    df = create_local_df(
        spark,
        [(f"{char}A{char}'b'{char} {char}{char}",) for char in [*chars, *"İΣȺẞ𐐀"]],
        "text string",
    )
    prepared, expected = (
        df.select(text.prepare_for_tokenization("text"), text.tokens("text"))
        .toArrow()
        .columns
    )
    assert (
        text.split_tokens(prepared.combine_chunks()).to_pylist() == expected.to_pylist()
    )


def test_tokenization_matches_regex_for_invalid_utf8(spark):
    # Synthetic malformed UTF-8 byte sequences.
    invalid_utf8 = [
        b"Caf\xc3",
        b"a\xffB \xc3\x89",
        b"\xe2\x80 x",
        b"x\xed\xa0\x80y",
        b"\x80",
    ]
    df = create_local_df(spark, zip(invalid_utf8), "raw binary").select(
        col("raw").cast("string").alias("text")
    )
    assert df.where(
        stem_text("text")["stems"] == stems(text.tokens("text"))
    ).count() == len(invalid_utf8)
