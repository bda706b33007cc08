"""Fixtures and helpers for small test corpora. All text in these tests is synthetic."""

import random

import pytest

from starcast.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "place",
    "count",
    "score",
    "features",
    "trusted",
    "fingerprint",
    "component_id",
    "start",
    "length",
    "ids",
    "lines",
    "line",
    "leaf",
    "template",
    "doomed",
    "values",
    "images",
    "seed",
    "item_id",
    "spans",
    "license",
    "_salt",
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text. Texts with different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "wa",
        "dor",
        "ni",
        "pul",
        "es",
        "ö",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def get_expected_documents(rows: list[tuple]) -> dict[int, str]:
    """Return text keyed by ascending ``doc_id``, with the same null handling and deduplication as the operators."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a DataFrame factory for (doc_id, text) rows that adds extra columns to expose name collisions."""

    def make_documents_df(rows):
        schema = ", ".join(
            [
                "doc_id bigint",
                "text string",
                *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
            ]
        )
        return create_local_df(
            spark, [(*row, None, *CONFLICTING_COLUMNS[1:]) for row in rows], schema
        )

    return make_documents_df


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, boundary IDs and unusual whitespace."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (None, make_random_text(1000, 40)),
        (None, None),
        (1004, make_random_text(1004, 30)),
        (1004, make_random_text(1004, 30)),
        (1005, "first version"),
        (1005, "second version"),
        (1005, None),
        (1006, make_random_text(1006, 30_000)),
        (1007, "x" * 20_000),
        (1008, "One"),
        (
            1009,
            "no\u00a0break \u2003 İstanbul. ΟΔΟΣ 日本語 🙂\r\nnul\x00 it's\n\n  two  spaces <|endoftext|> e\u0301.",
        ),
        (-(2**63), make_random_text(1010, 20)),
        (2**63 - 1, make_random_text(1010, 20)),
    ]
