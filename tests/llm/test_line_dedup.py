"""Tests for line deduplication using injected boilerplate and a reference template tree implementation."""

import random
import re
from collections import Counter, defaultdict
from itertools import count, product

import pytest
from xxhash import xxh64_intdigest

from starcast.llm.line_dedup import remove_recurring_lines
from tests.llm.conftest import (
    CONFLICTING_COLUMNS,
    get_expected_documents,
    make_random_text,
)


def reference_line_dedup(texts: dict[int, str], min_documents: int) -> dict[int, str]:
    def extract_fields(words: tuple) -> list[tuple]:
        masked = ["<*>" if re.search("[0-9]", word) else word for word in words]
        return [
            ((len(masked), *masked[:2]), position, word)
            for position, word in enumerate(masked)
        ]

    def get_candidate_templates(
        words: tuple, support: Counter, use_rotations: bool
    ) -> set[frozenset]:
        ranked = sorted(
            (f for f in extract_fields(words) if support[f] >= min_documents),
            key=lambda f: -support[f],
        )
        n_fixed = next(n for n in count() if n / len(words) >= 0.7)
        unmasked = [field for field in ranked if field[2] != "<*>"]
        if not unmasked or len(ranked) < n_fixed:
            return set()
        if not use_rotations:
            return {frozenset(list(dict.fromkeys([unmasked[0], *ranked]))[:n_fixed])}
        rotations = (
            (ranked[:2] + ranked[start:] + ranked[2:start])[:n_fixed]
            for start in range(2, len(ranked))
        )
        return {
            frozenset(rotation)
            for rotation in rotations
            if set(rotation) & set(unmasked)
        }

    def hash_template(fixed_fields: frozenset) -> int:
        combined_hash = 1 << 63
        for _, position, word in fixed_fields:
            combined_hash ^= xxh64_intdigest(
                word.encode(), xxh64_intdigest(position.to_bytes(4, "little"), 42)
            )
        return combined_hash

    doc_lines = {
        (doc_id, tuple(line.split()))
        for doc_id, text in texts.items()
        for line in text.split("\n")
        if line
    }
    templates, doc_ids_by_template = {}, defaultdict(set)
    for iteration in count():
        unmatched = [words for _, words in doc_lines if words not in templates]
        support = Counter(
            field for words in unmatched for field in extract_fields(words)
        )
        candidates_per_line = [
            get_candidate_templates(words, support, iteration > 0)
            for words in unmatched
        ]
        votes = Counter(
            candidate for candidates in candidates_per_line for candidate in candidates
        )
        selected = [
            max(candidates, key=lambda c: (votes[c], hash_template(c)), default=None)
            for candidates in candidates_per_line
        ]
        new_templates = {
            words: template
            for words, template in zip(unmatched, selected)
            if template and selected.count(template) >= min_documents
        }
        if iteration and not new_templates:
            break
        templates |= new_templates

    def get_template(words: tuple) -> frozenset | tuple:
        return templates.get(words, words)

    for doc_id, words in doc_lines:
        doc_ids_by_template[get_template(words)].add(doc_id)

    def should_keep(line: str) -> bool:
        return (
            not line
            or len(doc_ids_by_template[get_template(tuple(line.split()))])
            < min_documents
        )

    return {
        doc_id: "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in texts.items()
    }


def test_removes_templated_lines_and_preserves_other_content(documents, odd_rows):
    bodies = {
        doc_id: f"{make_random_text(doc_id, 12)}\n\nIt was {make_random_text(50 + doc_id, 6)}"
        for doc_id in range(1, 9)
    }
    corpus = odd_rows + [(20, "chorus line\n" * 30)]
    for doc_id, body in bodies.items():
        byline = f"Posted by {'a' * doc_id} in the news  section"
        corpus.append(
            (doc_id, f"{byline}\r\n{body}\n{doc_id}7 comments since 2020-0{doc_id}-01")
        )
    cleaned = remove_recurring_lines(documents(corpus)).collect()
    expected = (
        get_expected_documents(corpus)
        | {doc_id: body for doc_id, body in bodies.items() if doc_id > 1}
        | {1001: None}
    )
    assert {row.doc_id: row.text for row in cleaned} == expected and len(
        cleaned
    ) == len(expected)
    assert all(row.n_lines_removed == 2 * (2 <= row.doc_id <= 8) for row in cleaned)
    assert all(row[name] == name for row in cleaned for name in CONFLICTING_COLUMNS[1:])


@pytest.mark.parametrize("n_documents", [1_000, 100_000])
def test_fields_stay_variable_when_their_values_recur(documents, n_documents):
    # Names, towns and bylines are synthetic. All lines map to the same template tree leaf, and one byline is rare.
    rng = random.Random(0)
    names = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    suffixes = ["on our sports page yesterday"] * 20 + ["in the news section today"] * (
        n_documents - 20
    )
    bylines = [
        f"Posted by {rng.choice(names)} from {rng.choice(names)}ton {suffix}"
        for suffix in suffixes
    ]
    content_lines = [
        " ".join(["Posted by", *rng.choices(names, k=8)]) for _ in suffixes
    ]
    texts = [f"{byline}\n{line}" for byline, line in zip(bylines, content_lines)]
    docs_df = documents(enumerate(texts)).select("doc_id", "text")
    cleaned = dict(remove_recurring_lines(docs_df).select("doc_id", "text").collect())
    n_remaining_bylines = sum(
        cleaned[doc_id] != line for doc_id, line in enumerate(content_lines)
    )
    assert n_remaining_bylines == 2
    assert (cleaned[0], cleaned[20]) == (texts[0], texts[20])


def test_matches_reference_on_random_lines(documents):
    rng = random.Random(0)

    def make_random_line() -> str:
        words = rng.choices(
            ["a", "b", "c", "n1", "22", "rare"], [6, 3, 1, 1, 1, 2], k=rng.randint(0, 5)
        )
        return " ".join(
            make_random_text(rng.random(), 1) if word == "rare" else word
            for word in words
        )

    texts = {
        doc_id: "\n".join(make_random_line() for _ in range(rng.randint(1, 8)))
        for doc_id in range(150)
    }
    cleaned_df = remove_recurring_lines(documents(texts.items()), 4, keep_first=False)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == reference_line_dedup(
        texts, 4
    )


def test_empty_input(documents):
    assert remove_recurring_lines(documents([])).isEmpty()
