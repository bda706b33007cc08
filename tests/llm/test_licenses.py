"""Tests for license matching against a dense TF-IDF reference, and license inheritance in synthetic file trees."""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from starcast.llm import license_templates as wordings
from starcast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from starcast.llm.licenses import scan_licenses
from starcast.runtime import create_local_df
from tests.llm.conftest import get_expected_documents, make_random_text
from tests.support.comparing import rows

COPYRIGHT_NOTICE = "Copyright (c) 2020 Made Up. All rights reserved."
MIT_FILE = f"MIT License\n\n{COPYRIGHT_NOTICE}\n\n{textwrap.fill(wordings.MIT_GRANT)}\n\n{textwrap.fill(wordings.MIT_DISCLAIMER)}"
BSD_FILE = "\n\n".join(
    [
        COPYRIGHT_NOTICE,
        wordings.BSD_CLAUSES,
        wordings.BSD_THIRD_CLAUSE,
        wordings.BSD_DISCLAIMER,
    ]
)
APACHE_HEADER = (
    textwrap.indent(
        f"{COPYRIGHT_NOTICE}\n{textwrap.fill(wordings.APACHE_NOTICE, 30)}", "# "
    )
    + "\nimport os\n"
)


@pytest.fixture
def files(spark):
    schema = "doc_id bigint, path string, text string, license string, folder string"
    return lambda records: create_local_df(
        spark, [(*file, "clash", None) for file in records], schema
    )


def vector(text: str) -> dict[str, float]:
    def count_terms(passage: str) -> Counter:
        return Counter(re.findall(r"\d+(?:\.\d+)?|[a-z]+", passage.lower()))

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )
    weights = {
        term: (1 + math.log(term_freq))
        * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
        for term, term_freq in count_terms(text).items()
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def test_files_inherit_from_nearest_license_file(files):
    expected_by_file = {
        (1, "repo/LICENSE", MIT_FILE): ("MIT", None),
        (2, "repo/src/deep/main.py", "print(1)"): ("MIT", 1),
        (3, "repo/src/own.py", APACHE_HEADER): ("Apache-2.0", None),
        (4, "repo/vendor/COPYING.txt", BSD_FILE): ("BSD-3-Clause", None),
        (5, "/repo//vendor/./lib/a.c", None): ("BSD-3-Clause", 4),
        (6, "repo/vendored/b.c", ""): ("MIT", 1),
        (7, "repo/secret/LICENSE.md", "You need our written permission."): (None, None),
        (8, "repo/secret/c.c", "int c;"): (None, 7),
        (9, "repo/src/license.py", "def check_license(): pass"): ("MIT", 1),
        (10, "other/d.txt", "My driving license was issued under the old rules."): (
            None,
            None,
        ),
        (
            11,
            None,
            f"{make_random_text(1, 30_000)}. Licensed under CC BY-NC 4.0. {make_random_text(2, 50)}",
        ): ("CC-BY-NC-4.0", None),
        (12, "", COPYRIGHT_NOTICE): (ALL_RIGHTS_RESERVED, None),
        (13, "tie/LICENSE-B", "// SPDX-License-Identifier: GPL-2.0"): ("GPL-2.0", None),
        (14, "tie/LICENSE-A", "Released under the MIT License."): ("MIT", None),
        (15, "tie/e.txt", "# permission\n" * 20_000): ("GPL-2.0", 13),
    }
    extra_rows = [(1, "repo/LICENSE", MIT_FILE), (None, "LICENSE", MIT_FILE)]
    result_df = scan_licenses(files([*expected_by_file, *extra_rows])).select(
        "doc_id", "path", "license", "inherited_from"
    )
    assert rows(result_df) == [
        (*file[:2], *expected) for file, expected in expected_by_file.items()
    ]


def test_standard_license_files_are_recognised_and_inherited(files):
    records, expected = [], []
    for name in (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ):
        full_text = (
            Path(wordings.__file__).parent / "license_texts" / f"{name}.txt"
        ).read_text(encoding="utf-8")
        truncated_text = textwrap.fill(full_text[300 : len(full_text) * 4 // 5], 60)
        for text in (full_text, f"{COPYRIGHT_NOTICE}\n\n{full_text}", truncated_text):
            doc_id = len(records)
            records += [
                (doc_id, f"{doc_id}/LICENSE", text),
                (doc_id + 1, f"{doc_id}/src/a.c", "int a;"),
            ]
            expected += [(doc_id, name, None), (doc_id + 1, name, doc_id)]
    actual = rows(
        scan_licenses(files(records)).select("doc_id", "license", "inherited_from")
    )
    assert [
        row
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


def test_cosine_similarity_matches_dense_tfidf(files):
    notices = [
        "This code is licensed under the GNU Lesser General Public License version 3",
        "Kindly released under the Apache License 2.0",
        "license license license MIT",
    ]
    records = [(doc_id, "a.txt", text) for doc_id, text in enumerate(notices)]
    actual = rows(scan_licenses(files(records), TEMPLATES, 0.1))
    for (_, _, name, cosine, *_), notice_vector in zip(
        actual, map(vector, notices), strict=True
    ):
        scores = [
            (
                sum(notice_vector.get(term, 0) * w for term, w in vector(text).items()),
                template_name,
            )
            for template_name, text in TEMPLATES
        ]
        assert (pytest.approx(cosine), name) == max(scores)


def test_license_file_overrides_copyright_notices_and_mentions_and_negations_are_ignored(
    files,
):
    third_party_notice = f"{make_random_text(3, 300)}. We bundle a parser. It is licensed under the MIT License. {make_random_text(4, 50)}"
    expected_by_file = {
        (1, "a/LICENSE", MIT_FILE): ("MIT", None, None),
        (2, "a/main.py", f"# {COPYRIGHT_NOTICE}\nimport os\n"): ("MIT", 1, None),
        (3, "b/COPYING", "SPDX-License-Identifier: GPL-2.0"): ("GPL-2.0", None, None),
        (4, "b/guide.md", third_party_notice): ("GPL-2.0", 3, "MIT"),
        (5, "c/guide.md", third_party_notice): ("MIT", None, "MIT"),
        (6, "c/note.txt", "This is not licensed under the MIT License."): (
            None,
            None,
            None,
        ),
    }
    result_df = scan_licenses(files(expected_by_file)).select(
        "doc_id", "license", "inherited_from", "mentioned"
    )
    assert rows(result_df) == [
        (file[0], *expected) for file, expected in expected_by_file.items()
    ]


def test_inheritance_in_random_tree_matches_nearest_ancestor_lookup(files):
    rng = random.Random(6)
    notices = {
        "MIT": MIT_FILE,
        "BSD-3-Clause": BSD_FILE,
        None: "Ask us for permission.",
    }
    folders = sorted(
        {("top", *rng.choices("abc", k=rng.randint(1, 5))) for _ in range(200)}
    )
    license_by_folder = {
        folder: (1000 + i, rng.choice(list(notices)))
        for i, folder in enumerate(rng.sample(folders, 25))
    }
    records = [
        (doc_id, "/".join([*folder, "LICENSE"]), notices[name])
        for folder, (doc_id, name) in license_by_folder.items()
    ]
    expected = []
    for doc_id, folder in enumerate(folders):
        records.append((doc_id, "/".join([*folder, "a.c"]), "int a;"))
        ancestor_licenses = [
            license_by_folder[folder[:depth]]
            for depth in range(len(folder) + 1)
            if folder[:depth] in license_by_folder
        ]
        expected.append((doc_id, *(ancestor_licenses or [(None, None)])[-1]))
    result_df = scan_licenses(files(records)).where("doc_id < 1000")
    assert rows(result_df.select("doc_id", "inherited_from", "license")) == expected


def test_edge_case_rows_inherit_license(files, odd_rows):
    records = [
        (1, "LICENSE", MIT_FILE),
        *((doc_id, "a/b.txt", text) for doc_id, text in odd_rows),
    ]
    expected = [
        (doc_id, "MIT") for doc_id in sorted([1, *get_expected_documents(odd_rows)])
    ]
    assert rows(scan_licenses(files(records)).select("doc_id", "license")) == expected


def test_empty_input_returns_no_rows(files):
    assert scan_licenses(files([])).isEmpty()
