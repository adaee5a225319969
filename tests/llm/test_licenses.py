"""Tests for license detection by cosine similarity and inheritance from the nearest directory. All files are synthetic."""

import math
import random
import textwrap
from collections import Counter

import pytest

from carelake.llm.license_templates import LICENSE_TEMPLATES, ALL_RIGHTS_RESERVED
from carelake.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.support import (
    assert_native_plan,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows

FILES = "doc_id long, path string, text string"


def get_license_text(license_name: str) -> str:
    return " ".join(
        max(
            (text for name, text in LICENSE_TEMPLATES if name == license_name), key=len
        ).split()
    )


def create_files_df(spark, files: dict):
    return create_df(
        spark, FILES, [(doc_id, *file) for doc_id, file in enumerate(files.items())]
    )


def test_files_inherit_nearest_license_unless_overridden_by_header(spark):
    header = textwrap.indent(textwrap.fill(get_license_text("Apache-2.0")), "# ")
    files = {
        "a/LICENSE": f"Copyright 2020 Example\nAll rights reserved.\n\n{textwrap.fill(get_license_text('BSD-3-Clause'))}",
        "a/main.py": "print('the license is in the file above')",
        "a/src/deep/own.py": f"# Copyright 2021 Example\n#\n{header}\n\nimport os",
        "/a//src/./deep/license.py": "x = 1",
        "a/vendor/COPYING.txt": textwrap.fill(get_license_text("MIT")).replace(
            "conditions:", "conditions:\n\n"
        ),
        "a/vendor/lib/x.c": "int x;",
        "a/vendor/lib/y.c": "// SPDX-License-Identifier: GPL-2.0\nint y;",
        "a/vendored/z.c": "int z;",
        "a/secret/LICENSE": "Ask our lawyers.",
        "a/secret/plan.txt": "Nothing here.",
        "b/notes.txt": "No licence anywhere above.",
        "b/photo.txt": "A caption.\nAll rights reserved.",
    }
    licenses_df = scan_licenses(create_files_df(spark, files))
    assert [
        row[1:] for row in rows(licenses_df, "doc_id", "license", "origin", "stated_in")
    ] == [
        ("BSD-3-Clause", "license_file", "a/LICENSE"),
        ("BSD-3-Clause", "inherited", "a/LICENSE"),
        ("Apache-2.0", "header", "a/src/deep/own.py"),
        ("BSD-3-Clause", "inherited", "a/LICENSE"),
        ("MIT", "license_file", "a/vendor/COPYING.txt"),
        ("MIT", "inherited", "a/vendor/COPYING.txt"),
        ("GPL-2.0", "header", "a/vendor/lib/y.c"),
        ("BSD-3-Clause", "inherited", "a/LICENSE"),
        (UNRECOGNIZED, "license_file", "a/secret/LICENSE"),
        (UNRECOGNIZED, "inherited", "a/secret/LICENSE"),
        (None, "none", None),
        (ALL_RIGHTS_RESERVED, "header", "b/photo.txt"),
    ]
    assert_native_plan(licenses_df)


def test_each_template_matches_its_own_license(spark):
    licenses_df = scan_licenses(
        create_files_df(
            spark,
            {f"f{index}": text for index, (_, text) in enumerate(LICENSE_TEMPLATES)},
        )
    )
    assert rows(licenses_df, "doc_id", "license") == list(
        enumerate(name for name, _ in LICENSE_TEMPLATES)
    )


def test_cosine_similarity_matches_reference(spark):
    rng = random.Random(11)
    templates = [
        (f"L{index}", generate_text(rng, 30, "ka lo mi")) for index in range(4)
    ]
    texts = [
        replace_random_words(rng, rng.choice(templates)[1], rng.randint(0, 15))
        for _ in range(60)
    ]
    texts = [
        text.translate(str.maketrans("0123456789", "ghijnpqrst")) for text in texts
    ]
    doc_freq = Counter(word for _, text in templates for word in set(text.split()))

    def compute_normalized_tfidf(text):
        weights = {
            w: math.sqrt(tf) * (1 + math.log(5 / (1 + doc_freq[w])))
            for w, tf in Counter(text.split()).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def find_best_match(text):
        cosine, name = max(
            (
                sum(
                    v * compute_normalized_tfidf(t).get(w, 0)
                    for w, v in compute_normalized_tfidf(text).items()
                ),
                name,
            )
            for name, t in templates
        )
        return (name, pytest.approx(cosine)) if cosine >= 0.7 else (None, None)

    licenses_df = scan_licenses(
        create_files_df(spark, {f"f{index}": text for index, text in enumerate(texts)}),
        templates,
        0.7,
    )
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert rows(licenses_df, "doc_id", "license", "similarity") == expected
    assert 10 < sum(name is None for _, name, _ in expected) < 50


def test_handles_edge_case_rows(spark):
    mit = "Released under the MIT License."
    isc = "Released under the ISC License."
    data = [
        (1, "LICENSE-MIT", mit),
        (2, "LICENSE-ISC", isc),
        (3, "d/null", None),
        (4, "", ""),
        (5, None, "no path"),
        (None, None, mit),
        *[(6, "d/twice", mit)] * 2,
        (7, "d/long", f"{generate_text(random.Random(12), 200_000)}\n{mit}"),
    ]
    df = with_conflicting_columns(create_df(spark, FILES, data), "license", "directory")
    assert rows(scan_licenses(df), "doc_id", "license", "origin") == [
        (None, "MIT", "header"),
        (1, "MIT", "license_file"),
        (2, "ISC", "license_file"),
        (3, "ISC", "inherited"),
        (4, "ISC", "inherited"),
        (5, None, "none"),
        (6, "MIT", "header"),
        (6, "MIT", "header"),
        (7, "MIT", "header"),
    ]
    assert rows(scan_licenses(df.limit(0))) == []
