"""Tests for the licence scan on a synthetic file tree, with cosine similarities checked against a Python reference."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from corpora import index_by_key, make_documents_df, with_conflicting_columns
from made_up import collect_sorted_rows

from tillhouse import session
from tillhouse.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from tillhouse.llm.licences import scan_licences

SAMPLE_CODE = "def add(a, b):\n    return a + b\n"
GPL_HEADER = """/* Copyright 2020 Example Org
 *
 * This tool is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
"""
BSD_HEADER = re.sub(
    "(?m)^",
    "# ",
    "Copyright Example Org.\nAll rights reserved.\n\n" + TEMPLATES["BSD-3-Clause"][-1],
)

# Maps each path to the file's text and its expected licence, origin and licence_path.
FILE_TREE = {
    "one/LICENSE": (
        f"Copyright (c) 2020 Example Org\n\n{TEMPLATES['MIT'][-1]}",
        "MIT",
        "licence_file",
        "one/LICENSE",
    ),
    "one/main.py": (SAMPLE_CODE, "MIT", "inherited", "one/LICENSE"),
    "./one//a/b/c/deep.py": (None, "MIT", "inherited", "one/LICENSE"),
    "one/a/gpl.c": (GPL_HEADER + SAMPLE_CODE, "GPL-2.0", "header", "one/a/gpl.c"),
    "one/a/beside_gpl.c": ("", "MIT", "inherited", "one/LICENSE"),
    "one/bsd.py": (
        f"{BSD_HEADER}\n\n{SAMPLE_CODE}",
        "BSD-3-Clause",
        "header",
        "one/bsd.py",
    ),
    "one/vendor/COPYING.txt": (
        TEMPLATES["BSD-2-Clause"][-1],
        "BSD-2-Clause",
        "licence_file",
        "one/vendor/COPYING.txt",
    ),
    "one/vendor/LICENSE-ISC": (
        "ISC License",
        "ISC",
        "licence_file",
        "one/vendor/LICENSE-ISC",
    ),
    "one/vendor/x/lib.py": (
        SAMPLE_CODE,
        "BSD-2-Clause",
        "inherited",
        "one/vendor/COPYING.txt",
    ),
    "one/vendored.py": (SAMPLE_CODE, "MIT", "inherited", "one/LICENSE"),
    "one-more/license.py": (
        f"# SPDX-License-Identifier: MPL-2.0\n{SAMPLE_CODE}",
        "MPL-2.0",
        "header",
        "one-more/license.py",
    ),
    "one-more/main.py": (
        "The driving licence was renewed under the new rules of the town.",
        None,
        "none",
        None,
    ),
    "two/long.txt": (
        "word " * 400_000 + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "two/long.txt",
    ),
    "two/closed.txt": (
        "All rights reserved.",
        RIGHTS_RESERVED,
        "header",
        "two/closed.txt",
    ),
}


def make_files_df(spark, texts: dict[str | None, str | None]):
    return make_documents_df(
        spark, texts.values(), path=pa.array(list(texts), pa.string())
    )


@pytest.fixture(scope="module")
def scanned(spark):
    return index_by_key(
        scan_licences(
            with_conflicting_columns(
                make_files_df(spark, {p: row[0] for p, row in FILE_TREE.items()})
            )
        ),
        "path",
    )


@pytest.mark.parametrize("path", FILE_TREE)
def test_file_uses_own_licence_or_inherits_from_nearest_directory(scanned, path):
    assert (
        scanned[path]["licence"],
        scanned[path]["origin"],
        scanned[path]["licence_path"],
    ) == FILE_TREE[path][1:]


def test_distinguishes_older_versions_and_uses_first_licence_in_file(spark):
    licence_texts = {
        "Apache-2.0": f"{TEMPLATES['Apache-2.0'][2]}\n\nThis product bundles a parser:\n\n{TEMPLATES['MIT'][-1]}",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose",
        "GFDL-1.3": "GNU Free Documentation License\nVersion 1.3, 3 November 2008",
        "GPL-1.0": GPL_HEADER.replace("version 2", "version 1"),
        "LGPL-2.0": GPL_HEADER.replace("GNU General", "GNU Library General"),
        "MPL-1.1": "   MOZILLA PUBLIC LICENSE\n   Version 1.1\n\n1. Definitions.",
    }
    result_df = scan_licences(
        make_files_df(
            spark, {f"{name}/LICENSE": text for name, text in licence_texts.items()}
        )
    )
    assert collect_sorted_rows(result_df, "path", "licence") == [
        (f"{name}/LICENSE", name) for name in licence_texts
    ]


def test_cosine_similarity_matches_tfidf_reference(spark):
    templates = {
        "free": ["licence to use and to share"],
        "paid": ["licence to use for a fee", "a fee a day"],
    }
    texts = [
        "a licence to share and to share again",
        "licence for a fee",
        "no licence here at all",
    ]

    def count_terms(text: str) -> Counter:
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    corpus = [
        (name, text)
        for name, variants in templates.items()
        for text in (*variants, f"SPDX-License-Identifier: {name}")
    ]
    licence_freq = Counter(
        term
        for term, _ in {
            (term, name) for name, text in corpus for term in count_terms(text)
        }
    )

    def vectorize(text: str) -> dict:
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(2 / licence_freq.get(t, 2)))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text: str) -> tuple:
        query_vector = vectorize(text)
        cosine, name = max(
            (
                sum(w * query_vector.get(t, 0) for t, w in vectorize(template).items()),
                name,
            )
            for name, template in corpus
        )
        return name, pytest.approx(cosine, abs=1e-6)

    result_df = scan_licences(
        make_files_df(spark, dict(zip("abc", texts))), templates=templates, threshold=0
    )
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "doc_id", "licence", "cosine")
    ] == [find_best_match(text) for text in texts]


def test_handles_duplicate_rows_null_paths_and_root_licence(spark):
    df = make_files_df(
        spark, {"LICENSE": "MIT License", "a/b.py": SAMPLE_CODE, None: SAMPLE_CODE}
    ).replace(1, None, "doc_id")
    actual = collect_sorted_rows(
        scan_licences(df.union(df)), "doc_id", "path", "licence"
    )
    assert (
        actual
        == [(None, "a/b.py", "MIT")] * 2
        + [(0, "LICENSE", "MIT")] * 2
        + [(2, None, None)] * 2
    )


def test_empty_input_and_no_python_udfs_in_query_plans(spark, monkeypatch, capsys):
    original_write = session._through_parquet
    monkeypatch.setattr(
        session,
        "_through_parquet",
        lambda df, path: df.explain(True) or original_write(df, path),
    )
    assert scan_licences(make_files_df(spark, {})).collect() == []
    plans = capsys.readouterr().out
    assert "Join" in plans and not re.search("Python|Pandas|InArrow", plans)
