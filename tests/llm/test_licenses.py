"""Test license matching against a reference TF-IDF cosine similarity, and inheritance in synthetic repositories."""

import math
import textwrap
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from keyatlas.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEXTS,
    TITLES,
    standard_templates,
)
from keyatlas.llm.licenses import match_templates, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows, create_df

FILES_SCHEMA = "file_id long, repo string, path string, text string"


def run_license_scan(spark, files: list[tuple]):
    files_df = create_df(spark, FILES_SCHEMA, files).withColumns(
        {"license": F.lit("own"), "directory": F.lit("own")}
    )
    return scan_licenses(files_df, standard_templates(spark))


def test_cosine_similarity_matches_reference(spark):
    templates = {
        "A": "red red green",
        "B": "green blue",
        "C": "blue green",
        "D": "violet",
    }
    passages = ["red green green yellow", "blue green", "yellow"]

    def compute_normalized_tfidf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(5 / (1 + sum(term in t.split() for t in templates.values())))
            )
            for term, count in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        compute_normalized_tfidf(passages[0])[term] * weight
        for term, weight in compute_normalized_tfidf(templates["A"]).items()
    )
    edge_case_templates = [("D", "violet"), (None, "red"), ("E", None)]
    best_matches_df = match_templates(
        create_df(spark, "key int, passage string", list(enumerate(passages))),
        create_df(
            spark,
            "license string, text string",
            [*templates.items(), *edge_case_templates],
        ),
    )
    assert_rows(best_matches_df, [(0, "A", cosine), (1, "B", 1.0)])


def test_detects_headers_notices_and_license_files(spark):
    def build_source_with_header(text: str) -> str:
        lines = f"Copyright 2024 Example Ltd.\nAll rights reserved.\n\n{text}".split(
            "\n"
        )
        return "".join(f"# {line}\n" for line in lines) + "\nimport os\n" * 50

    cases = [
        ("a.py", build_source_with_header(text), name) for name, text in TEXTS.items()
    ]
    cases += [
        ("LICENSE", f"Copyright (c) 2024 Example Ltd.\n\n{text}", name)
        for name, text in TEXTS.items()
    ]
    cases += [
        ("a.c", f"// SPDX-License-Identifier: {name}\nint x;", name) for name in TITLES
    ]
    cases += [
        ("a.md", f"Hi.\nThis work is licensed under the {title}.\nBye", name)
        for name, title in TITLES.items()
    ]
    cases += [
        ("long.txt", f"{EDGE_CASE_TEXTS[-1]}\nReleased under the MIT Licence.", "MIT"),
        ("page.txt", "Some text.\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "prose.txt",
            "A driving license gives the general public permission to use roads.",
            None,
        ),
        *(("odd.txt", text, None) for text in EDGE_CASE_TEXTS),
    ]
    files = [
        (file_id, str(file_id), path, text)
        for file_id, (path, text, _) in enumerate(cases)
    ]
    assert_rows(
        run_license_scan(spark, files).select("file_id", "license"),
        [(n, row[2]) for n, row in enumerate(cases)],
    )


def wrap_as_comment(notice: str, prefix: str = "", separator: str = "\n") -> str:
    paragraphs = notice.replace(".\n", ".\n\n").split("\n\n")
    return separator.join(
        textwrap.indent(textwrap.fill(paragraph, 76), prefix)
        for paragraph in paragraphs
    )


def test_detects_full_notice_anywhere_in_file(spark):
    # The file contents are synthetic.
    code = "".join(f"value_{n} = compute(step{n}, {n % 4})\n" for n in range(200))
    prose = "".join(
        f"Chapter {word} tells how the {word}s grow.\n"
        for word in map("".join, permutations("abcde"))
    )

    def build_file_variants(notice: str) -> list[str]:
        return [
            f"#!/usr/bin/env python\n\n{wrap_as_comment(notice, '# ')}\n{code}",
            f"#!/bin/sh\n\nls logs/*\n{wrap_as_comment(notice, '# ', '\n\n')}\n{code}".replace(
                "\n", "\r\n"
            ),
            f"<?php\n/*\n{wrap_as_comment(notice, ' * ')}\n */\n{code}",
            f"package example\n\n{code}{wrap_as_comment(notice, '// ')}",
            f'"""A tool.\n\n{wrap_as_comment(notice)}\n"""\n{code}',
            f"@echo off\n{wrap_as_comment(notice, ':: ')}\n{code}",
            f"{prose}{wrap_as_comment(notice)}\n{prose}",
        ]

    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "Apache-2.0",
        "MPL-2.0",
    ]
    cases = [
        (text, name) for name in names for text in build_file_variants(TEXTS[name])
    ]
    cases += [
        (text, None)
        for text in build_file_variants(
            TEXTS["GPL-2.0"].replace("either version 2 of the License, ", "")
        )
    ]
    files = [
        (file_id, str(file_id), "source", text)
        for file_id, (text, _) in enumerate(cases)
    ]
    assert_rows(
        run_license_scan(spark, files).select("file_id", "license"),
        [(n, row[1]) for n, row in enumerate(cases)],
    )


def test_uses_declared_license_version_without_guessing(spark):
    mention = "\n\nSee the\nGNU General Public License\nand the\nGNU Lesser General Public License."
    cases = {
        f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007{mention}": "GPL-3.0",
        f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991{mention}": "GPL-2.0",
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999{mention}": "LGPL-2.1",
        f"GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989{mention}": "GPL-1.0",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991{mention}": "LGPL-2.0",
        mention: None,
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": "MPL-1.1",
        "MOZILLA PUBLIC LICENSE\nVersion 1.0": None,
        "Creative Commons Attribution 3.0 License": None,
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n": "CC0-1.0",
        "Licensed under GPLv3.": "GPL-3.0",
        "Apache License v2.0": "Apache-2.0",
    }
    files = [
        (file_id, str(file_id), "COPYING", text) for file_id, text in enumerate(cases)
    ]
    assert_rows(
        run_license_scan(spark, files).select("file_id", "license"),
        enumerate(cases.values()),
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_inherits_from_nearest_license_file(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    no_license = (None, None, "none")
    cases = {
        ("r", "LICENSE", TEXTS["MIT"]): ("MIT", "LICENSE", "own"),
        ("r", "top.py", ""): ("MIT", "LICENSE", "inherited"),
        ("r", "src/deep/er/a.py", None): ("MIT", "LICENSE", "inherited"),
        ("r", "src/own.py", "# SPDX-License-Identifier: MPL-2.0"): (
            "MPL-2.0",
            "src/own.py",
            "own",
        ),
        ("r", "src/beside_own.py", "x"): ("MIT", "LICENSE", "inherited"),
        ("r", "src/license_check.py", "x"): ("MIT", "LICENSE", "inherited"),
        ("r", "vendor/COPYING", TEXTS["ISC"]): ("ISC", "vendor/COPYING", "own"),
        ("r", "./vendor//lib/b.py", "x"): ("ISC", "vendor/COPYING", "inherited"),
        ("r", "vendor2/c.py", "x"): ("MIT", "LICENSE", "inherited"),
        ("r", "secret/LICENSE.txt", "Ask us first."): (
            None,
            "secret/LICENSE.txt",
            "none",
        ),
        ("r", "secret/d.py", "x"): (None, "secret/LICENSE.txt", "none"),
        ("other", "e.py", "x"): no_license,
        (None, "f.py", "x"): no_license,
        ("r", None, "x"): no_license,
    }
    rows = [(file_id or None, *file) for file_id, file in enumerate(cases)]
    result = run_license_scan(spark, rows * 2).select(
        "file_id", "license", "license_path", "origin"
    )
    assert_rows(
        result,
        [
            (file_id or None, *expected)
            for file_id, expected in enumerate(cases.values())
        ],
    )


def test_handles_empty_file_and_template_tables(spark):
    assert run_license_scan(spark, []).isEmpty()
    files = create_df(spark, FILES_SCHEMA, [(1, "r", "a.py", "# MIT License")])
    assert_rows(
        scan_licenses(files, standard_templates(spark).limit(0)).select("origin"),
        [("none",)],
    )
