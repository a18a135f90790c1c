"""Licence notices and whole licence texts in changed spelling."""

import textwrap
from pathlib import Path

from wafscope.llm import licenses
from wafscope.llm.license_texts import MIT
from wafscope.llm.licenses import scan_licenses


def test_finds_notices_and_whole_texts(spark):
    changed = "Copyright (c) 2021 Some One\n\n" + MIT.replace(". ", ".\n").upper().replace("COPYRIGHT HOLDERS", "COPYRIGHT  OWNERS")
    rows = [
        (1, changed), (2, "Some prose.\nLicenced under the Apache Licence, version 2.0\nMore."), (3, MIT + "\nand more"),
        (4, None), (5, ""), (6, "licensed under cc by-nc 4.0."), (7, "Copyright 2020 A\nAll rights reserved."),
        (None, "SPDX-License-Identifier: MIT"), (2, "Licensed under the Apache License, Version 2.0."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = {(r["id"], r["license"]): (r["whole_text"], r["places"]) for r in scan_licenses(docs).collect()}
    assert found == {
        (1, "MIT"): (True, 1), (2, "Apache-2.0"): (True, 2), (6, "CC-BY-NC-4.0"): (True, 1), (None, "MIT"): (True, 1),
    }


def test_own_list_and_empty_table(spark):
    known = spark.createDataFrame([("own", "Use it\nas you like"), ("none", None), ("blank", " ")], "license string, text string")
    docs = spark.createDataFrame([(1, "USE IT, as you like!"), (2, ""), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in scan_licenses(docs, known=known).collect()] == [(1, "own", True, 1)]
    assert scan_licenses(docs.limit(0), known=known).count() == 0


def test_notices_in_other_words_and_owners_without_year(spark):
    rows = [
        (1, "Released under the MIT License."), (2, "This software is distributed under the terms of the GNU GPL v3"),
        (3, "Copyright Some One\n\n" + MIT), (4, "\u00a9 2021 Some One\n" + MIT), (5, "(c) Some One\n" + MIT),
        (6, "released under the moon"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], r["license"]) for r in found) == [(1, "MIT"), (2, "GPL-3.0-only"), (3, "MIT"), (4, "MIT"), (5, "MIT")]


def test_long_texts_however_their_lines_are_broken(spark):
    files = sorted(Path(licenses.__file__).parent.joinpath("license_files").glob("*.txt"))
    rows = []
    for file in files:
        parts = file.read_text("utf-8").split("\n\n")
        for width in (50, 71, 10_000):
            broken = [part if "opyright (" in part else textwrap.fill(part, width) for part in parts]
            rows.append((f"{file.stem} {width}", "Copyright The Authors\n\n" + "\n\n".join(broken)))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).where("whole_text").collect()
    assert {r["id"]: r["license"] for r in found} == {name: name.split()[0] for name, _ in rows}
