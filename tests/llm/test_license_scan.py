"""Licences from notices and folders, on files made up for the tests."""

from pathlib import Path

from strata.llm import license_scan
from strata.llm.license_scan import heaviest_words, scan_licenses

FILES = [
    (1, "a/LICENSE", "Released under the MIT License."),
    (2, "a/b/c/x.py", "import os\nprint('the license')"),
    (3, "a/b/COPYING", "Some project\nThis work is licensed under the GNU General Public License, version 3.\n"),
    (4, "a/bc/y.py", None),
    (5, "z/y.py", "# Licensed under the Apache License, Version 2.0\ncode"),
    (6, "z/w.py", ""),
    (7, None, "Licensed under CC BY-NC 4.0."),
    (8, None, "word " * 100_000),
    (9, "top.txt", "text"),
    (4, "a/bc/y.py", None),
    (10, "z/LICENSE", "nothing of the kind"),
]


def test_own_notice_then_nearest_folder(spark):
    table = spark.createDataFrame([(*r, "clash") for r in FILES], "file_id long, path string, text string, folder string")
    got = sorted((r["file_id"], r["license"], r["found_in"]) for r in scan_licenses(table).collect())
    assert got == [
        (1, "MIT", "a/LICENSE"),
        (2, "GPL-3.0-only", "a/b/COPYING"),
        (3, "GPL-3.0-only", "a/b/COPYING"),
        (4, "MIT", "a/LICENSE"),
        (4, "MIT", "a/LICENSE"),
        (5, "Apache-2.0", "z/y.py"),
        (6, None, None),
        (7, "CC-BY-NC-4.0", None),
        (8, None, None),
        (9, None, None),
        (10, None, None),
    ]
    assert scan_licenses(table.limit(0)).count() == 0


def test_a_licence_file_at_the_root_covers_everything(spark):
    table = spark.createDataFrame([(1, "LICENSE", "Released under the MIT License."), (2, "a/b/x", "text")], "file_id long, path string, text string")
    assert {r["license"] for r in scan_licenses(table).collect()} == {"MIT"}


def test_lines_without_a_heavy_word_cannot_be_similar():
    vector = {"a": 0.8, "b": 0.5, "c": (1 - 0.89) ** 0.5}
    needed = heaviest_words(vector, 0.6)
    assert needed == {"a", "b"} and sum(w * w for t, w in vector.items() if t not in needed) < 0.36


def test_a_very_long_line(spark):
    words = " ".join(f"word{i}" for i in range(100_000))  # made up, all different
    rows = [(1, "a/x", f"Released under the MIT License. {words}"), (2, "a/y", f"{words}\nReleased under the MIT License.")]
    found = scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()
    assert {r["file_id"]: r["license"] for r in found} == {1: "MIT", 2: "MIT"}


def test_a_notice_inside_a_text_without_line_breaks(spark):
    words = " ".join(f"word{i}" for i in range(300))  # made up
    rows = [(1, "a/x.min.js", f"/*! tool v3.1 | Released under the MIT License. | (c) the authors */ {words}"), (2, "b/y", f"{words} licensed under the Apache License,\n * Version 2.0 {words}")]
    found = scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()
    assert {r["file_id"]: r["license"] for r in found} == {1: "MIT", 2: "Apache-2.0"}


def test_licence_texts_titles_and_headers(spark):
    texts = {f.stem: f.read_text() for f in (Path(license_scan.__file__).parent / "licenses").glob("*.txt")}
    # File contents made up for the test, with the usual wording of each licence.
    header = """/* tool.c
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */ int main;"""
    cases = [(name, f"Copyright (c) 2020 Some Body\n\n{text}") for name, text in texts.items()]
    cases += [
        ("GPL-2.0-or-later", header.format("", 2)),
        ("GPL-3.0-or-later", header.format("", 3)),
        ("AGPL-3.0-or-later", header.format("Affero ", 3)),
        ("LGPL-2.1-or-later", header.format("Lesser ", 2.1)),
        ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
        ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        (None, "Released under the Zlib License."),
        (None, "Licensed under the Apache License, Version 1.1"),
    ]
    plain = [(f"plain{i}", f"some other text {i} of the and to in is") for i in range(200)]
    rows = [(i, f"{i}/file", text) for i, (_, text) in enumerate(cases + plain)]
    found = {r["file_id"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert [(name, found[i]) for i, (name, _) in enumerate(cases)] == [(name, name) for name, _ in cases]
    assert not any(found[i] for i in range(len(cases), len(rows)))
