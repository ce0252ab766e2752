"""Compaction, replays, increments and folder profiles, on small rows made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from strata.plans.hiring import HiringInputs
from strata.sources import files
from strata.sources.profile import CsvSource, profile_folder

KEYS = ("year", "quarter")


def test_profile_lists_empty_files_and_reads_headers_where_they_are(spark, scratch_dir):
    contents = {"in/a b.csv": "n,t\n 7 ,2021-01-01T00:00:00\n,x\n,\n", "in/deep/only header.csv": "n,t\n", "in/none.csv": "", "d.csv": "1,x\n1,x\n"}
    for name, text in contents.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w") as out:
            out.write(text)
    sizes = {r["file_path"].split(scratch_dir + "/")[1]: r["size_bytes"] for r in files.list_folder(spark, scratch_dir).collect()}
    assert sizes == {name: len(text) for name, text in contents.items()}
    sources = [CsvSource("in/", ("n", "t"), header=True), CsvSource("d.csv", ("k", "label"), header=False)]
    assert {tuple(r)[0]: tuple(r)[1:] for r in profile_folder(spark, scratch_dir, sources).collect()} == {
        "in/a b.csv": (3, ["int", "string"], [0, 1]),
        "in/deep/only header.csv": (0, ["string", "string"], [0, 0]),
        "in/none.csv": (0, [], []),
        "d.csv": (2, ["int", "string"], [0, 2]),
    }
