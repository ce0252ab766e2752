"""Folder listing and the landing manifest on a made-up landing folder."""

from __future__ import annotations

import os

from strata.plans.pipeline import manifest
from strata.sources.files import list_folder


def test_listing_and_manifest(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    files = {
        "hired_employees/2021/01/02/a.csv": b"id,Name\n1,Ann\n",
        "departments/v1/departments.csv": b"1,Sales\n",
        "hired_employees/2021/01/03/empty.csv": b"",
    }
    for rel, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as out:
            out.write(content)
    listing = list_folder(spark, root)
    rows = {r["file_path"].split("/landing/", 1)[1]: r["size_bytes"] for r in listing.collect()}
    assert rows == {
        "hired_employees/2021/01/02/a.csv": 14,
        "departments/v1/departments.csv": 8,
        "hired_employees/2021/01/03/empty.csv": 0,
    }
    relative = listing.selectExpr(
        "concat('landing/', substring_index(file_path, '/landing/', -1)) AS file_path",
        "size_bytes",
        "modification_time",
    )
    sources = {r["file_path"]: (r["source"], r["empty"]) for r in manifest(relative).collect()}
    assert sources["landing/hired_employees/2021/01/02/a.csv"] == ("hired_employees", False)
    assert sources["landing/departments/v1/departments.csv"] == ("departments", False)
