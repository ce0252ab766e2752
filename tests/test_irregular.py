"""CSV files with differing columns, on files made up for the tests."""

from __future__ import annotations

import os

from strata.sources.irregular import land_by_header
from strata.sources.tables import TableStore


def test_values_follow_the_header_and_misfits_are_kept_apart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(f"{landing}/new files")
    content = {
        "old.csv": 'id,Name\n1,"Ann, ""A""\nB"\n2\n3,\n4,Di,x\n',
        "new files/a+b.csv": 'office,Name,id\nHQ,Bo,5\n,"",6\nHQ,"Cy\nD"\n',
        "header only.csv": "Name\n",
        "empty.csv": "",
    }
    for name, text in content.items():
        with open(f"{landing}/{name}", "w") as file:
            file.write(text)
    store = TableStore(spark, scratch_dir)
    land_by_header(store, landing, "bronze.irregular_case", "bronze.irregular_case_quarantine", ["id", "Name"])
    landed = {tuple(r) for r in store.read("bronze.irregular_case").collect()}
    assert landed == {
        ("old.csv", "1", 'Ann, "A"\nB'),
        ("old.csv", "3", None),
        ("new files/a+b.csv", "5", "Bo"),
        ("new files/a+b.csv", "6", None),
    }
    apart = {tuple(r) for r in store.read("bronze.irregular_case_quarantine").collect()}
    assert apart == {("old.csv", "2"), ("old.csv", "4,Di,x"), ("new files/a+b.csv", 'HQ,"Cy\nD"')}
