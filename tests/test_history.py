"""The record history against the table of current records as of several moments."""

from __future__ import annotations

from datetime import datetime

import pytest
from strata.plans.hiring import DEFAULT_AS_OF, HiringInputs
from strata.plans.history import hire_record_history, record_versions, versions_at


def test_returning_values_and_repeated_rows(spark):
    day = lambda n: datetime(2021, 1, n)
    rows = [(1, v, day(1), 1, 1, "f", n, day(n)) for n, v in enumerate("AABBA", 1)] + [(2, None, None, None, None, "f", 9, day(2))] * 2
    columns = "id int, name string, datetime timestamp, department_id int, job_id int, source_file string, line_number long, landed_at timestamp"
    versions = record_versions(spark.createDataFrame(rows, columns))
    got = {(r["id"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in versions.collect()}
    assert got == {(1, "A", 1, 3), (1, "B", 3, 5), (1, "A", 5, None), (2, None, 2, None)}
    asked = spark.createDataFrame([(1, day(4), "x"), (1, day(5), "y"), (2, day(1), "too early"), (3, day(9), "unknown")], "id int, moment timestamp, tag string")
    assert sorted((r["tag"], r["name"]) for r in versions_at(versions, asked).collect()) == [("x", "B"), ("y", "A")]
