"""Generic operators on small hand-made tables (all values made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.operators.reports import above_group_mean, top_k


def test_group_mean_filter_and_top_k(spark):
    df = spark.createDataFrame(
        [(2021, 1, 5), (2021, 2, 1), (2021, 3, 3), (2022, 1, 2), (2022, 2, 2)], "year int, id int, hired long"
    )
    kept = sorted((r["year"], r["id"]) for r in above_group_mean(df, ["year"], "hired").collect())
    assert kept == [(2021, 1)]
    ranked = top_k(df, [F.desc("hired"), F.asc("id"), F.asc("year")], 3).collect()
    assert [(r["rank"], r["id"], r["hired"]) for r in ranked] == [(1, 1, 5), (2, 3, 3), (3, 1, 2)]
