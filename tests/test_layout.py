"""Clustered storage: every row once, and few files for a filter on either column."""

from __future__ import annotations
from strata.plans.hiring import silver_hires
from strata.plans.layout import files_for_filters, hires_stored_for_two_filters, write_clustered
from strata.sources.tables import TableStore


def test_few_equal_or_no_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, 7)] * 5, "id int, department_id int").selectExpr("id", "timestamp'2021-01-01' AS datetime", "department_id")
    write_clustered(store, rows, "silver.few")
    assert [r["files_needed"] for r in files_for_filters(store.read("silver.few")).collect()] == [5, 5]
    write_clustered(store, rows.limit(0), "silver.few")
    assert files_for_filters(store.read("silver.few")).count() == 0
