"""Physical plan checks: no Python in the hot path, no cross products, pushdown."""

from __future__ import annotations

from strata.plans import hiring, quality, reports
from strata.plans.hiring import HiringInputs
from strata.plans.pipeline import stored_star, write_gold, write_silver
from strata.sources.tables import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_jobs_stay_in_the_jvm_without_cross_products(spark, sf0001):
    for job in (
        reports.hires_by_quarter,
        reports.departments_above_average,
        reports.hires_by_quarter_all_years,
        hiring.silver_hires,
        hiring.hire_reject_log,
        quality.source_file_quality_audit,
        quality.reject_reason_summary,
    ):
        plan = _plan(job(spark, sf0001))
        for banned in BANNED:
            assert banned not in plan, (job.__name__, banned)


def test_classification_scans_hires_once_and_broadcasts_dimensions(spark, sf0001):
    plan = _plan(hiring.silver_hires(spark, sf0001))
    assert plan.count("hired_employees.parquet") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_year_prefix_reaches_the_scan(spark, sf0001):
    plan = _plan(reports.hires_by_quarter(spark, sf0001))
    assert "StringStartsWith(datetime,2021-)" in plan


def test_stored_silver_year_bounds_are_pushed(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    write_silver(store, HiringInputs.read(spark, sf0001), hiring.DEFAULT_AS_OF)
    plan = _plan(stored_star(store, 2021))
    assert "GreaterThanOrEqual(datetime,2021-01-01" in plan
    assert "LessThan(datetime,2022-" in plan
    write_gold(store, 2021)


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(quality.exact_duplicate_hire_rows(spark, sf0001).select("copies"))
    assert "hired_employees.parquet" in plan
    plan = _plan(hiring.parse_timestamps(spark, sf0001))
    assert "ReadSchema: struct<datetime:string,source_file:string,line_number:bigint>" in plan
