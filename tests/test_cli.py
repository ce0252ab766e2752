"""The command line finds the jobs and stores a job's result."""

from __future__ import annotations

from strata.__main__ import jobs, main


def test_lists_the_jobs():
    names = jobs()
    assert {"hires_by_quarter", "silver_hires", "rule_failure_counts", "upsert_silver_hires", "delivery_gaps"} <= set(names)
    assert "classify_hires" not in names


def test_runs_a_job_into_parquet(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/q"
    assert main(["run", "hires_by_quarter", "--input", sf0001, "--output", out, "--year", "2021"]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["department", "job", "Q1", "Q2", "Q3", "Q4"]
    assert stored.count() > 0
    assert main(["run", "no_such_job", "--input", sf0001]) == 2
