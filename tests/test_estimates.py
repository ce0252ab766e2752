"""Approximate jobs checked against exact answers within their stated error."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.plans import hiring, reports
from strata.plans.quality import sample_rejects_for_review


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = reports.approx_distinct_hires_per_department(spark, sf001)
    exact = reports.star_join(spark, sf001).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )
    rows = approx.join(exact, "department_id").collect()
    assert rows
    for r in rows:
        assert r["exact_rows"] == r["rows"]
        assert abs(r["approx_distinct_ids"] - r["ids"]) <= 0.05 * r["ids"]


def test_quantiles_are_real_values_with_small_rank_error(spark, sf001):
    q = reports.approx_hire_time_quantiles(spark, sf001)
    silver = hiring.silver_hires(spark, sf001)
    ranked = silver.select(
        "department_id", "datetime",
        F.rank().over(Window.partitionBy("department_id").orderBy("datetime")).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy("department_id", "datetime")).alias("dups"),
    ).distinct()
    for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        joined = q.join(
            ranked, (q["department_id"] == ranked["department_id"]) & (q[col] == ranked["datetime"]), "left"
        ).select(q["department_id"], "n", "lo", "dups").collect()
        for r in joined:
            assert r["lo"] is not None, "quantile is not one of the department's times"
            target = p * r["n"]
            lo, hi = r["lo"], r["lo"] + r["dups"] - 1
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * r["n"] + 1


def test_sample_sizes_and_membership(spark, sf001):
    sample = sample_rejects_for_review(spark, sf001, n=50, seed=3)
    log = hiring.hire_reject_log(spark, sf001)
    per_reason = {r["error_reason"]: r["count"] for r in log.groupBy("error_reason").count().collect()}
    got = {r["error_reason"]: r["count"] for r in sample.groupBy("error_reason").count().collect()}
    assert got == {k: min(50, v) for k, v in per_reason.items()}
    # Every sampled row is a log row, drawn no more often than it occurs.
    cols = sample.columns
    over = sample.groupBy(*cols).count().alias("s").join(
        log.groupBy(*cols).count().alias("l"), [sample[c].eqNullSafe(log[c]) for c in cols], "left"
    )
    assert over.where(F.col("l.count").isNull() | (F.col("s.count") > F.col("l.count"))).count() == 0
    again = sample_rejects_for_review(spark, sf001, n=50, seed=3)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)
