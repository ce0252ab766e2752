"""Stored sketches against exact distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import duckdb_sql
from strata.plans.hiring import silver_hires
from strata.plans.summaries import MONTHLY_IDS, add_hires, distinct_ids_over, rolling_year_distinct_hires
from strata.sources.tables import TableStore
from tests.compare import duck


def test_estimates_are_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    exact = {(d, m): n for d, m, n in duck(base).execute(duckdb_sql.EXACT_ROLLING_YEAR_DISTINCT_HIRES).fetchall()}
    got = {(r[0], r[1]): r[2] for r in rolling_year_distinct_hires(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] / n - 1) for k, n in exact.items()) < 0.05


def test_new_hires_change_only_their_months(spark, sf0001, scratch_dir):
    spark.sql(f"DROP TABLE IF EXISTS {MONTHLY_IDS}")
    hires, store = silver_hires(spark, sf0001), TableStore(spark, scratch_dir)
    late = F.col("datetime") >= "2022-01-01"
    add_hires(store, hires.where(~late))
    files = {f for f in store.read(MONTHLY_IDS).inputFiles()}
    for _ in range(2):  # adding the same hires again changes nothing
        add_hires(store, hires.where(late | (F.col("datetime") >= "2021-12-01")))
    kept = {f for f in files if "month=2021-12" not in f}
    assert kept < files and kept <= set(store.read(MONTHLY_IDS).inputFiles())
    got = sorted(map(tuple, distinct_ids_over(store.read(MONTHLY_IDS)).collect()))
    assert got == sorted(map(tuple, rolling_year_distinct_hires(spark, sf0001).collect()))
