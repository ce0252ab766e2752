"""Global places and windows over the rows before, without a single task for all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.ordering import numbered, over_preceding


def test_places_and_preceding_rows_cross_all_borders(spark):
    rows = spark.range(0, 500, 1, 7).select((F.col("id") * 37 % 500).alias("v"))
    placed = numbered(rows, F.desc("v"))
    assert {(r["v"], r["place"]) for r in placed.collect()} == {(v, 500 - v) for v in range(500)}
    before = over_preceding(placed, "place", 3, lambda w: {"earlier": F.collect_list("v").over(w)}, block=4)
    got = {r["v"]: sorted(r["earlier"]) for r in before.collect()}
    assert got == {v: [x for x in (v + 1, v + 2, v + 3) if x < 500] for v in range(500)}
    assert numbered(rows.limit(0), "v").count() == 0
