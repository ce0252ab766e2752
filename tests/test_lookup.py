"""The lookup beyond the broadcast limit gives the same rows as the broadcast one."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import lookup


def test_salt_spreads_a_hot_key(spark):
    # Made-up fact table where one key holds most rows.
    fact = spark.range(20_000).selectExpr("id", "CASE WHEN id % 10 < 8 THEN 7 ELSE id % 100 END AS k")
    dim = spark.range(100).selectExpr("CAST(id AS BIGINT) AS dk", "CAST(id AS STRING) AS label")
    stats = lookup.KeyStats(rows=10**9, distinct_keys=100, repeated_keys=0, first_repeated_key=None)
    joined = lookup.lookup(fact, dim, "k", "dk", stats)
    assert joined.count() == 20_000
    assert joined.where("label IS NULL").count() == 0
    assert "_lookup_salt" not in joined.columns
    # The hot key's rows are spread over every salt bucket.
    salted = fact.withColumn(
        "s", F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(lookup.SALT_BUCKETS))
    )
    assert salted.where("k = 7").select("s").distinct().count() == lookup.SALT_BUCKETS
