"""Shards from the bounded hash ring, on rows made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from strata.llm.hash_ring import assign_shards, settle_overflow, sharded_documents


def test_overflow_goes_to_the_next_arc_with_room():
    # Two shards own arcs 0 and 2, and arc 1; seven rows leave room for four and three.
    pieces = settle_overflow([5, 1, 1], [0, 1, 0], 2)
    assert pieces == [(0, 0, 4, 0, 0), (1, 0, 1, 1, 0), (0, 4, 5, 1, 1), (2, 0, 1, 1, 2)]


def test_counts_differ_by_at_most_one_and_slots_have_no_gap(spark):
    rows = spark.range(1003).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("k"), F.lit("x").alias("shard_name"))
    placed = assign_shards(rows, "k", shards=7, virtual_nodes=5).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert set(sizes.values()) == {143, 144} and len(sizes) == 7
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(n))


def test_a_new_shard_leaves_most_rows_where_they_are(spark):
    rows = spark.range(4000)
    before = {r["id"]: r["shard"] for r in assign_shards(rows, "id", 10, 100).collect()}
    after = {r["id"]: r["shard"] for r in assign_shards(rows, "id", 11, 100).collect()}
    assert sum(before[k] != after[k] for k in before) < 1600


def test_empty_table(spark):
    assert assign_shards(spark.range(0), "id").count() == 0


def test_odd_documents(spark, scratch_dir):
    rows = [(1, "a"), (1, "a"), (None, None), (2, ""), (3, "é" * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = sorted((r["doc_id"] or 0, r["size"]) for r in sharded_documents(spark, scratch_dir).collect())
    assert got == [(0, 8), (1, 9), (1, 9), (2, 8), (3, 10008)]


def test_older_shard_and_slot_are_replaced(spark):
    rows = spark.range(50).selectExpr("id", "7 AS shard", "'x' AS slot")
    found = assign_shards(rows, "id", 5)
    assert found.columns == ["id", "shard", "slot"]
    assert sorted(r[1:] for r in found.collect()) == [(shard, slot) for shard in range(5) for slot in range(10)]
