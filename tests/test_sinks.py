"""Tables, snapshots, the database sink, merges and incremental landing.

All rows, file names and database names are made up for the tests; the
databases are in-memory Derby databases inside the test JVM.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.plans import pipeline
from strata.sources.tables import TableStore

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def table_type(spark, table):
    return spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Type'").first()["data_type"]


def test_a_second_store_replaces_the_table_in_its_own_folder(spark, scratch_dir):
    first, second = TableStore(spark, f"{scratch_dir}/a"), TableStore(spark, f"{scratch_dir}/b")
    for store, rows in ((first, 3), (second, 4), (first, 5)):
        store.write(spark.range(rows), "bronze.t")
        assert store.count("bronze.t") == rows
        assert scratch_dir in store.read("bronze.t").inputFiles()[0]
        assert store.root in store.read("bronze.t").inputFiles()[0]


def _landed(spark):
    cols = "id string, name string, datetime string, department_id string, job_id string, source_file string, line_number bigint, landed_at timestamp"
    t1, t2 = "2021-01-01 00:00:00", "2021-02-01 00:00:00"
    rows = [
        ("1", "A", "x", "1", "1", "f1", 2, t1),
        ("1", "A", "x", "1", "1", "f1", 2, t1),  # the same line ingested twice
        ("2", "B", "x", "1", "1", "f1", 3, t1),
        ("3", "C", "x", "1", "1", "f2", 2, t2),
    ]
    df = spark.createDataFrame(rows, cols.replace("landed_at timestamp", "landed_at string"))
    lines = df.withColumn("landed_at", F.to_timestamp("landed_at"))
    listing = spark.createDataFrame(
        [("f1", 10, t1), ("f2", 10, t2), ("f3", 0, t2)], "file_path string, size_bytes bigint, modification_time string"
    ).withColumn("modification_time", F.to_timestamp("modification_time"))
    return listing, lines


def test_incremental_landing_takes_each_line_once(spark, scratch_dir):
    listing, lines = _landed(spark)
    root = f"{scratch_dir}/incremental"
    first = listing.where(F.col("file_path") == "f1")
    assert pipeline.ingest_new_files(spark, root, first, lines, prefix="f") == 1
    assert pipeline.ingest_new_files(spark, root, listing, lines, prefix="f") == 1
    assert pipeline.ingest_new_files(spark, root, listing, lines, prefix="f") == 0
    got = sorted((r["source_file"], r["line_number"]) for r in pipeline.ingested_lines(spark, root).collect())
    assert got == [("f1", 2), ("f1", 3), ("f2", 2)]


def test_incremental_landing_after_a_stop_before_commit(spark, scratch_dir):
    listing, lines = _landed(spark)
    root = f"{scratch_dir}/incremental"
    # A run that stopped after writing its staging folder but before the
    # commit leaves nothing behind that a later run would count.
    spark.createDataFrame([("f1", 2)], "source_file string, line_number bigint").write.parquet(
        f"{root}/_staging/stopped/data"
    )
    assert pipeline.ingest_new_files(spark, root, listing, lines, prefix="f") == 2
    assert pipeline.ingested_lines(spark, root).count() == 3


def test_merge_rewrites_only_touched_ranges(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    cols = "id int, name string, source_file string, line_number bigint, landed_at timestamp"
    first = spark.createDataFrame([(1, "a", "f1", 2, None), (10, "b", "f1", 3, None)], cols)
    pipeline.upsert_table(store, "silver.ranged", first, range_width=4)
    before = {r["partition"]: r for r in spark.sql("SHOW PARTITIONS silver.ranged").collect()}

    def location(value):
        described = spark.sql(f"DESCRIBE FORMATTED silver.ranged PARTITION (key_range={value})")
        return described.where("col_name = 'Location'").first()["data_type"]

    untouched = location(2)
    second = spark.createDataFrame([(2, "c", "f2", 2, None)], cols)
    merged = pipeline.upsert_table(store, "silver.ranged", second, range_width=4)
    assert location(2) == untouched
    assert sorted(r["id"] for r in merged.collect()) == [1, 2, 10]
    assert set(before) == {"key_range=0", "key_range=2"}


def test_merge_refuses_a_table_it_did_not_make(spark, scratch_dir):
    spark.createDataFrame([(1, "kept")], "id int, v string").write.saveAsTable("default.someone_elses")
    store = TableStore(spark, scratch_dir)
    updates = spark.createDataFrame([(1, "x", "f", 1, None)], "id int, v string, source_file string, line_number bigint, landed_at timestamp")
    with pytest.raises(ValueError, match="someone_elses"):
        pipeline.upsert_table(store, "default.someone_elses", updates)
    assert spark.table("default.someone_elses").collect()[0]["v"] == "kept"
    spark.sql("DROP TABLE default.someone_elses")
