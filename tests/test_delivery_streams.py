"""Streams that watch deliveries, one made-up file a batch."""

from __future__ import annotations

from datetime import datetime, timedelta

from strata.streaming.deliveries import append_to, missing_lines, without_redelivered

START = datetime(2021, 1, 1)


def stream(spark, folder, schema, batches):
    """A stream over ``batches`` of rows, whose times are given in days."""
    for number, rows in enumerate(batches):
        timed = [tuple(START + timedelta(days=v) if isinstance(v, float) else v for v in row) for row in rows]
        spark.createDataFrame(timed, schema).coalesce(1).write.parquet(f"{folder}/{number}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_a_line_is_dropped_for_a_week_and_then_forgotten(spark, scratch_dir):
    batches = [[("f", 1, 0.0), ("f", 2, 0.0), ("f", 1, 0.1)], [("f", 1, 3.0), ("g", 1, 3.0)], [("f", 2, 6.9)], [("h", 1, 20.0)], [("h", 2, 30.0)], [("f", 1, 31.0)]]
    rows = stream(spark, f"{scratch_dir}/in", "source_file string, line_number long, delivered_at timestamp", batches)
    query = append_to(without_redelivered(rows), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    got = sorted((r[0], r[1], (r[2] - START).days) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == [("f", 1, 0), ("f", 1, 31), ("f", 2, 0), ("g", 1, 3), ("h", 1, 20), ("h", 2, 30)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2


def test_files_without_lines_within_a_day_are_reported_once(spark, scratch_dir):
    files = [[("x/a", 0.0, 5), ("x/b", 0.0, 0), ("other", 0.0, 1)], [("x/c", 2.0, 5), ("x/d", 2.0, 5)], [("x/last", 99.0, 1)]]
    lines = [[("x/a", 1.0), ("x/a", 1.0), ("unlisted", 1.0)], [("x/b", 1.5), ("x/c", 1.9), ("x/d", 2.0)], [("x/last", 99.0)]]
    listing = stream(spark, f"{scratch_dir}/files", "file_path string, modification_time timestamp, size_bytes long", files)
    arrived = stream(spark, f"{scratch_dir}/lines", "source_file string, arrived_at timestamp", lines)
    append_to(missing_lines(listing, arrived, "x/"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == ["x/b", "x/c"]
