"""Streaming jobs on small hand-made deliveries, with restarts from the checkpoint."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from strata.plans.hiring import HiringInputs
from strata.sources.tables import TableStore
from strata.streaming import hires as streams

# Made-up deliveries: (source_file, landed_at, rows of (id, name, datetime, dept, job)).
DELIVERIES = [
    ("f1", "2021-01-10 00:00:00", [("1", "Ann", "2021-01-01T10:00:00", "1", "1"),
                                   ("2", "Bo", "2021-01-02T10:00:00", "2", "1"),
                                   ("x", "Bad", "2021-01-02T10:00:00", "1", "1")]),
    ("f2", "2021-01-20 00:00:00", [("3", "Cy", "2021-01-15T10:00:00", "1", "1"),
                                   ("4", "Di", "2021-01-03T10:00:00", "1", "9")]),
    ("f3", "2021-02-01 00:00:00", [("5", "Ed", "2021-01-04T10:00:00", "1", "1"),
                                   ("6", "Flo", "2021-01-30T10:00:00", "2", "1"),
                                   ("6", "Flo", "2021-01-30T10:00:00", "2", "1")]),
    ("f4", "2021-02-10 00:00:00", [("7", "Gus", "2021-01-23T10:00:00", "1", "1"),
                                   ("8", "Hal", "2021-01-24T00:00:00", "2", "1")]),
]


def _dims(spark):
    deps = spark.createDataFrame([("1", "Sales"), ("2", "Legal")], "department_id string, department string")
    jobs = spark.createDataFrame([("1", "Clerk")], "job_id string, job string")
    return deps, jobs


def _write_delivery(spark, folder, seq, delivery):
    source, landed, rows = delivery
    df = spark.createDataFrame(
        [(*r, source, i + 2, landed) for i, r in enumerate(rows)],
        "id string, name string, datetime string, department_id string, job_id string, "
        "source_file string, line_number bigint, landed_at string",
    ).withColumn("landed_at", F.to_timestamp("landed_at"))
    path = f"{folder}/{seq:04d}"
    df.coalesce(1).write.parquet(path + "-tmp")
    part = [p for p in os.listdir(path + "-tmp") if p.endswith(".parquet")][0]
    target = f"{folder}/{seq:04d}.parquet"
    os.rename(f"{path}-tmp/{part}", target)
    stamp = 1_600_000_000 + seq
    os.utime(target, (stamp, stamp))
    return df


def _expected_daily(delay_days=7):
    """The drop rule spelled out in plain Python over the deliveries above."""
    accepted = {("1", "1"), ("2", "1")}
    watermark = None
    kept = {}
    for _, _, rows in DELIVERIES:
        seen = []
        for rid, name, ts, dept, job in rows:
            if not rid.isdigit() or (dept, job) not in accepted:
                continue
            t = datetime.fromisoformat(ts)
            day = t.date()
            end = datetime(day.year, day.month, day.day) + timedelta(days=1)
            seen.append(t)
            if watermark is not None and end <= watermark:
                continue
            kept[(int(dept), day)] = kept.get((int(dept), day), 0) + 1
        if seen:
            mark = max(seen) - timedelta(days=delay_days)
            watermark = mark if watermark is None else max(watermark, mark)
    return kept


def test_daily_counts_drop_rows_behind_the_watermark(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    deps, jobs = _dims(spark)
    inputs = HiringInputs(None, deps, jobs)
    out, ckpt = f"{scratch_dir}/daily", f"{scratch_dir}/ckpt"
    for seq, d in enumerate(DELIVERIES):
        _write_delivery(spark, folder, seq, d)
        if seq in (1, 3):  # stop and restart twice along the way
            rows = streams.read_hire_rows(spark, folder, files_per_batch=1)
            streams.daily_hires_stream(rows, inputs, out, ckpt).awaitTermination()
    got = {(r["department_id"], r["day"]): r["hires"] for r in streams.read_daily_hires(spark, out).collect()}
    expected = _expected_daily()
    assert got == expected
    # The rule really dropped something in this made-up stream.
    assert sum(expected.values()) < 8


def test_daily_counts_do_not_depend_on_the_batches(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    for seq, d in enumerate(DELIVERIES):
        _write_delivery(spark, folder, seq, d)
    for files in (2, 4):
        out = f"{scratch_dir}/daily-{files}"
        rows = streams.read_hire_rows(spark, folder, files_per_batch=files)
        streams.daily_hires_stream(rows, HiringInputs(None, *_dims(spark)), out, f"{out}-checkpoint").awaitTermination()
        got = {(r["department_id"], r["day"]): r["hires"] for r in streams.read_daily_hires(spark, out).collect()}
        assert got == _expected_daily()


def test_small_deliveries_share_a_batch(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    for seq, d in enumerate(DELIVERIES):
        _write_delivery(spark, folder, seq, d)
    out = f"{scratch_dir}/rejects"
    query = streams.reject_counts_stream(streams.read_hire_rows(spark, folder), HiringInputs(None, *_dims(spark)), out, f"{out}-checkpoint")
    query.awaitTermination()
    assert os.listdir(out) == ["version-000000000000"]


def test_running_reports_equal_batch_reports(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    deps, jobs = _dims(spark)
    inputs = HiringInputs(None, deps, jobs)
    reports = {"q": streams.quarterly_report_stream, "r": streams.reject_counts_stream, "a": streams.above_average_stream}
    for seq, d in enumerate(DELIVERIES):
        _write_delivery(spark, folder, seq, d)
        if seq in (1, 3):  # every stream stops and starts again from its checkpoint
            for name, start in reports.items():
                rows = streams.read_hire_rows(spark, folder, files_per_batch=2)
                start(rows, inputs, f"{scratch_dir}/{name}", f"{scratch_dir}/c{name}", state_partitions=2).awaitTermination()
    quarterly = {(r["department"], r["job"]): tuple(r)[2:] for r in streams.read_report(spark, f"{scratch_dir}/q").collect()}
    assert quarterly == {("Sales", "Clerk"): (4, 0, 0, 0), ("Legal", "Clerk"): (4, 0, 0, 0)}
    rejects = {r["error_reason"]: r["rejected_rows"] for r in streams.read_report(spark, f"{scratch_dir}/r").collect()}
    assert sum(rejects.values()) == 2
    # Both departments hired four: a tie, so nobody is above the mean.
    above = streams.read_report(spark, f"{scratch_dir}/a")
    assert above.count() == 0 and above.columns == ["id", "department", "hired"]


def test_sink_without_clean_rows_reads_as_empty(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    _write_delivery(spark, folder, 0, ("f", "2021-01-10 00:00:00", [("x", "Bad", None, "1", "1")]))
    silver, log = f"{scratch_dir}/silver", f"{scratch_dir}/log"
    rows = streams.read_hire_rows(spark, folder)
    streams.validate_stream(rows, HiringInputs(None, *_dims(spark)), silver, log, f"{scratch_dir}/c").awaitTermination()
    assert streams.read_batches(spark, silver).count() == 0
    assert streams.read_batches(spark, log, streams.REJECT_SCHEMA).count() == 1


def test_landed_lines_carry_the_file_name_as_it_is(spark, scratch_dir):
    folder = f"{scratch_dir}/landing area/in"
    os.makedirs(folder)
    with open(f"{folder}/new hires+50%.csv", "w") as out:
        out.write("id,Name,datetime,department_id,job_id\n1,Ann,2021-01-01T00:00:00,1,1\n")
    store = TableStore(spark, f"{scratch_dir}/tables")
    rows = streams.read_hire_csv_files(spark, f"{scratch_dir}/landing area", "in/*.csv")
    streams.land_hire_files(rows, store, f"{scratch_dir}/c", "bronze.streamed_names").awaitTermination()
    assert [r["source_file"] for r in store.read("bronze.streamed_names").collect()] == ["in/new hires+50%.csv"]
