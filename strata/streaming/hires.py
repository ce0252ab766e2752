"""Structured Streaming versions of landing, validation and the reports.

Hire rows arrive as files in a landing folder.  Each job reads them with the
file stream source, joins each micro-batch to the static dimensions (a
broadcast stream-static join behind the same size check as the batch jobs)
and writes through a sink that survives restarts from its checkpoint:

* appends go to the file sink, whose commit log makes each file's rows
  appear exactly once;
* two-sink outputs are written by ``foreachBatch`` into folders partitioned
  by batch id, replacing that batch's partition, so a replayed batch
  overwrites its own earlier attempt instead of adding to it;
* running reports keep their aggregates in the state store and write a new
  version of the report after each batch, so readers always find a whole one.

``as_of`` is fixed when a job is built, never read from the clock per batch.
Stateful jobs take ``state_partitions``: the number of state-store
partitions, fixed in the checkpoint at the first start.  Adaptive execution
does not resize streams, so size it for the state (one row per report cell
or per department and day) and the per-batch input, not for a batch job.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata.functions.calendar import utc_date, utc_quarter, utc_year
from strata.operators.reports import QUARTERS, above_mean
from strata.plans.hiring import (
    DEFAULT_AS_OF,
    DEFAULT_YEAR,
    DEPARTMENTS,
    JOBS,
    HiringInputs,
    classify_hires,
    reject_rows,
    silver_rows,
)
from strata.sources import files
from strata.sources.csv import READ_OPTIONS, text_schema
from strata.sources.files import path_below
from strata.sources.tables import TableStore

# Columns of a landed hire row.
HIRE_ROW_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("datetime", StringType()),
        StructField("department_id", StringType()),
        StructField("job_id", StringType()),
        StructField("source_file", StringType()),
        StructField("line_number", LongType()),
        StructField("landed_at", TimestampType()),
    ]
)
CLEAN_HIRE_SCHEMA = "id int, name string, datetime timestamp, department_id int, job_id int"
REJECT_SCHEMA = (
    "id string, name string, datetime timestamp, department_id string, job_id string, "
    "error_reason string, datetime_raw string"
)
DAILY_SCHEMA = "department_id int, day date, hires bigint, latest timestamp, batch_id bigint"
HIRE_CSV_HEADER = ("id", "Name", "datetime", "department_id", "job_id")

# Files older than this, relative to the newest file seen, would be skipped
# by the file source; replays of old deliveries need a wide window.
_MAX_FILE_AGE = "36500d"

# Input bytes of a micro-batch.  Each batch has a fixed cost, so small
# deliveries are taken together.
BATCH_BYTES = 64 << 20

# Versions of a running report that a query leaves for readers still at work.
KEPT_VERSIONS = 10

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _starting_with(spark: SparkSession, settings: dict[str, str]):
    """Session settings in force while a query starts, restored afterwards.

    A streaming query keeps a copy of the session settings it started with
    (and stores its state partition count in the checkpoint), so the
    session's own values can be put back at once.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _state_settings(state_partitions: int | None) -> dict[str, str]:
    return {} if state_partitions is None else {_SHUFFLE_PARTITIONS: str(state_partitions)}


def _batches(files_per_batch: int | None) -> dict[str, int]:
    """Source option that limits a micro-batch, by default to :data:`BATCH_BYTES`."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def read_hire_rows(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stream of hire rows from files in ``folder``, oldest file first."""
    return (
        spark.readStream.format(fmt)
        .schema(HIRE_ROW_SCHEMA)
        .options(**_batches(files_per_batch))
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(folder)
    )


def read_hire_csv_files(
    spark: SparkSession, landing_root: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of delivered hire CSV files with a fixed all-text schema.

    ``source_file`` is each file's path relative to ``landing_root``.
    """
    rows = (
        spark.readStream.options(**READ_OPTIONS)
        .option("header", "true")
        .options(**_batches(files_per_batch))
        .option("maxFileAge", _MAX_FILE_AGE)
        .schema(text_schema(HIRE_CSV_HEADER))
        .csv(f"{landing_root.rstrip('/')}/{pattern}")
    )
    return rows.select(
        path_below(landing_root).alias("source_file"),
        "id",
        F.col("Name").alias("name"),
        "datetime",
        "department_id",
        "job_id",
    )


def land_hire_files(
    rows: DataFrame,
    store: TableStore,
    checkpoint: str,
    table: str = "bronze.hired_employees",
    available_now: bool = True,
) -> StreamingQuery:
    """Append streamed hire lines to a catalog table, exactly once per file."""
    store.create_layers([table.split(".", 1)[0]])
    writer = (
        rows.writeStream.format(store.fmt)
        .option("path", store.location(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def validate_stream(
    rows: DataFrame,
    inputs: HiringInputs,
    silver_path: str,
    log_path: str,
    checkpoint: str,
    as_of: datetime = DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Classify streamed hires; clean rows go to ``silver_path``, rejects to ``log_path``.

    ``inputs.hires`` is ignored; the dimensions are read whole once.
    """
    departments, jobs = inputs.departments.pin(), inputs.jobs.pin()

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_hires(batch, departments, jobs, as_of).persist()
        try:
            _replace_batch(silver_rows(classified), silver_path, batch_id)
            _replace_batch(reject_rows(classified), log_path, batch_id)
        finally:
            classified.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str = CLEAN_HIRE_SCHEMA) -> DataFrame:
    """Rows written by a ``foreachBatch`` sink, without the batch id.

    With its schema declared, a sink that never received a row reads as empty.
    """
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a running report."""
    return spark.read.parquet(f"{path}/{max(files.names(spark, f'{path}/version-*'))}")


def _running_report(
    report: DataFrame,
    path: str,
    checkpoint: str,
    finish,
    available_now: bool,
    state_partitions: int | None,
) -> StreamingQuery:
    spark, written = report.sparkSession, []

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{path}/version-{batch_id:012d}"
        if files.exists(spark, version):  # this batch is repeated after a stop
            return
        staged = f"{path}/_staging-{uuid.uuid4().hex}"
        finish(batch).write.parquet(staged)
        files.rename(spark, staged, version)
        written.append(version)
        if len(written) > KEPT_VERSIONS:
            files.remove(spark, written.pop(0))

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _starting_with(report.sparkSession, _state_settings(state_partitions)):
        return writer.start()


def _clean_labelled(rows: DataFrame, inputs: HiringInputs, as_of: datetime) -> DataFrame:
    classified = classify_hires(
        rows, inputs.departments.pin(), inputs.jobs.pin(), as_of, (DEPARTMENTS.name, JOBS.name)
    )
    return classified.where(F.col("error_reason").isNull())


def quarterly_report_stream(
    rows: DataFrame,
    inputs: HiringInputs,
    path: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    as_of: datetime = DEFAULT_AS_OF,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the quarterly report at ``path`` current, see :func:`read_report`."""
    clean = _clean_labelled(rows, inputs, as_of).where(utc_year("hire_time") == F.lit(year))
    q = utc_quarter("hire_time")
    report = clean.groupBy("department", "job").agg(
        *[F.count_if(q == i + 1).alias(name) for i, name in enumerate(QUARTERS)]
    )
    return _running_report(
        report,
        path,
        checkpoint,
        lambda b: b.orderBy("department", "job"),
        available_now,
        state_partitions,
    )


def above_average_stream(
    rows: DataFrame,
    inputs: HiringInputs,
    path: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    as_of: datetime = DEFAULT_AS_OF,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the above-average departments report current as rows arrive.

    The state holds one count per department; after each batch the mean is
    taken over that small table and the report replaced, so departments may
    enter and leave it.
    """
    clean = _clean_labelled(rows, inputs, as_of).where(utc_year("hire_time") == F.lit(year))
    counts = clean.groupBy(
        F.col("department_key").alias("id"), "department"
    ).agg(F.count(F.lit(1)).alias("hired"))

    def finish(batch: DataFrame) -> DataFrame:
        return above_mean(batch, "hired").orderBy(F.desc("hired"), F.asc("id"))

    return _running_report(counts, path, checkpoint, finish, available_now, state_partitions)


def reject_counts_stream(
    rows: DataFrame,
    inputs: HiringInputs,
    path: str,
    checkpoint: str,
    as_of: datetime = DEFAULT_AS_OF,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running count of rejected hire rows per reason."""
    classified = classify_hires(rows, inputs.departments.pin(), inputs.jobs.pin(), as_of)
    counts = (
        classified.where(F.col("error_reason").isNotNull())
        .groupBy("error_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    return _running_report(
        counts, path, checkpoint, lambda b: b, available_now, state_partitions
    )


def daily_hires_stream(
    rows: DataFrame,
    inputs: HiringInputs,
    path: str,
    checkpoint: str,
    delay: str = "7 days",
    as_of: datetime = DEFAULT_AS_OF,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Clean hires per department and UTC day; rows behind the watermark are dropped.

    The watermark trails the latest hire time seen by ``delay`` and moves on
    after each source file, in the order of landing; a row whose day closed
    before its file came is dropped.  Spark's own watermark moves once per
    batch.  This one is worked out inside a batch, so a batch takes many
    small files and the counts do not depend on how files fall into batches.
    All rows of a source file must come in one batch.

    Each batch writes its own counts with the latest hire time (replacing
    that batch's partition), from which the next batches and restarts go on;
    :func:`read_daily_hires` adds them up.
    """
    departments, jobs = inputs.departments.pin(), inputs.jobs.pin()

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_hires(batch, departments, jobs, as_of).persist()
        try:
            _replace_batch(_daily_counts(classified, _latest_hire(batch.sparkSession, path, batch_id), delay), path, batch_id)
        finally:
            classified.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _starting_with(rows.sparkSession, _state_settings(state_partitions)):
        return writer.start()


def _latest_hire(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Latest hire time, in microseconds, that the batches before ``batch_id`` counted."""
    if not files.exists(spark, path):
        return None
    earlier = spark.read.schema(DAILY_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id)
    return earlier.agg(F.max(F.unix_micros("latest"))).first()[0]


def _daily_counts(classified: DataFrame, latest: int | None, delay: str) -> DataFrame:
    clean = F.col("error_reason").isNull()
    deliveries = classified.groupBy("source_file").agg(
        F.max("landed_at").alias("landed"), F.max(F.when(clean, F.col("hire_time"))).alias("latest")
    )
    # One row per source file of the batch.
    before = Window.orderBy("landed", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("latest").over(before), F.timestamp_micros(F.lit(latest).cast("bigint")))
    marks = deliveries.select("source_file", (seen - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    hires = classified.where(clean).select(
        "source_file", F.col("department_key").alias("department_id"), "hire_time", F.window("hire_time", "1 day").alias("window")
    )
    kept = hires.join(F.broadcast(marks), "source_file").where("watermark IS NULL OR window.end > watermark")
    return kept.groupBy("department_id", utc_date(F.col("window.start")).alias("day")).agg(
        F.count(F.lit(1)).alias("hires"), F.max("hire_time").alias("latest")
    )


def read_daily_hires(spark: SparkSession, path: str) -> DataFrame:
    """Count per (department_id, day) from :func:`daily_hires_stream` output."""
    counts = spark.read.schema(DAILY_SCHEMA).parquet(path)
    return counts.groupBy("department_id", "day").agg(F.sum("hires").alias("hires"))
