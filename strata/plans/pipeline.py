"""The stored pipeline: bronze, silver and logs, gold, backups, publishing.

These jobs write tables.  Table names are ``layer.name``; every table is
stored under a root folder (see :class:`strata.sources.tables.TableStore`).
The ``(spark, base_dir)`` jobs at the bottom store under a fresh folder in
the session's shared folder (``spark.checkpoint.dir``) and read results
back from storage, so they report what was really written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import in_year, utc_quarter, utc_year
from strata.operators.lookup import key_stats, lookup
from strata.operators.setops import spread_by_key
from strata.plans.hiring import (
    CLASSIFIED_COLUMNS,
    DEFAULT_AS_OF,
    DEFAULT_YEAR,
    DEPARTMENTS,
    HIRE_TEXT_COLUMNS,
    JOBS,
    HiringInputs,
    classify_dimension,
    reject_rows,
    silver_rows,
)
from strata.plans import hiring, reports
from strata.plans.quality import reconciliation, require_balanced, require_consistent
from strata.plans.reports import department_counts, departments_above_mean, quarterly_report
from strata.session import run_dir
from strata.sources import files, jdbc, snapshots
from strata.sources.csv import read_csv_text, rename_column
from strata.sources.given import read_table
from strata.sources.tables import TableStore, table_counts

SILVER_TABLES = ("silver.hired_employees", "silver.departments", "silver.jobs")
LOG_TABLES = ("logs.hired_errors", "logs.departments_errors", "logs.jobs_errors")
BRONZE_TABLES = ("bronze.hired_employees", "bronze.departments", "bronze.jobs")
GOLD_QUARTERLY = "gold.report_hired_by_quarter"
GOLD_ABOVE_AVERAGE = "gold.report_dept_hires_above_avg"
GOLD_TABLES = (GOLD_QUARTERLY, GOLD_ABOVE_AVERAGE)

HIRE_CSV_HEADER = ("id", "Name", "datetime", "department_id", "job_id")
HIRES_PREFIX = "landing/hired_employees/"


# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------


def land_bronze(
    store: TableStore, hires_csv: str, departments_csv: str, jobs_csv: str, multiline: bool = True
) -> None:
    """Land the three CSV deliveries as text tables, unfiltered.

    Hires have a header (its ``Name`` column becomes ``name``); dimensions
    are headerless and named by position.  Rerunning replaces the tables.
    With ``multiline=False``, for hires without line breaks in their fields,
    one large file is read by many tasks instead of one.
    """
    spark = store.spark
    hires = read_csv_text(spark, hires_csv, HIRE_CSV_HEADER, header=True, multiline=multiline)
    store.write(rename_column(hires, "Name", "name"), "bronze.hired_employees")
    store.write(
        read_csv_text(spark, departments_csv, ("department_id", "department"), header=False),
        "bronze.departments",
    )
    store.write(read_csv_text(spark, jobs_csv, ("job_id", "job"), header=False), "bronze.jobs")


def write_silver(store: TableStore, inputs: HiringInputs, as_of: datetime) -> None:
    """Validate and write the three reject logs, then the three silver tables.

    The dimension key checks run first, so a repeated accepted key stops
    the step before anything is written.  The hires are read and classified
    once: the executors keep the classified rows on disk until both hire
    tables are written, and classify again only what a lost executor held.
    """
    departments = inputs.departments.checked()
    jobs = inputs.jobs.checked()
    classified = inputs.classified(as_of).select(*HIRE_TEXT_COLUMNS, *CLASSIFIED_COLUMNS)
    classified = classified.persist(StorageLevel.DISK_ONLY)
    try:
        store.write(reject_rows(classified), "logs.hired_errors")
        store.write(silver_rows(classified), "silver.hired_employees")
    finally:
        classified.unpersist()
    dept_rows = classify_dimension(inputs.departments_raw, DEPARTMENTS)
    job_rows = classify_dimension(inputs.jobs_raw, JOBS)
    store.write(dept_rows.where(F.col("error_reason").isNotNull()), "logs.departments_errors")
    store.write(job_rows.where(F.col("error_reason").isNotNull()), "logs.jobs_errors")
    store.write(departments, "silver.departments")
    store.write(jobs, "silver.jobs")


def stored_star(store: TableStore, year: int | None = None) -> DataFrame:
    """Silver hires with labels from the stored silver dimensions.

    The year bounds are a range on the stored timestamp, which Parquet
    pushes into the scan.
    """
    hires = store.read("silver.hired_employees")
    if year is not None:
        hires = hires.where(in_year("datetime", year))
    return with_labels(store, hires)


def with_labels(store: TableStore, rows: DataFrame) -> DataFrame:
    """Add the labels of ``department_id`` and ``job_id`` from the stored silver dimensions."""
    out = rows
    for table, key, label in (
        ("silver.departments", "department_id", "department"),
        ("silver.jobs", "job_id", "job"),
    ):
        dim = store.read(table).select(F.col(key).alias(f"_{key}"), label)
        out = lookup(out, dim, key, f"_{key}", key_stats(dim, f"_{key}")).drop(f"_{key}")
    return out


def stored_balance(store: TableStore, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each raw source against the stored silver and log tables.

    ``raw`` maps ``hired_employees``, ``departments`` and ``jobs`` to their
    unfiltered rows.
    """
    rows = []
    for accepted, rejected in zip(SILVER_TABLES, LOG_TABLES):
        name = accepted.split(".")[1]
        counts = raw[name].count(), store.count(accepted), store.count(rejected)
        rows.append((name, *counts, counts[0] == counts[1] + counts[2]))
    return store.spark.createDataFrame(
        rows,
        "source_table string, input_rows bigint, accepted_rows bigint, rejected_rows bigint, balanced boolean",
    )


def stored_reconciliation(store: TableStore, year: int) -> DataFrame:
    """The stored reports' totals against a count of the stored clean hires of ``year``."""
    hires = store.read("silver.hired_employees").where(in_year("datetime", year))
    return reconciliation(store.read(GOLD_QUARTERLY), store.read(GOLD_ABOVE_AVERAGE), hires)


def write_gold(store: TableStore, year: int) -> None:
    """Write both reports from the stored silver tables (empty reports keep their schema)."""
    star = stored_star(store, year)
    store.write(quarterly_report(star).orderBy("department", "job"), GOLD_QUARTERLY)
    store.write(departments_above_mean(department_counts(star)), GOLD_ABOVE_AVERAGE)


def merge_latest(
    current: DataFrame | None,
    updates: DataFrame,
    key: str = "id",
    order: Sequence[str] = ("landed_at", "source_file", "line_number"),
) -> DataFrame:
    """One row per key: the row with the largest ``order`` values wins.

    ``max`` over a struct is an ordinary aggregate, combined map-side, so
    a hot key costs one record per task; no window sort of whole groups.
    Merging the same updates twice changes nothing.
    """
    rows = updates if current is None else current.unionByName(updates)
    others = [c for c in rows.columns if c != key and c not in order]
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *others)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in rows.columns if c != key])


# Keys per partition of a merged table.  Hire ids are issued in landing
# order, so one delivery touches few ranges and a merge rewrites only those.
KEY_RANGE_WIDTH = 1 << 20
KEY_RANGE = "key_range"


def upsert_table(
    store: TableStore,
    table: str,
    updates: DataFrame,
    key: str = "id",
    range_width: int = KEY_RANGE_WIDTH,
) -> DataFrame:
    """Merge ``updates`` into ``table`` by key and return the new contents.

    The table is partitioned by ``key_range = floor(key / range_width)``.  A
    merge reads only the partitions its updates touch (partition pruning),
    merges them with :func:`merge_latest`, writes them into a new version
    folder and points those partitions at it; untouched partitions are
    neither read nor rewritten.  Each partition switches in one catalog
    step, so a reader never sees a half-written partition, and merging the
    same updates again changes nothing.
    """
    spark = store.spark
    store.create_layers([table.split(".", 1)[0]])
    updates = updates.withColumn(KEY_RANGE, F.floor(F.col(key) / range_width).cast("bigint"))
    # The distinct ranges are few: at most 2**32 / range_width values.
    touched = [r[0] for r in updates.select(KEY_RANGE).distinct().collect()]
    exists = _owned_by(store, table)
    if not touched:
        return spark.table(table) if exists else updates
    current = spark.table(table).where(F.col(KEY_RANGE).isin(touched)) if exists else None
    merged = merge_latest(current, updates, key)
    merged = merged.select(*[c for c in merged.columns if c != KEY_RANGE], KEY_RANGE)
    version = f"{store.location(table)}/v-{uuid.uuid4().hex[:12]}"
    merged.write.format(store.fmt).partitionBy(KEY_RANGE).save(version)
    if not exists:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in merged.schema)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING {store.fmt} "
            f"PARTITIONED BY ({KEY_RANGE}) LOCATION '{version}' "
            f"TBLPROPERTIES ('{STORE_PROPERTY}' = '{store.root}')"
        )
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    else:
        for value in touched:
            part = f"PARTITION ({KEY_RANGE}={value})"
            folder = f"{version}/{KEY_RANGE}={value}"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    return spark.table(table)


STORE_PROPERTY = "strata.store"


def _owned_by(store: TableStore, table: str) -> bool:
    """True when ``table`` exists and was created by this store.

    Catalog names are shared by the whole session.  A table of the same
    name made by another store is external, so unregistering it leaves its
    files in place; any other table is refused rather than touched.
    """
    spark = store.spark
    if not spark.catalog.tableExists(table):
        return False
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    owner = props.get(STORE_PROPERTY)
    if owner == store.root:
        return True
    if owner is None:
        raise ValueError(f"{table} exists and was not made by a table store; use another name")
    spark.sql(f"DROP TABLE {table}")
    return False


def accepted_candidates(inputs: HiringInputs, as_of: datetime) -> DataFrame:
    """Accepted hire rows with their landing columns, for the current-record table."""
    classified = inputs.classified(as_of)
    return classified.where(F.col("error_reason").isNull()).select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        F.col("department_key").alias("department_id"),
        F.col("job_key").alias("job_id"),
        "source_file",
        "line_number",
        "landed_at",
    )


def ingest_new_files(
    spark: SparkSession,
    root: str,
    listing: DataFrame,
    lines: DataFrame,
    prefix: str = HIRES_PREFIX,
) -> int:
    """Ingest the lines of listed files not ingested before; returns the number of files.

    A run writes its lines and the list of its files into one staging
    folder and then moves that folder into ``<root>/runs`` in a single
    rename, so data and record commit together: a stop before the rename
    leaves nothing recorded (the files are taken again next time), a stop
    after it leaves both.  Lines are de-duplicated on (source_file,
    line_number) and never taken twice.
    """
    runs = f"{root}/runs"
    candidates = listing.where(
        F.col("file_path").startswith(prefix) & (F.col("size_bytes") > 0)
    ).select("file_path", "modification_time")
    done = None
    if files.has_match(spark, f"{runs}/*/files"):
        done = spark.read.parquet(f"{runs}/*/files")
        candidates = candidates.join(done, ["file_path", "modification_time"], "left_anti")
    candidates = candidates.distinct()
    stats = key_stats(candidates.select("file_path").distinct(), "file_path")
    if stats.rows == 0:
        return 0
    # A file may be listed with several modification times; its lines are taken once.
    wanted = candidates.select(F.col("file_path").alias("_file")).distinct()
    new_lines = lookup(lines, wanted, "source_file", "_file", stats, how="inner").drop("_file")
    line = ["source_file", "line_number"]
    new_lines = spread_by_key(new_lines, line, lines.count()).dropDuplicates(line)
    if done is not None:
        # A path delivered again with a new modification time may repeat
        # lines already landed.  Only then are the landed keys of those
        # paths read and subtracted; the usual run reads no landed data.
        redelivered = candidates.select("file_path").join(
            done.select("file_path").distinct(), "file_path", "left_semi"
        )
        if not redelivered.isEmpty():
            landed = spark.read.parquet(f"{runs}/*/data").select("source_file", "line_number")
            landed = landed.join(
                redelivered.withColumnRenamed("file_path", "source_file"), "source_file", "left_semi"
            )
            new_lines = new_lines.join(landed, ["source_file", "line_number"], "left_anti")
    stage = f"{root}/_staging/{uuid.uuid4().hex}"
    new_lines.select(
        "source_file", "line_number", *HIRE_TEXT_COLUMNS, "landed_at"
    ).write.parquet(f"{stage}/data")
    candidates.write.parquet(f"{stage}/files")
    files.rename(spark, stage, f"{runs}/run-{uuid.uuid4().hex}")
    return stats.rows


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line committed by :func:`ingest_new_files` runs under ``root``."""
    return spark.read.parquet(f"{root}/runs/*/data")


def publish_reports(
    store: TableStore,
    url: str,
    properties: Mapping[str, str],
    targets: Mapping[str, str] | None = None,
) -> None:
    """Publish both gold tables to the database, replacing the targets."""
    targets = targets or {t: t.split(".")[1] for t in GOLD_TABLES}
    for table, target in targets.items():
        jdbc.publish(store.read(table), url, target, properties)


def run_migration(
    spark: SparkSession,
    root: str,
    hires_csv: str,
    departments_csv: str,
    jobs_csv: str,
    backup_base: str,
    url: str,
    properties: Mapping[str, str],
    year: int = DEFAULT_YEAR,
    as_of: datetime = DEFAULT_AS_OF,
    multiline: bool = True,
) -> DataFrame:
    """The whole migration in dependency order; returns every catalog table's row count.

    Steps: namespaces, bronze, silver and logs, a balance gate, gold, a
    consistency gate, Avro backups of both gold tables, publishing.  A step starts only after
    the previous one succeeded.  Every step replaces its outputs, so a run
    started again after a stop, with the same ``year`` and ``as_of``,
    finishes with the same tables and snapshots as one uninterrupted run.
    """
    store = TableStore(spark, root)
    store.create_layers()
    land_bronze(store, hires_csv, departments_csv, jobs_csv, multiline)
    bronze = HiringInputs(
        store.read("bronze.hired_employees"),
        store.read("bronze.departments"),
        store.read("bronze.jobs"),
    )
    write_silver(store, bronze, as_of)
    require_balanced(stored_balance(store, {t.split(".")[1]: store.read(t) for t in BRONZE_TABLES}).collect())
    write_gold(store, year)
    require_consistent(stored_reconciliation(store, year).first())
    snapshots.backup_tables({t: (lambda t=t: store.read(t)) for t in GOLD_TABLES}, backup_base)
    publish_reports(store, url, properties)
    return table_counts(spark, [*BRONZE_TABLES, *SILVER_TABLES, *LOG_TABLES, *GOLD_TABLES])


# ---------------------------------------------------------------------------
# Jobs over the stored tables: each takes (spark, base_dir).
# ---------------------------------------------------------------------------


def silver_validation(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the silver tables and reject logs; row counts of the six tables."""
    store = TableStore(spark, run_dir(spark, "silver-validation"))
    write_silver(store, HiringInputs.read(spark, base_dir), as_of)
    return table_counts(spark, [*SILVER_TABLES, *LOG_TABLES])


def gold_reports(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate, then write both gold reports; row counts of the two tables."""
    store = TableStore(spark, run_dir(spark, "gold-reports"))
    write_silver(store, HiringInputs.read(spark, base_dir), as_of)
    write_gold(store, year)
    return table_counts(spark, GOLD_TABLES)


def validation_balance_check(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Gate after validation: stored accepted and rejected rows must add up to the input.

    One row per source; an unbalanced source fails the run.
    """
    store = TableStore(spark, run_dir(spark, "balance"))
    inputs = HiringInputs.read(spark, base_dir)
    write_silver(store, inputs, as_of)
    raw = inputs.hires, inputs.departments_raw, inputs.jobs_raw
    balance = stored_balance(store, dict(zip((t.split(".")[1] for t in SILVER_TABLES), raw)))
    require_balanced(balance.collect())
    return balance


def report_reconciliation(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Gate before publishing: the stored reports must add up to the year's stored clean hires."""
    store = TableStore(spark, run_dir(spark, "reconciliation"))
    write_silver(store, HiringInputs.read(spark, base_dir), as_of)
    write_gold(store, year)
    totals = stored_reconciliation(store, year)
    require_consistent(totals.first())
    return totals


def _written(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Replace a catalog table by ``rows`` and return it as read back."""
    store = TableStore(spark, run_dir(spark, "tables"))
    store.write(rows, table)
    return store.read(table)


def store_silver_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write accepted departments to ``silver.departments``."""
    return _written(spark, "silver.departments", hiring.silver_departments(spark, base_dir))


def store_silver_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write accepted jobs to ``silver.jobs``."""
    return _written(spark, "silver.jobs", hiring.silver_jobs(spark, base_dir))


def store_silver_hires(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write clean hires to ``silver.hired_employees``."""
    return _written(spark, "silver.hired_employees", hiring.silver_hires(spark, base_dir, as_of))


def store_department_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write rejected departments to ``logs.departments_errors``."""
    return _written(spark, "logs.departments_errors", hiring.department_reject_log(spark, base_dir))


def store_job_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write rejected jobs to ``logs.jobs_errors``."""
    return _written(spark, "logs.jobs_errors", hiring.job_reject_log(spark, base_dir))


def store_hire_rejects(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write rejected hires to ``logs.hired_errors``."""
    return _written(spark, "logs.hired_errors", hiring.hire_reject_log(spark, base_dir, as_of))


def store_hires_by_quarter(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the quarterly report to the gold layer."""
    report = reports.hires_by_quarter(spark, base_dir, year, as_of)
    return _written(spark, GOLD_QUARTERLY, report).orderBy("department", "job")


def store_departments_above_average(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the above-average report to the gold layer."""
    report = reports.departments_above_average(spark, base_dir, year, as_of)
    return _written(spark, GOLD_ABOVE_AVERAGE, report).orderBy(F.desc("hired"), "id")


def table_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the hires twice to one catalog table and read it back by name."""
    store = TableStore(spark, run_dir(spark, "table-overwrite"))
    hires = read_table(spark, base_dir, "hired_employees")
    store.write(hires, "bronze.hired_employees")
    store.write(hires, "bronze.hired_employees")
    return store.read("bronze.hired_employees")


def partitioned_silver_write(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, rebalance: bool = False
) -> DataFrame:
    """Store clean hires partitioned by UTC year and quarter, then read them back.

    A later read with ``year = 2021`` touches only that year's folders.
    Each task writes the quarters it sees; deliveries land in time order, so
    most tasks see one quarter.  ``rebalance`` adds Spark's rebalance step
    (a shuffle in which adaptive execution splits large year/quarter groups
    and merges small ones) for fewer, evenly sized files at the cost of
    moving every row once.
    """
    store = TableStore(spark, run_dir(spark, "partitioned-silver"))
    inputs = HiringInputs.read(spark, base_dir)
    silver = silver_rows(inputs.classified(as_of))
    tagged = silver.withColumns(
        {"year": utc_year("datetime"), "quarter": utc_quarter("datetime")}
    )
    if rebalance:
        tagged = tagged.hint("rebalance", "year", "quarter")
    store.write(tagged, "silver.hired_employees_by_quarter", partition_by=("year", "quarter"))
    return store.read("silver.hired_employees_by_quarter").select(
        "id", "name", "datetime", "department_id", "job_id", "year", "quarter"
    )


def backup_tables(
    spark: SparkSession,
    base_dir: str,
    tables: Sequence[str] = ("hired_employees", "departments", "jobs"),
) -> DataFrame:
    """Avro snapshot of each table, named after it; rows read back per snapshot."""
    base = run_dir(spark, "backups") + "/"
    snapshots.backup_tables(
        {t: (lambda t=t: read_table(spark, base_dir, t)) for t in tables}, base
    )
    rows = [(t, snapshots.read_avro(spark, snapshots.snapshot_path(base, t)).count()) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def upsert_silver_hires(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Current record per hire id: the latest landed accepted row wins."""
    store = TableStore(spark, run_dir(spark, "current-hires"))
    candidates = accepted_candidates(HiringInputs.read(spark, base_dir), as_of)
    current = upsert_table(store, "silver.hired_employees_current", candidates)
    return current.drop(KEY_RANGE)


def landing_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the landing listing: source folder and empty flag per file."""
    store = TableStore(spark, run_dir(spark, "manifest"))
    listing = read_table(spark, base_dir, "landing_files")
    store.write(manifest(listing), "bronze.landing_manifest")
    return store.read("bronze.landing_manifest")


def manifest(listing: DataFrame, root: str = "landing") -> DataFrame:
    """Files with their source (the folder right under ``root``) and an empty flag."""
    return listing.select(
        "file_path",
        F.regexp_extract("file_path", f"^{root}/([^/]*)", 1).alias("source"),
        "size_bytes",
        "modification_time",
        (F.col("size_bytes") == 0).alias("empty"),
    )


def incremental_ingest_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed hire files not yet ingested, rerun, and return the bronze lines.

    The rerun finds every file recorded and adds nothing.
    """
    root = run_dir(spark, "incremental-ingest")
    listing = read_table(spark, base_dir, "landing_files")
    lines = read_table(spark, base_dir, "hired_employees")
    ingest_new_files(spark, root, listing, lines)
    ingest_new_files(spark, root, listing, lines)
    if not files.has_match(spark, f"{root}/runs/*/data"):
        schema = lines.select("source_file", "line_number", *HIRE_TEXT_COLUMNS, "landed_at").schema
        return spark.createDataFrame([], schema)
    return ingested_lines(spark, root)


def reconcile_published(
    store: TableStore,
    url: str,
    properties: Mapping[str, str],
    targets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per published table: gold rows, database rows and whether they hold the same rows.

    Rows are compared as multisets over the report's columns with one
    aggregation per table (see :func:`strata.operators.setops.multiset_difference`).
    """
    from strata.operators.setops import multiset_difference

    spark = store.spark
    targets = targets or {t: t.split(".")[1] for t in GOLD_TABLES}
    rows = []
    for table, target in targets.items():
        gold = store.read(table)
        published = jdbc.read_table(spark, url, target, properties).select(*gold.columns)
        differing = multiset_difference(gold, published).isEmpty()
        rows.append((target, gold.count(), published.count(), differing))
    return spark.createDataFrame(
        rows, "table_name string, gold_rows bigint, database_rows bigint, matches boolean"
    )
