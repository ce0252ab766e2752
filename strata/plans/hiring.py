"""Validation of raw hiring records: departments, jobs and hires.

Raw inputs are text exactly as typed.  Departments and jobs are accepted
when the key is integer text and the label is neither NULL nor empty.  A
hire is checked by six row rules, then its department key and then its job
key are looked up among the *accepted* dimension keys; the first failure
gives its reject reason.  Classification happens once per row (see
:mod:`strata.operators.classify`), and the dimension lookups are broadcast
joins behind a size check (see :mod:`strata.operators.lookup`), so the hire
table is read in one pass without a shuffle.

The job functions at the bottom take ``(spark, base_dir)`` and read the
tables ``hired_employees``, ``departments`` and ``jobs`` stored as
``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import UTC
from strata.functions.rules import (
    all_true,
    at_or_before,
    int_value,
    is_int,
    matches,
    name_ok,
    non_empty,
    parse_hire_time,
    present,
)
from strata.operators.classify import first_failure, split
from strata.operators.lookup import (
    KeyStats,
    distinct_keys,
    key_stats,
    key_stats_by,
    lookup,
    require_unique_keys,
)
from strata.sources.given import read_table

# Reject reasons written to the logs.  They are output data that downstream
# reviews filter on, so these exact texts must not change between versions.
DEPARTMENT_INVALID = "Error in departments validation: invalid department_id or department"
JOB_INVALID = "Error in jobs validation: invalid job_id or job"
HIRE_INVALID = "Error in hired validation: invalid id, name, datetime, department_id or job_id"
DEPARTMENT_NOT_FOUND = "Error in FK: department_id not found in departments"
JOB_NOT_FOUND = "Error in FK: job_id not found in jobs"
INVALID_RECORD = "Invalid record"

# Instant after which a hire time counts as "in the future", and the report
# year.  Both are fixed once per run and passed to every step.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_YEAR = 2021

HIRE_TEXT_COLUMNS = ("id", "name", "datetime", "department_id", "job_id")
HIRE_LINE_COLUMNS = ("source_file", "line_number", "landed_at")
# What classification adds and the clean and rejected rows are made from.
CLASSIFIED_COLUMNS = ("hire_id", "hire_time", "department_key", "job_key", "error_reason")
RULES = ("id_ok", "name_ok", "datetime_ok", "not_future", "department_present", "job_present")


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    label: str
    invalid_reason: str


DEPARTMENTS = DimensionSpec("departments", "department_id", "department", DEPARTMENT_INVALID)
JOBS = DimensionSpec("jobs", "job_id", "job", JOB_INVALID)


def classify_dimension(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every raw dimension row, as given, with its reject reason or NULL."""
    ok = all_true(is_int(spec.key), non_empty(spec.label))
    return raw.select(
        spec.key, spec.label, first_failure([(ok, spec.invalid_reason)]).alias("error_reason")
    )


class Dimension:
    """Accepted rows of a dimension, with integer keys.

    ``stats`` is computed by one small aggregate the first time it is needed
    and decides whether lookups broadcast the dimension.
    """

    def __init__(self, raw: DataFrame, spec: DimensionSpec):
        self.spec = spec
        accepted, _ = split(classify_dimension(raw, spec))
        self.table = accepted.select(
            int_value(spec.key).alias(spec.key), F.col(spec.label)
        )
        self._stats: KeyStats | None = None
        self._keys: DataFrame | None = None

    @property
    def stats(self) -> KeyStats:
        if self._stats is None:
            self._stats = key_stats(self.table, self.spec.key)
        return self._stats

    def checked(self) -> DataFrame:
        """The accepted table; raises if two accepted rows share a key."""
        if self.stats.repeated_keys:
            require_unique_keys(self.table, self.spec.key, self.spec.name)
        return self.table

    def keys(self) -> DataFrame:
        return self._keys if self._keys is not None else distinct_keys(self.table, self.spec.key)

    def pin(self) -> "Dimension":
        """Keep the accepted rows and their distinct keys in memory.

        For long-running streams: every micro-batch then joins against the
        cached dimension instead of reading and validating it again.  The
        size check runs first, so only a dimension already proven small
        enough to broadcast is cached.
        """
        if self.stats.broadcastable:
            self.table = self.table.cache()
            self._keys = distinct_keys(self.table, self.spec.key).cache()
        return self


# Session setting: spread the hires over this many tasks before validation.
INPUT_TASKS = "strata.input.tasks"


class HiringInputs:
    """The three raw tables, each given as a DataFrame or a function that opens it.

    A table is opened when a job first uses it, so a job needs only the
    tables that it reads.
    """

    def __init__(self, hires, departments_raw, jobs_raw):
        self._given = {"hires": hires, DEPARTMENTS.name: departments_raw, JOBS.name: jobs_raw}

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "HiringInputs":
        """The tables stored in ``base_dir``.

        Where the setting ``strata.input.tasks`` is given, the hires are
        spread over that many tasks first.  That helps with a small table
        stored as a single row group; a large one needs no such shuffle.
        """

        def hires() -> DataFrame:
            table = read_table(spark, base_dir, "hired_employees")
            tasks = spark.conf.get(INPUT_TASKS, None)
            return table.repartition(int(tasks)) if tasks else table

        return cls(
            hires,
            lambda: read_table(spark, base_dir, "departments"),
            lambda: read_table(spark, base_dir, "jobs"),
        )

    def _open(self, name: str) -> DataFrame:
        given = self._given[name]
        return given() if callable(given) else given

    @cached_property
    def hires(self) -> DataFrame:
        return self._open("hires")

    @cached_property
    def departments_raw(self) -> DataFrame:
        return self._open(DEPARTMENTS.name)

    @cached_property
    def jobs_raw(self) -> DataFrame:
        return self._open(JOBS.name)

    @cached_property
    def departments(self) -> Dimension:
        return Dimension(self.departments_raw, DEPARTMENTS)

    @cached_property
    def jobs(self) -> Dimension:
        return Dimension(self.jobs_raw, JOBS)

    def classified(self, as_of: datetime = DEFAULT_AS_OF, hires: DataFrame | None = None) -> DataFrame:
        """:func:`classify_hires` of ``hires``, or of all hires."""
        return classify_hires(self.hires if hires is None else hires, self.departments, self.jobs, as_of)


def measure(*dimensions: Dimension) -> None:
    """Check the sizes of several dimensions in one small job instead of one each."""
    new = {d.spec.name: d for d in dimensions if d._stats is None}
    if new:
        found = key_stats_by({name: (d.table, d.spec.key) for name, d in new.items()})
        for name, dimension in new.items():
            dimension._stats = found[name]


def hire_rule_flags(hires: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Adds the typed id and time and one never-NULL flag per row rule.

    The typed id and time are computed in a projection of their own, and
    the flags refer to those columns, so each text is parsed once per row
    (the optimizer keeps a non-trivial expression that is used several times
    in its own projection instead of copying it into each use).
    """
    typed = hires.withColumns(
        {"hire_id": int_value("id"), "hire_time": parse_hire_time("datetime")}
    )
    return typed.withColumns(
        {
            "id_ok": F.col("hire_id").isNotNull(),
            "name_ok": name_ok("name"),
            "datetime_ok": F.col("hire_time").isNotNull(),
            "not_future": at_or_before("hire_time", as_of),
            "department_present": present("department_id"),
            "job_present": present("job_id"),
        }
    )


def classify_hires(
    hires: DataFrame,
    departments: Dimension,
    jobs: Dimension,
    as_of: datetime = DEFAULT_AS_OF,
    labels: Collection[str] = (),
) -> DataFrame:
    """Every hire row with flags, matched keys and its first reject reason.

    Adds ``rules_ok``, ``department_key``/``job_key`` (the matched integer
    keys, NULL when not matched) and ``error_reason``.  A dimension named in
    ``labels`` must have unique keys (else :class:`RepeatedKeyError`) and its
    label comes along as ``department`` or ``job``; the other lookups use
    distinct accepted keys and never fail.
    """
    flagged = hire_rule_flags(hires, as_of)
    flagged = flagged.withColumn("rules_ok", all_true(*[F.col(r) for r in RULES]))
    return check_keys(flagged, departments, jobs, labels)


def check_keys(
    flagged: DataFrame, departments: Dimension, jobs: Dimension, labels: Collection[str] = ()
) -> DataFrame:
    """The key part of :func:`classify_hires`, for rows that have ``rules_ok``."""
    measure(departments, jobs)
    flagged = flagged.withColumns(
        {
            "_department_probe": F.when(F.col("rules_ok"), int_value("department_id")),
            "_job_probe": F.when(F.col("rules_ok"), int_value("job_id")),
        }
    )
    out = flagged
    for dim, probe, matched, label in (
        (departments, "_department_probe", "department_key", "department"),
        (jobs, "_job_probe", "job_key", "job"),
    ):
        spec = dim.spec
        if spec.name in labels:
            side = dim.checked().select(
                F.col(spec.key).alias(matched), F.col(spec.label).alias(label)
            )
        else:
            side = dim.keys().select(F.col(spec.key).alias(matched))
        out = lookup(out, side, probe, matched, dim.stats)
    reason = first_failure(
        [
            (F.col("rules_ok"), HIRE_INVALID),
            (F.col("department_key").isNotNull(), DEPARTMENT_NOT_FOUND),
            (F.col("job_key").isNotNull(), JOB_NOT_FOUND),
        ]
    )
    return out.withColumn("error_reason", reason).drop("_department_probe", "_job_probe")


def silver_rows(classified: DataFrame) -> DataFrame:
    """Clean hires with typed columns; no helper or join columns."""
    return classified.where(F.col("error_reason").isNull()).select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        F.col("department_key").alias("department_id"),
        F.col("job_key").alias("job_id"),
    )


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rejected hires as given, with the parsed time and the raw time text."""
    return classified.where(F.col("error_reason").isNotNull()).select(
        "id",
        "name",
        F.col("hire_time").alias("datetime"),
        "department_id",
        "job_id",
        "error_reason",
        F.col("datetime").alias("datetime_raw"),
    )


def rule_passing_rows(flagged: DataFrame) -> DataFrame:
    """Hires passing the six row rules, typed id and time, keys as text."""
    return flagged.where(all_true(*[F.col(r) for r in RULES])).select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        "department_id",
        "job_id",
    )


def difference_clean_condition(as_of: datetime = DEFAULT_AS_OF) -> F.Column:
    """Three checks of the set-difference validation variant."""
    no_zone_time = F.when(
        F.col("datetime").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        parse_hire_time("datetime"),
    )
    return all_true(
        F.col("id").isNotNull(),
        matches("name", "^[A-Za-z ]+$"),
        at_or_before(no_zone_time, as_of),
    )


# ---------------------------------------------------------------------------
# Jobs over the stored tables: each takes (spark, base_dir).
# ---------------------------------------------------------------------------


def validate_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw department row with NULL or the department reject reason."""
    return classify_dimension(read_table(spark, base_dir, "departments"), DEPARTMENTS)


def validate_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw job row with NULL or the job reject reason."""
    return classify_dimension(read_table(spark, base_dir, "jobs"), JOBS)


def silver_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted departments with integer keys; fails naming a repeated key."""
    return HiringInputs.read(spark, base_dir).departments.checked()


def silver_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted jobs with integer keys; fails naming a repeated key."""
    return HiringInputs.read(spark, base_dir).jobs.checked()


def department_reject_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected department rows as given, with their reason."""
    return split(validate_departments(spark, base_dir))[1]


def job_reject_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected job rows as given, with their reason."""
    return split(validate_jobs(spark, base_dir))[1]


def rule_flags(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each raw hire line with one flag per row rule."""
    flagged = hire_rule_flags(read_table(spark, base_dir, "hired_employees"), as_of)
    return flagged.select("source_file", "line_number", *RULES)


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw hire line with its time text and the UTC instant it denotes."""
    hires = read_table(spark, base_dir, "hired_employees")
    return hires.select(
        "source_file",
        "line_number",
        F.col("datetime").alias("datetime_raw"),
        parse_hire_time("datetime").alias("datetime"),
    )


def validate_hire_rows(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Hires passing all row rules, before any key check."""
    return rule_passing_rows(hire_rule_flags(read_table(spark, base_dir, "hired_employees"), as_of))


def foreign_key_cascade(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rule-passing hires with the first failed key check (department, then job)."""
    inp = HiringInputs.read(spark, base_dir)
    classified = inp.classified(as_of)
    return classified.where(F.col("rules_ok")).select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        "department_id",
        "job_id",
        "error_reason",
    )


def _department_checked(spark: SparkSession, base_dir: str, as_of: datetime) -> DataFrame:
    inp = HiringInputs.read(spark, base_dir)
    flagged = hire_rule_flags(inp.hires, as_of)
    passing = flagged.where(all_true(*[F.col(r) for r in RULES])).withColumn(
        "_department_probe", int_value("department_id")
    )
    keys = inp.departments.keys().select(F.col("department_id").alias("department_key"))
    return lookup(passing, keys, "_department_probe", "department_key", inp.departments.stats)


def foreign_key_orphans(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rule-passing hires whose department key matches no accepted department."""
    checked = _department_checked(spark, base_dir, as_of)
    return checked.where(F.col("department_key").isNull()).select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        "department_id",
        "job_id",
    )


def foreign_key_matches(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rule-passing hires whose department key matches, each exactly once."""
    checked = _department_checked(spark, base_dir, as_of)
    return checked.where(F.col("department_key").isNotNull()).select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        F.col("department_key").alias("department_id"),
        "job_id",
    )


def classified_hires(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every raw hire row with its rule flags, matched keys and reject reason."""
    inp = HiringInputs.read(spark, base_dir)
    return inp.classified(as_of)


def silver_hires(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean hires: rows passing the row rules and both key checks."""
    return silver_rows(classified_hires(spark, base_dir, as_of))


def hire_reject_log(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every rejected hire row once, with its first reason and raw time text."""
    return reject_rows(classified_hires(spark, base_dir, as_of))


def rejects_by_difference(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Set-difference validation: distinct hire rows failing three checks.

    The variant logs ``all EXCEPT DISTINCT clean``, so identical rejects
    collapse to one, unlike the main split, which keeps every copy.  Whether
    a row is clean depends only on its own values, so that difference equals
    the distinct unclean rows: one aggregation with map-side de-duplication
    instead of an anti join of the table with itself.
    """
    return difference_rejects(read_table(spark, base_dir, "hired_employees"), as_of)


def difference_rejects(hires: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct hire rows (five text columns) failing the three checks, as invalid records."""
    texts = hires.select(*HIRE_TEXT_COLUMNS)
    unclean = texts.where(~difference_clean_condition(as_of)).distinct()
    return unclean.withColumn("error_reason", F.lit(INVALID_RECORD))


def future_dated_hires(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Hires failing only the not-in-the-future rule, with days ahead of ``as_of``."""
    flagged = hire_rule_flags(read_table(spark, base_dir, "hired_employees"), as_of)
    others = [F.col(r) for r in RULES if r != "not_future"]
    only_future = all_true(*others) & ~F.col("not_future")
    seconds_ahead = F.unix_seconds("hire_time") - F.unix_seconds(F.lit(as_of))
    return flagged.where(only_future).select(
        "source_file",
        "line_number",
        "id",
        F.col("hire_time").alias("datetime"),
        F.floor(seconds_ahead / 86_400).cast("int").alias("days_ahead"),
    )
