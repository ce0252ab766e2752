"""Reports over validated hires: quarterly counts, departments above the mean.

Reports are built lazily from the raw tables: validation, the two broadcast
lookups and the partial aggregation run in one stage per task, and only the
small per-group partial counts cross the shuffle.  Reports for one year
first keep only hire rows whose raw time text can denote an instant of that
year; that prefix test is pushed into the Parquet scan.

Every calendar field is taken in UTC, whatever the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import (
    UTC,
    hire_text_may_fall_in_year,
    utc_month_start,
    utc_quarter,
    utc_year,
)
from strata.operators.reports import (
    QUARTERS,
    above_group_mean,
    above_mean,
    count_rows,
    quarter_counts,
    top_k,
)
from strata.plans.hiring import (
    DEFAULT_AS_OF,
    DEFAULT_YEAR,
    DEPARTMENTS,
    JOBS,
    HiringInputs,
    classify_hires,
    silver_rows,
)

# Default landing cutoff for the "report as it stood" comparison.
DEFAULT_CUTOFF = datetime(2022, 1, 31, tzinfo=UTC)

# A hire landing more than this many seconds after it happened counts as late.
LATE_AFTER_SECONDS = 90 * 86_400

BOTH = (DEPARTMENTS.name, JOBS.name)


def labelled_hires(
    inputs: HiringInputs,
    as_of: datetime = DEFAULT_AS_OF,
    year: int | None = None,
    extra: tuple[str, ...] = (),
    labels: Collection[str] = BOTH,
) -> DataFrame:
    """Clean hires with department and job labels (the star join).

    Only the dimensions named in ``labels`` are joined for their label, and
    only those must have unique keys.

    With ``year`` only hires of that UTC year are kept, and the raw time
    text is pre-filtered at the scan.  ``extra`` passes raw line columns
    (such as ``landed_at``) through.
    """
    hires = inputs.hires
    if year is not None:
        hires = hires.where(hire_text_may_fall_in_year("datetime", year))
    classified = classify_hires(hires, inputs.departments, inputs.jobs, as_of, labels)
    clean = classified.where(F.col("error_reason").isNull())
    if year is not None:
        # One reference to the parsed time: the optimizer moves this test
        # next to the scan, and a range would parse the text twice there.
        clean = clean.where(utc_year("hire_time") == F.lit(year))
    return clean.select(
        F.col("hire_id").alias("id"),
        "name",
        F.col("hire_time").alias("datetime"),
        F.col("department_key").alias("department_id"),
        F.col("job_key").alias("job_id"),
        *[spec.label for spec in (DEPARTMENTS, JOBS) if spec.name in labels],
        *extra,
    )


def quarterly_report(star: DataFrame, by_year: bool = False) -> DataFrame:
    """Hires per (department label, job label) and quarter, zero-filled."""
    keys = ["year", "department", "job"] if by_year else ["department", "job"]
    df = star.withColumn("quarter", utc_quarter("datetime"))
    if by_year:
        df = df.withColumn("year", utc_year("datetime"))
    return quarter_counts(df, keys, "quarter").select(*keys, *QUARTERS)


def department_counts(star: DataFrame, by_year: bool = False) -> DataFrame:
    """Hires per department id (with its label); ids sharing a label stay apart."""
    df = star.withColumn("year", utc_year("datetime")) if by_year else star
    keys = (["year"] if by_year else []) + ["department_id", "department"]
    counted = count_rows(df, keys, "hired")
    return counted.select(
        *(["year"] if by_year else []),
        F.col("department_id").alias("id"),
        "department",
        "hired",
    )


def departments_above_mean(per_department: DataFrame) -> DataFrame:
    """Departments hiring strictly more than the mean over hiring departments."""
    return above_mean(per_department, "hired").orderBy(F.desc("hired"), F.asc("id"))


# ---------------------------------------------------------------------------
# Jobs over the stored tables: each takes (spark, base_dir).
# ---------------------------------------------------------------------------


def star_join(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every clean hire with its department and job labels."""
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of)
    return star.select("id", "name", "datetime", "department_id", "department", "job_id", "job")


def with_subtotals(star: DataFrame) -> DataFrame:
    """``year, quarter, department, job, hires`` with all subtotals and the grand total.

    A NULL stands for all values of its column.  Hires are first counted for
    each quarter, department and job, so the subtotals add up small counts
    instead of reading every hire once for each level.
    """
    keys = ["year", "quarter", "department", "job"]
    dated = star.withColumns({"year": utc_year("datetime"), "quarter": utc_quarter("datetime")})
    cells = count_rows(dated, keys, "n")
    times, departments, jobs = ([], ["year"], ["year", "quarter"]), ([], ["department"]), ([], ["job"])
    levels = [[*t, *d, *j] for t in times for d in departments for j in jobs]
    # The grand total of no hires would still be a row.
    return cells.groupingSets(levels, *keys).agg(F.sum("n").alias("hires")).where("hires IS NOT NULL")


def hires_with_subtotals(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean hires of all years by time, department and job, with every subtotal."""
    return with_subtotals(labelled_hires(HiringInputs.read(spark, base_dir), as_of))


def hires_in_year(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Clean hires of one UTC calendar year, tagged with their quarter."""
    inputs = HiringInputs.read(spark, base_dir)
    hires = inputs.hires.where(hire_text_may_fall_in_year("datetime", year))
    clean = silver_rows(inputs.classified(as_of, hires))
    return clean.where(utc_year("datetime") == F.lit(year)).withColumn("quarter", utc_quarter("datetime"))


def hires_per_department(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Clean hires of the year per department id and label."""
    hires = labelled_hires(HiringInputs.read(spark, base_dir), as_of, year, labels=(DEPARTMENTS.name,))
    return department_counts(hires)


def mean_department_hires(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Number of hiring departments and their mean hires (NULL when none)."""
    per_department = hires_per_department(spark, base_dir, year, as_of)
    return per_department.agg(
        F.count(F.lit(1)).alias("departments"), F.avg("hired").alias("mean_hired")
    )


def departments_above_average(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Departments that hired more than the mean over hiring departments."""
    return departments_above_mean(hires_per_department(spark, base_dir, year, as_of))


def hires_by_quarter(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Hires per department and job label in each quarter of the year."""
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of, year)
    return quarterly_report(star).orderBy("department", "job")


def hires_by_quarter_all_years(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The quarterly report for every year present, in one aggregation."""
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of)
    return quarterly_report(star, by_year=True)


def departments_above_average_all_years(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """For each year, departments above that year's mean over hiring departments."""
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of, labels=(DEPARTMENTS.name,))
    per_department = department_counts(star, by_year=True)
    return above_group_mean(per_department, ["year"], "hired")


def jobs_above_average(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Jobs filled more often in the year than the mean over filled jobs."""
    hires = labelled_hires(HiringInputs.read(spark, base_dir), as_of, year, labels=(JOBS.name,))
    per_job = count_rows(hires, ["job_id", "job"], "hired").select(
        F.col("job_id").alias("id"), "job", "hired"
    )
    return above_mean(per_job, "hired").orderBy(F.desc("hired"), F.asc("id"))


def top_departments_by_hires(
    spark: SparkSession,
    base_dir: str,
    year: int = DEFAULT_YEAR,
    k: int = 10,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The k departments with most hires in the year, ranked 1..k."""
    per_department = hires_per_department(spark, base_dir, year, as_of)
    ranked = top_k(per_department, [F.desc("hired"), F.asc("id")], k)
    return ranked.select(F.col("rank").cast("int"), "id", "department", "hired")


def monthly_hires_by_department(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Hires per department label and UTC calendar month."""
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of)
    monthly = star.withColumn("month", utc_month_start("datetime"))
    return count_rows(monthly, ["department", "month"], "hires")


def department_hires_by_year(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Hires per department id and UTC calendar year."""
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of, labels=(DEPARTMENTS.name,))
    per_year = department_counts(star, by_year=True)
    return per_year.select(
        F.col("id").alias("department_id"), "year", "department", "hired"
    )


def late_landed_hires(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per hire year and quarter: clean hires, and those landing over 90 days late."""
    inputs = HiringInputs.read(spark, base_dir)
    classified = inputs.classified(as_of)
    clean = classified.where(F.col("error_reason").isNull())
    late = (F.unix_micros("landed_at") - F.unix_micros("hire_time")) > F.lit(
        LATE_AFTER_SECONDS * 1_000_000
    )
    grouped = clean.groupBy(
        utc_year("hire_time").alias("year"), utc_quarter("hire_time").alias("quarter")
    ).agg(F.count(F.lit(1)).alias("hires"), F.count_if(late).alias("late_hires"))
    return grouped.withColumn("late_share", F.col("late_hires") / F.col("hires"))


def hires_by_quarter_as_landed(
    spark: SparkSession,
    base_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    year: int = DEFAULT_YEAR,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The quarterly report from the hire rows landed at or before ``cutoff``.

    ``landed_at <= cutoff`` is a plain column filter, so Parquet skips row
    groups of later files (files land in time order).
    """
    inputs = HiringInputs.read(spark, base_dir)
    inputs.hires = inputs.hires.where(F.col("landed_at") <= F.lit(cutoff))
    star = labelled_hires(inputs, as_of, year)
    return quarterly_report(star).orderBy("department", "job")


def report_restatement_diff(
    spark: SparkSession,
    base_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    year: int = DEFAULT_YEAR,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Per report cell, final count minus the count as landed at ``cutoff``.

    Both reports come from one pass: each clean hire of the year counts in
    the final report and, if it had landed by ``cutoff``, in the earlier one.
    """
    inputs = HiringInputs.read(spark, base_dir)
    star = labelled_hires(inputs, as_of, year, extra=("landed_at",))
    q = utc_quarter("datetime")
    landed_late = F.col("landed_at") > F.lit(cutoff)
    diffs = star.groupBy("department", "job").agg(
        *[F.count_if((q == i + 1) & landed_late).alias(f"d_{name}") for i, name in enumerate(QUARTERS)]
    )
    changed = None
    for name in QUARTERS:
        cond = F.col(f"d_{name}") != 0
        changed = cond if changed is None else changed | cond
    return diffs.where(changed)


def approx_distinct_hires_per_department(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, rsd: float = 0.01
) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct hire ids per department.

    Each task keeps a fixed-size sketch per department, so the estimate
    costs the same memory however many hires a department has.
    """
    star = labelled_hires(HiringInputs.read(spark, base_dir), as_of)
    return star.groupBy("department_id", "department").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("id", rsd).alias("approx_distinct_ids"),
    )


def approx_hire_time_quantiles(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Quartiles of hire time per department from a mergeable quantile sketch.

    The rank error is at most ``1 / accuracy`` of the department's rows, and
    each returned value is one of its hire times.
    """
    inputs = HiringInputs.read(spark, base_dir)
    classified = inputs.classified(as_of)
    clean = classified.where(F.col("error_reason").isNull())
    q = F.percentile_approx("hire_time", [0.25, 0.5, 0.75], accuracy)
    grouped = clean.groupBy(F.col("department_key").alias("department_id")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return grouped.select(
        "department_id",
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )

