"""Data-quality views and gate checks over the hiring data.

These jobs explain the validation rather than feed the reports: which rules
fail how often, whether every input row was accounted for, which files or
keys cause the rejects, and where rows repeat.  They reuse the single-pass
classification of :mod:`strata.plans.hiring`; every aggregate combines
partial results before its shuffle, so hot files, ids or keys stay cheap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.classify import split
from strata.operators.reports import QUARTERS
from strata.operators.sampling import sample_per_group
from strata.operators.setops import copy_counts, spread_by_key, union_all
from strata.plans.hiring import (
    DEFAULT_AS_OF,
    DEFAULT_YEAR,
    DEPARTMENT_NOT_FOUND,
    DEPARTMENTS,
    HIRE_INVALID,
    JOB_NOT_FOUND,
    JOBS,
    RULES,
    HiringInputs,
    classify_dimension,
    hire_rule_flags,
    reject_rows,
    silver_hires,
)
from strata.functions.calendar import utc_quarter
from strata.functions.rules import int_value, parse_hire_time
from strata.plans.reports import departments_above_mean, labelled_hires
from strata.sources.given import read_table

HIRES_PREFIX = "landing/hired_employees/"


class UnbalancedValidation(RuntimeError):
    """Accepted plus rejected rows differ from the input rows of a source."""


class InconsistentReport(RuntimeError):
    """Report totals do not add up to the clean hires of the year."""


def rule_failure_counts(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per row rule, how many raw hire rows break it (a row counts under each)."""
    flagged = hire_rule_flags(read_table(spark, base_dir, "hired_employees"), as_of)
    totals = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(~F.col(r)).alias(r) for r in RULES],
    )
    return totals.unpivot(
        "total_rows", list(RULES), "rule", "failing_rows"
    ).select("rule", "failing_rows", "total_rows")


def require_balanced(rows: list) -> None:
    bad = [r["source_table"] for r in rows if not r["balanced"]]
    if bad:
        raise UnbalancedValidation(f"accepted + rejected != input rows for: {', '.join(bad)}")


def reconciliation(report: DataFrame, above: DataFrame, year_hires: DataFrame) -> DataFrame:
    """Totals of both reports beside the number of the year's clean hires, as one row.

    ``year_hires`` has a row for every clean hire and is counted on its own, so
    a report that lost or repeated rows does not go unnoticed.
    """

    def total(rows: DataFrame, value) -> int:
        return rows.agg(F.sum(value)).first()[0] or 0

    report_total = total(report, sum((F.col(q) for q in QUARTERS), F.lit(0)))
    above_total, hires = total(above, F.col("hired")), year_hires.count()
    return report.sparkSession.createDataFrame(
        [(report_total, hires, above_total, report_total == hires and above_total <= hires)],
        "report_total bigint, year_hires bigint, above_average_total bigint, consistent boolean",
    )


def require_consistent(row) -> None:
    if not row["consistent"]:
        raise InconsistentReport(
            f"report cells add up to {row['report_total']} but the year has "
            f"{row['year_hires']} clean hires (above-average total {row['above_average_total']})"
        )


def _reason_counts(log_table: str, classified: DataFrame) -> DataFrame:
    per_reason = classified.groupBy("error_reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (
        per_reason.withColumn("_input", total)
        .where(F.col("error_reason").isNotNull())
        .select(
            F.lit(log_table).alias("log_table"),
            "error_reason",
            F.col("rows").alias("rejected_rows"),
            (F.col("rows") / F.col("_input")).alias("share"),
        )
    )


def reject_reason_summary(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rejected rows per log table and reason, with their share of the source's rows.

    Each source is classified once and grouped by reason (accepted rows form
    the NULL group), so the input count comes from the same pass.
    """
    inputs = HiringInputs.read(spark, base_dir)
    hires = inputs.classified(as_of)
    return union_all(
        [
            _reason_counts("logs.hired_errors", hires),
            _reason_counts(
                "logs.departments_errors", classify_dimension(inputs.departments_raw, DEPARTMENTS)
            ),
            _reason_counts("logs.jobs_errors", classify_dimension(inputs.jobs_raw, JOBS)),
        ]
    )


def source_file_quality_audit(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per landed hires file: rows, distinct lines, accepted rows and rejects by reason."""
    inputs = HiringInputs.read(spark, base_dir)
    classified = inputs.classified(as_of)
    reason = F.col("error_reason")
    return classified.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("line_number").alias("distinct_lines"),
        F.count_if(reason.isNull()).alias("accepted_rows"),
        F.count_if(reason == HIRE_INVALID).alias("basic_rejects"),
        F.count_if(reason == DEPARTMENT_NOT_FOUND).alias("fk_department_rejects"),
        F.count_if(reason == JOB_NOT_FOUND).alias("fk_job_rejects"),
    )


def unknown_key_frequency(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Unmatched key texts ranked by how many rule-passing hires they orphan."""
    inputs = HiringInputs.read(spark, base_dir)
    classified = inputs.classified(as_of)
    reason = F.col("error_reason")
    orphaned = classified.where(reason.isin(DEPARTMENT_NOT_FOUND, JOB_NOT_FOUND))
    is_department = reason == DEPARTMENT_NOT_FOUND
    keyed = orphaned.select(
        F.when(is_department, F.lit("department_id")).otherwise(F.lit("job_id")).alias("key_kind"),
        F.when(is_department, F.col("department_id")).otherwise(F.col("job_id")).alias("key_value"),
    )
    return keyed.groupBy("key_kind", "key_value").agg(F.count(F.lit(1)).alias("hires"))


def dimension_label_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels held by several accepted ids of the same dimension (exact text)."""
    inputs = HiringInputs.read(spark, base_dir)
    labelled = union_all(
        [
            inputs.departments.checked().select(
                F.lit("departments").alias("dimension"),
                F.col("department").alias("label"),
                F.col("department_id").alias("id"),
            ),
            inputs.jobs.checked().select(
                F.lit("jobs").alias("dimension"),
                F.col("job").alias("label"),
                F.col("job_id").alias("id"),
            ),
        ]
    )
    grouped = labelled.groupBy("dimension", "label").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    return grouped.withColumn("id_count", F.size("ids")).where(F.col("id_count") >= 2)


def exact_duplicate_hire_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw hire rows occurring more than once, with their number of copies."""
    hires = read_table(spark, base_dir, "hired_employees")
    return copy_counts(hires, rows=hires.count()).where(F.col("copies") > 1)


def repeated_hire_ids(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Clean hire ids on several rows, with their number of distinct versions."""
    silver = silver_hires(spark, base_dir, as_of)
    grouped = silver.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("name", "datetime", "department_id", "job_id").alias("versions"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
    return grouped.where(F.col("rows") >= 2)


def dedupe_landed_hires(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed line (source_file, line_number); re-ingested copies dropped.

    Rows sharing a line are identical, so dropping repeated rows is enough; that
    is a hash aggregate without a sort.
    """
    hires = read_table(spark, base_dir, "hired_employees")
    return spread_by_key(hires, hires.columns, hires.count()).distinct().select(
        "source_file", "line_number", "id", "name", "datetime", "department_id", "job_id", "landed_at"
    )


def landing_completeness(spark: SparkSession, base_dir: str, prefix: str = HIRES_PREFIX) -> DataFrame:
    """Listed hire files against ingested lines: ingested, empty, missing_rows, unlisted."""
    listing = read_table(spark, base_dir, "landing_files").where(F.col("file_path").startswith(prefix))
    lines = (
        read_table(spark, base_dir, "hired_employees")
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = listing.join(lines, listing["file_path"] == lines["source_file"], "full")
    listed = F.col("file_path").isNotNull()
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(~listed, F.lit("unlisted"))
        .when(rows > 0, F.lit("ingested"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("missing_rows"))
    )
    return joined.select(
        F.coalesce(F.col("file_path"), F.col("source_file")).alias("file_path"),
        status.alias("status"),
        rows.alias("rows"),
        F.col("size_bytes"),
    )


def sample_rejects_for_review(
    spark: SparkSession,
    base_dir: str,
    n: int = 100,
    seed: int = 7,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Up to ``n`` rejected hire rows per reason, drawn uniformly without replacement.

    A seed and the same rows always give the same sample.
    """
    inputs = HiringInputs(
        read_table(spark, base_dir, "hired_employees"),
        read_table(spark, base_dir, "departments"),
        read_table(spark, base_dir, "jobs"),
    )
    log = reject_rows(inputs.classified(as_of))
    return sample_per_group(log, "error_reason", n, seed)



def hire_time_zone_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hire time texts per delivery file and zone form.

    ``zone_form`` is 'missing' (NULL), 'invalid' (not a readable time),
    'none' (no zone: read as UTC), 'Z', or the offset text such as '+02:00'.
    A file whose times carry offsets was produced in another time zone,
    which matters when its quarter boundaries are checked by hand.
    """
    hires = read_table(spark, base_dir, "hired_employees")
    text = F.col("datetime")
    zone = F.substring(text, 20, 6)
    form = (
        F.when(text.isNull(), F.lit("missing"))
        .when(parse_hire_time(text).isNull(), F.lit("invalid"))
        .when(zone == "", F.lit("none"))
        .otherwise(zone)
    )
    return hires.groupBy("source_file", form.alias("zone_form")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def dimension_reject_impact(
    spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per distinct rejected dimension row, the rule-passing hires left without a match.

    A hire is counted against a rejected row when its key fails the check of
    that dimension and names the same key: the same integer value when both
    texts are integers, otherwise the same text.  Orphans are counted per
    key first, so only one small row per distinct key meets the rejected
    rows in the join.
    """
    inputs = HiringInputs.read(spark, base_dir)
    dimension = F.when(F.col("error_reason") == DEPARTMENT_NOT_FOUND, DEPARTMENTS.name).otherwise(JOBS.name)
    key = F.when(dimension == DEPARTMENTS.name, _match_key(DEPARTMENTS.key)).otherwise(_match_key(JOBS.key))
    orphans = (
        inputs.classified(as_of)
        .where(F.col("error_reason").isin(DEPARTMENT_NOT_FOUND, JOB_NOT_FOUND))
        .groupBy(dimension.alias("dimension"), key.alias("_match"))
        .agg(F.count(F.lit(1)).alias("orphaned_hires"))
    )
    rejected = union_all(
        [
            split(classify_dimension(raw, spec))[1].select(
                F.lit(spec.name).alias("dimension"),
                F.col(spec.key).alias("key"),
                F.col(spec.label).alias("label"),
            )
            for spec, raw in ((DEPARTMENTS, inputs.departments_raw), (JOBS, inputs.jobs_raw))
        ]
    ).distinct()
    joined = rejected.withColumn("_match", _match_key("key")).join(orphans, ["dimension", "_match"], "left")
    return joined.select(
        "dimension", "key", "label", F.coalesce("orphaned_hires", F.lit(0).cast("bigint")).alias("orphaned_hires")
    )


def _match_key(c: str):
    return F.coalesce(int_value(c).cast("string"), F.col(c))
