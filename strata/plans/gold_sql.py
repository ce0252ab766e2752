"""The two gold reports as Spark SQL text.

For teams that keep reports as SQL.  Hires are first counted by their ids,
which leaves a few rows per quarter; labels are attached to those counts only.
The tables are passed to ``spark.sql`` as arguments, so no view of the session
is touched.  Quarters are taken from the UTC date and the year is a range of
instants, so neither depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.functions.calendar import year_start
from strata.plans.hiring import DEFAULT_AS_OF, DEFAULT_YEAR, HiringInputs, silver_rows

QUARTERLY_REPORT_SQL = """
WITH counted AS (
  FROM {hires}
  |> WHERE datetime >= timestamp_seconds({start}) AND datetime < timestamp_seconds({end})
  |> EXTEND quarter(date_from_unix_date(CAST(unix_seconds(datetime) DIV 86400 AS INT))) AS quarter
  |> AGGREGATE count(*) AS n GROUP BY department_id, job_id, quarter
)
SELECT department, job,
       coalesce(sum(n) FILTER (WHERE quarter = 1), 0) AS Q1,
       coalesce(sum(n) FILTER (WHERE quarter = 2), 0) AS Q2,
       coalesce(sum(n) FILTER (WHERE quarter = 3), 0) AS Q3,
       coalesce(sum(n) FILTER (WHERE quarter = 4), 0) AS Q4
FROM counted JOIN {departments} USING (department_id) JOIN {jobs} USING (job_id)
GROUP BY ALL
ORDER BY department, job
"""

ABOVE_AVERAGE_SQL = """
SELECT department_id AS id, department, hired
FROM (
  SELECT department_id, count(*) AS hired, avg(count(*)) OVER () AS usual
  FROM {hires}
  WHERE datetime >= timestamp_seconds({start}) AND datetime < timestamp_seconds({end})
  GROUP BY department_id
) JOIN {departments} USING (department_id)
WHERE hired > usual
ORDER BY hired DESC, id
"""


def _bounds(year: int) -> dict[str, int]:
    return {
        "start": int(year_start(year).timestamp()),
        "end": int(year_start(year + 1).timestamp()),
    }


def _report(spark: SparkSession, base_dir: str, statement: str, year: int, as_of: datetime) -> DataFrame:
    inputs = HiringInputs.read(spark, base_dir)
    tables = {
        "hires": silver_rows(inputs.classified(as_of)),
        "departments": inputs.departments.checked(),
        "jobs": inputs.jobs.checked(),
    }
    used = {name: table for name, table in tables.items() if f"{{{name}}}" in statement}
    return spark.sql(statement, **used, **_bounds(year))


def hires_by_quarter_sql(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The quarterly report as SQL text over the validated tables."""
    return _report(spark, base_dir, QUARTERLY_REPORT_SQL, year, as_of)


def departments_above_average_sql(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The above-average report as SQL text over the validated tables."""
    return _report(spark, base_dir, ABOVE_AVERAGE_SQL, year, as_of)
