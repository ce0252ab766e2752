"""The jobs' results stated as DuckDB SQL, used as independent checks.

Each constant is one self-contained query over the tables registered as
views under their own names (``hired_employees``, ``departments``,
``jobs``, ``landing_files``).  The SQL restates the rules directly in
DuckDB's dialect (RE2 regular expressions, ``strptime``), so a test that
compares a Spark job with its constant checks the job against a second,
independent formulation.  Timestamps are returned as naive UTC values.
"""

from __future__ import annotations

# White space that integer text may carry around its digits.
_WS = r"[ \t\n\x0B\f\r]"
_INT_TEXT = rf"^{_WS}*[+-]?[0-9]+{_WS}*$"
# RE2 has no "end or before a final line break" anchor, so the optional
# final line break that Java's `$` allows is spelled out.
_NAME = r"^[A-Za-z ]+(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$"
_TIME_NO_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
YEAR_START = "TIMESTAMP '2021-01-01 00:00:00'"
YEAR_END = "TIMESTAMP '2022-01-01 00:00:00'"
CUTOFF = "TIMESTAMPTZ '2022-01-31 00:00:00+00'"

HIRE_INVALID = "Error in hired validation: invalid id, name, datetime, department_id or job_id"
DEPARTMENT_NOT_FOUND = "Error in FK: department_id not found in departments"
JOB_NOT_FOUND = "Error in FK: job_id not found in jobs"
DEPARTMENT_INVALID = "Error in departments validation: invalid department_id or department"
JOB_INVALID = "Error in jobs validation: invalid job_id or job"


def _int(col: str) -> str:
    trimmed = f"trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return f"(CASE WHEN regexp_matches({col}, '{_INT_TEXT}') THEN TRY_CAST({trimmed} AS INTEGER) END)"


def _offset_minutes(col: str) -> str:
    return (
        f"(CAST(substr({col}, 21, 2) AS INTEGER) * 60 + CAST(substr({col}, 24, 2) AS INTEGER))"
    )


def _time(col: str) -> str:
    zoned = f"length({col}) > 20"
    offset_ok = (
        f"(NOT ({zoned}) OR ({_offset_minutes(col)} <= 1080 "
        f"AND CAST(substr({col}, 24, 2) AS INTEGER) < 60))"
    )
    sign = f"(CASE WHEN substr({col}, 20, 1) = '-' THEN -1 ELSE 1 END)"
    shift = f"(CASE WHEN {zoned} THEN {sign} * {_offset_minutes(col)} ELSE 0 END)"
    return (
        f"(CASE WHEN regexp_matches({col}, '{_TIME_SHAPE}') AND {offset_ok} "
        f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes({shift}) END)"
    )


def _dimension_classified(table: str, key: str, label: str, reason: str) -> str:
    return (
        f"SELECT {key}, {label}, CASE WHEN {_int(key)} IS NOT NULL AND {label} IS NOT NULL "
        f"AND {label} <> '' THEN NULL ELSE '{reason}' END AS error_reason FROM {table}"
    )


_DEPT_CLASSIFIED = _dimension_classified("departments", "department_id", "department", DEPARTMENT_INVALID)
_JOB_CLASSIFIED = _dimension_classified("jobs", "job_id", "job", JOB_INVALID)

# Common table expressions: accepted dimensions, flags and classification.
_BASE = f"""
dept_acc AS (
  SELECT {_int('department_id')} AS k, department AS label
  FROM ({_DEPT_CLASSIFIED}) WHERE error_reason IS NULL
),
job_acc AS (
  SELECT {_int('job_id')} AS k, job AS label
  FROM ({_JOB_CLASSIFIED}) WHERE error_reason IS NULL
),
flags AS (
  SELECT h.*,
    {_int('id')} AS hire_id,
    {_time('datetime')} AS hire_time,
    {_int('id')} IS NOT NULL AS id_ok,
    COALESCE(regexp_matches(name, '{_NAME}'), false) AS name_ok,
    {_time('datetime')} IS NOT NULL AS datetime_ok,
    COALESCE({_time('datetime')} <= {AS_OF}, false) AS not_future,
    department_id IS NOT NULL AS department_present,
    job_id IS NOT NULL AS job_present
  FROM hired_employees h
),
ruled AS (
  SELECT *, (id_ok AND name_ok AND datetime_ok AND not_future AND department_present
             AND job_present) AS rules_ok
  FROM flags
),
classified AS (
  SELECT r.*,
    CASE WHEN r.rules_ok AND {_int('r.department_id')} IN (SELECT k FROM dept_acc)
         THEN {_int('r.department_id')} END AS department_key,
    CASE WHEN r.rules_ok AND {_int('r.job_id')} IN (SELECT k FROM job_acc)
         THEN {_int('r.job_id')} END AS job_key
  FROM ruled r
),
reasoned AS (
  SELECT *, CASE WHEN NOT rules_ok THEN '{HIRE_INVALID}'
                 WHEN department_key IS NULL THEN '{DEPARTMENT_NOT_FOUND}'
                 WHEN job_key IS NULL THEN '{JOB_NOT_FOUND}' END AS error_reason
  FROM classified
),
silver AS (
  SELECT hire_id AS id, name, hire_time AS datetime, department_key AS department_id,
         job_key AS job_id, source_file, line_number, landed_at
  FROM reasoned WHERE error_reason IS NULL
),
star AS (
  SELECT s.id, s.name, s.datetime, s.department_id, d.label AS department, s.job_id,
         j.label AS job, s.landed_at
  FROM silver s JOIN dept_acc d ON d.k = s.department_id JOIN job_acc j ON j.k = s.job_id
),
year_star AS (
  SELECT *, CAST(quarter(datetime) AS INTEGER) AS quarter FROM star
  WHERE datetime >= {YEAR_START} AND datetime < {YEAR_END}
),
per_dept AS (
  SELECT department_id AS id, department, count(*) AS hired
  FROM year_star GROUP BY department_id, department
)
"""


def _with(body: str, more: str = "") -> str:
    ctes = _BASE.strip() + (",\n" + more.strip() if more else "")
    return f"WITH {ctes}\n{body.strip()}\n"


def _quarters(source: str, keys: str, extra_where: str = "") -> str:
    cols = ",\n  ".join(
        f"count(*) FILTER (WHERE quarter(datetime) = {i}) AS Q{i}" for i in range(1, 5)
    )
    return f"SELECT {keys},\n  {cols}\nFROM {source} {extra_where} GROUP BY {keys}"


VALIDATE_DEPARTMENTS = _DEPT_CLASSIFIED
VALIDATE_JOBS = _JOB_CLASSIFIED
SILVER_DEPARTMENTS = _with("SELECT k AS department_id, label AS department FROM dept_acc")
SILVER_JOBS = _with("SELECT k AS job_id, label AS job FROM job_acc")
DEPARTMENT_REJECT_LOG = f"SELECT * FROM ({_DEPT_CLASSIFIED}) WHERE error_reason IS NOT NULL"
JOB_REJECT_LOG = f"SELECT * FROM ({_JOB_CLASSIFIED}) WHERE error_reason IS NOT NULL"

RULE_FLAGS = _with(
    "SELECT source_file, line_number, id_ok, name_ok, datetime_ok, not_future, "
    "department_present, job_present FROM flags"
)
PARSE_TIMESTAMPS = (
    f"SELECT source_file, line_number, datetime AS datetime_raw, {_time('datetime')} AS datetime "
    "FROM hired_employees"
)
VALIDATE_HIRE_ROWS = _with(
    "SELECT hire_id AS id, name, hire_time AS datetime, department_id, job_id "
    "FROM ruled WHERE rules_ok"
)
FOREIGN_KEY_CASCADE = _with(
    "SELECT hire_id AS id, name, hire_time AS datetime, department_id, job_id, error_reason "
    "FROM reasoned WHERE rules_ok"
)
FOREIGN_KEY_ORPHANS = _with(
    "SELECT hire_id AS id, name, hire_time AS datetime, department_id, job_id "
    "FROM classified WHERE rules_ok AND department_key IS NULL"
)
FOREIGN_KEY_MATCHES = _with(
    "SELECT hire_id AS id, name, hire_time AS datetime, department_key AS department_id, job_id "
    "FROM classified WHERE rules_ok AND department_key IS NOT NULL"
)
SILVER_HIRES = _with("SELECT id, name, datetime, department_id, job_id FROM silver")
HIRE_REJECT_LOG = _with(
    "SELECT id, name, hire_time AS datetime, department_id, job_id, error_reason, "
    "datetime AS datetime_raw FROM reasoned WHERE error_reason IS NOT NULL"
)
REJECTS_BY_DIFFERENCE = f"""
SELECT DISTINCT id, name, datetime, department_id, job_id, 'Invalid record' AS error_reason
FROM hired_employees
WHERE NOT (id IS NOT NULL
           AND COALESCE(regexp_matches(name, '{_NAME}'), false)
           AND COALESCE(regexp_matches(datetime, '{_TIME_NO_ZONE}')
                        AND {_time('datetime')} <= {AS_OF}, false))
"""
FUTURE_DATED_HIRES = _with(
    "SELECT source_file, line_number, id, hire_time AS datetime, "
    f"CAST(floor((epoch(hire_time) - epoch({AS_OF})) / 86400) AS INTEGER) AS days_ahead "
    "FROM flags WHERE id_ok AND name_ok AND datetime_ok AND NOT not_future "
    "AND department_present AND job_present"
)

STAR_JOIN = _with("SELECT id, name, datetime, department_id, department, job_id, job FROM star")
HIRES_IN_YEAR = _with("SELECT id, name, datetime, department_id, job_id, quarter FROM year_star")
HIRES_PER_DEPARTMENT = _with("SELECT id, department, hired FROM per_dept")
MEAN_DEPARTMENT_HIRES = _with(
    "SELECT count(*) AS departments, avg(hired)::DOUBLE AS mean_hired FROM per_dept"
)
DEPARTMENTS_ABOVE_AVERAGE = _with(
    "SELECT id, department, hired FROM per_dept "
    "WHERE hired > (SELECT avg(hired) FROM per_dept) ORDER BY hired DESC, id"
)
HIRES_BY_QUARTER = _with(_quarters("year_star", "department, job") + " ORDER BY department, job")
HIRES_BY_QUARTER_ALL_YEARS = _with(
    """
SELECT CAST(year(datetime) AS INTEGER) AS year, department, job,
  count(*) FILTER (WHERE quarter(datetime) = 1) AS Q1,
  count(*) FILTER (WHERE quarter(datetime) = 2) AS Q2,
  count(*) FILTER (WHERE quarter(datetime) = 3) AS Q3,
  count(*) FILTER (WHERE quarter(datetime) = 4) AS Q4
FROM star GROUP BY 1, 2, 3
"""
)
DEPARTMENTS_ABOVE_AVERAGE_ALL_YEARS = _with(
    """
SELECT year, id, department, hired FROM yd
WHERE hired > (SELECT avg(hired) FROM yd y2 WHERE y2.year = yd.year)
""",
    more="""
yd AS (
  SELECT CAST(year(datetime) AS INTEGER) AS year, department_id AS id, department, count(*) AS hired
  FROM star GROUP BY 1, 2, 3
)
""",
)
JOBS_ABOVE_AVERAGE = _with(
    """
SELECT id, job, hired FROM (
  SELECT job_id AS id, job, count(*) AS hired FROM year_star GROUP BY job_id, job
) pj
WHERE hired > (SELECT avg(hired) FROM (SELECT count(*) AS hired FROM year_star GROUP BY job_id, job))
ORDER BY hired DESC, id
"""
)
TOP_DEPARTMENTS_BY_HIRES = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY hired DESC, id) AS INTEGER) AS rank, id, department, hired
FROM per_dept ORDER BY hired DESC, id LIMIT 10
"""
)
MONTHLY_HIRES_BY_DEPARTMENT = _with(
    "SELECT department, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS hires "
    "FROM star GROUP BY 1, 2"
)
DEPARTMENT_HIRES_BY_YEAR = _with(
    "SELECT department_id, CAST(year(datetime) AS INTEGER) AS year, department, count(*) AS hired "
    "FROM star GROUP BY 1, 2, 3"
)
LATE_LANDED_HIRES = _with(
    """
SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(quarter(datetime) AS INTEGER) AS quarter,
  count(*) AS hires,
  count(*) FILTER (WHERE epoch(landed_at) - epoch(datetime) > 7776000) AS late_hires,
  (count(*) FILTER (WHERE epoch(landed_at) - epoch(datetime) > 7776000))::DOUBLE / count(*) AS late_share
FROM silver GROUP BY 1, 2
"""
)
HIRES_BY_QUARTER_AS_LANDED = _with(
    _quarters("year_star", "department, job", f"WHERE landed_at <= {CUTOFF}")
)
REPORT_RESTATEMENT_DIFF = _with(
    f"""
SELECT department, job,
  count(*) FILTER (WHERE quarter = 1 AND landed_at > {CUTOFF}) AS d_Q1,
  count(*) FILTER (WHERE quarter = 2 AND landed_at > {CUTOFF}) AS d_Q2,
  count(*) FILTER (WHERE quarter = 3 AND landed_at > {CUTOFF}) AS d_Q3,
  count(*) FILTER (WHERE quarter = 4 AND landed_at > {CUTOFF}) AS d_Q4
FROM year_star GROUP BY department, job
HAVING count(*) FILTER (WHERE landed_at > {CUTOFF}) > 0
"""
)

RULE_FAILURE_COUNTS = _with(
    """
SELECT rule, failing_rows, total_rows FROM (
  SELECT 'id_ok' AS rule, count(*) FILTER (WHERE NOT id_ok) AS failing_rows, count(*) AS total_rows FROM flags
  UNION ALL SELECT 'name_ok', count(*) FILTER (WHERE NOT name_ok), count(*) FROM flags
  UNION ALL SELECT 'datetime_ok', count(*) FILTER (WHERE NOT datetime_ok), count(*) FROM flags
  UNION ALL SELECT 'not_future', count(*) FILTER (WHERE NOT not_future), count(*) FROM flags
  UNION ALL SELECT 'department_present', count(*) FILTER (WHERE NOT department_present), count(*) FROM flags
  UNION ALL SELECT 'job_present', count(*) FILTER (WHERE NOT job_present), count(*) FROM flags
)
"""
)
VALIDATION_BALANCE_CHECK = _with(
    f"""
SELECT source_table, input_rows, accepted_rows, rejected_rows,
       accepted_rows + rejected_rows = input_rows AS balanced FROM (
  SELECT 'hired_employees' AS source_table, count(*) AS input_rows,
         count(*) FILTER (WHERE error_reason IS NULL) AS accepted_rows,
         count(*) FILTER (WHERE error_reason IS NOT NULL) AS rejected_rows FROM reasoned
  UNION ALL
  SELECT 'departments', count(*), count(*) FILTER (WHERE error_reason IS NULL),
         count(*) FILTER (WHERE error_reason IS NOT NULL) FROM ({_DEPT_CLASSIFIED})
  UNION ALL
  SELECT 'jobs', count(*), count(*) FILTER (WHERE error_reason IS NULL),
         count(*) FILTER (WHERE error_reason IS NOT NULL) FROM ({_JOB_CLASSIFIED})
)
"""
)
REPORT_RECONCILIATION = _with(
    """
SELECT report_total, year_hires, above_average_total,
       report_total = year_hires AND above_average_total <= year_hires AS consistent
FROM (
  SELECT
    (SELECT count(*) FROM year_star) AS report_total,
    (SELECT count(*) FROM year_star) AS year_hires,
    (SELECT COALESCE(sum(hired), 0)::BIGINT FROM per_dept
      WHERE hired > (SELECT avg(hired) FROM per_dept)) AS above_average_total
)
"""
)
REJECT_REASON_SUMMARY = _with(
    f"""
SELECT 'logs.hired_errors' AS log_table, error_reason, count(*) AS rejected_rows,
       count(*)::DOUBLE / (SELECT count(*) FROM hired_employees) AS share
FROM reasoned WHERE error_reason IS NOT NULL GROUP BY error_reason
UNION ALL
SELECT 'logs.departments_errors', error_reason, count(*),
       count(*)::DOUBLE / (SELECT count(*) FROM departments)
FROM ({_DEPT_CLASSIFIED}) WHERE error_reason IS NOT NULL GROUP BY error_reason
UNION ALL
SELECT 'logs.jobs_errors', error_reason, count(*),
       count(*)::DOUBLE / (SELECT count(*) FROM jobs)
FROM ({_JOB_CLASSIFIED}) WHERE error_reason IS NOT NULL GROUP BY error_reason
"""
)
SOURCE_FILE_QUALITY_AUDIT = _with(
    f"""
SELECT source_file, max(landed_at) AS landed_at, count(*) AS total_rows,
  count(DISTINCT line_number) AS distinct_lines,
  count(*) FILTER (WHERE error_reason IS NULL) AS accepted_rows,
  count(*) FILTER (WHERE error_reason = '{HIRE_INVALID}') AS basic_rejects,
  count(*) FILTER (WHERE error_reason = '{DEPARTMENT_NOT_FOUND}') AS fk_department_rejects,
  count(*) FILTER (WHERE error_reason = '{JOB_NOT_FOUND}') AS fk_job_rejects
FROM reasoned GROUP BY source_file
"""
)
UNKNOWN_KEY_FREQUENCY = _with(
    f"""
SELECT key_kind, key_value, count(*) AS hires FROM (
  SELECT CASE WHEN error_reason = '{DEPARTMENT_NOT_FOUND}' THEN 'department_id' ELSE 'job_id' END AS key_kind,
         CASE WHEN error_reason = '{DEPARTMENT_NOT_FOUND}' THEN department_id ELSE job_id END AS key_value
  FROM reasoned WHERE error_reason IN ('{DEPARTMENT_NOT_FOUND}', '{JOB_NOT_FOUND}')
) GROUP BY key_kind, key_value
"""
)
DIMENSION_LABEL_COLLISIONS = _with(
    """
SELECT dimension, label, ids, CAST(len(ids) AS INTEGER) AS id_count FROM (
  SELECT 'departments' AS dimension, label, list_sort(list(k)) AS ids FROM dept_acc GROUP BY label
  UNION ALL
  SELECT 'jobs', label, list_sort(list(k)) FROM job_acc GROUP BY label
) WHERE len(ids) >= 2
"""
)
EXACT_DUPLICATE_HIRE_ROWS = """
SELECT id, name, datetime, department_id, job_id, source_file, line_number, landed_at,
       count(*) AS copies
FROM hired_employees
GROUP BY ALL HAVING count(*) > 1
"""
REPEATED_HIRE_IDS = _with(
    """
SELECT id, count(*) AS rows,
  count(DISTINCT (name, datetime, department_id, job_id)) AS versions,
  min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM silver GROUP BY id HAVING count(*) >= 2
"""
)
DEDUPE_LANDED_HIRES = """
SELECT DISTINCT source_file, line_number, id, name, datetime, department_id, job_id, landed_at
FROM hired_employees
"""
LANDING_COMPLETENESS = """
WITH files AS (
  SELECT file_path, size_bytes FROM landing_files WHERE starts_with(file_path, 'landing/hired_employees/')
), lines AS (
  SELECT source_file, count(*) AS rows FROM hired_employees GROUP BY source_file
)
SELECT COALESCE(f.file_path, l.source_file) AS file_path,
  CASE WHEN f.file_path IS NULL THEN 'unlisted'
       WHEN COALESCE(l.rows, 0) > 0 THEN 'ingested'
       WHEN f.size_bytes = 0 THEN 'empty'
       ELSE 'missing_rows' END AS status,
  COALESCE(l.rows, 0) AS rows, f.size_bytes
FROM files f FULL OUTER JOIN lines l ON f.file_path = l.source_file
"""
LANDING_MANIFEST = """
SELECT file_path, regexp_extract(file_path, '^landing/([^/]*)', 1) AS source, size_bytes,
       modification_time, size_bytes = 0 AS empty
FROM landing_files
"""
UPSERT_SILVER_HIRES = _with(
    """
SELECT id, name, datetime, department_id, job_id, source_file, line_number, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC,
                                line_number DESC) AS rn
  FROM silver
) WHERE rn = 1
"""
)

TABLE_OVERWRITE = "SELECT * FROM hired_employees"
PARTITIONED_SILVER_WRITE = _with(
    "SELECT id, name, datetime, department_id, job_id, CAST(year(datetime) AS INTEGER) AS year, "
    "CAST(quarter(datetime) AS INTEGER) AS quarter FROM silver"
)
BACKUP_TABLES = """
SELECT 'hired_employees' AS table_name, count(*) AS row_count FROM hired_employees
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'jobs', count(*) FROM jobs
"""
SILVER_VALIDATION = _with(
    f"""
SELECT 'silver.hired_employees' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'silver.departments', count(*) FROM dept_acc
UNION ALL SELECT 'silver.jobs', count(*) FROM job_acc
UNION ALL SELECT 'logs.hired_errors', count(*) FROM reasoned WHERE error_reason IS NOT NULL
UNION ALL SELECT 'logs.departments_errors', count(*) FROM ({_DEPT_CLASSIFIED}) WHERE error_reason IS NOT NULL
UNION ALL SELECT 'logs.jobs_errors', count(*) FROM ({_JOB_CLASSIFIED}) WHERE error_reason IS NOT NULL
"""
)
GOLD_REPORTS = _with(
    """
SELECT 'gold.report_hired_by_quarter' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT department, job FROM year_star)
UNION ALL
SELECT 'gold.report_dept_hires_above_avg', count(*) FROM per_dept
WHERE hired > (SELECT avg(hired) FROM per_dept)
"""
)
INCREMENTAL_INGEST_NEW_FILES = """
SELECT DISTINCT h.source_file, h.line_number, h.id, h.name, h.datetime, h.department_id, h.job_id,
       h.landed_at
FROM hired_employees h
JOIN landing_files f ON f.file_path = h.source_file AND f.modification_time = h.landed_at
WHERE starts_with(f.file_path, 'landing/hired_employees/') AND f.size_bytes > 0
"""

HIRE_TIME_ZONE_USAGE = f"""
SELECT source_file,
  CASE WHEN datetime IS NULL THEN 'missing'
       WHEN {_time('datetime')} IS NULL THEN 'invalid'
       WHEN length(datetime) = 19 THEN 'none'
       ELSE substr(datetime, 20) END AS zone_form,
  count(*) AS rows
FROM hired_employees GROUP BY 1, 2
"""


def _impact(table: str, key: str, label: str, classified: str, reason: str) -> str:
    match_rej = f"COALESCE(CAST({_int(key)} AS VARCHAR), {key})"
    return f"""
SELECT '{table}' AS dimension, r.{key} AS key, r.{label} AS label,
       COALESCE(o.n, 0) AS orphaned_hires
FROM (SELECT DISTINCT {key}, {label}, {match_rej} AS m FROM ({classified}) WHERE error_reason IS NOT NULL) r
LEFT JOIN (
  SELECT {match_rej} AS m, count(*) AS n FROM reasoned WHERE error_reason = '{reason}' GROUP BY 1
) o ON o.m = r.m
"""


DIMENSION_REJECT_IMPACT = _with(
    _impact("departments", "department_id", "department", _DEPT_CLASSIFIED, DEPARTMENT_NOT_FOUND)
    + " UNION ALL "
    + _impact("jobs", "job_id", "job", _JOB_CLASSIFIED, JOB_NOT_FOUND)
)

HIRE_RECORD_HISTORY = _with(
    """
SELECT id, name, datetime, department_id, job_id, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to
FROM changes
""",
    more="""
landings AS (
  SELECT *, (name, datetime, department_id, job_id) AS held FROM silver
  QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY source_file DESC, line_number DESC) = 1
),
changes AS (
  SELECT * FROM landings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at) = 1
    OR held IS DISTINCT FROM lag(held) OVER (PARTITION BY id ORDER BY landed_at)
)
""",
)
DELIVERY_GAPS = """
WITH days AS (
  SELECT DISTINCT regexp_extract(file_path, '^landing/([^/]*)', 1) AS source,
         CAST(modification_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM landing_files
)
SELECT source, CAST(before + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - before - 1 AS INTEGER) AS days
FROM (SELECT source, day, lag(day) OVER (PARTITION BY source ORDER BY day) AS before FROM days)
WHERE day - before > 1
"""
UNUSUAL_REJECT_DELIVERIES = _with(
    """
SELECT source_file, landed_at, reject_share, baseline, spread,
       COALESCE(reject_share - (baseline + 3 * spread) > 1e-9, false) AS unusual
FROM (SELECT *, list_aggregate(list_transform(shares, lambda x: abs(x - baseline)), 'median') AS spread
      FROM (SELECT *, list_aggregate(shares, 'median') AS baseline FROM windows))
""",
    more="""
files AS (
  SELECT source_file, max(landed_at) AS landed_at,
         count(*) FILTER (WHERE error_reason IS NOT NULL) / count(*) AS reject_share
  FROM reasoned GROUP BY source_file
),
windows AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY landed_at, source_file) > 20 THEN
    list(reject_share) OVER (ORDER BY landed_at, source_file ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS shares
  FROM files
)
""",
)
HIRES_WITH_SUBTOTALS = _with(
    """
SELECT year, quarter, department, job, count(*) AS hires
FROM (SELECT *, CAST(year(datetime) AS INTEGER) AS year, CAST(quarter(datetime) AS INTEGER) AS quarter FROM star)
GROUP BY ROLLUP (year, quarter), CUBE (department, job) HAVING count(*) > 0
"""
)
MISSPELLED_LABELS = _with(
    """
SELECT a.dimension, a.label AS label_a, b.label AS label_b, a.hires AS hires_a, b.hires AS hires_b
FROM labels a JOIN labels b ON a.dimension = b.dimension AND a.label < b.label
WHERE damerau_levenshtein(a.plain, b.plain) <= 1
""",
    more="""
labels AS (
  SELECT dimension, label, translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
         CAST(sum(n) AS BIGINT) AS hires
  FROM (SELECT DISTINCT 'departments' AS dimension, k, label, (SELECT count(*) FROM silver WHERE department_id = k) AS n FROM dept_acc
        UNION ALL
        SELECT DISTINCT 'jobs', k, label, (SELECT count(*) FROM silver WHERE job_id = k) FROM job_acc)
  GROUP BY dimension, label
)
""",
)
EXACT_ROLLING_YEAR_DISTINCT_HIRES = _with(
    """
SELECT m.department_id, m.month, count(DISTINCT s.id) AS distinct_ids
FROM (SELECT DISTINCT department_id, CAST(date_trunc('month', datetime) AS DATE) AS month FROM silver) m
JOIN silver s ON s.department_id = m.department_id AND s.datetime < m.month + INTERVAL 1 MONTH
  AND s.datetime >= m.month - INTERVAL 11 MONTH
GROUP BY 1, 2
"""
)
