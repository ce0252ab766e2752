"""Read named Parquet tables from a folder (``<folder>/<name>.parquet``).

The hiring tables are read with their declared schemas, so Spark does not
launch a job to infer the schema from file footers; a file whose columns do
not fit fails at read time instead of changing types downstream.  Other
tables are read with the schema stored in their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column types of the raw hiring tables: every field that came
# from a CSV line is text; landing columns are typed.
SCHEMAS = {
    "hired_employees": (
        "id string, name string, datetime string, department_id string, job_id string, "
        "source_file string, line_number bigint, landed_at timestamp"
    ),
    "departments": "department_id string, department string",
    "jobs": "job_id string, job string",
    "landing_files": "file_path string, size_bytes bigint, modification_time timestamp",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
