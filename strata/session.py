"""Spark session settings and the shared storage folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed ones;
# timestamps are written as INT64 micros so Parquet can push range filters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None, app_name: str = "strata", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``.

    On a cluster leave ``master`` unset and pass ``spark.checkpoint.dir``
    (a shared folder) and ``spark.sql.shuffle.partitions`` sized so that one
    shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    made and set as the checkpoint folder.  On a cluster an unset folder is
    an error: a machine-local folder would not survive an executor loss.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    configured = (sc.getCheckpointDir() if sc else None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
