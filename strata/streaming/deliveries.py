"""Streams that watch deliveries: lines that never arrive, and lines delivered again.

Both keep only what a fixed stretch of time can still need, so their state
does not grow with the stream, and both go on from their checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.pipeline import HIRES_PREFIX

# How far behind the newest row of its stream a row may come and still count.
DISORDER = "1 hour"


def missing_lines(listing: DataFrame, lines: DataFrame, prefix: str = HIRES_PREFIX, wait: str = "1 day") -> DataFrame:
    """Stream of the listed files no line of which arrived within ``wait`` of their modification time.

    ``listing`` streams ``file_path, modification_time, size_bytes`` and
    ``lines`` streams ``source_file, arrived_at``.  A file is reported once,
    when both streams have moved on past its time; later lines do not take
    that back.  Streams that end need a last file below ``prefix``, well after
    all others and with a line that arrives at once, to settle the files still
    open.  Of each file's lines only the different arrival times are
    remembered.
    """
    listed = listing.where(F.col("file_path").startswith(prefix))
    listed = listed.select("file_path", "modification_time", "size_bytes").withWatermark("modification_time", DISORDER)
    arrived = lines.select("source_file", "arrived_at").withWatermark("arrived_at", DISORDER)
    arrived = arrived.dropDuplicates(["source_file", "arrived_at"])
    in_time = f"arrived_at >= modification_time AND arrived_at <= modification_time + INTERVAL {wait}"
    joined = listed.join(arrived, F.expr(f"file_path = source_file AND {in_time}"), "leftOuter")
    return joined.where("source_file IS NULL").select("file_path", "modification_time", "size_bytes")


def without_redelivered(rows: DataFrame, delivered_at: str = "delivered_at", days: float = 7) -> DataFrame:
    """Stream of hire rows without lines that were delivered in the last ``days`` already.

    A line is known by its file and number, and its first delivery stays.
    Rows are to come in the order of ``delivered_at``, give or take half of
    ``days``; those later than that are dropped.
    """
    # Spark forgets a line once the watermark, itself this far behind, is this far past it: twice the delay in all.
    delay = timedelta(days=days) / 2
    late = rows.withWatermark(delivered_at, f"{int(delay.total_seconds())} seconds")
    return late.dropDuplicatesWithinWatermark(["source_file", "line_number"])


def append_to(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a folder of Parquet files, each row once across restarts."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()
