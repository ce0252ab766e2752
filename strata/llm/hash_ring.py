"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring; a row belongs to the
arc that its key's hash falls in.  No shard takes more than its capacity: the
rows that find it full continue clockwise to the next arcs until one has room.

The capacities add up to the number of rows, so the shards' row counts differ
by at most one.  Where overflowing rows end up depends only on how many rows
each arc has, so that small table is settled first; every row then finds its
shard and its place there from its rank within its arc.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.given import read_table

POSITIONS = 1 << 16  # places on the ring; rows are counted and ranked within one place


def _position(*parts: Column | str) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(POSITIONS)).cast("int")


def ring_nodes(spark: SparkSession, shards: int, virtual_nodes: int) -> tuple[list[int], list[int]]:
    """Places of all virtual nodes in clockwise order, and the shard of each.

    Of nodes that hash to one place, the lowest shard's stays.
    """
    nodes = (
        spark.range(shards)
        .select(F.col("id").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("node"))
        .groupBy(_position(F.lit("node"), "shard", "node").alias("at"))
        .agg(F.min("shard").alias("shard"))
        .orderBy("at")
        .collect()
    )
    return [r["at"] for r in nodes], [r["shard"] for r in nodes]


def settle_overflow(arc_rows: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each arc go to which shard.

    ``arc_rows[a]`` rows fall in arc ``a``, whose shard is ``owners[a]``.
    Returns pieces ``(arc, from_rank, to_rank, shard, first_slot)``.  Each
    row first asks its own arc's shard, then the next arc's, and so on; a
    shard serves rows in the order of their distance, then clockwise.
    """
    total, arcs = sum(arc_rows), len(owners)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    served = [0] * arcs
    waiting = [a for a in range(arcs) if arc_rows[a]]
    pieces = []
    for step in range(arcs):
        if not waiting:
            break
        for arc in waiting:
            shard = owners[(arc + step) % arcs]
            take = min(room[shard] - filled[shard], arc_rows[arc] - served[arc])
            if take:
                pieces.append((arc, served[arc], served[arc] + take, shard, filled[shard]))
                served[arc] += take
                filled[shard] += take
        waiting = [a for a in waiting if served[a] < arc_rows[a]]
    return pieces


def assign_shards(rows: DataFrame, key: str, shards: int = 24, virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in a shard).

    ``rows`` keeps its columns, which must be sortable, but for older columns
    ``shard`` and ``slot``, which are replaced; ``key`` names the column that is hashed.  A NULL key has a place on the ring like any other
    value, and repeated rows each get a slot.  Only the row counts of the
    ring's 65,536 places reach the driver.
    """
    spark = rows.sparkSession
    at, owners = ring_nodes(spark, shards, virtual_nodes)
    position = _position(F.lit("row"), F.col(key))
    counts = rows.groupBy(position.alias("position")).count().orderBy("position").collect()
    arc_rows, places = [0] * len(at), []
    for place, n in counts:
        arc = bisect_left(at, place) % len(at)  # what lies behind the last node belongs to the first
        places.append((place, arc, arc_rows[arc]))
        arc_rows[arc] += n
    places = spark.createDataFrame(places, "_place int, _arc int, _start long")
    pieces = spark.createDataFrame(
        settle_overflow(arc_rows, owners, shards), "_in int, _from long, _to long, _shard int, _first long"
    )
    in_place = Window.partitionBy("_position").orderBy(key, *(c for c in rows.columns if c != key))
    rank = F.col("_start") + F.col("_n") - 1
    return (
        rows.withColumn("_position", position)
        .withColumn("_n", F.row_number().over(in_place))
        .join(F.broadcast(places), F.col("_position") == F.col("_place"))
        .join(F.broadcast(pieces), (F.col("_arc") == F.col("_in")) & (rank >= F.col("_from")) & (rank < F.col("_to")))
        .select(
            *(c for c in rows.columns if c not in ("shard", "slot")),
            F.col("_shard").alias("shard"),
            (F.col("_first") + rank - F.col("_from")).alias("slot"),
        )
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by at most one.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32`` (a NULL text counts as empty), ``law`` (``rows``), ``shard``, ``slot``
    and ``grown_shard`` (NULL: the shard also depends on the other rows).
    """
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
