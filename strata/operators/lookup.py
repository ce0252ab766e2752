"""Lookups of fact keys in small dimension tables, with a checked size.

A dimension is broadcast only after an aggregate over it has measured its
rows and bytes.  Beyond either limit the lookup becomes a shuffle join in
which the dimension is replicated over salt buckets, so a hot fact key (one
department may hold a third of all hires) is spread over several tasks
instead of one.  Fact rows without a key can match nothing and take a salt of
their own, which spreads them over all tasks.  The salt is a hash of the fact
row, so a recomputed task after an executor loss sends every row to the same
bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest dimension broadcast to every executor.  Labels have no length limit,
# so bytes are measured as well as rows.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 << 20

# Default salt buckets when the dimension is too large to broadcast.
SALT_BUCKETS = 32


class RepeatedKeyError(ValueError):
    """An accepted dimension holds the same integer key on several rows."""

    def __init__(self, dimension: str, key: int, repeated_keys: int):
        self.dimension = dimension
        self.key = key
        self.repeated_keys = repeated_keys
        super().__init__(
            f"{dimension}: accepted key {key} appears on more than one row "
            f"({repeated_keys} repeated key(s) in total); fix the dimension before loading"
        )


@dataclass(frozen=True)
class KeyStats:
    rows: int
    distinct_keys: int
    repeated_keys: int
    first_repeated_key: int | None
    text_bytes: int = 0

    @property
    def broadcastable(self) -> bool:
        return self.rows <= BROADCAST_ROW_LIMIT and self.text_bytes <= BROADCAST_BYTE_LIMIT


def _text_bytes(dim: DataFrame) -> Column:
    """UTF-8 bytes in all text columns of a row."""
    texts = [f.name for f in dim.schema if isinstance(f.dataType, StringType)]
    return sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(0).cast("bigint"))


def key_stats(dim: DataFrame, key: str) -> KeyStats:
    """Rows, text bytes, distinct keys and repeated keys of a dimension in one small job."""
    return key_stats_by({"": (dim, key)})[""]


def key_stats_by(dims: dict[str, tuple[DataFrame, str]]) -> dict[str, KeyStats]:
    """:func:`key_stats` of several (dimension, key column) pairs in one job."""
    tagged = reduce(
        DataFrame.unionByName,
        [
            dim.select(F.lit(name).alias("_dim"), F.col(key).alias("_key"), _text_bytes(dim).alias("_bytes"))
            for name, (dim, key) in dims.items()
        ],
    )
    per_key = tagged.groupBy("_dim", "_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_bytes").alias("bytes")
    )
    repeated = F.col("n") > 1
    rows = per_key.groupBy("_dim").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(repeated).alias("repeated"),
        F.min(F.when(repeated, F.col("_key"))).alias("first_repeated"),
        F.sum("bytes").alias("bytes"),
    )
    found = {r["_dim"]: KeyStats(*r[1:]) for r in rows.collect()}
    return {name: found.get(name, KeyStats(0, 0, 0, None)) for name in dims}


def require_unique_keys(dim: DataFrame, key: str, dimension: str) -> KeyStats:
    """Raise :class:`RepeatedKeyError` naming a key if any key repeats."""
    stats = key_stats(dim, key)
    if stats.repeated_keys:
        raise RepeatedKeyError(dimension, stats.first_repeated_key, stats.repeated_keys)
    return stats


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    stats: KeyStats,
    how: str = "left",
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``fact`` to a dimension with unique keys on ``fact_key = dim_key``.

    The dimension's columns must not clash with the fact's.  With unique
    dimension keys a left join never multiplies fact rows.  A dimension too
    large to broadcast is copied ``salt_buckets`` times; a hot key's rows
    meet it in that many tasks.
    """
    if stats.broadcastable:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], how)
    salt = "_lookup_salt"
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(
        salt,
        F.when(F.col(fact_key).isNotNull(), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(row_hash),
    )
    salted_dim = dim.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond: Column = (salted_fact[fact_key] == salted_dim[dim_key]) & (
        salted_fact[salt] == salted_dim[salt]
    )
    return salted_fact.join(salted_dim, cond, how).drop(salted_fact[salt]).drop(salted_dim[salt])


def distinct_keys(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of a dimension, for existence checks."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()
