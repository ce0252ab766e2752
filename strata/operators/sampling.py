"""Exact-size uniform samples per group, the same for the same rows and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, group size)`` rows of every group, uniformly at random.

    Every row gets a key hashed from the seed, its values and its number among
    equal rows; the ``n`` lowest keys of a group are its sample.  Keys do not
    depend on how the input is split, and each task passes on at most ``n``
    rows of a group.  Identical rows are distinct members of the population.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    key = F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)), "_copy")
    order = Window.partitionBy(group).orderBy("_key", "_copy")
    ranked = rows.withColumn("_key", key).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= n).select(*df.columns)
