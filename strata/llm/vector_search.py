"""Exact nearest vectors by inner product, through a vector-approximation file.

Every vector is stored twice: exactly, and as one byte per component that
names the cell of a grid the component lies in.  A search first scans only
the cells, which bound each inner product from both sides, and keeps the
candidates that can still be among the best.  Then it reads exact vectors in
the order of their upper bounds, until the k-th exact result is at least the
next bound.

Of equal vectors only the k + 1 with the smallest ids can appear in a result
of k (one may be the query itself), so a vector that a third of all rows share
adds no work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ordering import numbered
from strata.session import run_dir
from strata.sources.given import read_table

CELLS = 128
QUERIES_AT_ONCE = 8192
SALTS = 32


def _smallest_ids(vectors: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` smallest ids of each distinct vector.

    The first ranking works on a part of the copies, so no task gets them all.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS))
    for keys in (["vector", part], ["vector"]):
        order = Window.partitionBy(*keys).orderBy("vec_id")
        vectors = vectors.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep).drop("_n")
    return vectors


def write_approximations(vectors: DataFrame, folder: str, cells: int = CELLS) -> tuple[int, int]:
    """Write ``vec_id, vector, cells`` and return the grid's origin and cell width.

    A scan that asks for the cells alone reads one byte per component.
    """
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = low or 0, high or 0
    width = (high - low) // cells + 1
    cell = F.transform("vector", lambda x: F.floor((x - low) / width).cast("byte"))
    vectors.select("vec_id", "vector", cell.alias("cells")).write.mode("errorifexists").parquet(folder)
    return low, width


def _matrix(vectors: pd.Series, length: int) -> np.ndarray:
    """Rows of equal length; missing components count as zero."""
    out = np.zeros((len(vectors), length))
    for row, v in zip(out, vectors):
        row[: len(v)] = v[:length]
    return out


def _possible(files: DataFrame, queries: pd.DataFrame, k: int, low: int, width: int) -> DataFrame:
    """``query, vec_id, lower, upper`` of what may be among the k best of a query.

    A candidate goes once k others of its task are certainly better.
    """
    length = max(map(len, queries["vector"]), default=0)
    ids, q = queries["vec_id"].to_numpy(), _matrix(queries["vector"], length)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(q), k), -np.inf)  # the k highest lower bounds so far
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                corner, span = np.zeros((len(part), length)), np.zeros((len(part), length))
                for i, c in enumerate(part["cells"]):
                    n = min(len(c), length)
                    corner[i, :n] = low + np.asarray(c[:n], np.float64) * width
                    span[i, :n] = width - 1
                base = q @ corner.T
                lower, upper = base + np.minimum(q, 0) @ span.T, base + np.maximum(q, 0) @ span.T
                best = np.partition(np.hstack([best, lower]), -k, 1)[:, -k:]
                query, row = np.nonzero(upper >= best.min(1)[:, None])
                yield pd.DataFrame(
                    {"query": ids[query], "vec_id": part["vec_id"].to_numpy()[row], "lower": lower[query, row], "upper": upper[query, row]}
                )

    found = files.select("vec_id", "cells").mapInPandas(scan, "query long, vec_id long, lower double, upper double")
    order = Window.partitionBy("query")
    ranked = found.withColumn("n", F.row_number().over(order.orderBy(F.desc("lower"), "vec_id")))
    sure = F.coalesce(F.max(F.when(F.col("n") == k, F.col("lower"))).over(order), F.lit(float("-inf")))
    return ranked.withColumn("sure", sure).where("upper >= sure").drop("n", "sure", "lower")


def _exact(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query, vec_id, score``: the inner products of the given pairs."""
    product = F.aggregate(
        F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"), lambda total, x: total + x
    )
    q = vectors.select(F.col("vec_id").alias("query"), F.col("vector").alias("q"))
    v = vectors.select("vec_id", F.col("vector").alias("v"))
    return pairs.join(v, "vec_id").join(q, "query").select("query", "vec_id", product.alias("score"))


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query row's k highest inner products.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers); rows with a
    NULL in either take no part and repeated rows count once.  An id on
    several vectors stands for as many rows, each with its own place in the
    results; ties between them go to the smaller vector.  ``is_query`` is
    the condition for query rows, which are compared with every row but
    themselves; ties go to the smaller id.  Vectors of different length are
    compared as if the shorter one ended in zeros.  Sums beyond 64 bits are
    not supported.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vectors")
    vectors = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct()
    # The search knows each row by its place in the order of ids, which is unique where an id may not be.
    rows = numbered(vectors.withColumn("asks", is_query), "vec_id", "vector", place="row")
    ids, vectors = rows.select("row", "vec_id"), rows.select(F.col("row").alias("vec_id"), "vector", "asks")
    queries = vectors.where("asks").drop("asks")
    vectors = vectors.drop("asks")
    # Queries with equal vectors share one search, under the smallest of their ids.
    shared = queries.groupBy("vector").agg(F.min("vec_id").alias("query"))
    members = queries.join(shared, "vector").select("query", F.col("vec_id").alias("query_id"))
    low, width = write_approximations(_smallest_ids(vectors, k + 1), f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    shared.select(F.col("query").alias("vec_id"), "vector").write.parquet(f"{folder}/queries")
    searched = spark.read.parquet(f"{folder}/queries")
    blocks = searched.count() // QUERIES_AT_ONCE + 1
    for block in range(blocks):
        some = searched.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        _possible(files, some, k + 1, low, width).write.mode("append").parquet(f"{folder}/possible")
    possible = spark.read.parquet(f"{folder}/possible")

    by_bound = Window.partitionBy("query").orderBy(F.desc("upper"), "vec_id")
    ranked = possible.withColumn("n", F.row_number().over(by_bound))
    known = files.select("vec_id", "vector").union(searched.select("vec_id", "vector")).distinct()
    _exact(ranked.where(F.col("n") <= k + 1), known).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    certain = first.groupBy("query").agg(F.min("score").alias("reached"))
    rest = ranked.where(F.col("n") > k + 1).join(certain, "query").where("upper >= reached")
    scores = first.union(_exact(rest.select("query", "vec_id"), known))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    scores = scores.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = members.join(scores, "query").where("vec_id != query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    found = found.select(F.col("query_id").alias("asking"), "rank", F.col("vec_id").alias("row"), "score").join(ids, "row").drop("row")
    return found.join(ids.select(F.col("row").alias("asking"), F.col("vec_id").alias("query_id")), "asking").select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest rows of every embedding whose id is divisible by 50.

    Components are scaled by 256 and rounded down.  Embeddings that hold a
    NULL, NaN or infinite component take no part.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, base_dir, "embeddings").where(usable).select("vec_id", scaled.alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
