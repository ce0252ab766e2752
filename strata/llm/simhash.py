"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle balls.

Two fingerprints that differ in three bits have a point between them that is
one bit from the one and two bits from the other.  So every fingerprint emits
the points around it, points are shuffled, and fingerprints that share a point
are linked.  All that reach a point are linked to the lowest fingerprint next
to it, never in pairs, so a large group of copies stays cheap.

Of the points between two fingerprints, one with an even number of set bits is
enough for odd distances, which halves the work.  Before that, a fingerprint
leaves if no other agrees with it in enough blocks of eight bits: it can have
no neighbour.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.stored import stored
from strata.sources.given import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BLOCKS = 8


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; 0 without any word.

    Words are what ASCII white space separates, with A-Z in lower case.  Each
    run of ``words`` words, repeats included, votes with its XXH64 hash; a bit
    is set if more than half of the votes have it.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined, words = b" ".join(parts), min(words, len(parts))
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(parts) - words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :].tolist())), ">u8", len(starts))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a column, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(t, words)) for t in texts], dtype="int64")

    return of(text)


def _with_possible_neighbour(prints: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints that agree with another one in all but ``max_distance`` blocks.

    ``max_distance`` changed bits touch at most that many of the blocks, so no
    fingerprint with a neighbour is lost.
    """
    size = 64 // BLOCKS
    masks = [
        _signed(sum(((1 << size) - 1) << size * b for b in kept)) for kept in combinations(range(BLOCKS), BLOCKS - max_distance)
    ]
    keys = F.lit(masks)
    keyed = prints.select("print", F.explode(F.transform(keys, lambda m: F.xxhash64(m, F.col("print").bitwiseAND(m)))).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    return keyed.hint("merge").join(shared, "key").select("print").distinct()


def _spread(prints: DataFrame) -> DataFrame:
    """One fingerprint becomes many rows, so a few megabytes need all cores.

    For the same reason the joins that follow are told not to broadcast: Spark
    judges both sides by the size they have before they grow.  Rows are dealt
    by a hash of their own, since Spark leaves out a step that deals them as
    the one before did, and then merges its small parts.
    """
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("print"))


def _points(prints: DataFrame, max_distance: int, near: bool) -> DataFrame:
    """``print, point``: the points around each fingerprint.

    The near ones are at most half of ``max_distance`` away, rounded down; for
    an odd distance the others are one bit further, and only points with an
    even number of set bits are made.
    """
    flips = lambda distance: [_signed(sum(1 << b for b in bits)) for bits in combinations(range(64), distance)]
    reach = range(max_distance // 2 + 1) if near else range(max_distance // 2 + 1, (max_distance + 1) // 2 + 1)
    if max_distance % 2 == 0:
        masks = F.lit([m for d in reach for m in flips(d)])
    else:
        none = F.array().cast("array<long>")
        of = lambda parity: [m for d in reach if d % 2 == parity for m in flips(d)]
        odd, even = (F.lit(of(p)) if of(p) else none for p in (1, 0))
        masks = F.when(F.bit_count("print") % 2 == 1, odd).otherwise(even)
    return prints.select("print", F.explode(masks).alias("mask")).select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("point"))


def near_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``print, component`` of every fingerprint with a neighbour.

    ``prints`` has a column ``print`` of signed 64-bit numbers, repeats
    allowed.  Fingerprints are linked if they differ in ``max_distance`` bits
    or fewer; ``component`` is the lowest fingerprint that links lead to.
    """
    distinct = _spread(prints.select("print").distinct())
    prints = _spread(stored(_with_possible_neighbour(distinct, max_distance), "prints"))
    near = _points(prints, max_distance, near=True)
    centres = near.groupBy("point").agg(F.min("print").alias("centre"))
    links = near.hint("merge").join(centres, "point")
    if max_distance % 2:
        links = links.union(_points(prints, max_distance, near=False).hint("merge").join(centres, "point"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("centre"))) <= max_distance
    found = components(links.where(close).select(F.col("print").alias("a"), F.col("centre").alias("b")))
    return found.select(F.col("node").alias("print"), "component")


def grouped(rows: DataFrame, first: Column, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``first`` of each row's group, the minimum of that expression over the group.

    ``rows`` has a column ``print``; the result has all columns and ``first_in_group``.
    """
    groups = near_groups(rows, max_distance)
    lowest = rows.groupBy("print").agg(F.min(first).alias("lowest"))
    lowest = lowest.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    by_group = lowest.groupBy("component").agg(F.min("lowest").alias("first_in_group"))
    of_print = lowest.select("print", "component").join(by_group, "component").drop("component")
    return rows.join(of_print, "print")


def keep_one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Drop all but the document with the lowest ``doc_id`` of each near-duplicate group.

    Exactly one row of a group stays, also where ids are repeated or NULL
    (NULL counts as the highest).  Texts without a word form one group.
    """
    numbered = stored(
        documents.select(F.struct("*").alias("row"), fingerprint("text", words).alias("print"), F.monotonically_increasing_id().alias("n")),
        "fingerprints",
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "n")
    groups = grouped(numbered.select("print", "n", F.col("row.doc_id").alias("doc_id")), order, max_distance)
    dropped = groups.where(F.col("first_in_group.n") != F.col("n")).select("n")
    return numbered.join(dropped, "n", "left_anti").select("row.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` that links lead to.
    """
    documents = read_table(spark, base_dir, "documents")
    prints = stored(documents.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    return grouped(prints, F.col("doc_id")).select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first_in_group").alias("component_id"),
    )
