"""Draw documents that resemble a target collection, by importance weights.

Words and short runs of words are hashed into buckets.  A bucket's gain says
how much more common it is in the target than in the corpus, and a document's
weight is the mean gain of its features.  Adding seeded Gumbel noise and taking
the highest sums draws without replacement, in proportion to the weights.

A document's bucket counts are stored as bit planes: bit ``b`` of plane ``i``
is bit ``i`` of the count of bucket ``b``.  The gains are planes too, in two's
complement.  A weight is then exact integer arithmetic on whole machine words:
AND two planes, count the ones, and add the counts times powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.operators.ordering import numbered
from strata.sources.given import read_table

BUCKETS = 10_000
PERCENT = 10
FEWEST_WORDS = 20
SEED = "2024"
# Words are runs of a-z, 0-9 and all characters beyond ASCII. Other bytes become spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
PIECE = 1 << 20
KNOWN_FEATURES = 500_000


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a whole text with A-Z in lower case, some at a time."""
    data, at = (text or "").encode().translate(LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class Buckets(dict):
    """The bucket of each feature, remembered."""

    def __init__(self, number: int):
        self.number = number

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.number
        return bucket

    def counts(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words, and how often each bucket occurs among runs of 1 to ``longest`` words."""
        total, words, before = np.zeros(self.number, np.int64), 0, []
        for some in words_of(text):
            words += len(some)
            row = before + some
            for length in range(1, longest + 1):
                # Runs that end in a word already counted are left out.
                first = max(0, len(before) - length + 1)
                runs = some if length == 1 else (b" ".join(row[i : i + length]) for i in range(first, len(row) - length + 1))
                total += np.bincount(np.fromiter(map(self.__getitem__, runs), np.int64), minlength=self.number)
            before = row[len(row) - longest + 1 :] if longest > 1 else []
        return words, total


def bucket_totals(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all rows of ``texts`` (column ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += own.counts(text.as_py(), longest)[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share, rounded down; one is added to every count."""
    here, there = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1.0) * here / ((corpus + 1.0) * there))).astype(np.int64)


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest bits of all numbers, a row of 64-bit words for each bit."""
    bits = np.zeros((planes, -(-len(numbers) // 64) * 64), np.uint8)
    bits[:, : len(numbers)] = numbers >> np.arange(planes)[:, None] & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def signed_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes in two's complement and what a bit of each is worth; the last is negative."""
    planes = int(np.abs(numbers).max()).bit_length() + 1
    worth = 1 << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return bit_planes(numbers, planes), worth


def product_sum(counts: np.ndarray, planes: np.ndarray, worth: np.ndarray) -> int:
    """The exact sum of all counts times the numbers behind ``planes``."""
    own = bit_planes(counts, int(counts.max()).bit_length())
    ones = np.bitwise_count(own[:, None] & planes).sum(2, dtype=np.int64)
    return sum(int(n) << i for i, n in enumerate(ones @ worth))


def weigh(documents: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's features, rounded down."""
    planes, worth = signed_planes(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Buckets(len(gain))
        for batch in batches:
            out = []
            for text in batch.column(1):
                words, counts = own.counts(text.as_py(), longest)
                n = int(counts.sum())
                out.append((words, n, product_sum(counts, planes, worth) // n if n else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = 1,
    fewest_words: int = FEWEST_WORDS,
    buckets: int = BUCKETS,
    seed: str = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble ``target``.

    ``documents`` has ``doc_id, text`` and ``target`` has ``text``; a NULL
    text has no words.  Features are runs of 1 to ``longest`` words.  Returns
    ``doc_id, n_features, weight, score, rank`` of every document.  ``rank``
    counts the drawn ones from 1, highest score first and ties by the smaller
    id; it is NULL for the others.  Documents with fewer than
    ``fewest_words`` words are never drawn and do not count for the share.
    The same seed draws the same documents.
    """
    gain = gains(bucket_totals(documents, longest, buckets), bucket_totals(target, longest, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "doc_id"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    weighed = weigh(documents, gain, longest).withColumns(
        {
            "score": F.col("weight") + noise,
            "too_short": F.col("n_words") < fewest_words,
            "row": F.monotonically_increasing_id(),
        }
    )
    # The row number splits ties between repeated ids. It is stored first, since it must not change.
    weighed = stored(weighed, "weights")
    quota = weighed.where("NOT too_short").count() * percent // 100
    placed = numbered(weighed, "too_short", F.desc("score"), "doc_id", "row")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= quota, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
