"""Remove passages of 50 or more words that an earlier document also has.

A window is a run of 50 consecutive words.  Each window has a minimiser: the
lowest hash of any 16 words in it.  Neighbouring windows mostly share theirs
(a super-k-mer), so they travel together, as one string, to the minimiser's
bucket.  Equal windows have equal minimisers and therefore meet there, where
sorting finds the documents that hold each of them.

Only buckets that two documents reach are worth the journey, which a count of
the minimisers tells beforehand.  A bucket with very many strings, such as one
from a passage that a third of all documents share, is not gathered in one
task: its windows are sent one by one and reduced to their first document on
both sides of the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.sources.given import read_table

WINDOW_WORDS = 50
MINIMISER_WORDS = 16
BUCKET_STRINGS = 1000  # more strings than this are spread over many tasks

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grow = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(2 * n, base, np.uint64)])
            self.up, self.down = grow(_BASE), grow(pow(_BASE, -1, 1 << 64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def words_of(text: str | None) -> list[bytes]:
    """What ASCII white space separates."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def super_kmers(words: list[bytes], window: int = WINDOW_WORDS, gram: int = MINIMISER_WORDS) -> tuple[np.ndarray, ...]:
    """``bucket, start, windows`` of each run of windows with one minimiser."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    data = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    up, down = _powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:-1], out=sums[1:])
    first = starts[: len(words) - gram + 1]
    hashes = (sums[ends[gram - 1 :]] - sums[first]) * down[first]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    # The minimum of each run of `span` hashes, from running minima in both directions.
    span, n = window - gram + 1, len(words) - window + 1
    blocks = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(hashes)] = hashes
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(back[:n], ahead[span - 1 : span - 1 + n])
    begin = np.r_[0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1]
    return lowest[begin].view(np.int64), begin, np.diff(np.r_[begin, n])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hashes, texts = (batch.column(i) for i in range(3))
        found = [super_kmers(words_of(t.as_py())) for t in texts]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        bucket, start, windows = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [ids.take(rows), hashes.take(rows), pa.array(bucket, pa.int64()), pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
            ["doc_id", "text_hash", "bucket", "start", "windows"],
        )


_STRINGS = "doc_id long, text_hash long, bucket long, start int, windows int, packed binary"
_SPANS = "doc_id long, text_hash long, start int, end int"
REMEMBERED = 100_000  # strings that a task keeps to settle repeats on the spot


def _window_bytes(packed: bytes, windows: int, window: int) -> list[bytes]:
    """Each of the ``windows`` windows that a packed string holds."""
    lengths = [len(w) for w in packed.split(b" ")]
    starts = [0]
    for n in lengths:
        starts.append(starts[-1] + n + 1)
    return [packed[starts[i] : starts[i + window] - 1] for i in range(windows)]


def _packed_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of each text's shared buckets.

    A string that this task already sent for a smaller document needs no
    journey: all its windows are known to be repeated, so it goes without
    text.  Forgetting is harmless, it only sends a string again.
    """
    first: dict[bytes, int] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            doc_id, text_hash, text, runs = (batch.column(i)[row].as_py() for i in range(4))
            words = words_of(text)
            out: list[tuple] = []
            for run in sorted(runs, key=lambda r: r["start"]):
                start, windows, bucket = run["start"], run["windows"], run["bucket"]
                packed = b" ".join(words[start : start + windows + WINDOW_WORDS - 1])
                pieces = [(bucket, start, windows, packed)]
                if run["crowded"]:
                    single = _window_bytes(packed, windows, WINDOW_WORDS)
                    pieces = [(int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "big", signed=True), start + i, 1, w) for i, w in enumerate(single)]
                for bucket, start, windows, packed in pieces:
                    known = first.get(packed)
                    if known is not None and known < doc_id:
                        if out and out[-1][5] is None and out[-1][3] + out[-1][4] == start:
                            start, windows = out[-1][3], out.pop()[4] + windows
                        out.append((doc_id, text_hash, doc_id, start, windows, None))
                        continue
                    if len(first) >= REMEMBERED:
                        first.clear()
                    first[packed] = doc_id
                    out.append((doc_id, text_hash, bucket, start, windows, packed))
            if out:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                names = ["doc_id", "text_hash", "bucket", "start", "windows", "packed"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _repeated_in_bucket(rows: list[dict], window: int = WINDOW_WORDS) -> list[tuple[int, int, int, int]]:
    """``doc_id, text_hash, start, end`` of words in windows that a smaller document also has."""
    held = []
    for n, row in enumerate(rows):
        held += [(w, row["doc_id"], n, i) for i, w in enumerate(_window_bytes(row["packed"], row["windows"], window))]
    held.sort()
    spans = []
    for _, same in groupby(held, key=lambda h: h[0]):
        same = list(same)
        spans += [(n, i) for _, doc_id, n, i in same if doc_id > same[0][1]]
    spans.sort()
    out: list[tuple[int, int, int, int]] = []
    before = None
    for n, i in spans:
        start = rows[n]["start"] + i
        if before == (n, i - 1):
            out[-1] = (*out[-1][:3], start + window)
        else:
            out.append((rows[n]["doc_id"], rows[n]["text_hash"], start, start + window))
        before = n, i
    return out


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle each bucket in turn; rows come sorted by bucket."""

    def table(spans):
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = zip(*spans) if spans else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_hash", "start", "end"])

    bucket, rows = None, []
    for batch in batches:
        spans = []
        for row in batch.to_pylist():
            if row["packed"] is None:
                spans.append((row["doc_id"], row["text_hash"], row["start"], row["start"] + row["windows"] + WINDOW_WORDS - 1))
                continue
            if row["bucket"] != bucket:
                spans += _repeated_in_bucket(rows) if len(rows) > 1 else []
                bucket, rows = row["bucket"], []
            rows.append(row)
        yield table(spans)
    yield table(_repeated_in_bucket(rows))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans``: word ranges that windows of earlier documents cover."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        _runs, "doc_id long, text_hash long, bucket long, start int, windows int"
    )
    runs = stored(runs, "minimisers")
    shared = (
        runs.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .select("bucket", (F.col("n") > BUCKET_STRINGS).alias("crowded"))
    )
    by_text = (
        runs.join(shared, "bucket")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_set(F.struct("start", "windows", "bucket", "crowded")).alias("runs"))
    )
    strings = texts.join(by_text, _same_text()).select("doc_id", "text_hash", "text", "runs").mapInArrow(_packed_strings, _STRINGS)
    spans = strings.repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInArrow(_repeated_spans, _SPANS)
    return spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _same_text():
    return F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_hash").eqNullSafe(F.col("hash"))


def kept_words(text: str | None, spans: list[dict] | None) -> tuple[list[bytes], int]:
    """The words outside all spans, and how many words there were."""
    words = words_of(text)
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans if s) if spans is not None else []:
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:], len(words)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``documents``.

    A word goes if a window of 50 words that covers it also starts in a
    document with a smaller ``doc_id``; windows are judged on the texts as
    given.  ``kept`` has the other words, joined by one space.  A NULL text
    has no words.  Rows without an id neither lose words nor make others lose
    them, and rows that share an id do not affect each other.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [kept_words(t.as_py(), s.as_py()) for t, s in zip(batch.column(1), batch.column(2))]
            n_words = [n for _, n in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_words, pa.int64()),
                    pa.array([n - len(kept) for kept, n in found], pa.int64()),
                    pa.array([b" ".join(kept) for kept, _ in found], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    joined = texts.join(repeated_spans(documents), _same_text(), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document."""
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
