"""Pack tokenised documents into sequences along a space-filling curve.

Every token adds a hashed vector of +1 and -1; a document's mean is a point in
four dimensions, and documents with similar words lie close together.  A
Hilbert curve visits all cells of that space one neighbour after the other.
Documents are sorted by their place on the curve and laid end to end, so a
sequence holds neighbouring documents, and only the last one has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.sources.given import read_table

SEQUENCE = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 4
BITS = 10
CACHED_WORDS = 200_000


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below ``2**bits``.

    Consecutive places belong to cells that touch.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(x):
            is_set = axis >> bit & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ axis) & low)
            x[i] = axis ^ swap
            x[0] = x[0] ^ np.where(is_set, low, swap)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


class WordTokenizer:
    """Token ids by the ``tokenizers`` library, remembered word by word.

    For tokenizers that never join characters across a space or line break,
    which :func:`strata.llm.curve_packing.pack` documents.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([END_OF_DOCUMENT], self.dtype).tobytes()
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text in ``dtype``, with the end-of-document id."""
        words = self._one_case(text or "").replace("\n", " ").split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            if len(self.known) > CACHED_WORDS:  # words that do not come up again are forgotten
                self.known, self.older = {}, self.known
            missing = [i for i, part in enumerate(parts) if part is None]
            new = {words[i] for i in missing}
            self.known.update((w, self.older[w]) for w in new if w in self.older)
            self._learn([w for w in new if w not in self.known])
            for i in missing:
                parts[i] = self.known[words[i]]
        parts.append(self.end)
        return b"".join(parts)

    def _one_case(self, text: str) -> str:
        """The text in lower case if that surely leaves its ids as they are, so that fewer words are new."""
        if not self.ignores_case or not text.isascii():  # beyond ASCII, lower case can change how marks combine
            return text
        lower = text.lower()
        return text if any(token in lower for token in self.added) else lower

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call and share the ids out by where each token starts."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        ends = np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts[1:]).tolist()
        data, size, begin = np.array(found.ids, self.dtype).tobytes(), self.dtype.itemsize, 0
        for word, end in zip(words, ends):
            self.known[word] = data[begin * size : end * size]
            begin = end


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that each finds the words known to those before."""
    return WordTokenizer(definition)


def _directions() -> np.ndarray:
    """A hashed vector of +1 and -1 for every 16-bit value, packed: 16 bits a dimension, 1 for +1 and 0 for -1."""
    h = np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return sum((h >> np.uint64(40 + i) & np.uint64(1)) << np.uint64(16 * i) for i in range(DIMENSIONS))


def _cells(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    # A sum of up to 65,535 packed vectors counts each dimension's +1 in its own 16 bits.
    sums = np.add.reduceat(directions[ids & 0xFFFF], np.arange(0, len(ids), 0xFFFF))
    plus = (sums[:, None] >> np.arange(0, 16 * DIMENSIONS, 16, dtype=np.uint64) & np.uint64(0xFFFF)).sum(0).astype(np.int64)
    mean = (2 * plus - len(ids)).astype(np.float32) / np.float32(len(ids))
    return ((np.clip(mean, -0.5, 0.5) + 0.5) * ((1 << BITS) - 1)).astype(np.int64)


def tokenised(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``row, doc_id, ids, tokens, place`` of every document; ``ids`` packs 2 or 4 bytes an id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, directions = word_ids(tokenizer_json), _directions()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [tokenizer.ids(t.as_py()) for t in part.column(2)]
                arrays = [np.frombuffer(i, tokenizer.dtype) for i in ids]
                places = hilbert_key(np.array([_cells(a, directions) for a in arrays]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(ids, pa.binary()), pa.array([len(a) for a in arrays], pa.int64()), pa.array(places)],
                    ["row", "doc_id", "ids", "tokens", "place"],
                )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "row long, doc_id long, ids binary, tokens long, place long")


def _positions(tokens: DataFrame) -> DataFrame:
    """``row, begin``: where each document begins when all are laid out along the curve.

    Ties are split by row, so equal documents do not crowd one task.  Only a
    token count for each partition reaches the driver.
    """
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = tokens.select("row", "tokens", "place").repartitionByRange(parts, "place", "row")
    order = stored(order.withColumn("part", F.spark_partition_id()), "curve")
    before, total = [], 0
    for part, n in order.groupBy("part").agg(F.sum("tokens")).orderBy("part").collect():
        before.append((part, total))
        total += n
    offsets = tokens.sparkSession.createDataFrame(before, "part int, offset long")
    along = Window.partitionBy("part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    return order.withColumn("begin", F.sum("tokens").over(along) - F.col("tokens")).join(F.broadcast(offsets), "part").select(
        "row", (F.col("begin") + F.col("offset")).alias("begin")
    )


def pack(documents: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE) -> DataFrame:
    """Cut all documents (``doc_id, text``) into pieces that fill sequences.

    ``tokenizer_json`` defines a tokenizer that drops white space and never
    joins words.  Returns ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``: a piece begins at token ``start`` of its document
    and at token ``offset`` of its sequence; ``ids`` holds little-endian
    32-bit ids.  Each document ends with id 1, which is all that a NULL or
    empty text has.  Every sequence but the last is full.
    """
    tokens = stored(tokenised(documents, tokenizer_json), "tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out: list[tuple] = []
                for doc_id, data, n, begin in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    ids = np.frombuffer(data, f"<u{len(data) // n}").astype("<u4")
                    start = 0
                    while start < n:
                        number, offset = divmod(begin + start, sequence)
                        length = min(n - start, sequence - offset)
                        out.append((doc_id, start, length, ids[start : start + length].tobytes(), n, number, offset))
                        start += length
                types = [pa.binary() if name == "ids" else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    placed = tokens.select("row", "doc_id", "ids", "tokens").join(_positions(tokens), "row")
    return placed.select("doc_id", "ids", "tokens", "begin").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def word_tokenizer(folder: str | None = None) -> str:
    """The definition in ``word_bpe_49k.json``, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum for the ids."""
    return pack(read_table(spark, base_dir, "documents"), word_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
