"""Byte-pair encoding of long texts in independent fragments, and decoding.

A token never spans two neighbouring bytes that occur side by side in no entry
of the vocabulary, so a text can be cut between them without changing its
tokens.  The fragments between such certain cuts are short and repeat a lot:
each is encoded by itself, once a worker, and the ids are joined.

For byte-level tokenizers that first split a text into runs of letters,
digits, white space and other characters, each with at most one space before
it, and into English contractions.  So that this split stays the same too, no
cut follows white space or touches an apostrophe.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.given import read_table

KNOWN_FRAGMENTS = 400_000
LONGEST_KNOWN = 64
AT_ONCE = 1 << 16


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a vocabulary entry stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes,
    in order, for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentCodec:
    """Encodes and decodes texts by a tokenizer's definition in JSON.

    The ids of short fragments are remembered.  When too many are known, those
    that have not come up since the last time this happened are forgotten.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        content, letters = json.loads(definition), _byte_of_letter()
        entries = {i: bytes(map(letters.__getitem__, entry)) for entry, i in content["model"]["vocab"].items()}
        entries |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        self.entries = [entries.get(i, b"") for i in range(max(entries) + 1)]

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def certain(self) -> np.ndarray:
        """For each pair of bytes, at 256 times the first plus the second, whether a text can be cut between them."""
        cut = np.ones((256, 256), bool)
        data = np.frombuffer(b"".join(self.entries), np.uint8)
        within = np.ones(len(data), bool)
        within[np.cumsum([len(e) for e in self.entries if e]) - 1] = False
        inside = np.flatnonzero(within)
        cut[data[inside], data[inside + 1]] = False
        cut[:, 0x80:0xC0] = False  # inside a character
        cut[sorted({chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()})] = False
        cut[ord("'")] = cut[:, ord("'")] = False
        return cut.ravel()

    def fragments(self, text: str) -> Iterator[list[bytes]]:
        """The text's fragments in order, some at a time."""
        data = text.encode()
        values = np.frombuffer(data, np.uint8)
        cuts = np.flatnonzero(self.certain.take(values[:-1].astype(np.uint16) << 8 | values[1:])) + 1
        for at in range(0, len(cuts) + 1, AT_ONCE):
            ends = cuts[at : at + AT_ONCE].tolist()
            if at + AT_ONCE > len(cuts):
                ends.append(len(data))
            yield [data[a:b] for a, b in zip([int(cuts[at - 1]) if at else 0, *ends], ends)]

    def _learn(self, fragments: set[bytes]) -> dict[bytes, bytes]:
        """The ids of fragments that are not in ``known``."""
        learned = {f: self.older[f] for f in fragments if f in self.older}
        new = list(fragments - learned.keys())
        found = self.tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False)
        learned |= {f: np.array(e.ids, "<i4").tobytes() for f, e in zip(new, found)}
        if len(self.known) > KNOWN_FRAGMENTS:
            self.known, self.older = {}, self.known
        self.known.update((f, i) for f, i in learned.items() if len(f) <= LONGEST_KNOWN)
        return learned

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for NULL."""
        out = []
        for fragments in self.fragments(text) if text else ():
            ids = list(map(self.known.get, fragments))
            if None in ids:
                learned = self._learn({f for f, i in zip(fragments, ids) if i is None})
                ids = [learned[f] if i is None else i for f, i in zip(fragments, ids)]
            out.append(b"".join(ids))
        return np.frombuffer(b"".join(out), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; unknown ids stand for nothing, and bytes that are no UTF-8 for U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self.entries))]
        parts = (map(self.entries.__getitem__, ids[at : at + AT_ONCE].tolist()) for at in range(0, len(ids), AT_ONCE))
        return b"".join(map(b"".join, parts)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> FragmentCodec:
    """One codec for all tasks of a worker process, so each fragment is encoded once there."""
    return FragmentCodec(definition)


def _ids(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists)))


def encode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``documents`` (``doc_id, text``).

    ``tokenizer_json`` defines the tokenizer.  The strings of its special
    tokens count as these tokens wherever a text has them, and no others are
    added.  A NULL or empty text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = _ids([own.encode(text.as_py()) for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, text`` of every row of ``encoded`` (``doc_id, ids``); NULL ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = (np.array([], np.int32) if i.values is None else i.values.to_numpy(zero_copy_only=False) for i in part.column(1))
                texts = pa.array([own.decode(ids) for ids in lists], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def byte_tokenizer(folder: str | None = None) -> str:
    """The definition in ``byte_bpe_50k.json``, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    definition = byte_tokenizer()
    rows = decode(encode(read_table(spark, base_dir, "documents"), definition), definition)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
