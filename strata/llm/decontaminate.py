"""Find test items that leaked into documents, allowing a few edits.

An item of n characters may differ from the passage in a document by n/15
inserted, removed or changed characters.  If it is split into one piece more
than that, at least one piece must occur unchanged.  All pieces are looked up
in one pass over a document (Aho-Corasick); around each hit the edit distance
is measured with Myers' bit-parallel algorithm.

Items under 40 characters would be found by chance with edits; they count
where they occur unchanged, as whole words.  Case, punctuation and white space
are ignored on both sides.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.given import read_table

EDITS_PER_CHARACTER = 1 / 15  # fewer edits make longer pieces, which rarely occur by chance
EDITS_FROM = 40  # characters; shorter items must occur unchanged
BLOCK_CHARACTERS = 20_000_000  # of items that one search holds in memory

MATCHES = "array<struct<item_id: long, distance: int, start: int>>"


def plain_text(text: Column | str) -> Column:
    """Lower-case letters and digits, with one space for everything between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` consecutive pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Smallest edit distance of an item to any part of ``text``, and where that part ends.

    ``masks`` has a bit for each place of a character in the item.
    """
    ones, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = ones, 0, length
    best = length, 0
    for end, character in enumerate(text, 1):
        match = masks.get(character, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus = down | (ones & ~(diagonal | up))
        minus = up & diagonal
        distance += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & ones, minus << 1 & ones
        up = minus | (ones & ~(diagonal | plus))
        down = plus & diagonal
        if distance < best[0]:
            best = distance, end
    return best


class ItemSearch:
    """All items of one block, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float = EDITS_PER_CHARACTER):
        self.items = [(i, text, int(len(text) * rate) if len(text) >= EDITS_FROM else 0) for i, text in items]
        self.automaton = None

    def __getstate__(self):
        return {"items": self.items, "automaton": None}

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((n, offset))
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()

    @lru_cache(maxsize=4096)
    def _masks(self, n: int) -> dict[str, int]:
        masks: dict[str, int] = {}
        for i, character in enumerate(self.items[n][1]):
            masks[character] = masks.get(character, 0) | 1 << i
        return masks

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """``item_id, distance, start`` of the best match of each item found in ``text``."""
        if self.automaton is None:
            self._prepare()
        if not text or not self.items:
            return []
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, where) in self.automaton.iter(text):
            for n, offset in where:
                item_id, item, edits = self.items[n]
                start = end + 1 - length - offset
                if found.get(n, (1, 0))[0] == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                if len(item) < EDITS_FROM:
                    if text[start - 1 : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found[n] = 0, start
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[n] = 0, start
                    continue
                begin = max(0, start - edits)
                distance, stop = best_match(self._masks(n), len(item), text[begin : start + len(item) + edits])
                if distance <= edits and distance < found.get(n, (edits + 1, 0))[0]:
                    found[n] = distance, max(0, begin + stop - len(item))
        return [(self.items[n][0], *match) for n, match in sorted(found.items())]


def searches(benchmark: DataFrame) -> list[ItemSearch]:
    """The items of ``benchmark`` (``item_id, text``) in blocks of bounded size.

    Items without a letter or digit are left out, and repeated rows count once.
    """
    items = benchmark.select("item_id", plain_text("text").alias("item")).where("item != ''").distinct()
    total = items.agg(F.sum(F.length("item"))).first()[0] or 0
    blocks = total // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks))
    return [ItemSearch(sorted(map(tuple, items.where(block == b).collect()), key=str)) for b in range(blocks)]


def leaked_items(text: Column | str, blocks: list[ItemSearch]) -> Column:
    """An array of ``item_id, distance, start`` for the items found in a text.

    ``start`` counts characters of the plain text.  NULL and empty texts get
    an empty array.
    """

    def look_up(search: ItemSearch) -> Column:
        @F.pandas_udf(MATCHES)
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "distance", "start"), m)) for m in search.find(t)] for t in texts])

        return find(plain_text(text))

    return F.concat(*map(look_up, blocks))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no test item was found."""
    return documents.where(F.size(leaked_items("text", searches(benchmark))) == 0)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, item_id, distance, start`` of every test item found in a document."""
    blocks = searches(read_table(spark, base_dir, "benchmark"))
    documents = read_table(spark, base_dir, "documents")
    return documents.select("doc_id", F.explode(leaked_items("text", blocks)).alias("hit")).select("doc_id", "hit.*")
