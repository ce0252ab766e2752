"""Packing: an exact round trip of all ids, on texts made up for the tests."""

from itertools import product

import numpy as np
from tokenizers import Tokenizer

from strata.llm.curve_packing import WordTokenizer, hilbert_key, pack, word_tokenizer

TEXTS = ["It's a   test.\nNew line\ttab", None, "", " ", "ÉCOLE école   x\x1cy <|endoftext|>z", "long words, " * 9000, "3.14 I'll don't 日本語", "<|ENDOFTEXT|> Upper CASE"]


def test_the_curve_visits_neighbours():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_pieces_hold_every_id_once(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row int")
    pieces = pack(table, word_tokenizer()).collect()
    tokenizer = Tokenizer.from_str(word_tokenizer())
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert all(p["doc_tokens"] == len(ids) for p in own)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert sorted(ends) == list(range(len(ends))) and all(n == 2048 for s, n in ends.items() if s < len(ends) - 1)


def test_a_word_in_any_case_is_learnt_once():
    tokenizer = WordTokenizer(word_tokenizer())
    assert tokenizer.ids("Word word") == tokenizer.ids("WORD wORD")
    assert list(tokenizer.known) == ["word"]


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer()).count() == 0
