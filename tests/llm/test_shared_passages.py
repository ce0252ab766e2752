"""Repeated windows against a plain restatement, on texts made up for the tests."""

import random

import pytest

from strata.llm import shared_passages
from strata.llm.shared_passages import super_kmers, without_repeats, words_of


def restated(rows):
    first, out = {}, []
    texts = {i: words_of(t) for i, t in rows if i is not None}
    for i in sorted(texts):
        for s in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][s : s + 50]), i)
    for i, text in rows:
        words, gone = words_of(text), set()
        for s in range(len(words) - 49):
            if i is not None and first[tuple(words[s : s + 50])] < i:
                gone.update(range(s, s + 50))
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowded", [1000, 3])
def test_equals_a_plain_restatement(spark, monkeypatch, crowded):
    monkeypatch.setattr(shared_passages, "BUCKET_STRINGS", crowded)
    draw = random.Random(4)
    words = lambda n: draw.choices(["Ünder", "over", "x", "yy", "zed", "Q,"], k=n)
    passages = [words(n) for n in (49, 50, 51, 130)]
    rows = [(i, "\n ".join(words(draw.randint(0, 60)) + draw.choice(passages) + words(draw.randint(0, 60)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "same " * 5000), (103, "same " * 300), (None, rows[0][1]), (104, rows[0][1]), (104, rows[0][1])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, bucket string")
    assert sorted(map(tuple, without_repeats(table).collect()), key=str) == restated(rows)


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_super_kmers_cover_all_windows_once():
    words = [str(n % 97).encode() for n in range(1000)]
    bucket, start, windows = super_kmers(words)
    assert start[0] == 0 and (start[1:] == start[:-1] + windows[:-1]).all() and windows.sum() == 951
    again = super_kmers([b"other"] * 30 + words)
    assert set(bucket.tolist()) <= set(again[0].tolist())
