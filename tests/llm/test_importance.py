"""Importance sampling against a plain restatement, on texts made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from strata.llm import importance
from strata.llm.importance import product_sum, resample, resampled_documents, signed_planes


def plain(documents, target, percent, longest, fewest, buckets):
    def features(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    own = {i: features(t) for i, t in documents}
    s, t = Counter(b for _, bs in own.values() for b in bs), Counter(b for x in target for b in features(x)[1])
    total_s, total_t = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
    rows = {}
    for i, (_, bs) in own.items():
        weight = sum(map(gain, bs)) // len(bs) if bs else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    eligible = sorted((i for i, (n, _) in own.items() if n >= fewest), key=lambda i: (-rows[i][2], i))
    ranks = {i: n for n, i in enumerate(eligible[: len(eligible) * percent // 100], 1)}
    return {(i, *r, ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_restatement(spark, longest, monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 50)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Été", "日本", "A1b", "x-y"]
    text = lambda most: draw.choice(" \n.") .join(draw.choices(words, k=draw.randint(0, most)))
    documents = [(i, text(60)) for i in range(400)] + [(1000, None), (1001, ""), (1002, "word " * 30_000)]
    documents += [(2000 + i, "the same text " * 10) for i in range(50)]
    target = [text(30) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in documents], "doc_id long, text string, score int, part string")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, aims, 10, longest, 20, 1000).collect()
    assert set(map(tuple, got)) == plain(documents, target, 10, longest, 20, 1000)


def test_planes_hold_any_numbers():
    random_ = np.random.default_rng(4)
    for size in (1, 64, 1000):
        numbers, counts = random_.integers(-5000, 5000, size), random_.integers(0, 100_000, size)
        assert product_sum(counts, *signed_planes(numbers)) == int(numbers @ counts)
    assert product_sum(np.array([3]), *signed_planes(np.array([0]))) == 0


def test_repeated_and_missing_ids(spark):
    rows = [(7, "some words " * 20)] * 30 + [(None, "other words " * 20)] * 30
    docs, aims = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string")
    got = resample(docs, aims, 50).collect()
    assert len(got) == 60 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 31))
    assert resample(docs.limit(0), aims).count() == 0


def test_documents_and_benchmark(spark, scratch_dir):
    texts = ["plain prose about nothing " * 6] * 15 + ["what is the sum of two and two " * 4] * 5
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("what is the sum of one and two",)], "text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = resampled_documents(spark, scratch_dir).collect()
    assert set(map(tuple, got)) == plain(list(enumerate(texts)), ["what is the sum of one and two"], 10, 1, 20, 10_000)
