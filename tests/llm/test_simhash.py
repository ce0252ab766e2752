"""SimHash groups against all pairs, on fingerprints and texts made up for the tests."""

import random

import pytest
import xxhash

from strata.llm.components import components
from strata.llm.simhash import document_groups, keep_one_of_each_group, near_groups, simhash


def groups_by_all_pairs(prints, distance):
    lowest = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= distance and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


@pytest.mark.parametrize("distance", [2, 3])
def test_groups_equal_all_pairs(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for p in list(prints)[:30]:
        for _ in range(4):
            p ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(p)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p, 1) for p in signed + signed[:5]], "print long, point int")
    found = {r["print"]: r["component"] for r in near_groups(table, distance).collect()}
    assert {p: found.get(p, p) for p in signed} == groups_by_all_pairs(signed, distance)


def test_fingerprint_counts_every_shingle():
    text = "A b\tc\x0bA B c Ünder"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = (sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert simhash(text) == bits
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


ROWS = [(5, "one two three four five"), (3, "ONE two  three four five"), (9, None), (8, " "), (7, "x " * 90_000), (3, "ONE two  three four five")]


def test_odd_documents(spark, scratch_dir):
    table = spark.createDataFrame([(*r, 1, "") for r in ROWS], "doc_id long, text string, print int, n string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    got = {(r["doc_id"], r["component_id"]) for r in document_groups(spark, scratch_dir).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7)}
    kept = keep_one_of_each_group(table)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8]
    assert keep_one_of_each_group(table.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    draw = random.Random(1)
    names = draw.sample(range(10_000), 200)
    links = spark.createDataFrame(list(zip(names, names[1:])) + [(20_000, 20_001), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == dict.fromkeys(names, min(names)) | {20_000: 20_000, 20_001: 20_000}


def test_components_of_a_sorted_path_take_few_rounds(spark, monkeypatch):
    written = []
    keep = components.__globals__["stored"]
    monkeypatch.setitem(components.__globals__, "stored", lambda rows, purpose: written.append(purpose) or keep(rows, purpose))
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = components(links).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(0, 1001)] and written.count("moves") < 25
