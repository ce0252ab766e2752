"""Nearest vectors against all inner products, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.vector_search import nearest, nearest_embeddings


def brute_force(vectors: dict[int, list[int]], queries: list[int], k: int) -> set[tuple]:
    size = max(map(len, vectors.values()), default=0)
    padded = {i: np.pad(np.array(v, np.int64), (0, size - len(v))) for i, v in vectors.items()}
    out = set()
    for q in queries:
        scores = sorted((-int(padded[q] @ v), i) for i, v in padded.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [3, 100, 50_000])
def test_equals_brute_force_with_copies_and_ties(spark, spread):
    random = np.random.default_rng(spread)
    vectors = {i: random.integers(-spread, spread, 8).tolist() for i in range(400)}
    vectors |= {i: vectors[0] for i in range(1000, 1200)} | {2000: [1], 2001: []}
    rows = [(i, v, "clash") for i, v in vectors.items()] + [(7, vectors[7], "clash"), (None, [1], ""), (9000, None, "")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, query string")
    got = nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(vectors, [i for i in vectors if i % 10 == 0], 5)


def test_an_id_on_several_vectors_stands_for_several_rows(spark):
    random = np.random.default_rng(9)
    rows = sorted((int(i), v) for i, v in zip(random.integers(0, 60, 300), random.integers(-9, 9, (300, 4)).tolist()))
    rows = sorted({(i, tuple(v)) for i, v in rows})
    table = spark.createDataFrame([(i, list(v)) for i, v in rows], "vec_id long, vector array<long>")
    got = nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    by_row = brute_force(dict(enumerate(map(lambda r: list(r[1]), rows))), [n for n, (i, _) in enumerate(rows) if i % 10 == 0], 5)
    assert sorted(map(tuple, got)) == sorted((rows[q][0], rank, rows[v][0], score) for q, rank, v, score in by_row)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_embeddings_with_unusable_components(spark, scratch_dir):
    rows = [(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [1.0, 1.0]), (5, [float("inf")])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert [tuple(r) for r in nearest_embeddings(spark, scratch_dir).collect()] == [(0, 1, 4, 128 * 256 - 256)]
