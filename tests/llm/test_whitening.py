"""Whitening against a full eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from strata.llm.whitening import fit, whitened_embeddings


def table(spark, rows):
    return spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], "vec_id long, vector array<long>, sums string")


def principal_axes(rows, k):
    centred = rows - rows.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return values[::-1][:k], vectors[:, ::-1][:, :k]


@pytest.mark.parametrize("spread", ["even", "steep"])
def test_axes_equal_a_full_decomposition(spark, spread):
    random = np.random.default_rng(1)
    rows = random.normal(size=(3000, 70)) * (20 if spread == "even" else 3000 * 0.8 ** np.arange(70) + 1)
    rows = np.floor(rows @ np.linalg.qr(random.normal(size=(70, 70)))[0]).astype(np.int64) + 1_000_000
    found = fit(table(spark, rows), 10)  # the block of 26 vectors has to find ten of 70 directions
    values, axes = principal_axes(rows.astype(float), 10)
    np.testing.assert_allclose(found.variances, values, rtol=1e-10)
    np.testing.assert_allclose(np.abs((found.axes * axes).sum(0)), 1, atol=1e-12)
    assert found.residuals.max() < 1e-11 * values[0]
    whitened = found.apply(table(spark, rows))
    assert found.identity_error(whitened) < 1e-8
    y = np.array([r["whitened"] for r in whitened.orderBy("vec_id").collect()])
    np.testing.assert_allclose(np.cov(y.T, bias=True), np.eye(10), atol=1e-8)


def test_constant_directions_give_no_axis(spark):
    rows = np.array([[1, 5, 0], [2, 5, 0], [3, 5, 0], [3, 5, 0]])
    found = fit(table(spark, rows))
    assert found.variances.tolist() == pytest.approx([0.6875]) and np.abs(found.axes[:, 0]).tolist() == pytest.approx([1, 0, 0])
    assert fit(table(spark, rows[:1])) is None
    assert fit(table(spark, rows[:0])) is None


def test_short_vectors_end_in_zeros(spark):
    rows = spark.createDataFrame([(1, [4, 2]), (None, [1]), (3, []), (3, [])], "vec_id long, vector array<long>")
    values, _ = principal_axes(np.array([[4.0, 2], [1, 0], [0, 0], [0, 0]]), 2)
    found = fit(rows)
    np.testing.assert_allclose(found.variances, values)
    assert found.apply(rows).count() == 4


def test_embeddings_with_unusable_entries(spark, scratch_dir):
    rows = [(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [1.0, 1.0]), (5, [float("inf"), 0.0]), (6, [0.0, 2.0])]
    folder = f"{scratch_dir}/embeddings.parquet"
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(folder)
    got = whitened_embeddings(spark, scratch_dir).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, c) for i in (0, 4, 6) for c in (1, 2)]
    x = np.array([[32, -1], [64, 64], [0, 128]])
    exact = dict(zip((0, 4, 6), ((3 * x - x.sum(0)) ** 2).sum(1).tolist()))
    assert all(r["n"] == 3 and r["deviation"] == exact[r["vec_id"]] and r["identity_error"] < 1e-9 for r in got)
    assert sum({r["component"]: r["explained"] for r in got}.values()) == pytest.approx(1)
    spark.createDataFrame(rows[1:4], "vec_id long, embedding array<float>").write.mode("overwrite").parquet(folder)
    assert whitened_embeddings(spark, scratch_dir).count() == 0
