"""Whitening of vectors: uncorrelated components of unit variance, strongest first.

The principal axes come from subspace iteration with a Chebyshev filter.  A
block of trial vectors, somewhat wider than the number of axes wanted, is put
through a polynomial of the covariance that stays small over the unwanted part
of the spectrum and grows steeply above it.  Each factor of the polynomial is
one pass over the data, in which every task adds up its own part of
``X'XQ`` for centred rows ``X``; only sums as large as the block reach the
driver.  Orthonormalising the block and solving the small eigenproblem within
it (Rayleigh-Ritz) gives axes with a residual norm for each, and the passes go
on until all residuals are at rounding level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.sources.given import read_table

COMPONENTS = 32
SPARE_VECTORS = 16  # block vectors beyond the components, which make the last ones converge
DEGREE = 8  # passes between two Rayleigh-Ritz steps
ROUNDING = 2e-15  # residual, relative to the largest variance, that no pass improves
CONSTANT = 1e-10  # share of the largest variance below which a direction counts as constant
MOST_STEPS = 200


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width; short ones end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, columns: int) -> np.ndarray:
    """The sum over all rows of ``part``, which turns some rows (``width`` numbers each) into a matrix.

    ``rows`` has one column of lists.  Each task sends one row for each row
    of its matrix.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                total = total + part(_matrix(batch.column(0).slice(at, 4096), width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["row", "sums"])

    sums = rows.mapInArrow(add, "row long, sums array<double>").groupBy("row")
    found = sums.agg(F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(columns)))).orderBy("row").collect()
    return np.array([r[1] for r in found])


@dataclass(frozen=True)
class Whitening:
    """Fitted axes: column ``i`` of ``axes`` has the variance ``variances[i]`` and the residual norm ``residuals[i]``.

    ``rows`` and ``sums`` are the number of fitted vectors and their exact
    sum, ``total_variance`` the trace of their covariance.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean; the difference is taken in integers, so large values lose no digits."""
        return (self.rows * x - self.sums) / self.rows

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vec_id, vector, whitened`` of vectors like the fitted ones."""
        width, scaled = len(self.sums), self.axes / np.sqrt(self.variances)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = self.centred(_matrix(batch.column(1), width)) @ scaled
                offsets = pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1])
                whitened = pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), whitened], ["vec_id", "vector", "whitened"])

        return vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, vector array<long>, whitened array<double>")

    def identity_error(self, whitened: DataFrame) -> float:
        """The largest entry, without its sign, of the covariance of ``whitened`` minus the identity."""
        k = len(self.variances)

        def moments(y: np.ndarray) -> np.ndarray:
            return np.vstack([y.T @ y, y.sum(0)])

        found = _added_up(whitened.select("whitened"), moments, k, k) / self.rows
        return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def _filtered(times: Callable, block: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """The block after a Chebyshev polynomial of the covariance that is small between ``low`` and ``high``.

    ``times`` multiplies the covariance with a block, and ``product`` is that
    of the given one.  Scaling by the polynomial's size at ``top`` keeps all
    numbers in range.
    """
    half, middle = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - middle)
    before, now = block, (product - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest principal axes of all vectors, or None if no direction varies.

    ``vectors`` has ``vector`` (array of integers, whose sums are exact), never
    NULL or with a NULL inside; shorter vectors end in zeros.  Repeated rows
    count each time.  Constant directions give no axis, so there may be fewer
    than ``components``.
    """
    rows = vectors.select("vector")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return None
    each = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).orderBy("at")
    sums = np.array([r[1] for r in each.collect()], np.int64)
    start = Whitening(n, sums, np.empty(0), np.empty(0), np.empty(0), 0.0)

    def passed(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, and each dimension's variance as a last column."""

        def part(x: np.ndarray) -> np.ndarray:
            x = start.centred(x)
            return np.column_stack([x.T @ (x @ block), (x * x).sum(0)])

        return _added_up(rows, part, width, block.shape[1] + 1) / n

    block = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, components + SPARE_VECTORS))))[0]
    low, worst = None, np.inf
    for _ in range(MOST_STEPS):
        found = passed(block)
        product, total = found[:, :-1], float(found[:, -1].sum())
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if values[0] <= 0:
            return None
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)
        wanted = np.flatnonzero(values[:components] > CONSTANT * values[0])
        reached, before = residuals[wanted].max() / values[0], worst
        worst = min(worst, reached)
        # At rounding level the residuals stop shrinking, a little above or below the expected size.
        if block.shape[1] == width or reached < ROUNDING or (reached < 1e-12 and reached > before / 2):
            return Whitening(n, sums, block[:, wanted], values[wanted], residuals[wanted], total)
        if low is None:  # a bound for the smallest variance, from the first and widest look at the spectrum
            low = max(0.0, float(values[-1] - residuals[-1]))
        high = max(float(values[-1]), low + 1e-9 * values[0])
        if high >= values[0]:  # all variances are equal: any block holds principal axes
            high = low + (values[0] - low) / 2
        block = np.linalg.qr(_filtered(lambda b: passed(b)[:, :-1], block, product, low, high, float(values[0])))[0]
    raise RuntimeError(f"no principal axes at rounding level after {MOST_STEPS} steps; the residual is {worst:.1e}")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's whitened components, one a row, with its distance from the mean.

    Entries are scaled by 64, rounded down and shifted by a million.
    Embeddings that are NULL or hold a NULL, NaN or infinite entry are left
    out.  ``deviation`` is the exact squared distance from the mean, times the
    squared number of rows; beyond 64 bits it is an error.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = stored(read_table(spark, base_dir, "embeddings").where(usable).select("vec_id", scaled.alias("vector")), "vectors")
    found = fit(vectors)
    if found is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    whitened = found.apply(vectors)
    n, sums = F.lit(found.rows).cast("long"), F.lit(found.sums.tolist())
    away = F.zip_with("vector", sums, lambda x, s: F.coalesce(x, F.lit(0)) * n - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.lit((found.variances / found.total_variance).tolist())
    rows = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(found.identity_error(whitened)).alias("identity_error"),
    )
