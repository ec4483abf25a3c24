"""Whitening of embeddings: new components that are uncorrelated and have variance one.

The covariance is exact: components become whole numbers, centred on a whole number near their
mean before they are multiplied, and Spark adds the products up without rounding.  Each different
vector counts once, so copies don't bend the result.

The covariance is as large as a vector squared, whatever the number of rows.  Its eigenvectors come
from spectral divide and conquer.  The polar factor of the covariance less a shift is +1 on all
eigenvectors above the shift and -1 on those below.  It splits the space into two parts that the
covariance keeps apart, and each is split again until it is a single direction.  The polar factor is
found by the dynamically weighted Halley iteration (QDWH).  The rows are then whitened where they
lie, with the small result sent to all tasks.

Vectors that are null, empty, or hold null or non-finite components take no part, nor do those whose
length isn't the most frequent one.  Directions without variance are left out, so a single vector
or an empty table gives no rows.  Repeated rows get equal results.  Other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteorica.llm.vectors import is_finite, matrix, scaled, summed
from meteorica.operators.components import tasks_for
from meteorica.session import materialise

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
# Whole-number components are smaller than this, so that products of as many as a task adds up fit 64 bits.
MAX_COMPONENT = 2**21
EPSILON = np.finfo(float).eps
# Rows multiplied at once; float products of them stay exact, see ``_products``.
BLOCK_ROWS = 1024


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix without eigenvalue zero."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the least singular value, from the norm of the inverse.
    least = min(1.0, max(EPSILON, 1 / np.linalg.norm(np.linalg.inv(x)))) if np.linalg.matrix_rank(x) == n else EPSILON
    while True:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = math.sqrt(1 + d)
        alpha = root + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q = np.linalg.qr(np.vstack([math.sqrt(gamma) * x, np.eye(n)]))[0]
        after = beta / gamma * x + (alpha - beta / gamma) / math.sqrt(gamma) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        change, x = np.linalg.norm(after - x), after
        least = min(1.0, least * (alpha + beta * square) / (1 + gamma * square))
        if 1 - least < 10 * EPSILON and change < np.cbrt(EPSILON):
            return x


def _above(a: np.ndarray) -> np.ndarray | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and their number.

    None if all eigenvalues are equal.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    if spread <= n * EPSILON * max(abs(mean), np.linalg.norm(a)):
        return None
    # There are eigenvalues on both sides of the mean.  Should one lie on the shift, the next is tried.
    for step in range(20):
        shift = mean + spread / math.sqrt(n) * step * 1e-3
        factor = polar_factor(a - shift * np.eye(n))
        onto = (factor + np.eye(n)) / 2
        count = round(float(np.trace(onto)))
        if 0 < count < n and np.linalg.norm(onto @ onto - onto) < 1e-10 * n:
            start = np.random.default_rng(0).standard_normal((n, count))
            basis = np.linalg.qr(onto @ np.linalg.qr(onto @ start)[0])[0]
            return np.hstack([basis, np.linalg.qr(basis, mode="complete")[0][:, count:]]), count
    raise ArithmeticError("no shift splits the spectrum")


def eigenvectors(a: np.ndarray, wanted: int) -> np.ndarray:
    """The unit eigenvectors of a symmetric matrix with the ``wanted`` greatest eigenvalues, as columns."""
    if len(a) == 1 or (split := _above(a)) is None:
        return np.eye(len(a))[:, :wanted]
    basis, count = split
    parts, start = [], 0
    for part in (basis[:, :count], basis[:, count:]):
        if start < wanted:
            inner = part.T @ a @ part
            parts.append(part @ eigenvectors((inner + inner.T) / 2, wanted - start))
            start += part.shape[1]
    return np.hstack(parts)


def _products(centre: np.ndarray):
    """Sums of centred rows and of their products, exact for whole-number rows."""

    def sums(x: np.ndarray) -> dict[int, np.ndarray]:
        x = x - centre
        # Floats multiply faster and are exact up to 2**53; beyond, whole numbers take over.
        exact = float(np.abs(x).max(initial=0)) ** 2 * BLOCK_ROWS < 2**53
        whole = np.zeros((x.shape[1],) * 2, np.int64)
        for i in range(0, len(x), BLOCK_ROWS):
            block = x[i : i + BLOCK_ROWS]
            whole += (block.astype(float).T @ block.astype(float)).astype(np.int64) if exact else block.T @ block
        return {0: x.sum(0), 1: whole} if len(x) else {}

    return sums


def covariance(x: DataFrame, n: int, width: int) -> tuple[list[int], np.ndarray]:
    """Sums of all components and the covariance of ``n`` rows of whole numbers, both free of rounding until the end."""
    totals = summed(x, lambda rows: {0: rows.sum(0)} if len(rows) else {}, width)[0]
    centre = [round(s / n) for s in totals]
    rest, products = summed(x, _products(np.array(centre, np.int64)), width).values()
    exact = [[(n * products[i * width + j] - rest[i] * rest[j]) / n**2 for j in range(width)] for i in range(width)]
    return totals, np.array(exact)


def _whitener(totals: list[int], n: int, axes: np.ndarray):
    """The function that gives deviations and whitened components of a batch of rows."""
    centre = np.array([round(s / n) for s in totals], np.int64)
    rest = [s - n * int(c) for s, c in zip(totals, centre, strict=True)]
    offset = np.array([r / n for r in rest])

    def whiten(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = x - centre
        too_great = ((x - offset) ** 2).sum(1) * float(n) ** 2 >= 2**63 * (1 - 1e-9)
        deviation = ((np.where(too_great[:, None], 0, x) * n - np.where(too_great[:, None], 0, np.array(rest, np.int64))) ** 2).sum(1)
        return deviation, too_great, (x - offset) @ axes

    return whiten


def _identity_error(fit: DataFrame, n: int, width: int, whiten, count: int) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""

    def sums(x: np.ndarray) -> dict[int, np.ndarray]:
        y = whiten(x)[2]
        return {0: y.sum(0), 1: y.T @ y} if len(x) else {}

    total, products = summed(fit, sums, width, type_name="double").values()
    mean = np.array(total) / n
    return float(np.abs(np.array(products).reshape(count, count) / n - np.outer(mean, mean) - np.eye(count)).max())


def whiten(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS, shift: int = SHIFT
) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of every vector that takes part.

    Vectors are counted in steps of 1/``steps`` from -``shift`` on.  ``n`` is the number of different
    ones; ``deviation`` is the squared distance from their mean times n squared, null beyond 64 bits;
    ``explained`` is a component's share of all variance.
    """
    usable = vectors.where((F.size(vector) > 0) & is_finite(F.col(vector)))
    points = materialise(usable.select(F.col(key).alias("id"), F.transform(scaled(F.col(vector), steps, MAX_COMPONENT), lambda x: x + shift).alias("x")))
    schema = T.StructType([points.schema["id"], *(T.StructField(c, t) for c, t in (("deviation", T.LongType()), ("whitened", T.ArrayType(T.DoubleType()))))])
    length = points.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = length["width"] if length else 1
    points = points.where(F.size("x") == width)
    fit = materialise(points.select("x").distinct())
    n = fit.count()
    # Each task hands on a matrix of sums: their number follows the rows, not the partitions.
    fit = fit.coalesce(tasks_for(n))
    axes, explained, error = np.zeros((width, 0)), [], 0.0
    totals = [0] * width
    if n > 1:
        totals, spread = covariance(fit, n, width)
        axes = eigenvectors(spread, components)
        variances = np.einsum("dk,de,ek->k", axes, spread, axes)
        order = np.argsort(-variances, kind="stable")
        order = order[variances[order] > width * EPSILON * variances.max()]
        axes, variances = axes[:, order] / np.sqrt(variances[order]), variances[order]
        explained = (variances / np.trace(spread)).tolist()
        error = _identity_error(fit, n, width, _whitener(totals, n, axes), len(order))
    apply = _whitener(totals, max(n, 1), axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, too_great, whitened = apply(matrix(batch.column("x"), width))
            ends = pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(deviation, mask=too_great), lists], ["id", "deviation", "whitened"])

    projected = points.mapInArrow(project, schema).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.get(F.array(*map(F.lit, explained or [0.0])), F.col("place"))
    return projected.select(
        F.col("id").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares.alias("explained"), F.lit(error).alias("identity_error"),
    )
