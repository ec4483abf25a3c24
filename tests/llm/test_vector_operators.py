"""Whitening and clustering of vectors, against plain NumPy."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteorica.llm import clustering, jobs, whitening

NAN, INF = float("nan"), float("inf")


def usable(rows):
    return [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()]


def plain_clusters(rows, clusters, rounds, steps):
    """Clusters from all distances, in Python's own whole numbers."""
    points = [(i, [int(c) for c in np.floor(v * steps)]) for i, v in usable(rows)]
    centroids = [x for _, x in sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda x: min(range(len(centroids)), key=lambda c: (distance(x, centroids[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in points:
            members[nearest(x)].append(x)
        centroids = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else old for old, m in zip(centroids, members, strict=True)]
    found = [(i, c := nearest(x), distance(x, centroids[c])) for i, x in points]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, c, d, inertia[c], inertia.total(), digest[c]) for i, c, d in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_of_embeddings(spark, data_root, folder):
    rows = [tuple(r) for r in jobs.read(spark, f"{data_root}/{folder}", "embeddings").select("vec_id", "embedding").collect()]
    got = Counter(map(tuple, jobs.embedding_clusters(spark, f"{data_root}/{folder}").collect()))
    assert got == plain_clusters(rows, 8, 10, 1024)


@pytest.mark.parametrize("count", [0, 2, 40])
def test_clusters_with_ties_and_odd_rows(spark, count):
    # Few different points, so that many are equally near to two centroids.
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-2, 3, 2).astype(float).tolist()) for i in range(count)]
    rows += [(90, None), (91, []), (92, [1.0]), (93, [NAN, 1.0]), (94, [INF, 1.0]), (95, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash")).withColumn("x", F.lit(0))
    got = Counter(map(tuple, clustering.cluster(table, clusters=5, rounds=3, dimensions=2, steps=1).collect()))
    assert got == plain_clusters([r for r in rows if r[1] is None or len(r[1]) == 2], 5, 3, 1)


def test_too_great_components_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="too great"):
        clustering.cluster(table, dimensions=2).collect()


def check_whitening(found, rows, components):
    """Compare with NumPy's own eigenvectors of the different vectors' covariance."""
    x = {i: np.floor(v * 64) + 1_000_000 for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    assert Counter((r.vec_id, r.component) for r in found) == Counter((i, c) for i, _ in rows for c in range(1, kept + 1))
    whitened = {i: (v - total / n) @ axes[:, :kept] / np.sqrt(values[:kept]) for i, v in x.items()}
    first = rows[int(np.argmax([np.abs(whitened[i]).min() for i, _ in rows]))][0]
    signs = {r.component: np.sign(r.whitened * whitened[first][r.component - 1]) for r in found if r.vec_id == first}
    for r in found:
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], total, strict=True))
        assert r.whitened * signs[r.component] == pytest.approx(whitened[r.vec_id][r.component - 1], abs=1e-6)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings(spark, data_root, folder):
    rows = [tuple(r) for r in jobs.read(spark, f"{data_root}/{folder}", "embeddings").select("vec_id", "embedding").collect()]
    check_whitening(jobs.whitened_embeddings(spark, f"{data_root}/{folder}").collect(), usable(rows), 16)


def test_whitening_of_copies_flat_directions_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [*(draw.normal(size=3) * [9, 3, 1]).tolist(), 5.0]) for i in range(50)]
    rows += [(100 + i, rows[0][1]) for i in range(500)]
    odd = [(90, None), (91, []), (92, [1.0]), (93, [NAN] * 4), (94, [INF, 1.0, 1.0, 1.0]), (95, [None, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("clash"))
    check_whitening(whitening.whiten(table).collect(), usable(rows), 16)
    assert whitening.whiten(table.where("vec_id >= 90")).collect() == whitening.whiten(table.limit(0)).collect() == []


def test_eigenvectors_of_equal_and_tiny_eigenvalues():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    for values in (np.ones(40), np.repeat([5.0, 1.0], 20), np.logspace(0, -12, 40), np.zeros(40), np.arange(40.0)):
        a = (turn * values) @ turn.T
        axes = whitening.eigenvectors((a + a.T) / 2, 40)
        assert np.allclose(axes.T @ axes, np.eye(40), atol=1e-12)
        assert np.allclose(axes.T @ a @ axes, np.diag(np.sort(values)[::-1]), atol=1e-12 * max(1, values.max()))
