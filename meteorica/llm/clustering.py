"""Centroid clustering whose every step is exact.

Components become whole numbers, so distances, ties and new centroids don't depend on how the
rows are split.  The nearest centroid is found in a tournament: for each pair of centroids the
plane halfway between them, a normal and a threshold of whole numbers, is worked out beforehand.
The sign of one product then tells which of the two is nearer, and k - 1 such tests leave the
winner; zero favours the smaller number.  Only its distance is worked out in full.

Vectors that are null, of another length, or hold null or non-finite components take no part.
Equal vectors share a cluster, each counting on its own.  With fewer vectors than clusters each
starts one; an empty table gives no rows.  Other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteorica.llm.vectors import is_finite, matrix, scaled, summed
from meteorica.session import materialise

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
STEPS = 1024


def halfway_planes(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds of the planes between all pairs of centroids.

    ``x @ normals[i, j] - thresholds[i, j]`` is the squared distance of x to i less that to j.
    """
    squares = (centroids * centroids).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centroid."""
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("nd,nd->n", points, normals[winner, rival]) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floored mean of the points nearest to it; one without points stays."""
    planes = halfway_planes(centroids)

    def sums(batch: np.ndarray) -> dict[int, np.ndarray]:
        winner = nearest(batch, *planes)
        return {int(c): np.append(batch[winner == c].sum(0), (winner == c).sum()) for c in np.unique(winner)}

    moved = centroids.copy()
    for cluster, (*totals, count) in summed(points, sums, centroids.shape[1]).items():
        moved[cluster] = [total // count for total in totals]
    return moved


def _assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every point."""
    planes = halfway_planes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), centroids.shape[1])
            winner = nearest(x, *planes)
            distance = ((x - centroids[winner]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(winner, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    schema = T.StructType([points.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    return points.select("id", "x").mapInArrow(assign, schema)


def cluster(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS, steps: int = STEPS, seed: int = 3,
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector that takes part.

    Components are counted in steps of 1/``steps``.  The vectors whose keys have the least SHA-256
    with ``seed`` are the first centroids.  Distances are squared; inertia is their sum.
    """
    usable = vectors.where((F.size(vector) == dimensions) & is_finite(F.col(vector)))
    points = materialise(usable.select(F.col(key).alias("id"), scaled(F.col(vector), steps).alias("x")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.select(draw.alias("draw"), "x").orderBy("draw", "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        none = F.lit(0).cast("long")
        return points.select(F.col("id").alias(key), F.lit(0).alias("cluster"), none.alias("distance"), none.alias("cluster_inertia"), none.alias("inertia"), F.lit("").alias("centroid_sha256"))
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    assigned = materialise(_assigned(points, centroids))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    by_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return assigned.select(
        F.col("id").alias(key), "cluster", "distance",
        by_cluster([int(inertia.get(c, 0)) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(int(sum(inertia.values()))).cast("long").alias("inertia"),
        by_cluster(digests).alias("centroid_sha256"),
    )
