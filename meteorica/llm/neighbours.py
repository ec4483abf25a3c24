"""Approximate nearest neighbours by cosine, with a small-world graph for each shard.

Vectors are dealt into shards of a few thousand.  Each shard gets a hierarchical navigable
small-world graph: every node is on level 0, one in ``DEGREE`` also on the next level, and so on.
On each level a node links to near nodes in different directions.  Links are stored as one flat
array a node.  Queries descend from the top level of every shard with a beam and the shards'
finds are merged.

Vectors that are null, zero, or hold a null or a number that isn't finite take no part; vectors
are compared with those of the same length only.  Of equal vectors, the index keeps as many of
the smallest ids as a query could ever return.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteorica.operators.joins import join_small
from meteorica.session import materialise

SHARD_VECTORS = 4096
QUERY_BLOCK = 1024
DEGREE = 16
CANDIDATES = 48
BEAM = 96

_INDEX = "dim int, shard int, vec_id long, vec array<float>, level int, links array<int>"


def _links(x: np.ndarray, degree: int) -> np.ndarray:
    """For each row of ``x`` up to 2 * ``degree`` near rows that lie in different directions."""
    n, k = len(x), min(CANDIDATES, len(x) - 1)
    links = np.full((n, 2 * degree), -1, np.int32)
    if k < 1:
        return links
    edges = []
    for at in range(0, n, 256):
        block = x[at : at + 256]
        sims = block @ x.T
        rows = np.arange(len(block))[:, None]
        sims[rows[:, 0], at + rows[:, 0]] = -9
        near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(-sims[rows, near], axis=1), axis=1)
        own = sims[rows, near]
        between = np.einsum("ikd,ijd->ikj", x[near], x[near])
        kept = np.zeros((len(block), k), bool)
        for j in range(k):  # a candidate stays unless a kept one is nearer to it than the node is
            hidden = (kept[:, :j] & (between[:, j, :j] > own[:, j, None])).any(axis=1)
            kept[:, j] = ~hidden & (kept.sum(axis=1) < degree)
        kept[:, :2] = True
        i, j = np.nonzero(kept)
        edges.append(np.stack([at + i, near[i, j]], axis=1))
    edges = np.concatenate(edges)
    edges = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
    order = np.lexsort((-np.einsum("ed,ed->e", x[edges[:, 0]], x[edges[:, 1]]), edges[:, 0]))
    edges = edges[order]
    place = np.arange(len(edges)) - np.searchsorted(edges[:, 0], edges[:, 0])
    fits = place < 2 * degree
    links[edges[fits, 0], place[fits]] = edges[fits, 1]
    return links


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)


def build_graph(part: pd.DataFrame) -> pd.DataFrame:
    """The index rows of one shard; a node's links hold 2 * DEGREE numbers for each of its levels."""
    part = part.sort_values("vec_id", ignore_index=True)
    x = _unit(np.stack(part["vec"]))
    draws = np.random.default_rng(len(part)).random(len(part))
    level = np.minimum(-np.log(np.maximum(draws, 1e-12)) / np.log(DEGREE), 8).astype(int)
    flat = [[] for _ in level]
    for at in range(level.max() + 1):
        nodes = np.flatnonzero(level >= at)
        links = _links(x[nodes], DEGREE)
        links = np.where(links >= 0, nodes[links], -1)
        for node, row in zip(nodes.tolist(), links, strict=True):
            flat[node].append(row)
    return part.assign(level=level, links=[np.concatenate(f) for f in flat])[[c.split()[0] for c in _INDEX.split(", ")]]


def _descend(q: np.ndarray, x: np.ndarray, links: np.ndarray, ids: np.ndarray, beam: int, width: int = 4) -> np.ndarray:
    """Beam search on one level for all queries at once; returns up to ``beam`` nodes each."""
    rows = np.arange(len(q))[:, None]
    seen = np.zeros((len(q), len(x) + 1), bool)  # the last column stands for missing links
    seen[:, -1] = True
    seen[rows, ids] = True
    sims = np.where(ids >= 0, np.einsum("qkd,qd->qk", x[ids], q), -9.0).astype(np.float32)
    spent = ids < 0
    while not spent.all():
        pick = np.argsort(np.where(spent, 9.0, -sims), axis=1)[:, :width]
        nodes = np.where(spent[rows, pick], -1, ids[rows, pick])
        spent[rows, pick] = True
        new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(q), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        found = np.where(new >= 0, np.einsum("qkd,qd->qk", x[new], q), -9.0).astype(np.float32)
        ids, sims, spent = np.hstack([ids, new]), np.hstack([sims, found]), np.hstack([spent, new < 0])
        if ids.shape[1] > beam:
            top = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
            ids, sims, spent = ids[rows, top], sims[rows, top], spent[rows, top]
    return ids


def search_graph(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best finds of one shard for each query, scored in double precision."""
    index = index.sort_values("vec_id", ignore_index=True)
    raw, q_raw = np.stack(index["vec"]).astype(np.float64), np.stack(queries["vec"]).astype(np.float64)
    x, q = _unit(raw), _unit(q_raw)
    level, width = index["level"].to_numpy(), 2 * DEGREE
    top = np.flatnonzero(level == level.max())[:BEAM]
    ids = np.tile(top, (len(q), 1))
    for at in range(level.max(), -1, -1):
        links = np.full((len(x), width), -1, np.int64)
        nodes = np.flatnonzero(level >= at)
        links[nodes] = [index["links"].iloc[n][at * width : (at + 1) * width] for n in nodes]
        ids = _descend(q, x, links, ids, BEAM if at == 0 else BEAM // 4)
    names, out = index["vec_id"].to_numpy(), []
    norms, q_norms = np.linalg.norm(raw, axis=1), np.linalg.norm(q_raw, axis=1)
    for i, own in enumerate(queries["query_id"]):
        found = ids[i][ids[i] >= 0]
        found = found[names[found] != own]
        score = raw[found] @ q_raw[i] / (norms[found] * q_norms[i])
        best = np.lexsort((names[found], -score))[:k]
        out += [(own, names[found[b]], score[b]) for b in best]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vec, dim) of the vectors that can be compared."""
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<float>").alias("vec"))
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return rows.where(F.forall("vec", fine) & F.exists("vec", lambda v: v != 0)).withColumn("dim", F.size("vec"))


def build_index(vectors: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Graphs over all usable vectors, as one stored row a vector."""
    rows = usable(vectors, key, vector).withColumn("hash", F.xxhash64("vec"))
    # No more than k + 1 of equal vectors can be among a query's k nearest others and itself.
    copy = F.row_number().over(Window.partitionBy("hash", "vec").orderBy("vec_id"))
    rows = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    shards = max(1, -(-rows.count() // SHARD_VECTORS))
    rows = rows.select("dim", F.pmod("hash", F.lit(shards)).cast("int").alias("shard"), "vec_id", "vec")
    return materialise(rows.groupBy("dim", "shard").applyInPandas(build_graph, _INDEX))


def nearest(queries: DataFrame, index: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest finds other than the query itself."""
    asked = usable(queries, key, vector).withColumnRenamed("vec_id", "query_id")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    # Every block of queries meets every shard; one task holds one block and one shard.
    shards = index.select(F.col("dim").alias("in_dim"), F.col("shard").alias("in_shard")).distinct()
    asked = join_small(asked, shards, F.col("dim") == F.col("in_dim")).select("in_dim", "in_shard", "block", "query_id", "vec")
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_graph(left, right, k)

    found = nodes.groupBy("dim", "shard", "block").cogroup(asked.groupBy("in_dim", "in_shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
