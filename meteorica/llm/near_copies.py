"""Near-duplicate documents by weighted Jaccard similarity, with BagMinHash signatures.

A document is the bag of its runs of five words.  Each run spreads a Poisson process of points
over time, over the signature's slots and over its weight, which is cut into intervals of
doubling length with a process each.  Points above a document's own weight don't count for it.
A slot keeps the first point that hits it, so two documents agree on a slot as often as their
bags overlap, whatever the weights.  Points come only up to the time by which all slots are hit.

Signatures are cut into bands; documents that agree on a band are candidates.  Each is compared
with the central and the least document of the band, and in small bands with all others.  Large
bands are cut further by the bands that follow.  Exact overlap decides on every candidate, and
linked documents form groups.

In large bands that leaves pairs uncompared.  Documents that large bands connect are a family, and
the runs that most of a family hold are its core.  Two near copies either share a difference from
the core, a run missing or a run added, or both are near copies of the family's document that is
closest to the core.  So that document meets all others, and then documents of different groups
that share one of their rarest differences meet.

Equal texts are one document throughout.  Texts without a word, null ones too, are alone.  Texts
of fewer than five words are one run.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteorica.operators.components import connected_components, tasks_for
from meteorica.llm.words import MULTIPLIER, hash_words, mix, split_words, window_hashes
from meteorica.operators.joins import join_small
from meteorica.session import materialise

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 26
BAND_SLOTS = 5
SLOTS = BANDS * BAND_SLOTS
# Bands of at most so many different texts have all their texts compared.
SMALL_BAND = 32


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the text's word runs, sorted, and how often each occurs."""
    words = split_words(text)
    hashes = hash_words(words, len(words))
    return np.unique(window_hashes(hashes, min(RUN_WORDS, max(1, len(words)))), return_counts=True)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    both = int(np.minimum(one[1][i], other[1][j]).sum())
    return both / max(1, int(one[1].sum() + other[1].sum()) - both)


def signature(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The id of the first point on each of SLOTS slots."""
    seeds, starts, sizes, tops = [runs], [np.zeros(len(runs))], [np.ones(len(runs))], [weights]
    level, start = 1, 1
    while (above := weights > start).any():  # intervals [1, 2), [2, 4), [4, 8) and so on
        n = int(above.sum())
        seeds.append(mix(runs[above] + np.uint64(level)))
        starts.append(np.full(n, start)), sizes.append(np.full(n, start)), tops.append(weights[above])
        level, start = level + 1, start * 2
    seed, start, size, top = map(np.concatenate, (seeds, starts, sizes, tops))
    time, ids = np.full(SLOTS, np.inf), np.zeros(SLOTS, np.uint64)
    until = SLOTS * (np.log(SLOTS) + 4) / weights.sum()
    at, drawn = np.zeros(len(seed)), 0  # each process's time so far
    live = np.arange(len(seed))
    while True:
        many = max(1, 1024 // max(1, len(live)))
        numbers = np.arange(drawn + 1, drawn + many + 1, dtype=np.uint64) * MULTIPLIER
        points = mix(seed[live, None] ^ numbers[None])
        gaps = -np.log((points >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / size[live, None]
        times = at[live, None] + np.cumsum(gaps, axis=1)
        again = mix(points)
        height = start[live, None] + size[live, None] * ((again >> np.uint64(32)).astype(float) * 2.0**-32)
        counts = (times < until) & (height < top[live, None])
        _first_points(time, ids, times[counts], points[counts], (again[counts] & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS))
        at[live] = times[:, -1]
        drawn += many
        live = live[times[:, -1] < until]
        if not len(live):
            if np.isfinite(time).all():
                return ids
            # Rare: a slot is still free, so start again with more time.
            until, at, drawn, live = until * 2, np.zeros(len(seed)), 0, np.arange(len(seed))


def _first_points(time: np.ndarray, ids: np.ndarray, times: np.ndarray, points: np.ndarray, slots: np.ndarray) -> None:
    order = np.argsort(-times, kind="stable")
    times, points, slots = times[order], points[order], slots[order]
    first, best = np.full(len(time), np.inf), np.zeros(len(time), np.uint64)
    first[slots], best[slots] = times, points  # of several points on a slot the last written is the earliest
    sooner = first < time
    time[sooner], ids[sooner] = first[sooner], best[sooner]


def band_keys(ids: np.ndarray) -> np.ndarray:
    """One key a band, different between bands."""
    rows = ids.reshape(BANDS, BAND_SLOTS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SLOTS):
        key = mix(key * MULTIPLIER + rows[:, k])
    return key.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """(key, copy, bands): the copy number is equal for equal texts only."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One bag at a time: it is several times larger than its text.
            bands = [band_keys(signature(*b)) if len(b[0]) else None for b in map(bag, batch["text"])]
            yield pd.DataFrame({"key": batch["key"].to_numpy(), "copy": batch["copy"].to_numpy(), "bands": bands})

    return docs.mapInPandas(run, "key long, copy string, bands array<long>")


def _pairs(rows: DataFrame, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b, n) of one table of (band, node), and the rows of its large bands."""
    sizes = rows.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("least")).where("n > 1")
    met = materialise(rows.join(sizes, "band").coalesce(tasks))
    # The text that most others resemble meets the most of them over all its bands.
    weight = met.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = met.join(weight, "node").coalesce(tasks).groupBy("band").agg(F.max(F.struct("weight", (-F.col("node")).alias("minus"))).alias("c"))
    star = met.join(centre.select("band", (-F.col("c.minus")).alias("centre")), "band")
    star = star.select("node", F.explode(F.array("least", "centre")).alias("other"))
    small = met.where(F.col("n").between(3, SMALL_BAND)).groupBy("band").agg(F.sort_array(F.collect_list("node")).alias("nodes")).select("nodes")
    each = small.coalesce(tasks).distinct().select("nodes", F.posexplode("nodes").alias("i", "node"))
    each = each.select("node", F.explode(F.slice("nodes", F.lit(1), F.col("i"))).alias("other"))
    pairs = star.unionByName(each).select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))
    return pairs.where("a > b").coalesce(tasks).groupBy("a", "b").agg(F.count("*").alias("n")), met.where(F.col("n") > SMALL_BAND)


def candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs of ``nodes`` (node, bands), and links (a, b) that connect each large band.

    The pairs (a, b, n) come once each, with how often they met.
    """
    tasks = tasks_for(BANDS * nodes.count())
    nodes = nodes.coalesce(tasks)
    rows = nodes.select("node", "bands", F.posexplode("bands").alias("i", "band"))
    pairs, large = _pairs(rows.select("band", "node", "i"), tasks)
    found = materialise(pairs.coalesce(tasks))
    families = large.select(F.col("node").alias("a"), F.col("least").alias("b"))
    length = 1
    while length < BANDS and (left := large.count()):
        # Twice as many bands in a row: only texts that agree on all of them stay together.
        length = min(BANDS, length * 2)
        tasks = tasks_for(left)
        run = F.slice(F.concat("bands", "bands"), F.col("i") + 1, F.lit(length))
        more = large.select("node", "i").join(nodes, "node").select(F.xxhash64("i", run).alias("band"), "node", "i")
        pairs, large = _pairs(more.coalesce(tasks), tasks)
        found = found.unionByName(materialise(pairs.coalesce(tasks)))
    return found.groupBy("a", "b").agg(F.sum("n").alias("n")), families


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts overlap enough, with their similarity."""
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recent: dict[str, tuple] = {}

        def known(text: str) -> tuple:
            if text not in recent:
                if len(recent) >= 64:
                    del recent[next(iter(recent))]
                recent[text] = bag(text)
            return recent[text]

        for batch in batches:
            found = [similarity(known(x), known(y)) for x, y in zip(batch["text_a"], batch["text_b"], strict=True)]
            out = pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": found})
            yield out[out["similarity"] >= least]

    return both.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long, similarity double")


def _groups(pairs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """(node, component) of texts that a chain of similar pairs links.

    Each text is compared with the one it met most often first.  Of the other pairs only those
    between different groups can still change a group, so a large group costs few comparisons.
    """
    pairs = materialise(pairs.coalesce(tasks_for(pairs.count())))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = materialise(join_small(rows.select("key", "text"), nodes, "key", "left_semi"))
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    groups = materialise(connected_components(_verified(best, texts, least)))
    side = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}"))
    placed = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    open_pairs = placed.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b").join(best, ["a", "b"], "left_anti")
    links = _verified(open_pairs, texts, least).select("a", "b")
    return connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _differences(members: DataFrame, cores: DataFrame, least: float) -> DataFrame:
    """How each text of ``members`` (family, node, runs) differs from its family's core.

    With m runs of the core and a others, two texts of scores m - least * a that share k differences
    are similar if and only if the scores' sum and (1 + least) * k reach (1 + least) * the core's size.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for runs, core in zip(batch["runs"], batch["core"], strict=True):
                core = np.zeros(0, np.int64) if core is None else core
                added, missing = np.setdiff1d(runs, core), np.setdiff1d(core, runs)
                score = len(core) - len(missing) - least * len(added)
                rows.append((score, len(core), np.r_[added, ~missing]))
            yield batch[["family", "node"]].join(pd.DataFrame(rows, columns=["score", "core_size", "differences"], index=batch.index))

    joined = join_small(members, cores, "family", "left").select("family", "node", "runs", "core")
    return materialise(joined.mapInPandas(run, "family long, node long, score double, core_size long, differences array<long>"))


def _numbered_runs(texts: DataFrame) -> DataFrame:
    """``texts`` with the set of their runs in place of the text; a run's repeats count as further runs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for hashes, counts in map(bag, batch["text"]):
                turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                found.append(mix(np.repeat(hashes, counts) + turn.astype(np.uint64) * MULTIPLIER).view(np.int64))
            yield batch[["family", "node"]].assign(runs=found)

    return texts.select("family", "node", "text").mapInPandas(run, "family long, node long, runs array<long>")


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with their present group."""
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _linked(groups: DataFrame, links: DataFrame) -> DataFrame:
    return materialise(connected_components(links.select("a", "b").unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))))


def _completed(groups: DataFrame, families: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """``groups`` with the links that comparing all pairs of every family would add."""
    groups = materialise(groups)
    placed = materialise(_placed(connected_components(families).withColumnRenamed("component", "family"), groups))
    several = placed.groupBy("family").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("size")).where("lo < hi").select("family", "size")
    members = materialise(join_small(placed.select("family", "node"), several, "family"))
    if members.isEmpty():
        return groups
    texts = materialise(join_small(rows.select("key", "text"), members.select(F.col("node").alias("key"), "family"), "key").withColumnRenamed("key", "node"))
    runs = materialise(_numbered_runs(texts))
    held = runs.select("family", F.explode("runs").alias("run")).groupBy("family", "run").agg(F.count("*").alias("n"))
    cores = join_small(held, several, "family").where("2 * n > size").groupBy("family").agg(F.collect_list("run").alias("core"))
    found = _differences(runs, cores, least).withColumn("row", F.monotonically_increasing_id())
    closest = found.groupBy("family").agg(F.max_by("node", F.struct("score", -F.col("node"))).alias("closest"), F.max("score").alias("best"))
    closest = materialise(closest)
    texts = texts.select(F.col("node").alias("key"), "text")
    star = join_small(found, closest, "family").where("node != closest").select(F.col("node").alias("a"), F.col("closest").alias("b")).distinct()
    groups = _linked(groups, _verified(star, texts, least))

    # A text needs ``need`` shared differences at least, so one of them is among its rarest size - need + 1.
    need = F.greatest(F.lit(1), F.ceil(F.col("core_size") - (F.col("score") + F.col("best")) / (1 + least) - 1e-6))
    each = join_small(found, closest, "family").withColumn("first", F.size("differences") - need + 1).where("first > 0")
    each = materialise(each.select("row", "family", "node", "first", F.explode("differences").alias("difference")))
    common = each.groupBy("family", "difference").agg(F.count("*").alias("n"))
    order = Window.partitionBy("row").orderBy("n", "difference")
    rare = each.join(common, ["family", "difference"]).withColumn("place", F.row_number().over(order)).where("place <= first and n > 1")
    rare = materialise(_placed(rare.select("family", "difference", "node"), groups))
    open_ = rare.groupBy("family", "difference").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("family", "difference")
    rare = materialise(rare.join(open_, ["family", "difference"], "left_semi"))
    side = lambda s: rare.select("family", "difference", F.col("node").alias(s), F.col("component").alias(f"of_{s}"))
    pairs = side("a").join(side("b"), ["family", "difference"]).where("a > b and of_a != of_b").select("a", "b").distinct()
    return _linked(groups, _verified(pairs, texts, least))


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = MIN_SIMILARITY) -> DataFrame:
    """(key, group): documents with a chain of links between them share the least id of theirs."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("copy", F.concat_ws(":", F.xxhash64("text"), F.xxhash64("text", F.lit(1)), F.octet_length("text")))
    signed = materialise(_signed(rows.select("key", "copy", "text")))
    firsts = materialise(signed.where("bands is not null and key is not null").groupBy("copy").agg(F.min("key").alias("node"), F.min_by("bands", "key").alias("bands")))
    pairs, families = candidates(firsts.select("node", "bands"))
    groups = _completed(_groups(pairs, rows, least), families, rows, least)
    of_copy = firsts.select("copy", "node").join(groups, "node", "left").select("copy", F.coalesce("component", "node").alias("group"))
    out = signed.select("key", "copy", "bands").join(of_copy, "copy", "left")
    return out.select(F.col("key").alias(key), F.when(F.col("bands").isNotNull(), F.coalesce("group", "key")).otherwise(F.col("key")).alias("group_id"))
