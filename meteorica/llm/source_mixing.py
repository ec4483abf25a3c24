"""Mixing of sources to target weights with a cap on repetition.

Weighted water-filling sets each source's target: the total is shared out by weight, sources
that would repeat more than ``max_epochs`` times are held at that cap, and what they leave is
shared out again among the others until none is above its cap.  Each source then gives every
document the same number of whole repetitions, and a seeded fraction of its documents one more.

The fraction is the documents in order of a seeded hash up to the point where the target is
met; the one document whose size fits best closes the rest of the gap.  Documents with equal
id and size share a hash and are taken alike.  A null source is a source of its own; a null
size counts as 0.  A source without any words takes each document 0 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteorica.operators.joins import small_side
from meteorica.session import materialise

SEED = 42
_BINS = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, size, weight); targets add up to ``total`` or all caps.

    Each round is one aggregate over the sources that gives one row: the budget that is left
    and the weight of those still below their caps.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level, held = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        left = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count(F.when(full, 1)).alias("held"),
        ).first()
        if left.held == held or not left.weight:
            break
        held, level = left.held, max(level, (total - left.used) / left.weight)
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if left.weight else cap)


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """One row a source: whole repetitions, the hash bound of the extra one, and the gap's filler.

    ``sizes`` has (doc_id, source, size); ``targets`` (source, size, target).  The bound is found
    in a histogram of the hashes first and then among the documents of one bin, so no source's
    documents ever meet in one task.
    """
    quota = targets.select(
        "source",
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-12)).otherwise(0).cast("long").alias("whole"),
        F.col("size").alias("_all"),
        "target",
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("_all")))
    rows = sizes.where("size > 0").withColumn("h", draw(seed)).withColumn("bin", F.floor(F.col("h") * _BINS))
    up_to = Window.partitionBy("source").orderBy("bin")
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(up_to) - F.col("words"))
    edge = _on_source(bins, quota.select("source", "rest")).where("before <= rest and before + words > rest").select("source", "bin", "before", "rest")
    inside = _on_source(rows, edge.withColumnRenamed("bin", "edge")).where("bin = edge").groupBy("source", "before", "rest", "h").agg(F.sum("size").alias("words"))
    run = F.sum("words").over(Window.partitionBy("source").orderBy("h")) + F.col("before")
    inside = inside.withColumn("run", run)
    bound = inside.groupBy("source").agg(
        F.min(F.when(F.col("run") > F.col("rest"), F.col("h"))).alias("bound"),
        F.max(F.when(F.col("run") <= F.col("rest"), F.col("run")).otherwise(F.col("before"))).alias("met"),
        F.first("rest").alias("rest"),
    )
    bound = materialise(bound.select("source", "bound", (F.col("rest") - F.col("met")).alias("gap")))
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = _on_source(rows, bound).where("h >= bound").groupBy("source", "gap").agg(F.min(F.struct(miss.alias("miss"), F.col("h").alias("h"))).alias("best"))
    filler = filler.where("best.miss < gap").select("source", F.col("best.h").alias("filler"))
    return _on_source(_on_source(quota.select("source", "whole"), bound.select("source", "bound"), "left"), filler, "left")


def repetitions(seed: int = SEED) -> Column:
    """How often a document with the columns of ``plan_mix`` beside it is taken."""
    h = draw(seed)
    extra = (h < F.coalesce("bound", F.lit(0.0))) | (h == F.coalesce("filler", F.lit(-1.0)))
    return F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + extra.cast("long")).otherwise(0)


def draw(seed: int) -> Column:
    """A uniform number from 0 to 1 that depends on the seed, the id and the size."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) / F.lit(float(1 << 53))


def _on_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join with a table of a row a source, nulls matching; broadcast only when checked small."""
    named = small_side(per_source.withColumnRenamed("source", "_s"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_s")), how).drop("_s")


def mix(docs: DataFrame, size: Column, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = SEED) -> DataFrame:
    """Each document as ``row`` with its size, its source's size and ``target``, and ``times`` taken.

    ``docs`` has columns doc_id and source; ``weights`` a row (source, weight) for each source.
    The mix holds ``share`` times the words of all documents.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sizes = materialise(rows.drop("row"))
    per_source = materialise(_on_source(sizes.groupBy("source").agg(F.sum("size").alias("size")), weights))
    total = per_source.agg(F.sum("size")).first()[0] or 0
    targets = materialise(water_fill(per_source, share * total, max_epochs))
    plan = _on_source(plan_mix(sizes, targets, seed), targets.select("source", F.col("size").alias("source_size"), "target"))
    return _on_source(rows, plan).select("row", "size", "source_size", "target", repetitions(seed).alias("times"))


def repeat(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    return mixed.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
