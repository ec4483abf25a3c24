"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.session import materialise


# Small tables go on in as few tasks as hold so many rows each: every task of a shuffle writes a
# block for every task that reads it, which soon outweighs the rows of a table that shrinks.
ROWS_A_TASK = 100_000


def tasks_for(rows: int) -> int:
    return rows // ROWS_A_TASK + 1


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each round ties the neighbours of every node to the least of them, first the greater ones,
    then the smaller ones, until the table no longer changes: then every node hangs from the
    least of its component.  Only minima are gathered a node, so a node with very many links is
    no burden for one task.  Links to null nodes and from a node to itself are ignored.
    """
    links = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state, new = None, _state(links)
    links = links.coalesce(tasks_for(new[0]))
    while state != new:
        # A round never has more links than twice those before it.
        links = materialise(_small_star(_large_star(links, tasks_for(new[0])), tasks_for(new[0])))
        state, new = new, _state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").coalesce(tasks)


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a > b").coalesce(tasks).distinct().coalesce(tasks)
