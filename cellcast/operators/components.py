"""Connected components of a graph held as a table of links.

Links are rewritten round by round until every node points straight at the
smallest node it can reach. In each round every node first hands its larger
neighbours to its smallest neighbour, then its smaller ones (alternating
"large star" and "small star" steps), which shortens long chains by a
constant factor per round: a chain of hundreds of nodes settles in a handful
of rounds. Each step is a map-side-combined ``min`` and one join, so a node
with very many links is never gathered in one task, and each round's links
are checkpointed so that lineage stays short and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("m"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("hi"), F.least("node", "m").alias("lo"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionAll(least.select("hi", F.col("m").alias("lo"))).distinct()


def _mark(links: DataFrame) -> tuple:
    """A value that changes whenever the set of links does."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("lo", "hi").cast("long"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in ``links``: the smallest node reachable from it.

    Links with a NULL end are ignored; a link from a node to itself only
    makes the node appear, as its own component.
    """
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    alone = known.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"), F.col(a).alias("component"))
    current = (
        known.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    mark = _mark(current)
    while mark[0]:
        current = _small_star(_large_star(current)).checkpoint()
        previous, mark = mark, _mark(current)
        if mark == previous:
            break
    pointing = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return (
        pointing.unionAll(roots).unionAll(alone)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
