"""Connected components of a link table, by alternating stars.

Each step moves links to the smallest neighbour: first those of larger
neighbours, then those of smaller ones.  Both keep the graph connected and never
add links, and the number of rounds grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def _smallest(links: DataFrame, key: str, neighbour: str) -> DataFrame:
    """Smallest neighbour per node, written so that the join with it can be split at hot nodes."""
    return stored(links.groupBy(F.col(key).alias("node")).agg(F.min(neighbour).alias("least")), "least-neighbour")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least of the node and its neighbours."""
    least = _smallest(links, "a", "b")  # nodes without a smaller neighbour are their own least
    return (links.join(least, links.b == least.node, "left")
            .select("a", F.coalesce("least", "b").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = _smallest(links, "a", "b")
    joined = links.join(least, links.a == least.node)
    moved = joined.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node that has a link and is no root.

    ``links`` has two integer columns; direction, repeats, self links and null ends
    don't matter.  Links stay distributed; the driver sees a count and a checksum
    per round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stored(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        links = stored(_small_star(stored(_large_star(links), "large-star")), "small-star")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
