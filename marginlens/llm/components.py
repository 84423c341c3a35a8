"""Connected components of a graph given as a table of links.

Every round replaces links by shorter ones to the smallest known neighbour
(large-star, then small-star), so chains collapse in a logarithmic number of
rounds.  All work is grouped minima and joins on the links alone; each round is
written to the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.sources.storage import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node that has a link to another node.

    ``links`` has two columns of one orderable, non-null type; ``component`` is
    the smallest node that links lead to.  Direction, repeats and self-links do
    not matter.  No links give no rows.
    """
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = checkpointed(links)
    before, after = None, _state(links)
    while before != after and after[0]:
        links = checkpointed(_small_star(_large_star(links)))
        before, after = after, _state(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
