"""Connected components of a table of links, by alternating star contraction.

Each half step hangs a node's neighbours on the smallest of them; after a logarithmic
number of steps every node hangs directly on the smallest node of its component. Only
minima travel, so a node with very many neighbours never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Every neighbour ``v`` of ``u``, and ``u`` itself, linked to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low")) \
        .select("u", F.least("u", "low").alias("low"))
    from_neighbours = edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return from_neighbours.unionByName(least.select("u", F.col("low").alias("v")))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame) -> DataFrame:
    """(u, v) links between whole numbers -> (node, root), root the smallest node reachable.

    Only nodes that have a link to another node are returned; links with a null end and
    links of a node to itself count for nothing.
    """
    edges = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct())
    before = _state(edges)
    while before[0]:
        both = _both_ways(edges)
        # Neighbours larger than the node move to the smallest neighbour, ...
        large = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = both.filter("v > u").join(large, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # ... then the node and its smaller neighbours do.
        edges = stored(_hang(edges).filter("u <> v").distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
