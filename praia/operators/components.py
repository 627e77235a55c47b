"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps: each step links every node to
the smallest node of its neighbourhood, so long chains halve again and again
and the number of rounds grows with the logarithm of the node count.  A step
is one grouped ``min`` (with map-side partial aggregation) and one join back
to the edges; a hub's edges stay separate rows, so adaptive execution can
split them.  The edges are checkpointed every round: lineage stays short and
a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from praia.session import cut_lineage


def _smallest(pairs: DataFrame) -> DataFrame:
    """``u, m``: the smallest of each node and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _smallest(down)
    rest = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``src``, ``dst``).

    Node values must be orderable; the component is its smallest node.  Edges
    with a null end are ignored; a node that only has an edge to itself is its
    own component.
    """
    pairs = cut_lineage(edges.where("src is not null and dst is not null")
                        .select(F.col("src").alias("u"), F.col("dst").alias("v")).distinct())
    alone = pairs.where("u = v").select("u", "v")
    stars, before = pairs.where("u <> v"), None
    while True:
        stars = cut_lineage(_small_star(_large_star(stars)))
        # An order-free digest of the edge set tells whether a round changed anything.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("u"), "v").unionByName(alone)
    return stars.unionByName(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
