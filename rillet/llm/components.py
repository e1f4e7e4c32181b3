"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)`` that has a partner.

    ``component`` is the smallest node that can be reached.  Each turn hangs
    the larger neighbours of every node on its smallest one, then the smaller
    ones; the number of turns grows with the logarithm of the graph.  Only
    minima per node are grouped, so a node with very many links is no burden.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")

    edges, seen = stored(links.select("a", "b").where("a <> b"), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = smallest(larger).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
