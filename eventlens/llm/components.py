"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import staged


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame, *, limit: int = 60) -> DataFrame:
    """Label every node of the undirected links (a, b) with the smallest node it can reach: columns node, root.

    Each pass hangs every node's larger neighbours, then its smaller ones, under its smallest neighbour, until all
    nodes of a component hang under its smallest node; the number of passes grows with the logarithm of the longest
    path. Passes are written to the shared folder. Self-links and repeated links do no harm; no links, no rows.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    for _ in range(limit):
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = (around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))
        )).alias("e")).select("e.*").where("a <> b").distinct()
        edges = staged(smaller, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {limit} passes")
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
