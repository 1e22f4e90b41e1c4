"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.frames import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``head``, the smallest node of its component, for every ``node`` that
    the links (``src``, ``dst``) tie to a smaller one.

    Stars are joined in alternate passes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours. The number of
    passes grows with the logarithm of the longest chain. The smallest
    neighbour comes from a partial aggregation, and a node with very many
    links is only ever the split side of a join.
    """
    star = cut_lineage(down(links))
    before = None
    while True:
        both = star.select("node", "head").unionByName(star.select(F.col("head").alias("node"), F.col("node").alias("head")))
        least = both.groupBy("node").agg(F.min("head").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = down(both.join(least, "node").where(F.col("head") > F.col("node"))
                     .select(F.col("head").alias("src"), F.col("least").alias("dst")))
        small = large.groupBy("node").agg(F.min("head").alias("least"))
        joined = large.join(small, "node")
        star = cut_lineage(down(
            joined.select(F.col("head").alias("src"), F.col("least").alias("dst"))
            .unionByName(small.select(F.col("node").alias("src"), F.col("least").alias("dst")))))
        now = star.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "head"))).first()
        if now == before:
            return star
        before = now


def down(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, from the larger to the smaller."""
    return (links.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("head")).distinct())
