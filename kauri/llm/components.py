"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.llm.storage import stored


def connected(links: DataFrame, name: str) -> DataFrame:
    """The component of every linked node: ``node``, ``root``, its component's smallest node.

    ``links`` has columns ``a`` and ``b``. Each round hooks every node's larger neighbours to its smallest
    one, then its smaller neighbours, until each component is a star around its root. Rounds grow with
    the logarithm of the longest path. Only minima are aggregated, so a node with very many links
    passes one row per task.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        large = stored(large, name)
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        hooked = large.join(smallest, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(hooked.select("e.a", "e.b").filter("a <> b").distinct(), name)
