"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.sources.sinks import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``): rows of ``node`` and ``component``, its least node.

    Alternates two steps until nothing moves: each node hands its larger
    neighbours to the least node it knows, then does the same with its smaller
    ones. A component becomes a star around its least node in a number of rounds
    that grows with the logarithm of its size. Nodes without a link have no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(least, "a")
        edges = (joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)")),
                        F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        before = now
