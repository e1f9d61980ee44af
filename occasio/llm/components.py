"""Connected components of an edge table, computed by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occasio.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node of ``edges`` (columns ``a``, ``b``) the smallest node reachable from it.

    Returns ``node``, ``component``; nodes without an edge to another node
    are absent.  Null ends and loops are ignored, repeated edges count once.

    Alternates large-star and small-star steps: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of steps grows with the logarithm of the longest path.  Minimums
    are partial aggregates and are stored before they meet the edges again,
    so a hub with very many links is an ordinary skewed join, which adaptive
    execution splits.
    """
    shared_dir(edges.sparkSession)
    links = (edges.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w")).checkpoint()
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("w").alias("v")).distinct().checkpoint())
        lowest = large.groupBy("u").agg(F.min("v").alias("w")).checkpoint()
        links = (large.join(lowest, "u").where("v <> w").select(F.col("v").alias("u"), F.col("w").alias("v"))
                 .union(lowest).distinct().checkpoint())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free digest of the links; equal for equal sets."""
    digest = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())
