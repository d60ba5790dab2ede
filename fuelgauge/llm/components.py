"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgauge.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component is its smallest node.

    Each round points neighbours at the smallest node they can see (first from
    larger to smaller nodes, then among the smaller ones) until the edges form
    stars.  A round is two grouped minima and two joins, so a node with very many
    edges is reduced before the shuffle.  Every round is cut with a reliable
    checkpoint, so a lost executor costs one round at most.  Null ends are
    ignored; an empty edge table gives an empty result.
    """
    shared_dir(edges.sparkSession)
    stars = (edges.where("src is not null and dst is not null and src != dst")
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(lowest, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = (moved.union(low.select("u", F.col("m").alias("v")))
                 .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .where("u != v").distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
