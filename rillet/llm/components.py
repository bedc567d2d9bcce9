"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node on an edge: columns node, component.

    ``edges`` has the long columns a and b. Two steps alternate until nothing
    changes: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. The number of edges never grows, each step only
    groups and joins, and its result is written to the checkpoint folder.
    """
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars = stars.checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))))
        stars = small.select(F.col("col.v").alias("u"), F.col("col.m").alias("v")).filter("u <> v").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
