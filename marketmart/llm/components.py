"""Connected components of a link table by alternating large-star and small-star.

Each step moves links towards the smallest node of a neighbourhood; when nothing
changes, every node is linked straight to the smallest node of its component.
Links are tables throughout: nothing is collected, and each pass is written to the
shared folder, so a lost executor costs one pass at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.sinks.store import cut_lineage


def _to_minimum(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node `u` to the smallest of `u` and its neighbours."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = links.join(lowest, "u")
    moved = joined.where("v > u") if only_larger else joined.where("v <> m")
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out if only_larger else out.unionByName(lowest.select("u", F.col("m").alias("v")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_minimum(both, only_larger=True).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return _to_minimum(down, only_larger=False).where("u <> v").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node reachable) for every linked node.

    `links` has two long columns, the ends of each link in either order. Repeated
    links, links of a node to itself and links with a null end change nothing; the
    smallest node of a component is not listed, an empty table gives no rows.
    """
    first, second = links.columns[:2]
    now = (links.select(F.col(first).cast("long").alias("u"), F.col(second).cast("long").alias("v"))
           .where("u <> v").distinct())
    now = cut_lineage(now, "links")
    before, after = None, _digest(now)
    while after != before and after[0]:
        now = cut_lineage(_small_star(_large_star(now)), "links")
        before, after = after, _digest(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
