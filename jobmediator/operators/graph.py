"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """``node, component``: each node labelled with the smallest node of its
    component.

    Edges are contracted to stars in turns: every node links its larger
    neighbours to the smallest one it knows, then itself and its smaller
    neighbours to theirs.  Paths shrink by half or more each time, so the
    rounds grow with the logarithm of the longest path, and they go on until
    no edge changes.  Both steps are a minimum per node, combined before the
    shuffle, and a join.  Lineage is cut with reliable checkpoints, so a lost
    executor does not replay earlier rounds.  Rows with a NULL end are left
    out; an edge from a node to itself makes it a component of its own.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    links, before = ends.where("u > v"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    roots = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return roots.join(links, roots["node"] == links["u"], "left").select("node", F.coalesce("v", "node").alias("component"))
