"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfmark.sources.steps import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the smallest node reachable.

    Every node has a parent, at first itself. In a round it sees the parents of
    its neighbours' parents, and both it and its own parent turn to the smallest
    of them. So whole trees join at once, and the number of rounds grows with the
    logarithm of the longest path; each writes one row per node.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = written(both.select(F.col("a").alias("node")).distinct()
                          .select("node", F.col("node").alias("parent"), F.col("node").alias("root")))
    while True:
        near = written(both.join(labels.select(F.col("node").alias("b"), "root"), "b")
                            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")).join(labels, "node"))
        seen = near.groupBy(F.col("parent").alias("node")).agg(F.min("near").alias("seen"))
        parents = written(near.join(seen, "node", "left").select(
            "node", F.least("parent", "near", "root", "seen").alias("parent"), F.struct("parent", "root").alias("before")))
        roots = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        after = written(parents.join(roots, "parent").select("node", "parent", "root", "before"))
        labels = after.select("node", "parent", "root")
        if after.where("before <> struct(parent, root)").isEmpty():
            return labels.select("node", F.col("root").alias("component"))
