"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tasks import settle


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a long, b long); nodes of a component share their root.

    Every node moves to its least neighbour and edges follow until none is
    left. Nodes should be hashes: in random order a constant share of them
    vanishes in each turn, whatever the shape of the graph. Only edges are moved,
    never the members of a component together.
    """
    edges = settle(edges.where("a != b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = settle(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        after = least.select(F.col("node").alias("next"), F.col("next").alias("root"))
        step = settle(least.join(after, "next").select("node", "root"))
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
            labels = settle(labels.join(moved, "root", "left").select("node", F.coalesce("later", "root").alias("root")))
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = settle(edges.where("a != b").distinct())
    return labels if labels is not None else edges.toDF("node", "root")
