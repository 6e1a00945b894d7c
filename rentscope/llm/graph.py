"""Connected components of a link table, by contracting it round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links(a, b)``: columns ``node, component``.

    Each round sends every node to its smallest neighbour and redraws the
    links between the nodes that are left, at most half as many. Minima are
    formed before the shuffle, so a node with very many links is no hot spot.
    """
    edges = stage(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stage(
            both.groupBy(F.col("a").alias("node")).agg(
                F.least(F.col("node"), F.min("b")).alias("parent")
            ),
            "parents",
        )
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            labels = stage(
                labels.join(moved, "component", "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                ),
                "labels",
            )
        ends = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        others = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = stage(
            edges.join(ends, "a")
            .join(others, "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "links",
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
