"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (bigint ``a``, ``b``) with the least node of its component.

    Each pass points all nodes at their least neighbour and merges the nodes
    that point at the same one, so that the graph shrinks until no link is
    left. Returns ``node``, ``root``; nodes without a link to another node are
    not listed. An empty table gives an empty table.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = cut_lineage(both.groupBy(F.col("a").alias("node"))
                           .agg(F.least("node", F.min("b")).alias("root")), "roots")
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = cut_lineage(labels.join(moved, "root", "left")
                                 .select("node", F.coalesce("next", "root").alias("root")), "labels")
        of_a = step.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        of_b = step.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        links = cut_lineage(links.join(of_a, "a").join(of_b, "b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .where("a <> b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
