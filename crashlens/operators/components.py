"""Connected components of a graph given as a table of links.

Every round links the neighbours of each node to the smallest of them, first
for the larger neighbours, then for the smaller ones. Components keep together,
and each shrinks to a star around its smallest node in a number of rounds that
grows with the logarithm of its size, so long chains settle quickly. A node
with very many links is only ever aggregated and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = both.where("b > a").join(smallest, "a")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; ``b`` is the smaller end."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type, whatever their names.
    Links with a null end or from a node to itself are ignored; nodes without
    links are not returned. Each round is checkpointed.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        updated = cut_lineage(_smaller_to_smallest(_to_smallest(links)))
        # Stars around the smallest nodes are the only links that a round leaves as they are.
        if updated.join(links, ["a", "b"], "left_anti").isEmpty() and links.join(
            updated, ["a", "b"], "left_anti"
        ).isEmpty():
            break
        links = updated
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
