"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the component's least node.

    Each round hangs a node's larger neighbours under its least neighbour, then its smaller
    ones likewise, until every component is a star. The rounds grow with the logarithm of a
    component's width. Minima combine before the shuffle, and a node with very many links is
    only ever a join key, whose partition Spark can split.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .where("node <> root").distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = checkpointed(_hang_smaller(_hang_larger(edges)))
    roots = edges.select("root").distinct()
    return edges.unionByName(roots.select(F.col("root").alias("node"), "root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
    least = least.withColumn("least", F.least("hub", "least"))
    return (both.where("root > node").join(least, F.col("node") == F.col("hub"))
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
    moved = (edges.join(least, F.col("node") == F.col("hub"))
             .select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root"))
    return moved.union(least).distinct()
