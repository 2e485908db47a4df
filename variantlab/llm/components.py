"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.llm.columns import stored


def _star(edges: DataFrame) -> DataFrame:
    """Hang every neighbour of a node on the node's smallest neighbour.

    Both star steps at once would undo each other, so each round takes larger neighbours
    first, then the smaller ones. Minimums are combined before the shuffle, and joins on hot
    nodes can be split, so a node with very many neighbours needs no large task.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    large = both.filter("b > a").join(least, "a").select(F.col("least").alias("a"), "b").filter("a < b").distinct()
    large = stored(large, "component-edges")
    # here a < b: b is the node, its a's are its smaller neighbours
    least = large.groupBy("b").agg(F.min("a").alias("least"))
    small = large.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return stored(small.filter("a < b").distinct(), "component-edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Loops and repeated edges are allowed. The number of rounds grows with the logarithm of
    the graph's size; each writes its edges to the checkpoint folder.
    """
    tidy = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    current, before = stored(tidy, "component-edges"), None
    while True:
        state = tuple(current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before:
            break
        before, current = state, _star(current)
    stars = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
