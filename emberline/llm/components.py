"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges (a, b): every node links neighbours to the
    smallest node it knows.  The large step moves the larger neighbours, the
    small step moves the smaller ones and the node itself.

    A node's minimum is an aggregate joined back to its edges, so a node with
    very many neighbours is never gathered in one place."""
    larger = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if large:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            edges.select(F.col("b"), F.col("a")))
        least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        moved = around.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        moved = larger.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph.

    ``edges`` has two columns of node keys (any integer type); order,
    repetition and self-links do not matter, and links with a null end are
    ignored.  Returns (node, component) for every node with a link to another
    one, where component is the smallest node key reachable.  The number of
    rounds grows with the logarithm of the longest chain; each round's edges
    are checkpointed, so plans stay short and lost executors cost one round.
    """
    a, b = edges.columns
    current = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").checkpoint()
    seen = None
    while True:
        current = _star(_star(current, large=True), large=False).checkpoint()
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
