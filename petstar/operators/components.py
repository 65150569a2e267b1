"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie every neighbour of a node to the least one around that node.

    With `larger_only` the neighbours above the node are moved, otherwise those below it.
    """
    if larger_only:
        around = _both_ways(edges)
        moved = F.col("b") > F.col("a")
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        moved = F.lit(True)
    least = around.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))
    tied = around.join(least, "a").filter(moved).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    if not larger_only:
        tied = tied.union(least.select("a", F.col("_low").alias("b")))
    return tied.filter("a <> b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """`node` and `root` (the least node of its component) for every node of `edges` (`a`, `b`).

    Larger and smaller neighbours are tied to the least neighbour in turn until every component
    is a star, which takes a number of rounds that grows with the logarithm of its size. Every
    step is a grouped minimum or a join, so a node with very many links is spread like any
    other. Each round is checkpointed. Loops and repeated edges are harmless; nodes without a
    link to another node are not returned; an edge with a null end links nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        shape = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if shape == state or not shape[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = shape
        edges = _hang_on_least(_hang_on_least(edges, larger_only=True), larger_only=False).checkpoint()
