"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.common import join_groups


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``least``, the smallest node next to a, or a itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return join_groups(edges, least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns a, b) to the smallest node that can be reached: ``node``, ``root``.

    Large-star and small-star steps alternate: each moves a node's neighbours to its smallest one, so stars
    grow and their number falls with every round. A round's edges are checkpointed, which bounds the plan
    and survives lost executors. Edges from a node to itself are allowed; null ends are ignored.
    """
    edges = edges.where("a is not null and b is not null and a != b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _smallest(large)
        small = near.select("a", F.col("least").alias("b")).union(near.where("b != least").select("b", "least"))
        edges = small.distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
