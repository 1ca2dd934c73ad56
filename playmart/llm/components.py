"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.scratch import written


def _least(edges: DataFrame) -> DataFrame:
    """Each edge's start with the smallest of its ends: a partial aggregate, so hubs are no burden."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b); the root is the smallest node of the component.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest it knows, until only stars are left: a number of rounds that
    grows with the logarithm of the longest path. Every round is written to
    the shared folder.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                 .unionByName(edges.groupBy("a").agg(F.min("b").alias("b"))).where("a != b").distinct())
        small = _least(large)
        edges = written(small.select("a", F.col("least").alias("b")).unionByName(
            small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "edges")
