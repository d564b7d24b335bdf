"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import written


def _contracted(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and itself."""
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    least = written(least, "roots")  # joined as a plain table, so that Spark can split the links of a hot root
    moved = both.join(least, both.a == least.node)
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        least.where("node <> root").select("node", "root")
    )


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (two columns of longs) but the roots.

    ``root`` is the smallest node reachable. Each step links a node's larger
    neighbours, then its smaller ones, to the smallest node in sight; the links
    become one star a component in a logarithmic number of steps. Every step
    works with aggregates and joins on the links alone, is stored in the shared
    folder, and never gathers a component in one place.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        larger = _contracted(edges, True)
        edges = written(_contracted(larger, False).distinct(), "links")
