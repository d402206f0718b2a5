"""Connected components of an undirected graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.work import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    linked = down.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and no node has neighbours on both sides."""
    end = lambda node, up: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"))
    ends = edges.select(F.explode(F.array(end("a", 1), end("b", 0))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 1 OR (up = 1 AND n > 1)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) to the smallest node it can reach, as (node, root).

    Each round links every node to the smallest neighbour known so far, so the
    depth of a component halves; a hub is only ever aggregated, never collected.
    Loops (a = b) and rows with a null are ignored; roots map to themselves, and
    nodes without an edge to another node are absent. No edges give no rows.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        edges = saved(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
