"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang(links: DataFrame, keep: str) -> DataFrame:
    """Hang the partners `b` of each `a` on the smallest of them and `a`.

    The minimum is an aggregate with a partial step, so a node with any number
    of partners is never gathered in one place.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: long); the component
    is its smallest node.

    Alternates two steps that keep connectivity: hang larger neighbours on the
    smallest one, then smaller neighbours on the smallest one, until every
    tree is a star. The number of steps grows with the logarithm of the
    longest chain. No edges give no rows.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = cut_lineage(_hang(_hang(_both_ways(edges), "b > a"), "b < a"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
