"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Every node that has a link, with the smallest node it is connected to.

    Returns ``node, root``.  Links with a null end and loops are ignored.  The
    links are rewired in turn towards the smallest neighbour of each node, first
    among all larger neighbours, then among all smaller ones, until every node
    points at its root; the number of turns grows with the logarithm of the
    longest path.  Only grouped minimums and joins run, so a node with very many
    links is pre-aggregated and its join partition can be split.  Each turn is
    checkpointed.
    """
    edges = _oriented(links.select(F.col(left).alias("u"), F.col(right).alias("v"))).checkpoint()
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if tuple(seen) == state:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(edges.select(F.col("v"), F.col("v")).distinct()))
        state = tuple(seen)
        edges = _to_lowest_smaller(_to_lowest_neighbour(edges)).checkpoint()


def _oriented(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller one ``v``."""
    return (edges.filter("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _to_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("far"))
    return _oriented(larger.join(lowest, "u").select(F.col("far").alias("u"), F.col("low").alias("v")))


def _to_lowest_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    smaller = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _oriented(smaller.union(lowest.select("u", F.col("low").alias("v"))))
