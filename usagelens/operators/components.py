"""Connected components of a graph of any shape, by contraction.

Each round, every node points to its smallest neighbour if that is smaller, so
pointers form trees; pointer jumping then leads every node to its tree's root,
and the edges between roots are the graph of the next round. At least half of
the nodes that still have an edge disappear in a round, so a chain of a million
nodes needs about twenty. Rounds are written as tables in the session's shared
checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sources.sinks import materialized


def _follow(pointers: DataFrame, to: DataFrame) -> DataFrame:
    """``pointers`` with each target replaced by what ``to`` says of it, if anything."""
    onward = to.select(F.col("node").alias("root"), F.col("root").alias("onward"))
    return pointers.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))


def _roots(pointers: DataFrame) -> DataFrame:
    """Pointers that lead to the roots of their trees; every target must be a node too."""
    while True:
        inner = pointers.filter("node != root")
        moved = inner.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        if inner.join(moved, "root", "left_semi").isEmpty():
            return pointers
        pointers = materialized(_follow(pointers, pointers), "components")


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of an edge.

    Direction, repeats and self loops don't matter; edges with a null end are left out.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = materialized(ends.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    found = materialized(nodes.select("node", F.col("node").alias("root")), "components")
    while not links.isEmpty():
        nearest = links.select(F.explode(F.array(
            F.struct(F.col("b").alias("node"), F.col("a").alias("root")), F.struct(F.col("a").alias("node"), F.col("a").alias("root")),
        )).alias("p")).groupBy("p.node").agg(F.min("p.root").alias("root"))
        roots = _roots(materialized(nearest, "components"))
        found = materialized(_follow(found, roots), "components")
        one = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
        both = one.join(roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b").filter("ra != rb")
        links = materialized(both.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "components")
    return found.select("node", F.col("root").alias("component"))
