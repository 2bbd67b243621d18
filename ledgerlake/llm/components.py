"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component` (smallest id reachable) of every id in `links`
    (`a`, `b`; either order, repeats allowed).

    Each pass hangs every id's larger, then its smaller neighbours on the
    smallest one, which needs a number of passes that grows with the logarithm
    of the links.  Passes are checkpointed; the driver sees two numbers of each.
    """
    shared_root(links.sparkSession)
    edges = links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a <> b").distinct().checkpoint()
    least = Window.partitionBy("u")

    def state() -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state()
    while before[0]:
        both = edges.selectExpr("a u", "b v").unionByName(edges.selectExpr("b u", "a v"))
        large = both.withColumn("m", F.least(F.min("v").over(least), "u")).where("v > u").selectExpr("v a", "m b").where("a <> b").distinct()
        small = large.selectExpr("a u", "b v").withColumn("m", F.min("v").over(least))
        edges = small.selectExpr("u a", "m b").unionByName(small.selectExpr("v a", "m b")).where("a <> b").distinct().checkpoint()
        if (after := state()) == before:
            break
        before = after
    return edges.selectExpr("a id", "b component").unionByName(edges.selectExpr("b id", "b component").distinct())
