"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import materialise


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them (or to the node, if smaller):
    only larger neighbours when ``upwards``, else only smaller ones and the node itself."""
    if upwards:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = near.where("b > a").join(lows, "a").select("low", F.col("b").alias("high"))
    else:
        lows = edges.groupBy("b").agg(F.min("a").alias("low"))
        moved = edges.join(lows, "b").where("a <> low").select("low", F.col("a").alias("high"))
        moved = moved.unionByName(lows.select("low", F.col("b").alias("high")))
    return moved.where("low <> high").select(F.col("low").alias("a"), F.col("high").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge in ``edges`` (a, b); the component is
    the smallest node that edges reach. Nodes with no edge to another node have no row.

    Alternates linking larger neighbours and smaller neighbours to the smallest one until every
    component is a star. Each pass is written to the checkpoint folder; passes grow with the
    logarithm of the longest chain.
    """
    current = materialise(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                          .distinct(), "components")
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("a") % 1000003)).first()
        if not seen[0] or seen == state:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        state = seen
        current = materialise(_to_smallest(_to_smallest(current, True), False), "components")
