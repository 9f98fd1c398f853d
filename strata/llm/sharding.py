"""Placing rows on shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a waiting time for a key, shorter on average the larger its total
weight, and the key descends to the child with the shortest draw. So a change of weight moves
rows only between the children of nodes above it: a shift between shards of one rack stays in the
rack, and one between racks of a region in the region. A node that gets heavier only takes keys
from its siblings, one that gets lighter only gives keys to them.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import fsum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Region -> rack -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, rack_size: int = 4, region_size: int = 3) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, filling racks and regions in order."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // rack_size
        tree.setdefault(f"region{rack // region_size}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _weight(node: Mapping | float) -> float:
    return fsum(map(_weight, node.values())) if isinstance(node, Mapping) else max(0.0, node)


def _descend(key: Column, node: Mapping, level: str, *deeper: str) -> Column:
    """The child with the shortest draw, and in ``inside`` the one chosen below it."""
    draws = []
    for name, child in node.items():
        weight = _weight(child)
        if weight <= 0:
            continue
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        inside = [_descend(key, child, *deeper).alias("inside")] if deeper else []
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("wait"), F.lit(name).alias(level), *inside))
    return F.least(*draws) if len(draws) > 1 else draws[0]


def place(key: Column, tree: Tree) -> Column:
    """(region, rack, shard) of a key. A NULL key is placed like any other value."""
    region = _descend(key, tree, "region", "rack", "shard")
    rack = region["inside"]
    return F.struct(region["region"].alias("region"), rack["rack"].alias("rack"), rack["inside"]["shard"].alias("shard"))


def with_slots(rows: DataFrame, group: str, key: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps. Groups are cut into chunks by the hash of
    ``key``, numbered on their own and shifted by the size of earlier chunks, so a group of any
    size is spread over many tasks. Rows that agree in ``key`` are numbered in any order."""
    chunks = 16 + rows.count() // 1_000_000
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(chunks)))
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col("_chunk").alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_base", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    own = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(key)) - 1
    numbered = rows.withColumn("_own", own)
    return numbered.join(sizes, numbered[group].eqNullSafe(sizes["_group"]) & (F.col("_chunk") == F.col("_part"))) \
        .withColumn(name, F.col("_base") + F.col("_own")).drop("_chunk", "_part", "_group", "_base", "_own")
