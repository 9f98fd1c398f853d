"""Exact two-dimensional dominance counts without pairing rows.

For every row i, count the rows j with ``greater_j > greater_i`` and ``smaller_j < smaller_i``
(for landing objects: written later, yet arrived earlier). A self-join would compare all
pairs; instead:

* Keys become integers g (larger ``greater`` gives smaller g), so "j dominates i on the
  first axis" is ``g_j < g_i``. The range [0, g_i) splits into at most one aligned block
  per bit of g_i (dyadic decomposition), and every row belongs to exactly one block per
  level. Rows are expanded once per level (data rows) and once per set bit (probe rows).
* Within a (level, block) group, a probe's answer is the number of data rows with a smaller
  second key: a running count in second-key order.
* Running counts must not funnel a large group into one task, so each group is cut into
  second-key buckets (quantile cut points). Counts run inside (level, block, bucket), and
  each bucket adds the total of the earlier buckets of its group (a prefix over a table with
  at most ``buckets`` rows per group).

Work is O(n log(range)) rows with only equi-keyed shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import EPOCH, micros_between, ntz


def _micros(c: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return micros_between(ntz(EPOCH), c)
    return F.unix_micros(c)


def dominance_count(df: DataFrame, key: str, greater: str, smaller: str, buckets: int = 32) -> DataFrame:
    """(key, count) per row: rows with a strictly greater ``greater`` and strictly smaller
    ``smaller`` value. Timestamp or integer columns; NULLs never count and get 0."""
    def as_long(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        return _micros(F.col(c), dtype) if dtype.startswith("timestamp") else F.col(c).cast("long")

    base = df.select(F.col(key).alias("k"), as_long(greater).alias("x"), as_long(smaller).alias("y"))
    valid = base.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    top = valid.agg(F.max("x").alias("hi"), F.min("x").alias("lo")).first()
    if top is None or top.hi is None:
        return base.select("k", F.lit(0).cast("long").alias("count")).withColumnRenamed("k", key)
    levels = max(1, int(top.hi - top.lo).bit_length())
    cuts = sorted(set(valid.approxQuantile("y", [i / buckets for i in range(1, buckets)], 0.001)))

    g = (F.lit(top.hi) - F.col("x")).cast("long")
    keyed = valid.select("k", g.alias("g"), "y")
    bucket = sum((F.col("y") >= F.lit(c)).cast("int") for c in cuts) if cuts else F.lit(0)
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    data = keyed.select("g", "y", level).select(
        F.col("level"), F.expr("shiftright(g, level)").alias("block"), "y",
        F.lit(None).cast(keyed.schema["k"].dataType).alias("k"), F.lit(1).alias("is_data"))
    probes = keyed.select("k", "g", "y", level).where(F.expr("shiftright(g, level)").bitwiseAND(1) == 1).select(
        F.col("level"), (F.expr("shiftright(g, level)") - 1).alias("block"), "y", "k", F.lit(0).alias("is_data"))
    rows = data.unionByName(probes).withColumn("bucket", bucket)

    group = ["level", "block", "bucket"]
    # Probes sort before data rows with the same second key, so equal keys never count.
    running = Window.partitionBy(*group).orderBy("y", "is_data").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("local", F.sum("is_data").over(running)).where(F.col("is_data") == 0)
    totals = rows.groupBy(*group).agg(F.sum("is_data").alias("n"))
    earlier = Window.partitionBy("level", "block").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    per_probe = local.join(offsets, group, "left").select("k", (F.col("local") + F.col("offset")).alias("c"))
    counts = per_probe.groupBy("k").agg(F.sum("c").cast("long").alias("count"))
    return base.select("k").join(counts, "k", "left").select(
        F.col("k").alias(key), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
