"""Change capture: turning consecutive full extracts into a change feed of row changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail the job if a key column is NULL or a key repeats; otherwise pass rows through.

    The check is a filter over a window count, so it shares the shuffle by ``keys`` with a
    following join on the same keys.
    """
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    bad = reduce_or([F.col(k).isNull() for k in keys]) | (F.col("_key_rows") > 1)
    return counted.where(F.when(bad, F.raise_error(F.lit(f"{what}: NULL or repeated key"))).otherwise(F.lit(True))) \
        .drop("_key_rows")


def reduce_or(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  carry: Sequence[str] = ()) -> DataFrame:
    """Net changes turning ``before`` into ``after`` (both unique on ``keys``).

    A key in both with a tracked column different (NULL equal to NULL) gives an old image
    (``DELETE``, update) and a new image (``INSERT``, update); a key only in ``after`` gives a
    plain insert, one only in ``before`` a hard delete. ``carry`` columns are join keys
    that label the pair (a snapshot date, say) and are copied to every output row.
    One full outer join, then each matched pair is exploded into zero to two rows.
    """
    join_keys = list(carry) + list(keys)
    b = before.select(*join_keys, F.struct(*tracked).alias("_old"), F.lit(True).alias("_in_before"))
    a = after.select(*join_keys, F.struct(*tracked).alias("_new"), F.lit(True).alias("_in_after"))
    pairs = b.join(a, on=join_keys, how="full")
    in_b = F.col("_in_before").isNotNull()
    in_a = F.col("_in_after").isNotNull()
    changed = in_b & in_a & ~F.col("_old").eqNullSafe(F.col("_new"))

    def image(img: str, action: str, is_update: bool) -> Column:
        return F.struct(F.col(img).alias("v"), F.lit(action).alias("_action"), F.lit(is_update).alias("_is_update"))

    events = (F.when(changed, F.array(image("_old", "DELETE", True), image("_new", "INSERT", True)))
              .when(in_a & ~in_b, F.array(image("_new", "INSERT", False)))
              .when(in_b & ~in_a, F.array(image("_old", "DELETE", False)))
              .otherwise(F.array()))
    exploded = pairs.select(*join_keys, F.explode(events).alias("e"))
    return exploded.select(*join_keys, *[F.col(f"e.v.{c}").alias(c) for c in tracked],
                           F.col("e._action").alias("_action"), F.col("e._is_update").alias("_is_update"))


def apply_diff(before: DataFrame, diff: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Apply a diff from :func:`snapshot_diff` to ``before``; with the right diff this gives
    ``after`` back. Old images and hard deletes remove keys, new images and inserts add rows."""
    removed = diff.where(F.col("_action") == "DELETE").select(*keys)
    added = diff.where(F.col("_action") == "INSERT").select(*keys, *tracked)
    return before.select(*keys, *tracked).join(removed, on=list(keys), how="left_anti").unionByName(added)
