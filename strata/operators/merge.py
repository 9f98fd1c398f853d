"""Conditional merge and upsert, expressed as joins (Parquet tables have no MERGE statement).

Rules shared by both: matching is against the target as it was before the statement, NULL keys
never match, and every unmatched source row is inserted, duplicates included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SRC = "_merge_src"
_HITS = "_merge_hits"


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
          target_if: Column | None = None,
          update_if: Column | None = None,
          updates: Mapping[str, Column] | None = None,
          insert_if: Column | None = None,
          inserts: Mapping[str, Column] | None = None,
          cardinality_error: str = "two source rows update the same target row") -> DataFrame:
    """Merge ``source`` into ``target`` on equal ``keys`` and return the whole new target.

    A target row takes part only if it satisfies ``target_if``. Such a row matched by a source
    row satisfying ``update_if`` gets ``updates`` (expressions over target columns and
    constants); if several such source rows match it, the job fails. A source row satisfying
    ``insert_if`` that matches no participating target row is inserted, with target columns
    computed by ``inserts`` (expressions over source columns; missing columns are NULL).
    Target rows outside ``target_if`` bypass the joins entirely.
    """
    true = F.lit(True)
    participating = target.where(target_if) if target_if is not None else target
    bystanders = target.where(~F.coalesce(target_if, F.lit(False))) if target_if is not None else None
    pieces = []

    if updates:
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        hits = (source.where(update_if if update_if is not None else true).where(keyed)
                .groupBy(*keys).agg(F.count(F.lit(1)).alias(_HITS)))
        joined = participating.join(hits, on=list(keys), how="left")
        matched = F.col(_HITS).isNotNull()
        guarded = joined.where(F.when(F.col(_HITS) > 1, F.raise_error(F.lit(cardinality_error))).otherwise(true))
        updated = guarded.select(*[
            (F.when(matched, updates[c]).otherwise(F.col(c)) if c in updates else F.col(c)).alias(c)
            for c in target.columns])
        pieces.append(updated)
    else:
        pieces.append(participating)

    if bystanders is not None:
        pieces.append(bystanders)

    if inserts is not None:
        candidates = source.where(insert_if if insert_if is not None else true)
        # Only target keys that some candidate carries can block an insert. Finding them with a
        # semi join against the (usually small) candidate keys avoids shuffling every target
        # key when the source is small; the anti join then has two small sides. Candidate keys are
        # made distinct first, so that a key with very many rows is combined before the shuffle.
        present = participating.select(*keys).join(candidates.select(*keys).distinct(), on=list(keys), how="left_semi")
        new_rows = candidates.join(present, on=list(keys), how="left_anti")
        types = dict(target.dtypes)
        pieces.append(new_rows.select(*[
            (inserts[c] if c in inserts else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]))

    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def upsert(target: DataFrame, source: DataFrame, key: str, stamp: Mapping[str, Column] | None = None) -> DataFrame:
    """Overwrite matched target rows with the source row, insert unmatched source rows, keep
    unmatched target rows as they are.

    ``source`` carries the target's columns except those in ``stamp``, which are set on every
    updated or inserted row (a load time, say). One full outer join on ``key``: each side is
    shuffled once, and NULL keys on either side stay unmatched. Target rows sharing a key are
    all updated; source keys must be unique.
    """
    stamp = dict(stamp or {})
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_src_{c}") for c in source.columns]).withColumn(_SRC, F.lit(True))
    joined = t.join(s, t[key] == s[f"_src_{key}"], "full")
    from_source = F.col(_SRC).isNotNull()
    cols = []
    for c in target.columns:
        if c in stamp:
            cols.append(F.when(from_source, stamp[c]).otherwise(F.col(c)).alias(c))
        elif c in source.columns:
            cols.append(F.when(from_source, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
