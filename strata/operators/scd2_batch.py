"""Applying many change sets to a type-2 history in one plan (catch-up replay).

Sequential application of sets s1 < s2 < ... is equivalent to the following closed form,
which Spark evaluates with a few shuffles instead of one job per set:

1. Per (id, set), pre-aggregated flags: does the set carry a new update image (``un``), an
   old update image (``uo``), a plain insert (``pi``) of the id.
2. Per id, whether it has an active version before each set is a fold over its sets in
   order, starting from "has an active version in the starting history":
   ``after = un or (before and not uo) or (not before and pi)``.
   The fold runs on a sorted array of the id's per-set flags (one element per set that
   touches the id), so its size is bounded by the number of sets, not by the data.
3. Versions: the starting history's active rows (opened at set 0), every new update image,
   and every plain insert whose id is NULL or had no active version before its set.
4. A version opened at set k closes at the first set after k that carries an old image of
   its id (an old image closes every active version of the id).

Plain inserts of one id in one set all open or none do, and the (id, set) flags are a
partial aggregate, so a hot id is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.scd2 import HISTORY_COLUMNS, KEY, version_values

SET = "change_seq"


def set_times(changes: DataFrame) -> DataFrame:
    """Run time of each set: its commit time."""
    return changes.groupBy(SET).agg(F.max("committed_at").alias("run_ts"))


def activity_before_sets(history: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, set, active_before) for every non-NULL id and set touching it, and per id the
    sorted array of (set, run time) of sets carrying an old image of the id."""
    is_old = (F.col("_action") == "DELETE") & F.col("_is_update")
    is_new = (F.col("_action") == "INSERT") & F.col("_is_update")
    is_plain = (F.col("_action") == "INSERT") & ~F.col("_is_update")
    times = set_times(changes)
    events = changes.where(F.col(KEY).isNotNull()).groupBy(KEY, SET).agg(
        F.max(is_new).alias("un"), F.max(is_old).alias("uo"), F.max(is_plain).alias("pi"),
        F.count(F.when(is_old, 1)).alias("n_old")).join(times, SET)
    per_id = events.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct(SET, "un", "uo", "pi", "n_old", "run_ts"))).alias("ev"))
    active0 = history.where(F.col("is_active") & F.col(KEY).isNotNull()).select(KEY).distinct() \
        .withColumn("a0", F.lit(True))
    seeded = per_id.join(active0, KEY, "left")

    def step(acc: Column, e: Column) -> Column:
        before = acc["state"]
        after = e["un"] | (before & ~e["uo"]) | (~before & e["pi"])
        guard = F.when(before & (e["n_old"] > 1),
                       F.raise_error(F.lit("two update rows close the same active history row"))).cast("string")
        entry = F.struct(e[SET].alias(SET), before.alias("active_before"), guard.alias("_check"))
        return F.struct(after.alias("state"), F.concat(acc["out"], F.array(entry)).alias("out"))

    init = F.struct(F.coalesce(F.col("a0"), F.lit(False)).alias("state"),
                    F.array().cast(f"array<struct<{SET}:bigint,active_before:boolean,_check:string>>").alias("out"))
    folded = seeded.select(KEY, F.aggregate("ev", init, step).alias("f"),
                           F.transform(F.filter("ev", lambda e: e["uo"]),
                                       lambda e: F.struct(e[SET].alias(SET), e["run_ts"].alias("run_ts"))).alias("closes"))
    activity = folded.select(KEY, F.explode("f.out").alias("o")).select(
        KEY, F.col(f"o.{SET}").alias(SET), F.col("o.active_before").alias("active_before"),
        F.col("o._check").alias("_check")).where(F.col("_check").isNull())
    closes = folded.select(KEY, "closes").where(F.size("closes") > 0)
    return activity, closes


def versions_with_sets(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version the replay produces or touches, with ``open_seq`` (0 for the starting
    history's active rows) and ``close_seq`` (NULL while open); plus the starting history's
    inactive rows unchanged (``open_seq`` NULL)."""
    activity, closes = activity_before_sets(history, changes)
    times = set_times(changes)
    plain = changes.where((F.col("_action") == "INSERT") & ~F.col("_is_update"))
    plain_open = plain.join(activity.select(KEY, SET, "active_before"), [KEY, SET], "left") \
        .where(F.col(KEY).isNull() | ~F.coalesce(F.col("active_before"), F.lit(False)))
    updates_new = changes.where((F.col("_action") == "INSERT") & F.col("_is_update"))
    opened = plain_open.select(*changes.columns).unionByName(updates_new.select(*changes.columns))
    opened_cols = dict(version_values(F.col("run_ts")), open_seq=F.col(SET).cast("bigint"))
    new = opened.join(times, SET, "left").select(*[c.alias(n) for n, c in opened_cols.items()])
    start_active = history.where(F.col("is_active")).select(*HISTORY_COLUMNS).withColumn("open_seq", F.lit(0).cast("bigint"))
    candidates = start_active.unionByName(new)
    with_close = candidates.join(closes, KEY, "left")
    first_close = F.array_min(F.filter(F.col("closes"), lambda c: c[SET] > F.col("open_seq")))
    closed = with_close.select(
        *[c for c in HISTORY_COLUMNS if c not in ("end_date", "is_active")],
        first_close["run_ts"].alias("end_date"), first_close.isNull().alias("is_active"),
        "open_seq", first_close[SET].alias("close_seq"))
    untouched = history.where(~F.coalesce(F.col("is_active"), F.lit(False))).select(*HISTORY_COLUMNS) \
        .withColumn("open_seq", F.lit(None).cast("bigint")).withColumn("close_seq", F.lit(None).cast("bigint"))
    return closed.select(*HISTORY_COLUMNS, "open_seq", "close_seq").unionByName(untouched)


def replay_change_sets(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history after applying every set of ``changes`` in ascending set order."""
    return versions_with_sets(history, changes).select(*HISTORY_COLUMNS)
