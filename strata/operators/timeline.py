"""Histories from dated records: which records changed something, and until when each was in effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import top_per_key
from strata.session import work_dir
from strata.sources.tables import write_parquet

# Keys with more records are scanned in parts.
LONG_TIMELINE = 100_000


# A record counts in the history of all records, in the history without the withdrawn ones, or in both.
WHOLE, REST, WITHDRAWN = "_whole", "_rest", "_withdrawn"


def _beside(function: str, value: str, by: Sequence[str], time: str) -> Column:
    """The nearest earlier (``lag``) or later (``lead``) value that isn't NULL."""
    return F.expr(f"{function}({value}) IGNORE NULLS").over(Window.partitionBy(*by).orderBy(time))


def _counting(records: DataFrame, key: str, time: str, order: Sequence[Column], withdrawn: bool) -> DataFrame:
    """Of a key's records of one time those that count: the first under ``order`` and, if some are
    ``withdrawn``, the first of the others. Flags tell in which history each counts."""
    if not withdrawn:
        return top_per_key(records, [key, time], order).withColumn(WHOLE, F.lit(True))
    same_time = Window.partitionBy(key, time).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = ~F.col(WITHDRAWN)
    ranked = records.select("*", F.count(F.lit(1)).over(same_time).alias(WHOLE), F.count_if(stays).over(same_time).alias(REST))
    return ranked.withColumn(WHOLE, F.col(WHOLE) == 1).withColumn(REST, stays & (F.col(REST) == 1)).where(F.col(WHOLE) | F.col(REST))


def changes_over_time(records: DataFrame, key: str, time: str, tracked: Sequence[str], order: Sequence[Column],
                      long: DataFrame, parts: int, withdrawn: Column | None = None) -> DataFrame:
    """The records (key, time and tracked columns) that differ from their key's previous one in a tracked
    column (NULL equal to NULL), or are its first, with ``next_time``: when the next such record follows, or NULL.

    Neither key nor time is NULL. Of a key's records of one time, the first under ``order`` counts. Records
    are compared in order of time within each key: their rows are brought together once, in ``parts``
    partitions, and sorted once. ``long`` (one column, the key) names the few keys with too many records
    for one task: their time is cut into days, each day is scanned by itself, and the last record of a day is
    carried to the next one. A day's part then holds no more records than it has different times (twice as
    many with ``withdrawn``), however many rows arrive.

    ``withdrawn`` is true or false for each record. With it the same scan also gives the changes over the records
    that are not withdrawn, and ``side`` tells the two apart: -1 for a change among all records, 1 for
    one among the rest, 0 for one of both. Different records of one time may still give equal rows of -1 and 1.
    """
    columns, histories = [key, *tracked, time], [WHOLE] if withdrawn is None else [WHOLE, REST]
    state = F.struct(*tracked)
    long = F.broadcast(long)

    def changes(rows: DataFrame, by: Sequence[str], carried: DataFrame | None = None) -> DataFrame:
        rows = rows.select("*", *[_beside("lag", f"if({h}, struct({', '.join(tracked)}), null)", by, time).alias(f"{h}_before")
                                  for h in histories])
        rows = rows.join(carried, list(by)) if carried is not None else rows
        for h in histories:
            before = F.coalesce(f"{h}_before", f"{h}_carried") if carried is not None else F.col(f"{h}_before")
            rows = rows.withColumn(h, F.col(h) & (before.isNull() | ~before.eqNullSafe(state)))
        return rows.where(" or ".join(histories)).select(*columns, *by[1:], *histories)

    def with_next(opened: DataFrame, by: Sequence[str]) -> DataFrame:
        return opened.select("*", *[_beside("lead", f"if({h}, {time}, null)", by, time).alias(f"{h}_next") for h in histories])

    short, hot = records.join(long, key, "left_anti"), records.join(long, key, "left_semi")
    if withdrawn is not None:
        short, hot = short.withColumn(WITHDRAWN, withdrawn), hot.withColumn(WITHDRAWN, withdrawn)
        hot = top_per_key(hot, [key, time, WITHDRAWN], order)  # So that few of the rows of one time meet in a task.
    counting = _counting(short.repartition(parts, key), key, time, order, withdrawn is not None)
    found = with_next(changes(counting, [key]), [key])

    # What is read more than once is written: the records that count, then the changes.
    parted = _counting(hot, key, time, order, withdrawn is not None).select(*columns, *histories).withColumn("_day", F.to_date(time))
    folder = work_dir(records.sparkSession, "long-timelines")
    parted = write_parquet(parted, f"{folder}/records")
    day = [key, "_day"]
    carried = parted.groupBy(*day).agg(*[F.max_by(state, F.when(F.col(h), F.col(time))).alias(h) for h in histories]) \
        .select(*day, *[_beside("lag", h, [key], "_day").alias(f"{h}_carried") for h in histories])
    opened = write_parquet(changes(parted, day, carried), f"{folder}/changes")
    following = opened.groupBy(*day).agg(*[F.min(F.when(F.col(h), F.col(time))).alias(h) for h in histories]) \
        .select(*day, *[_beside("lead", h, [key], "_day").alias(f"{h}_following") for h in histories])
    days = with_next(opened, day).join(following, day)
    for h in histories:
        days = days.withColumn(f"{h}_next", F.coalesce(f"{h}_next", f"{h}_following"))
    found = found.unionByName(days.select(*found.columns))
    if withdrawn is None:
        return found.select(*columns, F.col(f"{WHOLE}_next").alias("next_time"))

    def version(side: int, when: Column, history: str) -> Column:
        return F.when(when, F.struct(F.lit(side).alias("side"), F.col(f"{history}_next").alias("next_time")))

    both = F.col(WHOLE) & F.col(REST) & F.col(f"{WHOLE}_next").eqNullSafe(F.col(f"{REST}_next"))
    versions = F.array_compact(F.array(version(0, both, WHOLE), version(-1, F.col(WHOLE) & ~both, WHOLE), version(1, F.col(REST) & ~both, REST)))
    return found.select(*columns, F.inline(versions))


def long_keys(rows: DataFrame, key: str, limit: int = LONG_TIMELINE) -> DataFrame:
    """Keys with more than ``limit`` rows: at most one in ``limit`` of all rows."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > limit).select(key)
