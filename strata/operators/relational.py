"""Relational building blocks: top-1 per key, row filters and presentation order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_key"
# Rows that one task groups or sorts, about.
ROWS_PER_TASK = 250_000


def parts_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Into how many partitions to spread the rows of a stored table, so that a task's share, and the memory
    that sorting or grouping it takes, stays the same however large the table is."""
    return max(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // rows_per_task)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``; NULL keys form one group.

    Filtering ``row_number() == 1`` lets Spark plan a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most one row per key: a hot key does not inflate
    the shuffle or the final window task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def active_rows(history: DataFrame, flag: str = "is_active") -> DataFrame:
    """Rows whose active flag is true; false and NULL are both dropped."""
    return history.where(F.col(flag))


def changes_of(feed: DataFrame, action: str, is_update: bool) -> DataFrame:
    """One of the four change kinds of a change feed, matched exactly on action and update flag."""
    return feed.where((F.col("_action") == F.lit(action)) & (F.col("_is_update") == F.lit(is_update)))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows for which ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_keys(df: DataFrame, key: str, keys_to_delete: DataFrame) -> DataFrame:
    """Remove every row whose ``key`` is among ``keys_to_delete`` (a one-column DataFrame).

    Rows with a NULL key never match and stay. Spark chooses the join at run time.
    """
    return df.join(keys_to_delete.toDF(key), on=key, how="left_anti")


def presentation_order(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with NULLs last, for display only (joins and writes ignore it)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def with_presence(df: DataFrame, marker: str) -> DataFrame:
    """Add a constant true column that survives an outer join as a presence flag."""
    return df.withColumn(marker, F.lit(True))
