"""Employees per department and salary band over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import ntz
from strata.operators.relational import top_per_key
from strata.operators.scd2 import VERSION_TIEBREAK, version_order
from strata.plans.history import WEEK_COUNT, WEEK_DAYS, WEEKS_FROM, week_spans
from strata.sources.tables import read_table

KEY = "employee_id"
BAND_WIDTH = 20_000


def spans_in_effect(versions: DataFrame) -> DataFrame:
    """One version per employee and week: ``versions`` with week spans ``a`` to ``b``, cut where a version
    that started later is in effect too.

    Most employees have no overlapping versions and keep their spans as they are. The versions of the
    others are laid out by week, and each week keeps the one that an employee's record at that instant shows;
    every task forwards at most one row per employee and week.
    """
    distinct = versions.distinct()
    earlier = Window.partitionBy(KEY).orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    marked = distinct.withColumn("_overlaps", F.coalesce(F.max("b").over(earlier) >= F.col("a"), F.lit(False))) \
        .withColumn("_mixed", F.max("_overlaps").over(Window.partitionBy(KEY)))
    by_week = marked.where("_mixed").withColumn("_week", F.explode(F.sequence("a", "b")))
    chosen = top_per_key(by_week, [KEY, "_week"], version_order()).withColumn("a", F.col("_week")).withColumn("b", F.col("_week"))
    return marked.where("not _mixed").select(*versions.columns).unionByName(chosen.select(*versions.columns))


def counts_by_week(spans: DataFrame, groups: list[str], weeks: int, name: str) -> DataFrame:
    """How many spans cover each week (``week``), per group; weeks without any are left out.

    Spans become +1 where they start and -1 after they end, summed per group and week. The running sum
    is laid out over the weeks until the group's next change.
    """
    ups = spans.select(*groups, F.col("a").alias("week"), F.lit(1).alias("step"))
    downs = spans.select(*groups, (F.col("b") + 1).alias("week"), F.lit(-1).alias("step"))
    steps = ups.unionByName(downs).groupBy(*groups, "week").agg(F.sum("step").alias("step"))
    order = Window.partitionBy(*groups).orderBy("week")
    running = steps.select(*groups, "week", F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
                           F.lead("week", 1, weeks).over(order).alias("_until"))
    return running.where((F.col(name) > 0) & (F.col("week") < weeks)).select(
        *groups, F.explode(F.sequence("week", F.least("_until", F.lit(weeks)) - 1)).alias("week"), name)


def salary_band_history(spark: SparkSession, root: str, first: dt.datetime = WEEKS_FROM, weeks: int = WEEK_COUNT,
                        step_days: int = WEEK_DAYS, width: int = BAND_WIDTH) -> DataFrame:
    """Employees per department and salary band at each weekly instant, from the version in effect then.
    ``band_floor`` is a multiple of ``width``, NULL without a salary. Only groups with someone are listed."""
    history = read_table(spark, root, "employee_silver").where(F.col(KEY).isNotNull())
    spans = week_spans(history, first, weeks, step_days, [KEY, "start_date", *VERSION_TIEBREAK])
    banded = spans_in_effect(spans).select(
        "department", (F.floor(F.col("salary") / width) * width).cast("bigint").alias("band_floor"), "a", "b")
    counts = counts_by_week(banded, ["department", "band_floor"], weeks, "employees")
    return counts.select((ntz(first) + F.make_dt_interval(days=F.col("week") * step_days)).alias("week_start"), "department", "band_floor",
                         F.col("employees").cast("bigint"))


# Reference SQL (DuckDB dialect).
SALARY_BAND_SQL = """
WITH w AS (SELECT TIMESTAMP '2023-01-02 00:00:00' + INTERVAL (7 * i) DAY AS week_start FROM range(105) t(i)),
v AS (SELECT w.week_start, s.* FROM w JOIN employee_silver s
        ON s.start_date <= w.week_start AND (s.end_date IS NULL OR s.end_date > w.week_start) WHERE s.employee_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY w.week_start, s.employee_id ORDER BY start_date DESC, full_name ASC NULLS LAST,
        email ASC NULLS LAST, department ASC NULLS LAST, hire_date ASC NULLS LAST, salary ASC NULLS LAST, annual_bonus ASC NULLS LAST,
        end_date ASC NULLS LAST) = 1)
SELECT week_start, department, CAST(floor(salary / 20000) * 20000 AS BIGINT) AS band_floor, count(*) AS employees FROM v GROUP BY ALL
"""
