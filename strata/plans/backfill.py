"""The employee history rebuilt from all raw export records.

The history job ignores re-sent employees who already have an active version, so changes that only
such records carry never reach it. Here every raw record counts, in the order of its time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import parts_for
from strata.operators.scd2 import HISTORY_COLUMNS, version_values
from strata.operators.timeline import LONG_TIMELINE, changes_over_time, long_keys
from strata.plans.bronze import latest_first
from strata.schemas import TRACKED_COLUMNS
from strata.session import work_dir
from strata.sources.tables import read_table, write_parquet

KEY = "employee_id"
# Export files of this period were faulty and are withdrawn.
RECALL_FROM, RECALL_TO = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


# A path whose last part has an export stamp (yyyyMMdd_HHmmss); the mark in front tells paths from times.
STAMPED = r"(?s)^>(?:.*/)?[^/]*?(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)[^/]*$"


def file_time(source_file: str = "source_file") -> Column:
    """The export time in a file's name (the part after the last ``/``); NULL without one. It is one
    pattern, since filters may compute an expression wherever they refer to it."""
    return F.regexp_replace(F.concat(F.lit(">"), source_file), STAMPED, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")


def history_from_records(records: DataFrame, long_timeline: int = LONG_TIMELINE, withdrawn: Column | None = None) -> DataFrame:
    """A type-2 history of raw records (the columns of the raw table).

    A record's time is its ``load_time`` or, without one, the export time in its file's name; records
    with neither, or without an id, are left out. Of an id's records of one time, the latest by the order
    of the raw layer's latest-record view counts. A record opens a version if it is its id's first or
    differs from the one before it. So every id has one active version, without gaps or overlaps.

    With ``withdrawn`` (true or false for each record) the result also holds the history without the withdrawn
    records: ``side`` is -1 for versions of the whole history, 1 for versions of the other, 0 for those of both.
    """
    dated = records.where(F.col(KEY).isNotNull()).withColumn("_time", F.coalesce("load_time", file_time())).where("_time is not null")
    # Written, since the ids are needed by two jobs.
    long = write_parquet(long_keys(dated, KEY, long_timeline), f"{work_dir(records.sparkSession, 'long-timelines')}/keys")
    versions = changes_over_time(dated, KEY, "_time", TRACKED_COLUMNS, latest_first(), long, parts_for(records), withdrawn)
    values = version_values(F.col("_time")) | {"end_date": F.col("next_time"), "is_active": F.col("next_time").isNull()}
    return versions.select(*[values[column].alias(column) for column in HISTORY_COLUMNS], *([] if withdrawn is None else ["side"]))


def bronze_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the employee history from the whole raw table and return it as written."""
    history = history_from_records(read_table(spark, root, "employee_bronze"))
    return write_parquet(history, f"{work_dir(spark, 'employee_silver')}/employee_silver")


def bad_export_recall(spark: SparkSession, root: str, start: dt.datetime = RECALL_FROM, end: dt.datetime = RECALL_TO) -> DataFrame:
    """Withdraw the rows of faulty export files from the raw table and repair the history.

    Writes the raw table without the rows whose file is named for a time from ``start`` up to ``end``, and
    the repaired history; returns the versions that only the old history (``removed``) or only the repaired
    one (``added``) has. Ids without withdrawn rows have the same versions in both.
    """
    raw = read_table(spark, root, "employee_bronze")
    stamp = file_time()
    recalled = F.coalesce((stamp >= F.lit(start).cast("timestamp_ntz")) & (stamp < F.lit(end).cast("timestamp_ntz")), F.lit(False))
    out = work_dir(spark, "recall")
    write_parquet(raw.where(~recalled), f"{out}/employee_bronze")
    versions = write_parquet(history_from_records(raw, withdrawn=recalled), f"{out}/versions")
    write_parquet(versions.where("side >= 0").select(*HISTORY_COLUMNS), f"{out}/employee_silver")
    # Equal versions that come from different records cancel out. Hardly any do, so they are spread before they are grouped.
    apart = versions.where("side <> 0")
    changed = apart.repartition(parts_for(apart), KEY, "start_date").groupBy(*HISTORY_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0")
    return changed.select(F.when(F.col("side") < 0, "removed").otherwise("added").alias("change"), *HISTORY_COLUMNS)


# Reference SQL (DuckDB dialect).
def backfill_sql(records: str = "employee_bronze") -> str:
    return f"""
WITH dated AS (
  SELECT *, coalesce(load_time, try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\\d{{8}}_\\d{{6}})', 1),
                                             '%Y%m%d_%H%M%S')) AS t FROM {records} WHERE employee_id IS NOT NULL),
single AS (
  SELECT * FROM dated WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY employee_id, t ORDER BY load_time DESC NULLS LAST,
    source_file DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, department DESC NULLS LAST, email DESC NULLS LAST,
    last_name DESC NULLS LAST, first_name DESC NULLS LAST) = 1),
lagged AS (
  SELECT *, (first_name, last_name, email, department, hire_date, salary) AS now,
    lag((first_name, last_name, email, department, hire_date, salary)) OVER (PARTITION BY employee_id ORDER BY t) AS before,
    row_number() OVER (PARTITION BY employee_id ORDER BY t) AS place FROM single),
opened AS (SELECT * FROM lagged WHERE place = 1 OR now IS DISTINCT FROM before)
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, department, hire_date, salary,
  CAST(salary * 0.1 AS DECIMAL(10,2)) AS annual_bonus, t AS start_date, lead(t) OVER (PARTITION BY employee_id ORDER BY t) AS end_date,
  lead(t) OVER (PARTITION BY employee_id ORDER BY t) IS NULL AS is_active
FROM opened
"""


BACKFILL_SQL = backfill_sql()

_KEPT = """(SELECT * FROM employee_bronze WHERE coalesce(
  try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S')
  NOT BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-31 23:59:59', true))"""

RECALL_SQL = f"""
WITH a AS ({BACKFILL_SQL}), b AS ({backfill_sql(_KEPT)})
SELECT 'removed' AS change, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'added', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
