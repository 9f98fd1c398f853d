"""Audits of the published change feed (employee_changes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import changed_columns
from strata.schemas import TRACKED_COLUMNS
from strata.sources.tables import read_table

KEY = "employee_id"


def change_kind() -> F.Column:
    """Kind of a feed row by exact action text and update flag; NULL for any other text."""
    action, upd = F.col("_action"), F.col("_is_update")
    return (F.when((action == "INSERT") & ~upd, F.lit("plain_insert"))
            .when((action == "INSERT") & upd, F.lit("update_new"))
            .when((action == "DELETE") & upd, F.lit("update_old"))
            .when((action == "DELETE") & ~upd, F.lit("hard_delete")))


def change_kind_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct employees of each change kind in each change set."""
    feed = read_table(spark, root, "employee_changes").select("change_seq", KEY, change_kind().alias("kind"))
    return feed.where(F.col("kind").isNotNull()).groupBy("change_seq", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(KEY).alias("employees"))


def feed_update_pair_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each update (change set, row id): whether it arrived as one old and one new image,
    whether the id changed, and which tracked fields changed."""
    upd = read_table(spark, root, "employee_changes").where(F.col("_is_update"))
    image = F.struct(KEY, *TRACKED_COLUMNS)
    is_old, is_new = F.col("_action") == "DELETE", F.col("_action") == "INSERT"
    per = upd.groupBy("change_seq", "_row_id").agg(
        F.count(F.when(is_old, 1)).alias("n_old"), F.count(F.when(is_new, 1)).alias("n_new"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(is_old, image)).alias("old"), F.max(F.when(is_new, image)).alias("new"))
    paired = (F.col("n_old") == 1) & (F.col("n_new") == 1) & (F.col("n") == 2)
    old_only = (F.col("n_old") == 1) & (F.col("n") == 1)
    new_only = (F.col("n_new") == 1) & (F.col("n") == 1)
    status = (F.when(paired, F.lit("paired")).when(old_only, F.lit("old_only"))
              .when(new_only, F.lit("new_only")).otherwise(F.lit("malformed")))
    changed = changed_columns([F.col(f"old.{c}") for c in TRACKED_COLUMNS], [F.col(f"new.{c}") for c in TRACKED_COLUMNS],
                              TRACKED_COLUMNS)
    return per.select(
        "change_seq", "_row_id",
        F.when(paired | old_only, F.col(f"old.{KEY}")).alias("old_id"),
        F.when(paired | new_only, F.col(f"new.{KEY}")).alias("new_id"),
        status.alias("status"),
        F.when(paired, ~F.col(f"old.{KEY}").eqNullSafe(F.col(f"new.{KEY}"))).alias("id_changed"),
        F.when(paired, changed).alias("changed"))


# Reference SQL (DuckDB dialect) stating what the feed audits return.
CHANGE_KIND_SPLIT_SQL = """
SELECT change_seq, kind, count(*) AS rows, count(DISTINCT employee_id) AS employees FROM (
  SELECT change_seq, employee_id,
    CASE WHEN _action = 'INSERT' AND NOT _is_update THEN 'plain_insert'
         WHEN _action = 'INSERT' AND _is_update THEN 'update_new'
         WHEN _action = 'DELETE' AND _is_update THEN 'update_old'
         WHEN _action = 'DELETE' AND NOT _is_update THEN 'hard_delete' END AS kind
  FROM employee_changes) WHERE kind IS NOT NULL GROUP BY ALL
"""

FEED_UPDATE_PAIR_SQL = """
WITH g AS (
  SELECT change_seq, _row_id, count(*) FILTER (WHERE _action = 'DELETE') AS n_old,
    count(*) FILTER (WHERE _action = 'INSERT') AS n_new, count(*) AS n,
    max(employee_id) FILTER (WHERE _action = 'DELETE') AS o_id, max(employee_id) FILTER (WHERE _action = 'INSERT') AS n_id,
    max(first_name) FILTER (WHERE _action = 'DELETE') AS o1, max(first_name) FILTER (WHERE _action = 'INSERT') AS n1,
    max(last_name) FILTER (WHERE _action = 'DELETE') AS o2, max(last_name) FILTER (WHERE _action = 'INSERT') AS n2,
    max(email) FILTER (WHERE _action = 'DELETE') AS o3, max(email) FILTER (WHERE _action = 'INSERT') AS n3,
    max(department) FILTER (WHERE _action = 'DELETE') AS o4, max(department) FILTER (WHERE _action = 'INSERT') AS n4,
    max(hire_date) FILTER (WHERE _action = 'DELETE') AS o5, max(hire_date) FILTER (WHERE _action = 'INSERT') AS n5,
    max(salary) FILTER (WHERE _action = 'DELETE') AS o6, max(salary) FILTER (WHERE _action = 'INSERT') AS n6
  FROM employee_changes WHERE _is_update GROUP BY change_seq, _row_id),
s AS (SELECT *, CASE WHEN n_old = 1 AND n_new = 1 AND n = 2 THEN 'paired' WHEN n_old = 1 AND n = 1 THEN 'old_only'
                     WHEN n_new = 1 AND n = 1 THEN 'new_only' ELSE 'malformed' END AS status FROM g)
SELECT change_seq, _row_id, CASE WHEN status IN ('paired', 'old_only') THEN o_id END AS old_id,
  CASE WHEN status IN ('paired', 'new_only') THEN n_id END AS new_id, status,
  CASE WHEN status = 'paired' THEN o_id IS DISTINCT FROM n_id END AS id_changed,
  CASE WHEN status = 'paired' THEN list_filter([CASE WHEN o1 IS DISTINCT FROM n1 THEN 'first_name' END,
    CASE WHEN o2 IS DISTINCT FROM n2 THEN 'last_name' END, CASE WHEN o3 IS DISTINCT FROM n3 THEN 'email' END,
    CASE WHEN o4 IS DISTINCT FROM n4 THEN 'department' END, CASE WHEN o5 IS DISTINCT FROM n5 THEN 'hire_date' END,
    CASE WHEN o6 IS DISTINCT FROM n6 THEN 'salary' END], lambda x: x IS NOT NULL) END AS changed
FROM s
"""
