"""Entering a season's bonuses and showing whose performance band they move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import performance_status
from strata.operators.scd2 import current_versions
from strata.plans.bonus import bonus_silver_rows
from strata.plans.gold import load_report, report_rows
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_BONUS_SILVER, EMPLOYEE_GOLD
from strata.sources.declared import DeclaredTable
from strata.sources.store import TableVersions


def enter_season(spark: SparkSession, out: str, stored: DataFrame, entries: DataFrame, history: DataFrame, gold: DataFrame,
                 entered_at: dt.datetime) -> DataFrame:
    """Append hand-entered bonuses to the stored ones, clean them again and refresh the report.

    Writes below ``out``: ``employee_bonus_bronze`` (``stored``, then ``entries``, whose omitted
    ``load_time`` becomes ``entered_at``), ``employee_bonus_silver`` before and after the entries, and
    ``employee_gold``. Returns a row per current employee whose band differs, with the scores and bands
    before and after; a score is NULL without a bonus.
    """
    bonuses = DeclaredTable(spark, f"{out}/employee_bonus_bronze", EMPLOYEE_BONUS_BRONZE, {"load_time": "localtimestamp()"},
                            "employee_bonus_bronze")
    cleaned = TableVersions(spark, f"{out}/employee_bonus_silver", EMPLOYEE_BONUS_SILVER)
    bonuses.insert(stored)
    cleaned.write(0, bonus_silver_rows(bonuses.read()))
    bonuses.set_default("load_time", entered_at)
    bonuses.insert(entries, entries.columns)
    cleaned.write(1, bonus_silver_rows(bonuses.read()))
    employees = current_versions(history)
    report = report_rows(employees, cleaned.read(1), entered_at.date())
    TableVersions(spark, f"{out}/employee_gold", EMPLOYEE_GOLD).write(1, load_report(gold, report, entered_at))
    return moved_bands(employees, cleaned.read(0), cleaned.read(1))


def moved_bands(employees: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Employees whose performance band differs between two states of the cleaned bonuses."""
    def scores(bonuses: DataFrame, name: str) -> DataFrame:
        return bonuses.where("employee_id is not null").select("employee_id", F.col("performance_score").alias(name))

    both = scores(before, "old_score").join(scores(after, "new_score"), "employee_id", "full")
    moved = both.select("employee_id", "old_score", "new_score", performance_status("old_score").alias("old_status"),
                        performance_status("new_score").alias("new_status")).where("old_status <> new_status")
    return moved.join(employees.select("employee_id"), "employee_id", "left_semi").withColumnRenamed("employee_id", "id")


# Reference SQL (DuckDB dialect): the cleaned bonuses with and without the rows of one year.
SEASON_SQL = """
WITH cleaned AS (
  SELECT 1 AS season, * FROM employee_bonus_bronze UNION ALL
  SELECT 0, * FROM employee_bonus_bronze WHERE bonus_year IS DISTINCT FROM 2024),
best AS (
  SELECT season, employee_id, CAST(round(performance_score, 0) AS DECIMAL(3,1)) AS score FROM cleaned WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, employee_id ORDER BY bonus_year DESC NULLS LAST, annual_bonus DESC NULLS LAST,
                             performance_score DESC NULLS LAST) = 1),
bands AS (
  SELECT e.id, o.score AS old_score, n.score AS new_score,
    CASE WHEN o.score >= 5 THEN 'High Performer' WHEN o.score > 3 THEN 'Average Performer' ELSE 'Low Performer' END AS old_status,
    CASE WHEN n.score >= 5 THEN 'High Performer' WHEN n.score > 3 THEN 'Average Performer' ELSE 'Low Performer' END AS new_status
  FROM (SELECT DISTINCT employee_id AS id FROM employee_silver WHERE is_active AND employee_id IS NOT NULL) e
  LEFT JOIN best o ON o.season = 0 AND o.employee_id = e.id LEFT JOIN best n ON n.season = 1 AND n.employee_id = e.id)
SELECT * FROM bands WHERE old_status <> new_status
"""
