"""A SQL surface over the warehouse: the stored tables and the derived views as session views.

After ``register_views(spark, root)``, analysts can write for instance
``spark.sql("SELECT department, count(*) FROM employee_current GROUP BY 1")``. Views are lazy:
each query that reads them is planned as a whole by Catalyst.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from strata.operators.scd2 import current_versions
from strata.plans.bonus import bonus_silver_rows, dedup_bonuses
from strata.plans.gold import REPORT_AS_OF, report_rows
from strata.sources.tables import read_table

TABLES = ("employee_bronze", "employee_changes", "employee_silver", "employee_bonus_bronze", "employee_gold",
          "employee_snapshots", "landing_files")


def register_views(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> list[str]:
    """Register every stored table found under ``root`` plus the derived views
    ``employee_current``, ``employee_bonus_bronze_dedup``, ``employee_bonus_silver`` and
    ``employee_report``; returns the registered names."""
    names = []
    for name in TABLES:
        try:
            read_table(spark, root, name).createOrReplaceTempView(name)
            names.append(name)
        except AnalysisException:
            continue
    if {"employee_silver", "employee_bonus_bronze"} <= set(names):
        current = current_versions(spark.table("employee_silver"))
        current.createOrReplaceTempView("employee_current")
        dedup_bonuses(spark.table("employee_bonus_bronze")).createOrReplaceTempView("employee_bonus_bronze_dedup")
        bonus = bonus_silver_rows(spark.table("employee_bonus_bronze"))
        bonus.createOrReplaceTempView("employee_bonus_silver")
        report_rows(current, bonus, as_of).createOrReplaceTempView("employee_report")
        names += ["employee_current", "employee_bonus_bronze_dedup", "employee_bonus_silver", "employee_report"]
    return names
