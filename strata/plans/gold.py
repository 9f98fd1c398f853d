"""The compensation report (employee_gold): computing report rows and loading the table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rules import (HIGH_PERFORMER, MONEY_LIMIT, job_level, normalize_department, performance_status,
                                    tenure_months, total_compensation)
from strata.functions.text import title_case
from strata.functions.time import ntz
from strata.operators.merge import upsert
from strata.operators.scd2 import current_versions, versions_as_of
from strata.plans.bonus import BONUS_SILVER_SQL, bonus_silver_rows
from strata.plans.history import CURRENT_SQL, MONTHS_SQL, as_of_sql
from strata.schemas import EMPLOYEE_GOLD, GOLD_TEXT_LIMITS, SUM_OF_MONEY, names
from strata.session import work_dir
from strata.sources.tables import enforce_text_limits, read_table, write_parquet

# Date at which the report measures tenure, and the load time stamped by the report load.
REPORT_AS_OF = dt.date(2025, 6, 15)
LOAD_RUN_TS = dt.datetime(2025, 7, 1)
# Historical report instant.
PAST_INSTANT = dt.datetime(2024, 7, 1)

REPORT_COLUMNS = names(EMPLOYEE_GOLD)[:-1]


def report_rows(employees: DataFrame, bonus_silver: DataFrame, as_of: dt.date,
                pay: Callable[[str, str], Column] = total_compensation) -> DataFrame:
    """Report row per employee row: title-cased name, total pay (salary plus the derived 10%
    bonus), normalised department, job level from tenure and band from the bonus score.

    Only the score of the bonus table is used; it is joined on equal non-NULL ids, so the
    employee side keeps every row, NULL ids included. ``pay`` computes the total from salary and
    bonus; by default it fails if a total has more digits than the reporting table holds.
    """
    scores = bonus_silver.where(F.col("employee_id").isNotNull()).select("employee_id", "performance_score")
    joined = employees.join(scores, on="employee_id", how="left")
    with_tenure = joined.withColumn("_months", tenure_months("hire_date", F.lit(as_of)))
    return with_tenure.select(
        F.col("employee_id").alias("id"),
        title_case(F.col("full_name")).alias("name"),
        F.col("email").alias("email_address"),
        pay("salary", "annual_bonus").alias("total_salary"),
        normalize_department("department").alias("department_name"),
        job_level(F.col("_months")).alias("job_level"),
        performance_status("performance_score").alias("performance_status"),
    )


def report_from_history(history: DataFrame, bonus_bronze: DataFrame, as_of: dt.date) -> DataFrame:
    return report_rows(current_versions(history), bonus_silver_rows(bonus_bronze), as_of)


def beyond_limits() -> Column:
    """Whether a report row has a value that the reporting table has no room for."""
    too_long = [F.coalesce(F.length(column) > limit, F.lit(False)) for column, limit in GOLD_TEXT_LIMITS.items()]
    return reduce(or_, too_long, F.abs("total_salary") > F.lit(MONEY_LIMIT))


def load_report(gold: DataFrame, report: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert report rows into the reporting table by id, stamping ``run_ts`` on every touched
    row; rows the report no longer has stay. Fails on values beyond the declared sizes."""
    stamped = upsert(gold.select(*names(EMPLOYEE_GOLD)), report.select(*REPORT_COLUMNS), "id",
                     stamp={"load_time": ntz(run_ts)})
    return enforce_text_limits(stamped, GOLD_TEXT_LIMITS, "employee_gold")


def _report(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    return report_from_history(read_table(spark, root, "employee_silver"),
                               read_table(spark, root, "employee_bonus_bronze"), as_of)


def gold_report(spark: SparkSession, root: str) -> DataFrame:
    """The reporting row of every current employee."""
    return _report(spark, root)


def gold_load(spark: SparkSession, root: str, run_ts: dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """Refresh the reporting table from the current report and return the table as written."""
    table = load_report(read_table(spark, root, "employee_gold"), _report(spark, root), run_ts)
    return write_parquet(table, f"{work_dir(spark, 'employee_gold')}/employee_gold")


def gold_report_as_of(spark: SparkSession, root: str, at: dt.datetime = PAST_INSTANT) -> DataFrame:
    """The report as it would have been at ``at``, from the versions in effect then."""
    employees = versions_as_of(read_table(spark, root, "employee_silver"), at)
    bonus = bonus_silver_rows(read_table(spark, root, "employee_bonus_bronze"))
    return report_rows(employees, bonus, at.date())


def employees_without_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Current employees without a cleaned bonus row; the report bands them low performers."""
    cur = current_versions(read_table(spark, root, "employee_silver")).where(F.col("employee_id").isNotNull())
    bonus_ids = bonus_silver_rows(read_table(spark, root, "employee_bonus_bronze")).select("employee_id")
    return cur.join(bonus_ids, "employee_id", "left_anti").select("employee_id", "full_name", "department", "hire_date")


COMPARED = ("name", "email_address", "total_salary", "department_name", "job_level", "performance_status")


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ids missing from, stale in, or differing in the stored reporting table versus a fresh
    report, with the differing columns."""
    stored = read_table(spark, root, "employee_gold").where(F.col("id").isNotNull())
    fresh = _report(spark, root).where(F.col("id").isNotNull())
    g = stored.select("id", *[F.col(c).alias(f"g_{c}") for c in COMPARED], F.lit(True).alias("_g"))
    r = fresh.select("id", *[F.col(c).alias(f"r_{c}") for c in COMPARED], F.lit(True).alias("_r"))
    pairs = g.join(r, "id", "full")
    per_id = pairs.groupBy("id").agg(
        F.max(F.col("_g").isNotNull()).alias("in_gold"), F.max(F.col("_r").isNotNull()).alias("in_report"),
        *[F.max(~F.col(f"g_{c}").eqNullSafe(F.col(f"r_{c}"))).alias(f"d_{c}") for c in COMPARED])
    differing = F.filter(F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in COMPARED]), lambda x: x.isNotNull())
    status = (F.when(~F.col("in_gold"), F.lit("missing_in_gold")).when(~F.col("in_report"), F.lit("stale_in_gold"))
              .when(F.size(differing) > 0, F.lit("differs")))
    empty = F.array().cast("array<string>")
    return per_id.select("id", status.alias("status"),
                         F.when(status == "differs", differing).otherwise(empty).alias("differing")) \
        .where(F.col("status").isNotNull())


def gold_department_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, total and mean pay, and high performers per report department."""
    rep = _report(spark, root)
    agg = rep.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("total_salary").cast(SUM_OF_MONEY).alias("total_salary_sum"),
        F.count(F.when(F.col("performance_status") == HIGH_PERFORMER, 1)).alias("high_performers"))
    return agg.select("department_name", "employees", "total_salary_sum",
                      (F.col("total_salary_sum").cast("double") / F.col("employees")).alias("mean_total_salary"),
                      "high_performers")


def gold_level_performance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Report rows per job level and performance band, with their share of all rows."""
    counts = _report(spark, root).groupBy("job_level", "performance_status").agg(F.count(F.lit(1)).alias("employees"))
    total = F.sum("employees").over(Window.partitionBy())
    return counts.select("job_level", "performance_status", "employees",
                         (F.col("employees") / total).alias("share"))


# Reference SQL (DuckDB dialect) stating what the report jobs return.
TITLE_CASE_SQL = """array_to_string(list_transform(regexp_extract_all(lower({s}), '[\\p{{L}}\\p{{N}}'']+|[^\\p{{L}}\\p{{N}}'']'),
  lambda w: upper(w[1]) || w[2:]), '')"""


def report_sql(employees_sql: str, as_of: str) -> str:
    months = MONTHS_SQL.format(h="c.hire_date", d=f"DATE '{as_of}'")
    return f"""
SELECT c.employee_id AS id, {TITLE_CASE_SQL.format(s='c.full_name')} AS name, c.email AS email_address,
  CAST(coalesce(c.salary + c.annual_bonus, 0) AS DECIMAL(10,2)) AS total_salary,
  CASE WHEN c.department IN ('HR', 'Hr', 'hr', 'hR') THEN 'Human Resource'
       WHEN c.department = 'IT' THEN 'Information Technology' ELSE c.department END AS department_name,
  CASE WHEN {months} > 72 THEN 'Senior Consulant' WHEN {months} > 48 THEN 'Consultant' ELSE 'Analyst' END AS job_level,
  CASE WHEN b.performance_score >= 5 THEN 'High Performer' WHEN b.performance_score > 3 THEN 'Average Performer'
       ELSE 'Low Performer' END AS performance_status
FROM ({employees_sql}) c LEFT JOIN ({BONUS_SILVER_SQL}) b ON c.employee_id = b.employee_id
"""


GOLD_REPORT_SQL = report_sql(CURRENT_SQL, "2025-06-15")

GOLD_REPORT_AS_OF_SQL = report_sql(as_of_sql("2024-07-01 00:00:00"), "2024-07-01")


def load_sql(report_sql_text: str, run_ts: str) -> str:
    cols = ["name", "email_address", "total_salary", "department_name", "job_level", "performance_status"]
    picks = ",\n  ".join(f"CASE WHEN r.hit THEN r.{c} ELSE g.{c} END AS {c}" for c in cols)
    return f"""
SELECT CASE WHEN r.hit THEN r.id ELSE g.id END AS id,
  {picks},
  CASE WHEN r.hit THEN TIMESTAMP '{run_ts}' ELSE g.load_time END AS load_time
FROM employee_gold g FULL JOIN (SELECT *, true AS hit FROM ({report_sql_text})) r ON g.id = r.id
"""


GOLD_LOAD_SQL = load_sql(GOLD_REPORT_SQL, "2025-07-01 00:00:00")

EMPLOYEES_WITHOUT_BONUS_SQL = f"""
SELECT employee_id, full_name, department, hire_date FROM ({CURRENT_SQL}) c
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM ({BONUS_SILVER_SQL}) WHERE employee_id IS NOT NULL)
"""

GOLD_RECONCILIATION_SQL = f"""
WITH r AS (SELECT * FROM ({GOLD_REPORT_SQL}) WHERE id IS NOT NULL),
g AS (SELECT * FROM employee_gold WHERE id IS NOT NULL),
p AS (SELECT coalesce(g.id, r.id) AS id, g.id IS NOT NULL AS ing, r.id IS NOT NULL AS inr,
        g.name IS DISTINCT FROM r.name AS d1, g.email_address IS DISTINCT FROM r.email_address AS d2,
        g.total_salary IS DISTINCT FROM r.total_salary AS d3, g.department_name IS DISTINCT FROM r.department_name AS d4,
        g.job_level IS DISTINCT FROM r.job_level AS d5, g.performance_status IS DISTINCT FROM r.performance_status AS d6
      FROM g FULL JOIN r ON g.id = r.id),
a AS (SELECT id, bool_or(ing) AS ing, bool_or(inr) AS inr, bool_or(d1) AS d1, bool_or(d2) AS d2, bool_or(d3) AS d3,
        bool_or(d4) AS d4, bool_or(d5) AS d5, bool_or(d6) AS d6 FROM p GROUP BY id)
SELECT id, status, CASE WHEN status = 'differs' THEN diff ELSE []::VARCHAR[] END AS differing FROM (
  SELECT id, list_filter([CASE WHEN d1 THEN 'name' END, CASE WHEN d2 THEN 'email_address' END,
      CASE WHEN d3 THEN 'total_salary' END, CASE WHEN d4 THEN 'department_name' END,
      CASE WHEN d5 THEN 'job_level' END, CASE WHEN d6 THEN 'performance_status' END], lambda x: x IS NOT NULL) AS diff,
    CASE WHEN NOT ing THEN 'missing_in_gold' WHEN NOT inr THEN 'stale_in_gold'
         WHEN d1 OR d2 OR d3 OR d4 OR d5 OR d6 THEN 'differs' END AS status
  FROM a) WHERE status IS NOT NULL
"""

GOLD_DEPARTMENT_SUMMARY_SQL = f"""
SELECT department_name, count(*) AS employees, CAST(sum(total_salary) AS DECIMAL(20,2)) AS total_salary_sum,
  CAST(sum(total_salary) AS DOUBLE) / count(*) AS mean_total_salary,
  count(*) FILTER (WHERE performance_status = 'High Performer') AS high_performers
FROM ({GOLD_REPORT_SQL}) GROUP BY department_name
"""

GOLD_LEVEL_PERFORMANCE_SQL = f"""
SELECT job_level, performance_status, count(*) AS employees, count(*) / sum(count(*)) OVER () AS share
FROM ({GOLD_REPORT_SQL}) GROUP BY job_level, performance_status
"""
