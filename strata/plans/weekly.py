"""The warehouse run on weekly HR extracts, publishing only the report rows that each run changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import ntz
from strata.operators.scd2 import current_versions
from strata.plans.bonus import bonus_silver_rows
from strata.plans.gold import COMPARED, REPORT_COLUMNS, report_rows
from strata.plans.replay import HistoryMaintainer, StagedFeed, change_sets
from strata.plans.snapshots import DATE, extracts, rebuild_feed
from strata.schemas import EMPLOYEE_SILVER
from strata.session import work_dir
from strata.sources.store import TableVersions
from strata.sources.tables import read_table


def report_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Report rows that are new (``INSERT``) or differ from the report before (``UPDATE``), whole."""
    if before is None:
        return after.select(F.lit("INSERT").alias("change"), *REPORT_COLUMNS)
    old = before.select("id", F.struct(*COMPARED).alias("_old"))
    joined = after.select(*REPORT_COLUMNS, F.struct(*COMPARED).alias("_new")).join(old, "id", "left")
    change = F.when(F.col("_old").isNull(), "INSERT").when(~F.col("_old").eqNullSafe(F.col("_new")), "UPDATE")
    return joined.select(change.alias("change"), *REPORT_COLUMNS).where("change is not null")


class WeeklyRefresh:
    """One run per extract that changes something: the history, then the report, then its changes.

    Every step is written to a store below ``root`` and committed before the next one starts, so calling
    ``run`` again after a stop finishes the steps that are missing. ``bonuses`` is called in each run, which
    therefore reports with the bonuses entered by then.
    """

    def __init__(self, spark: SparkSession, root: str, bonuses):
        self.spark, self.bonuses = spark, bonuses
        self.history = HistoryMaintainer(spark, f"{root}/silver")
        self.report = TableVersions(spark, f"{root}/report")
        self.changes = TableVersions(spark, f"{root}/report_changes")
        self.history.start_from(spark.createDataFrame([], EMPLOYEE_SILVER))

    def run(self, number: int, run_ts: dt.datetime, changes: DataFrame) -> None:
        """Run ``number``: fold an extract's changes into the history and refresh the report as of ``run_ts``."""
        self.history.apply(number, run_ts, changes)
        if not self.report.log.committed(number):
            entered = self.bonuses().where(F.col("load_time").isNull() | (F.col("load_time") <= ntz(run_ts)))
            employees = current_versions(self.history.active(number))
            self.report.write(number, report_rows(employees, bonus_silver_rows(entered), run_ts.date()))
        earlier = [run for run in self.report.log.runs() if run < number]
        changed = report_changes(self.report.read(earlier[-1]) if earlier else None, self.report.read(number))
        self.changes.write(number, changed.select(F.lit(run_ts.date()).alias(DATE), "*"))

    def published(self) -> DataFrame | None:
        """All report changes so far; None before the first run."""
        parts = [self.changes.path(run) for run in self.changes.log.runs()]
        return self.spark.read.parquet(*parts) if parts else None


def weekly_extract_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse on every weekly extract in order; returns the report rows that each run changed.
    Upserting them by id in order of date gives the last run's report. An extract without changes makes no
    run; bonuses entered meanwhile show in the next."""
    out = work_dir(spark, "weekly-refresh")
    staged = StagedFeed(rebuild_feed(extracts(spark, root)), f"{out}/feed")
    weekly = WeeklyRefresh(spark, out, lambda: read_table(spark, root, "employee_bonus_bronze"))
    for number, run_ts in change_sets(spark.read.parquet(staged.path)):
        weekly.run(number, run_ts, staged.set_rows(number))
    found = weekly.published()
    if found is None:
        empty = report_rows(current_versions(weekly.history.active()), bonus_silver_rows(weekly.bonuses()), dt.date.min)
        found = report_changes(None, empty).select(F.lit(None).cast("date").alias(DATE), "*").limit(0)
    return found


def _weekly_sql() -> str:
    """Reference SQL (DuckDB dialect): the report of every extract date from the replayed history, then each
    row compared with the same id's row of the date before."""
    from strata.plans.gold import TITLE_CASE_SQL
    from strata.plans.history import MONTHS_SQL
    from strata.plans.snapshots import SNAPSHOT_HISTORY_REBUILD_SQL
    months = MONTHS_SQL.format(h="v.hire_date", d="CAST(r.t AS DATE)")
    return f"""
WITH h AS ({SNAPSHOT_HISTORY_REBUILD_SQL}),
r AS (SELECT DISTINCT start_date AS t FROM h UNION SELECT DISTINCT end_date FROM h WHERE end_date IS NOT NULL
      UNION SELECT CAST(s.snapshot_date AS TIMESTAMP) FROM (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
        FROM (SELECT DISTINCT snapshot_date FROM employee_snapshots)) s
        WHERE EXISTS (SELECT 1 FROM employee_snapshots o WHERE o.snapshot_date = s.p AND NOT EXISTS
          (SELECT 1 FROM employee_snapshots n WHERE n.snapshot_date = s.snapshot_date AND n.employee_id = o.employee_id))),
b AS (SELECT r.t, e.employee_id, round(e.performance_score, 0) AS score FROM r JOIN employee_bonus_bronze e
        ON (e.load_time IS NULL OR e.load_time <= r.t) AND e.employee_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r.t, e.employee_id ORDER BY bonus_year DESC NULLS LAST, annual_bonus DESC NULLS LAST,
                                 performance_score DESC NULLS LAST) = 1),
rep AS (
  SELECT r.t, v.employee_id AS id, {TITLE_CASE_SQL.format(s='v.full_name')} AS name, v.email AS email_address,
    CAST(coalesce(v.salary + v.annual_bonus, 0) AS DECIMAL(10,2)) AS total_salary,
    CASE WHEN v.department IN ('HR', 'Hr', 'hr', 'hR') THEN 'Human Resource'
         WHEN v.department = 'IT' THEN 'Information Technology' ELSE v.department END AS department_name,
    CASE WHEN {months} > 72 THEN 'Senior Consulant' WHEN {months} > 48 THEN 'Consultant' ELSE 'Analyst' END AS job_level,
    CASE WHEN b.score >= 5 THEN 'High Performer' WHEN b.score > 3 THEN 'Average Performer' ELSE 'Low Performer' END AS performance_status
  FROM r JOIN h v ON v.start_date <= r.t AND (v.end_date IS NULL OR v.end_date > r.t)
  LEFT JOIN b ON b.t = r.t AND b.employee_id = v.employee_id),
c AS (SELECT *, (name, email_address, total_salary, department_name, job_level, performance_status) AS now,
        lag((name, email_address, total_salary, department_name, job_level, performance_status)) OVER (PARTITION BY id ORDER BY t) AS was,
        row_number() OVER (PARTITION BY id ORDER BY t) AS place FROM rep)
SELECT CAST(t AS DATE) AS snapshot_date, CASE WHEN place = 1 THEN 'INSERT' ELSE 'UPDATE' END AS change, id, name, email_address,
  total_salary, department_name, job_level, performance_status
FROM c WHERE place = 1 OR now IS DISTINCT FROM was
"""


WEEKLY_SQL = _weekly_sql()
