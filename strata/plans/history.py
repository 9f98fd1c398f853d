"""Read-side jobs over the type-2 employee history (employee_silver)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rules import job_level, tenure_months
from strata.functions.text import changed_columns, fold_text
from strata.functions.time import micros_between, ntz
from strata.operators.relational import presentation_order, top_per_key
from strata.operators.scd2 import current_versions, in_effect, version_order, versions_as_of
from strata.schemas import TRACKED_COLUMNS
from strata.sources.tables import read_table

KEY = "employee_id"

# Point in time for the historical record view.
AS_OF_INSTANT = dt.datetime(2024, 7, 1)
# The two instants compared by the change report.
COMPARE_FROM = dt.datetime(2024, 1, 1)
COMPARE_TO = dt.datetime(2025, 1, 1)
# Weekly headcount grid: first instant, number of instants, spacing in days.
WEEKS_FROM = dt.datetime(2023, 1, 2)
WEEK_COUNT = 105
WEEK_DAYS = 7
# Date at which tenure is measured.
TENURE_AS_OF = dt.date(2025, 6, 15)
# Rank error allowed to the approximate quantiles, as a share of the group size.
QUANTILE_RELATIVE_ERROR = 0.001


def silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employee_silver")


def employee_current(spark: SparkSession, root: str) -> DataFrame:
    """One current version per employee, the view the report reads, in employee order."""
    return presentation_order(current_versions(silver(spark, root)), KEY)


def employee_as_of(spark: SparkSession, root: str, at: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Each employee's record as it stood at ``at``."""
    return versions_as_of(silver(spark, root), at)


def history_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose versions break the type-2 rules, with every broken rule named.

    Flags are partial aggregates per id; the overlap test needs the versions of an id in start
    order (a running maximum of end dates); the gap test is an anti join on (id, instant).
    """
    h = silver(spark, root).where(F.col(KEY).isNotNull())
    never = ntz(dt.datetime(9999, 12, 31))
    end_or_never = F.coalesce(F.col("end_date"), never)
    nonempty = h.where(end_or_never > F.col("start_date"))
    w = Window.partitionBy(KEY).orderBy("start_date", end_or_never).rowsBetween(Window.unboundedPreceding, -1)
    overlap_ids = (nonempty.withColumn("_prev_end", F.max(end_or_never).over(w))
                   .where(F.col("start_date") < F.col("_prev_end")).select(KEY).distinct()
                   .withColumn("overlap", F.lit(True)))
    starts = h.select(KEY, F.col("start_date").alias("end_date")).distinct()
    gap_ids = (h.where(F.col("end_date").isNotNull()).join(starts, on=[KEY, "end_date"], how="left_anti")
               .select(KEY).distinct().withColumn("gap", F.lit(True)))
    flags = h.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_versions"),
        F.max(F.col("is_active") & F.col("end_date").isNotNull()).alias("closed_but_active"),
        F.max(~F.col("is_active") & F.col("end_date").isNull()).alias("open_but_inactive"),
        F.max(F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False))).alias("end_before_start"),
    )
    joined = flags.join(overlap_ids, KEY, "left").join(gap_ids, KEY, "left")
    checks = {
        "closed_but_active": F.col("closed_but_active"),
        "end_before_start": F.col("end_before_start"),
        "gap": F.coalesce(F.col("gap"), F.lit(False)),
        "open_but_inactive": F.col("open_but_inactive"),
        "overlap": F.coalesce(F.col("overlap"), F.lit(False)),
        "several_active": F.col("active_versions") > 1,
    }
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]),
                        lambda x: x.isNotNull())
    return (joined.select(KEY, "versions", "active_versions", problems.alias("problems"))
            .where(F.size("problems") > 0))


def version_change_log(spark: SparkSession, root: str) -> DataFrame:
    """For every version after an employee's first: which tracked attributes changed and the
    salary before and after."""
    h = silver(spark, root).where(F.col(KEY).isNotNull())
    rest = [c for c in h.columns if c not in (KEY, "start_date")]
    w = Window.partitionBy(KEY).orderBy(F.col("start_date").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest])
    prev = {c: F.lag(c).over(w) for c in ("start_date",) + TRACKED_COLUMNS}
    with_prev = h.select(KEY, "start_date", *TRACKED_COLUMNS, F.struct(*[v.alias(c) for c, v in prev.items()]).alias("p"),
                         F.row_number().over(w).alias("_pos"))
    changed = changed_columns([F.col(f"p.{c}") for c in TRACKED_COLUMNS], [F.col(c) for c in TRACKED_COLUMNS],
                              TRACKED_COLUMNS)
    return with_prev.where(F.col("_pos") > 1).select(
        KEY, "start_date", F.col("p.start_date").alias("previous_start_date"), changed.alias("changed"),
        F.col("p.salary").alias("previous_salary"), "salary")


def history_changes_between(spark: SparkSession, root: str, t1: dt.datetime = COMPARE_FROM,
                            t2: dt.datetime = COMPARE_TO) -> DataFrame:
    """Hires, departures and salary or department changes between two instants."""
    h = silver(spark, root)
    before = versions_as_of(h, t1).select(KEY, F.col("salary").alias("salary_before"),
                                          F.col("department").alias("department_before"), F.lit(True).alias("_b"))
    after = versions_as_of(h, t2).select(KEY, F.col("salary").alias("salary_after"),
                                         F.col("department").alias("department_after"), F.lit(True).alias("_a"))
    both = before.join(after, KEY, "full")
    in_b, in_a = F.col("_b").isNotNull(), F.col("_a").isNotNull()
    differs = ~F.col("salary_before").eqNullSafe(F.col("salary_after")) | \
        ~F.col("department_before").eqNullSafe(F.col("department_after"))
    status = (F.when(in_a & ~in_b, F.lit("new")).when(in_b & ~in_a, F.lit("gone"))
              .when(differs, F.lit("changed")))
    return both.select(KEY, status.alias("status"), "salary_before", "salary_after", "department_before",
                       "department_after").where(F.col("status").isNotNull())


def _week_index(ts: Column, first: dt.datetime, step: int) -> Column:
    """Index of the first weekly instant at or after ``ts`` (ceiling), counted from ``first``."""
    return -F.floor(-micros_between(ntz(first), ts) / F.lit(step))


def week_spans(history: DataFrame, first: dt.datetime, weeks: int, step_days: int, columns: list[str]) -> DataFrame:
    """The weekly instants at which each version is in effect, from the ``a``-th to the ``b``-th;
    versions in effect at none are left out."""
    step, last = step_days * 86_400_000_000, weeks - 1
    a = F.greatest(_week_index(F.col("start_date"), first, step), F.lit(0)).cast("long")
    b = F.least(F.coalesce(_week_index(F.col("end_date"), first, step) - 1, F.lit(last)), F.lit(last)).cast("long")
    return history.select(*columns, a.alias("a"), b.alias("b")).where("a <= b")


def headcount_by_week(spark: SparkSession, root: str, first: dt.datetime = WEEKS_FROM, weeks: int = WEEK_COUNT,
                      step_days: int = WEEK_DAYS) -> DataFrame:
    """Employees and versions in effect at each weekly instant.

    Each version covers a contiguous run of week indexes, so counts come from a difference
    array: +1 where coverage starts, -1 after it ends, summed per week and accumulated over the
    (small) week grid. Versions are never expanded into one row per week. For the distinct
    employee count, an id's week runs are first merged so overlapping versions count once.
    """
    h = silver(spark, root)
    step = step_days * 86_400_000_000
    last_idx = weeks - 1
    start_idx = F.greatest(_week_index(F.col("start_date"), first, step), F.lit(0))
    end_idx = F.least(F.coalesce(_week_index(F.col("end_date"), first, step) - 1, F.lit(last_idx)), F.lit(last_idx))
    spans = h.select(KEY, start_idx.cast("long").alias("a"), end_idx.cast("long").alias("b")).where(F.col("a") <= F.col("b"))

    def deltas(df: DataFrame, measure: str) -> DataFrame:
        ups = df.select(F.col("a").alias("week"), F.lit(1).alias("d"))
        downs = df.select((F.col("b") + 1).alias("week"), F.lit(-1).alias("d"))
        return ups.unionByName(downs).groupBy("week").agg(F.sum("d").alias(measure))

    ordered = Window.partitionBy(KEY).orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    merged = (spans.where(F.col(KEY).isNotNull())
              .withColumn("_covered", F.max("b").over(ordered))
              .select(F.greatest(F.col("a"), F.coalesce(F.col("_covered") + 1, F.col("a"))).alias("a"), "b")
              .where(F.col("a") <= F.col("b")))
    grid = spark.range(0, weeks).toDF("week")
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    counts = (grid.join(deltas(spans, "dv"), "week", "left").join(deltas(merged, "dh"), "week", "left")
              .select("week", F.sum(F.coalesce("dv", F.lit(0))).over(running).alias("versions"),
                      F.sum(F.coalesce("dh", F.lit(0))).over(running).alias("headcount")))
    week_start = ntz(first) + F.make_dt_interval(days=F.col("week") * step_days)
    return counts.select(week_start.alias("week_start"), F.col("headcount").cast("bigint"),
                         F.col("versions").cast("bigint"))


def department_headcount_by_week(spark: SparkSession, root: str, first: dt.datetime = WEEKS_FROM,
                                 weeks: int = WEEK_COUNT, step_days: int = WEEK_DAYS) -> DataFrame:
    """Distinct employees per department (exact text of the version in effect, NULL one group)
    at each weekly instant; only weeks where the department has someone are listed.

    Same plan as :func:`headcount_by_week`, keyed by department: week runs are merged per
    (employee, department), turned into +1/-1 deltas per (department, week), accumulated per
    department over its delta weeks, and each accumulated count is expanded only over the weeks
    until that department's next change.
    """
    h = silver(spark, root).where(F.col(KEY).isNotNull())
    step = step_days * 86_400_000_000
    last_idx = weeks - 1
    start_idx = F.greatest(_week_index(F.col("start_date"), first, step), F.lit(0))
    end_idx = F.least(F.coalesce(_week_index(F.col("end_date"), first, step) - 1, F.lit(last_idx)), F.lit(last_idx))
    spans = h.select(KEY, "department", start_idx.cast("long").alias("a"), end_idx.cast("long").alias("b")) \
        .where(F.col("a") <= F.col("b"))
    ordered = Window.partitionBy(KEY, "department").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    merged = (spans.withColumn("_covered", F.max("b").over(ordered))
              .select("department", F.greatest(F.col("a"), F.coalesce(F.col("_covered") + 1, F.col("a"))).alias("a"), "b")
              .where(F.col("a") <= F.col("b")))
    ups = merged.select("department", F.col("a").alias("week"), F.lit(1).alias("d"))
    downs = merged.select("department", (F.col("b") + 1).alias("week"), F.lit(-1).alias("d"))
    deltas = ups.unionByName(downs).groupBy("department", "week").agg(F.sum("d").alias("d"))
    per_dept = Window.partitionBy("department").orderBy("week")
    running = deltas.select("department", "week",
                            F.sum("d").over(per_dept.rowsBetween(Window.unboundedPreceding, 0)).alias("headcount"),
                            F.lead("week", 1, weeks).over(per_dept).alias("next_week"))
    covered = running.where((F.col("headcount") > 0) & (F.col("week") <= last_idx)).select(
        "department", "headcount", F.explode(F.sequence("week", F.least(F.col("next_week"), F.lit(weeks)) - 1)).alias("w"))
    week_start = ntz(first) + F.make_dt_interval(days=F.col("w") * step_days)
    return covered.select(week_start.alias("week_start"), "department", F.col("headcount").cast("bigint"))


def bonus_to_salary_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per department and bonus year, the hand-entered bonuses of its employees against their salaries
    in effect at the year's end. An employee's largest amount of a year counts once; employees
    without an amount or a salary don't count. The ratio is NULL where the salaries add up to 0."""
    bonus = read_table(spark, root, "employee_bonus_bronze").where("bonus_year is not null and annual_bonus is not null") \
        .groupBy(KEY, "bonus_year").agg(F.max("annual_bonus").alias("amount"))
    year_end = F.try_make_timestamp_ntz((F.col("bonus_year") + 1).try_cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    paid = in_effect(bonus.join(silver(spark, root), KEY), year_end)
    paid = top_per_key(paid, [KEY, "bonus_year"], version_order()).where(F.col("salary").isNotNull())
    totals = paid.groupBy("department", "bonus_year").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("amount").cast("decimal(20,2)").alias("bonus_total"),
        F.sum("salary").cast("decimal(20,2)").alias("salary_total"))
    return totals.withColumn("ratio", F.try_divide(F.col("bonus_total").cast("double"), F.col("salary_total").cast("double"))) \
        .withColumn("bonus_year", F.col("bonus_year").cast("bigint"))


def salary_growth(spark: SparkSession, root: str) -> DataFrame:
    """Salary growth from each employee's first to latest version (ties: the greater salary)."""
    h = silver(spark, root).where(F.col(KEY).isNotNull() & F.col("salary").isNotNull())
    per_id = h.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col("start_date"), (-F.col("salary")).alias("neg_salary"))).alias("first"),
        F.max(F.struct(F.col("start_date"), F.col("salary"))).alias("last"),
    )
    first_salary = (-F.col("first.neg_salary")).cast("decimal(10,2)")
    last_salary = F.col("last.salary")
    growth = (last_salary.cast("double") - first_salary.cast("double")) / first_salary.cast("double") * 100
    return (per_id.where((F.col("n") >= 2) & (first_salary > 0))
            .select(KEY, first_salary.alias("first_salary"), last_salary.alias("last_salary"), growth.alias("growth_pct")))


def approx_salary_quantiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Salary quartiles of current employees per department in one pass (Greenwald-Khanna
    sketches merged across partitions); each value is an actual salary of the group."""
    cur = current_versions(silver(spark, root)).where(F.col("salary").isNotNull())
    accuracy = int(round(1 / QUANTILE_RELATIVE_ERROR))
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    agg = cur.groupBy("department").agg(F.count(F.lit(1)).alias("employees"), q.alias("q"))
    return agg.select("department", "employees", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                                   for i, n in enumerate(["p25", "p50", "p75"])])


def duplicate_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current employees under different ids with the same folded name and hire date.

    An equi-join on (folded name, hire date); only people sharing both meet, so the work
    is proportional to the pairs reported.
    """
    cur = current_versions(silver(spark, root)).where(F.col(KEY).isNotNull())
    people = cur.select(KEY, fold_text(F.col("full_name"), collapse_spaces=True).alias("folded_name"), "hire_date") \
        .where(F.col("folded_name").isNotNull() & F.col("hire_date").isNotNull()).distinct()
    a = people.select(F.col(KEY).alias("id_a"), "folded_name", "hire_date")
    b = people.select(F.col(KEY).alias("id_b"), "folded_name", "hire_date")
    return a.join(b, ["folded_name", "hire_date"]).where(F.col("id_a") < F.col("id_b")) \
        .select("id_a", "id_b", "folded_name", "hire_date")


def tenure_job_level(spark: SparkSession, root: str, as_of: dt.date = TENURE_AS_OF) -> DataFrame:
    """Fractional tenure in months at ``as_of`` and the job level it implies, per current employee."""
    cur = current_versions(silver(spark, root)).where(F.col(KEY).isNotNull())
    m = tenure_months("hire_date", F.lit(as_of))
    return cur.select(KEY, "hire_date", m.alias("tenure_months"), job_level(m).alias("job_level"))


# Reference SQL (DuckDB dialect) stating what the history jobs return.
CURRENT_SQL = """
SELECT employee_id, full_name, email, department, hire_date, salary, annual_bonus, start_date, end_date, is_active
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, full_name ASC NULLS LAST,
        email ASC NULLS LAST, department ASC NULLS LAST, hire_date ASC NULLS LAST, salary ASC NULLS LAST,
        annual_bonus ASC NULLS LAST, end_date ASC NULLS LAST) AS rn
      FROM employee_silver WHERE is_active) WHERE rn = 1
"""


def as_of_sql(at: str) -> str:
    return f"""
SELECT employee_id, full_name, email, department, hire_date, salary, annual_bonus, start_date, end_date
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, full_name ASC NULLS LAST,
        email ASC NULLS LAST, department ASC NULLS LAST, hire_date ASC NULLS LAST, salary ASC NULLS LAST,
        annual_bonus ASC NULLS LAST, end_date ASC NULLS LAST) AS rn
      FROM employee_silver
      WHERE employee_id IS NOT NULL AND start_date <= TIMESTAMP '{at}'
        AND (end_date IS NULL OR end_date > TIMESTAMP '{at}')) WHERE rn = 1
"""


EMPLOYEE_AS_OF_SQL = as_of_sql("2024-07-01 00:00:00")

HISTORY_INTEGRITY_SQL = """
WITH h AS (SELECT * FROM employee_silver WHERE employee_id IS NOT NULL),
f AS (
  SELECT employee_id, count(*) AS versions, count(*) FILTER (WHERE is_active) AS active_versions,
         bool_or(is_active AND end_date IS NOT NULL) AS closed_but_active,
         bool_or(NOT is_active AND end_date IS NULL) AS open_but_inactive,
         bool_or(coalesce(end_date < start_date, false)) AS end_before_start
  FROM h GROUP BY employee_id),
ne AS (SELECT row_number() OVER () AS rid, * FROM h
       WHERE coalesce(end_date, TIMESTAMP '9999-12-31') > start_date),
ov AS (SELECT DISTINCT a.employee_id FROM ne a JOIN ne b ON a.employee_id = b.employee_id AND a.rid < b.rid
       AND a.start_date < coalesce(b.end_date, TIMESTAMP '9999-12-31')
       AND b.start_date < coalesce(a.end_date, TIMESTAMP '9999-12-31')),
gp AS (SELECT DISTINCT employee_id FROM h x WHERE end_date IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM h y WHERE y.employee_id = x.employee_id AND y.start_date = x.end_date))
SELECT employee_id, versions, active_versions, problems FROM (
  SELECT f.employee_id, versions, active_versions,
    list_filter([CASE WHEN closed_but_active THEN 'closed_but_active' END,
                 CASE WHEN end_before_start THEN 'end_before_start' END,
                 CASE WHEN gp.employee_id IS NOT NULL THEN 'gap' END,
                 CASE WHEN open_but_inactive THEN 'open_but_inactive' END,
                 CASE WHEN ov.employee_id IS NOT NULL THEN 'overlap' END,
                 CASE WHEN active_versions > 1 THEN 'several_active' END], lambda x: x IS NOT NULL) AS problems
  FROM f LEFT JOIN ov USING (employee_id) LEFT JOIN gp USING (employee_id)) WHERE len(problems) > 0
"""

VERSION_CHANGE_LOG_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(start_date) OVER w AS p_start, lag(first_name) OVER w AS p_first, lag(last_name) OVER w AS p_last,
         lag(email) OVER w AS p_email, lag(department) OVER w AS p_dept, lag(hire_date) OVER w AS p_hire,
         lag(salary) OVER w AS p_salary
  FROM employee_silver WHERE employee_id IS NOT NULL
  WINDOW w AS (PARTITION BY employee_id ORDER BY start_date ASC NULLS LAST, first_name ASC NULLS LAST,
    last_name ASC NULLS LAST, full_name ASC NULLS LAST, email ASC NULLS LAST, department ASC NULLS LAST,
    hire_date ASC NULLS LAST, salary ASC NULLS LAST, annual_bonus ASC NULLS LAST, end_date ASC NULLS LAST,
    is_active ASC NULLS LAST))
SELECT employee_id, start_date, p_start AS previous_start_date,
  list_filter([CASE WHEN first_name IS DISTINCT FROM p_first THEN 'first_name' END,
               CASE WHEN last_name IS DISTINCT FROM p_last THEN 'last_name' END,
               CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
               CASE WHEN department IS DISTINCT FROM p_dept THEN 'department' END,
               CASE WHEN hire_date IS DISTINCT FROM p_hire THEN 'hire_date' END,
               CASE WHEN salary IS DISTINCT FROM p_salary THEN 'salary' END], lambda x: x IS NOT NULL) AS changed,
  p_salary AS previous_salary, salary
FROM o WHERE pos > 1
"""

HISTORY_CHANGES_BETWEEN_SQL = f"""
WITH b AS ({as_of_sql("2024-01-01 00:00:00")}), a AS ({as_of_sql("2025-01-01 00:00:00")})
SELECT * FROM (
  SELECT coalesce(b.employee_id, a.employee_id) AS employee_id,
    CASE WHEN b.employee_id IS NULL THEN 'new' WHEN a.employee_id IS NULL THEN 'gone'
         WHEN b.salary IS DISTINCT FROM a.salary OR b.department IS DISTINCT FROM a.department THEN 'changed' END AS status,
    b.salary AS salary_before, a.salary AS salary_after, b.department AS department_before, a.department AS department_after
  FROM b FULL JOIN a ON b.employee_id = a.employee_id) WHERE status IS NOT NULL
"""

HEADCOUNT_BY_WEEK_SQL = """
WITH w AS (SELECT TIMESTAMP '2023-01-02 00:00:00' + INTERVAL (7 * i) DAY AS week_start FROM range(105) t(i))
SELECT w.week_start, count(DISTINCT s.employee_id) AS headcount, count(s.start_date) AS versions
FROM w LEFT JOIN employee_silver s ON s.start_date <= w.week_start AND (s.end_date IS NULL OR s.end_date > w.week_start)
GROUP BY w.week_start
"""

DEPARTMENT_HEADCOUNT_SQL = """
WITH w AS (SELECT TIMESTAMP '2023-01-02 00:00:00' + INTERVAL (7 * i) DAY AS week_start FROM range(105) t(i))
SELECT w.week_start, s.department, count(DISTINCT s.employee_id) AS headcount
FROM w JOIN employee_silver s ON s.start_date <= w.week_start AND (s.end_date IS NULL OR s.end_date > w.week_start)
WHERE s.employee_id IS NOT NULL
GROUP BY w.week_start, s.department
"""

BONUS_TO_SALARY_SQL = """
WITH b AS (SELECT employee_id, bonus_year, max(annual_bonus) AS amount FROM employee_bonus_bronze
           WHERE bonus_year IS NOT NULL AND annual_bonus IS NOT NULL GROUP BY ALL),
v AS (SELECT b.bonus_year, b.amount, s.*, row_number() OVER (PARTITION BY b.employee_id, b.bonus_year
        ORDER BY start_date DESC, full_name ASC NULLS LAST, email ASC NULLS LAST, department ASC NULLS LAST,
        hire_date ASC NULLS LAST, salary ASC NULLS LAST, annual_bonus ASC NULLS LAST, end_date ASC NULLS LAST) AS rn
      FROM b JOIN employee_silver s ON s.employee_id = b.employee_id
       AND s.start_date <= make_timestamp(b.bonus_year + 1, 1, 1, 0, 0, 0)
       AND (s.end_date IS NULL OR s.end_date > make_timestamp(b.bonus_year + 1, 1, 1, 0, 0, 0)))
SELECT department, CAST(bonus_year AS BIGINT) AS bonus_year, count(*) AS employees,
       CAST(sum(amount) AS DECIMAL(20,2)) AS bonus_total, CAST(sum(salary) AS DECIMAL(20,2)) AS salary_total,
       CAST(sum(amount) AS DOUBLE) / nullif(CAST(sum(salary) AS DOUBLE), 0) AS ratio
FROM v WHERE rn = 1 AND salary IS NOT NULL GROUP BY department, bonus_year
"""

SALARY_GROWTH_SQL = """
WITH h AS (SELECT * FROM employee_silver WHERE employee_id IS NOT NULL AND salary IS NOT NULL),
f AS (SELECT employee_id, count(*) AS n,
        arg_min(salary, (start_date, -salary)) AS first_salary, arg_max(salary, (start_date, salary)) AS last_salary
      FROM h GROUP BY employee_id)
SELECT employee_id, first_salary, last_salary,
       (CAST(last_salary AS DOUBLE) - CAST(first_salary AS DOUBLE)) / CAST(first_salary AS DOUBLE) * 100 AS growth_pct
FROM f WHERE n >= 2 AND first_salary > 0
"""

DUPLICATE_PERSON_SQL = f"""
WITH c AS (SELECT DISTINCT employee_id, regexp_replace(lower(trim(full_name, ' ')), ' +', ' ', 'g') AS folded_name, hire_date
           FROM ({CURRENT_SQL}) WHERE employee_id IS NOT NULL AND full_name IS NOT NULL AND hire_date IS NOT NULL)
SELECT a.employee_id AS id_a, b.employee_id AS id_b, a.folded_name, a.hire_date
FROM c a JOIN c b ON a.folded_name = b.folded_name AND a.hire_date = b.hire_date AND a.employee_id < b.employee_id
"""

MONTHS_SQL = """(date_diff('month', {h}, {d}) + CASE WHEN day({d}) = day({h}) OR ({d} = last_day({d}) AND {h} = last_day({h}))
  THEN 0 ELSE (day({d}) - day({h})) / 31.0 END)"""

TENURE_JOB_LEVEL_SQL = f"""
WITH c AS (SELECT employee_id, hire_date, round({MONTHS_SQL.format(h='hire_date', d="DATE '2025-06-15'")}, 8) AS m
           FROM ({CURRENT_SQL}) WHERE employee_id IS NOT NULL)
SELECT employee_id, hire_date, CAST(m AS DOUBLE) AS tenure_months,
       CASE WHEN m > 72 THEN 'Senior Consulant' WHEN m > 48 THEN 'Consultant' ELSE 'Analyst' END AS job_level
FROM c
"""
