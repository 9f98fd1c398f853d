"""Hand-entered yearly bonuses: one row per employee, cleaned scores, deletes and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import performance_status, round_score, whole_units
from strata.operators.relational import delete_keys, presentation_order, top_per_key
from strata.schemas import EMPLOYEE_BONUS_BRONZE
from strata.session import work_dir
from strata.sources.tables import append_rows, read_table, write_parquet

BONUS_COLUMNS = ["employee_id", "bonus_year", "annual_bonus", "performance_score"]

# Ids removed from the bonus table by the clean-up job: every multiple of 7 in this range.
DELETE_RANGE = (10_000_000, 10_100_000, 7)


def dedup_bonuses(bonus_bronze: DataFrame) -> DataFrame:
    """One bonus row per employee id (NULL ids one group): the latest year, then the largest
    amount, then the largest score, NULLs ranking last. Rows still tied are equal in all four
    kept columns, so the choice is deterministic."""
    order = [F.col("bonus_year").desc_nulls_last(), F.col("annual_bonus").desc_nulls_last(),
             F.col("performance_score").desc_nulls_last()]
    return top_per_key(bonus_bronze, ["employee_id"], order).select(*BONUS_COLUMNS)


def clean_bonuses(deduped: DataFrame) -> DataFrame:
    """Silver bonus rows: amounts in whole units with missing as 0, scores in whole points."""
    return deduped.select("employee_id", "bonus_year", whole_units("annual_bonus").alias("annual_bonus"),
                          round_score("performance_score").alias("performance_score"))


def bonus_silver_rows(bonus_bronze: DataFrame) -> DataFrame:
    return clean_bonuses(dedup_bonuses(bonus_bronze))


def bonus_bronze_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One hand-entered bonus row per employee, in employee order."""
    return presentation_order(dedup_bonuses(read_table(spark, root, "employee_bonus_bronze")), "employee_id")


def bonus_silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the silver bonus table from the raw bonuses and return it as written."""
    rows = bonus_silver_rows(read_table(spark, root, "employee_bonus_bronze"))
    return write_parquet(rows, f"{work_dir(spark, 'employee_bonus_silver')}/employee_bonus_silver")


def bonus_year_append(spark: SparkSession, root: str) -> DataFrame:
    """Add the latest year's hand-entered bonuses to a stored table of all earlier ones (and of those
    without a year), and return that table as written."""
    bonus = read_table(spark, root, "employee_bonus_bronze").select(*EMPLOYEE_BONUS_BRONZE.names)
    latest = F.coalesce(F.col("bonus_year") == F.lit(bonus.agg(F.max("bonus_year")).first()[0]), F.lit(False))
    path = f"{work_dir(spark, 'employee_bonus_years')}/employee_bonus_bronze"
    append_rows(bonus.where(~latest), EMPLOYEE_BONUS_BRONZE, path)
    return append_rows(bonus.where(latest), EMPLOYEE_BONUS_BRONZE, path)


def ids_in_range(spark: SparkSession, start: int, end: int, step: int) -> tuple[DataFrame, int]:
    """Every multiple of ``step`` in [start, end] as a one-column DataFrame, with its size."""
    first = -(-start // step) * step
    count = max(0, (end - first) // step + 1)
    return spark.range(first, end + 1, step).toDF("employee_id"), count


def bonus_delete_ids(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the raw bonus table without the rows of the listed ids; NULL ids stay."""
    ids, _ = ids_in_range(spark, *DELETE_RANGE)
    bonus = read_table(spark, root, "employee_bonus_bronze")
    kept = delete_keys(bonus, "employee_id", ids).select(*bonus.columns)
    return write_parquet(kept, f"{work_dir(spark, 'employee_bonus_bronze')}/employee_bonus_bronze")


def bonus_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Employees with two or more bonus rows: how many rows, years, distinct amounts and
    scores, and how many rows are exact copies of another."""
    bonus = read_table(spark, root, "employee_bonus_bronze").where(F.col("employee_id").isNotNull())
    distinct_rows = bonus.groupBy(*bonus.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct_rows.groupBy("employee_id").agg(
        F.sum("n").alias("rows"),
        F.countDistinct("bonus_year").alias("years"),
        F.countDistinct("annual_bonus").alias("distinct_amounts"),
        F.countDistinct("performance_score").alias("distinct_scores"),
        (F.sum("n") - F.count(F.lit(1))).alias("exact_copies"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        "employee_id", F.col("rows").cast("bigint"), "years", "distinct_amounts", "distinct_scores",
        F.col("exact_copies").cast("bigint"))


def performance_band_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Bonus rows and employees per bonus year and the report's performance band."""
    bonus = read_table(spark, root, "employee_bonus_bronze")
    banded = bonus.select("bonus_year", "employee_id", performance_status(round_score("performance_score")).alias("band"))
    return banded.groupBy("bonus_year", "band").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.countDistinct("employee_id").alias("employees"))


# Reference SQL (DuckDB dialect) stating what the bonus jobs return.
BONUS_DEDUP_SQL = """
SELECT employee_id, bonus_year, annual_bonus, performance_score FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY bonus_year DESC NULLS LAST,
         annual_bonus DESC NULLS LAST, performance_score DESC NULLS LAST) AS rn
  FROM employee_bonus_bronze) WHERE rn = 1
"""

BONUS_SILVER_SQL = f"""
SELECT employee_id, bonus_year, CAST(coalesce(round(annual_bonus, 0), 0) AS DECIMAL(10,2)) AS annual_bonus,
       CAST(round(performance_score, 0) AS DECIMAL(3,1)) AS performance_score
FROM ({BONUS_DEDUP_SQL})
"""

BONUS_YEAR_APPEND_SQL = """
SELECT employee_id, bonus_year, annual_bonus, performance_score, load_time FROM employee_bonus_bronze
"""

BONUS_DELETE_IDS_SQL = """
SELECT * FROM employee_bonus_bronze
WHERE employee_id IS NULL OR NOT (employee_id BETWEEN 10000000 AND 10100000 AND employee_id % 7 = 0)
"""

BONUS_CONFLICTS_SQL = """
WITH g AS (SELECT employee_id, bonus_year, annual_bonus, performance_score, load_time, count(*) AS n
           FROM employee_bonus_bronze WHERE employee_id IS NOT NULL GROUP BY ALL)
SELECT employee_id, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT bonus_year) AS years,
       count(DISTINCT annual_bonus) AS distinct_amounts, count(DISTINCT performance_score) AS distinct_scores,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_copies
FROM g GROUP BY employee_id HAVING sum(n) >= 2
"""

PERFORMANCE_BAND_BY_YEAR_SQL = """
SELECT bonus_year,
       CASE WHEN round(performance_score, 0) >= 5 THEN 'High Performer'
            WHEN round(performance_score, 0) > 3 THEN 'Average Performer' ELSE 'Low Performer' END AS band,
       count(*) AS rows, count(DISTINCT employee_id) AS employees
FROM employee_bonus_bronze GROUP BY ALL
"""
