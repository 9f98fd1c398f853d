"""Audits and views over the raw employee layer (employee_bronze).

The raw layer is the largest table and is skewed: the open-position placeholder id and
frequently re-sent employees carry many rows. Aggregations here are hash aggregates with a
map-side partial step, so a hot id is combined before the shuffle, or group by more than the id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rules import full_name, normalize_department
from strata.functions.text import fold_text, title_case, valid_email
from strata.functions.time import micros_between
from strata.operators.relational import parts_for, top_per_key
from strata.operators.timeline import long_keys
from strata.schemas import EMPLOYEE_BRONZE, PLACEHOLDER_ID, SUM_OF_MONEY, names
from strata.session import work_dir
from strata.sources.tables import read_table, write_parquet

KEY = "employee_id"
BRONZE_COLUMNS = names(EMPLOYEE_BRONZE)

# Date after which a hire date counts as in the future, for record validation.
VALIDATION_AS_OF = dt.date(2025, 6, 15)
# Longest accepted values, in characters: names and email, and department.
MAX_NAME_CHARS = 255
MAX_DEPARTMENT_CHARS = 100
# Number of most re-sent ids reported.
TOP_RESENT = 20
# Ids with more raw rows are spread over the tasks: a small part of what one task groups.
MANY_ROWS = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Export stamp inside a file name: yyyyMMdd_HHmmss.
FILE_STAMP = r"(\d{8}_\d{6})"
# Lag beyond which a file counts as delivered late, in days.
LATE_AFTER_DAYS = 1


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employee_bronze")


def bronze_insert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row as a plain-insert change (``INSERT``, not an update), nothing altered."""
    return insert_feed(bronze(spark, root))


def insert_feed(rows: DataFrame) -> DataFrame:
    """Tag appended raw rows as plain inserts of a change feed."""
    return rows.select(*BRONZE_COLUMNS, F.lit("INSERT").alias("_action"), F.lit(False).alias("_is_update"))


def department_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw department spelling with its report label and a trimmed upper-case fold."""
    per = bronze(spark, root).groupBy("department").agg(F.count(F.lit(1)).alias("records"),
                                                        F.countDistinct(KEY).alias("employees"))
    return per.select("department", normalize_department("department").alias("normalized"),
                      F.upper(F.trim("department")).alias("folded"), "records", "employees")


def employee_name_title_case(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw (first, last) name pair with its report title-case full name."""
    pairs = bronze(spark, root).where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()) \
        .select("first_name", "last_name").distinct()
    fn = full_name("first_name", "last_name")
    return pairs.select("first_name", "last_name", fn.alias("full_name"), title_case(fn).alias("name"))


def email_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Folded email addresses carried by two or more distinct employee ids."""
    rows = bronze(spark, root).where(F.col("email").isNotNull())
    per = rows.groupBy(fold_text(F.col("email")).alias("email_key")).agg(
        F.countDistinct(KEY).alias("employees"), F.count(F.lit(1)).alias("records"))
    return per.where(F.col("employees") >= 2)


def record_problems(as_of: dt.date = VALIDATION_AS_OF) -> F.Column:
    """Names of the data rules a raw record breaks, in a fixed order."""
    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    too_long = (F.coalesce(F.length("first_name") > MAX_NAME_CHARS, F.lit(False))
                | F.coalesce(F.length("last_name") > MAX_NAME_CHARS, F.lit(False))
                | F.coalesce(F.length("email") > MAX_NAME_CHARS, F.lit(False))
                | F.coalesce(F.length("department") > MAX_DEPARTMENT_CHARS, F.lit(False)))
    rules = [
        ("missing_id", F.col(KEY).isNull()),
        ("placeholder_id", F.coalesce(F.col(KEY) == PLACEHOLDER_ID, F.lit(False))),
        ("missing_name", blank("first_name") | blank("last_name")),
        ("bad_email", F.col("email").isNull() | ~F.coalesce(valid_email(F.col("email")), F.lit(False))),
        ("missing_hire_date", F.col("hire_date").isNull()),
        ("future_hire_date", F.coalesce(F.col("hire_date") > F.lit(as_of), F.lit(False))),
        ("missing_salary", F.col("salary").isNull()),
        ("nonpositive_salary", F.coalesce(F.col("salary") <= 0, F.lit(False))),
        ("too_long", too_long),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def bronze_record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw records breaking at least one data rule, each with the list of broken rules."""
    return bronze(spark, root).select(*BRONZE_COLUMNS, record_problems().alias("problems")) \
        .where(F.size("problems") > 0)


def employee_load_lineage(spark: SparkSession, root: str, many_rows: int = MANY_ROWS) -> DataFrame:
    """Per employee: raw records, distinct source files, first and last load, distinct salaries.

    An employee's rows are brought together once; there the rank of the last file, and of the last salary, tells how
    many there are. Only the few ids with very many rows are counted apart: their rows are combined per (employee,
    file, salary), and since few share all three, they are spread over the tasks before they are combined.
    """
    raw = bronze(spark, root)
    known, parts = raw.where(F.col(KEY).isNotNull()), parts_for(raw)
    # Written, since both counts need the ids, and so that Spark knows their real size when it chooses the joins.
    hot = write_parquet(long_keys(known, KEY, many_rows), f"{work_dir(spark, 'lineage')}/hot-ids")

    def place(column: str) -> F.Column:
        rank = F.dense_rank().over(Window.partitionBy(KEY).orderBy(F.col(column).asc_nulls_last()))
        return F.when(F.col(column).isNotNull(), rank).otherwise(0).cast("long")

    together = known.join(hot, KEY, "left_anti").select(KEY, "source_file", "salary", "load_time").repartition(parts, KEY)
    ranked = together.select(KEY, "load_time", place("source_file").alias("file"), place("salary").alias("pay"))
    usual = ranked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("records"), F.max("file").alias("files"), F.min("load_time").alias("first_load_time"),
        F.max("load_time").alias("last_load_time"), F.max("pay").alias("distinct_salaries"))

    spread = known.join(hot, KEY, "left_semi").repartition(parts, KEY, "source_file", "salary")
    combined = spread.groupBy(KEY, "source_file", "salary").agg(
        F.count(F.lit(1)).alias("n"), F.min("load_time").alias("lo"), F.max("load_time").alias("hi"))
    return usual.unionByName(combined.groupBy(KEY).agg(
        F.sum("n").alias("records"), F.countDistinct("source_file").alias("files"),
        F.min("lo").alias("first_load_time"), F.max("hi").alias("last_load_time"),
        F.countDistinct("salary").alias("distinct_salaries")))


def bronze_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records occurring more than once (all nine columns equal, NULL equal to NULL)."""
    return bronze(spark, root).groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)


def top_resent_employees(spark: SparkSession, root: str, top: int = TOP_RESENT) -> DataFrame:
    """The ids with the most raw records, ranked 1..top (ties: smaller id first).

    Counting is a partial aggregate; the top-k is a per-partition take-ordered followed by a
    merge of ``top`` rows per partition, so no task sees more than its share of ids.
    """
    counts = bronze(spark, root).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("records"))
    best = counts.orderBy(F.col("records").desc(), F.col(KEY).asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col(KEY).asc()))
    return best.select(KEY, "records", rank.cast("int").alias("rank"))


def latest_first() -> list[F.Column]:
    """The order of an employee's raw records that puts the most recently exported one first."""
    return [F.col(c).desc_nulls_last() for c in ("load_time", "source_file", "salary", "hire_date", "department",
                                                 "email", "last_name", "first_name")]


def bronze_latest_per_employee(spark: SparkSession, root: str) -> DataFrame:
    """The most recently exported raw record of each employee id."""
    return top_per_key(bronze(spark, root).where(F.col(KEY).isNotNull()), [KEY], latest_first())


def approx_distinct_employees_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct employees (HyperLogLog++) per load day."""
    return bronze(spark, root).groupBy(F.to_date("load_time").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(KEY, DISTINCT_RSD).alias("distinct_employees"))


def stamp_time(stamp: F.Column) -> F.Column:
    """The wall-clock time of a ``yyyyMMdd_HHmmss`` stamp; NULL if it names no real instant."""
    def part(start: int, length: int) -> F.Column:
        return F.substring(stamp, start, length).cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2))


def late_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Source files whose records were stamped more than a day before the export time in the
    file name."""
    per_file = bronze(spark, root).where(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.min("load_time").alias("earliest_load_time"), F.count(F.lit(1)).alias("rows"))
    # The stamp depends on the file name only, so it is read once per file, after grouping.
    base = F.regexp_extract(F.col("source_file"), r"([^/]*)$", 1)
    stamp = F.regexp_extract(base, FILE_STAMP, 1)
    named = per_file.where(stamp != "").withColumn("name_time", stamp_time(stamp))
    micros = micros_between(F.col("earliest_load_time"), F.col("name_time"))
    lag = micros / F.lit(86_400_000_000.0)
    return named.where(F.col("earliest_load_time").isNotNull() & F.col("name_time").isNotNull()) \
        .select("source_file", "name_time", "earliest_load_time", "rows", lag.alias("lag_days")) \
        .where(F.col("lag_days") > LATE_AFTER_DAYS)


def open_positions_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Open positions (placeholder id) per department: rows, files, salary budget, latest load."""
    return bronze(spark, root).where(F.col(KEY) == PLACEHOLDER_ID).groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files"),
        F.sum("salary").cast(SUM_OF_MONEY).alias("budget_total"), F.max("load_time").alias("latest_load_time"))


# Reference SQL (DuckDB dialect) stating what the raw-layer jobs return.
BRONZE_INSERT_FEED_SQL = "SELECT *, 'INSERT' AS _action, false AS _is_update FROM employee_bronze"

DEPARTMENT_SPELLING_SQL = """
SELECT department,
  CASE WHEN department IN ('HR', 'Hr', 'hr', 'hR') THEN 'Human Resource'
       WHEN department = 'IT' THEN 'Information Technology' ELSE department END AS normalized,
  upper(trim(department, ' ')) AS folded, count(*) AS records, count(DISTINCT employee_id) AS employees
FROM employee_bronze GROUP BY department
"""

NAME_TITLE_CASE_SQL = """
SELECT first_name, last_name, first_name || ' ' || last_name AS full_name,
  array_to_string(list_transform(regexp_extract_all(lower(first_name || ' ' || last_name),
    '[\\p{L}\\p{N}'']+|[^\\p{L}\\p{N}'']'), lambda w: upper(w[1]) || w[2:]), '') AS name
FROM (SELECT DISTINCT first_name, last_name FROM employee_bronze WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
"""

EMAIL_COLLISIONS_SQL = """
SELECT lower(trim(email, ' ')) AS email_key, count(DISTINCT employee_id) AS employees, count(*) AS records
FROM employee_bronze WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT employee_id) >= 2
"""

RECORD_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN employee_id IS NULL THEN 'missing_id' END,
    CASE WHEN employee_id = 9999999 THEN 'placeholder_id' END,
    CASE WHEN first_name IS NULL OR trim(first_name, ' ') = '' OR last_name IS NULL OR trim(last_name, ' ') = '' THEN 'missing_name' END,
    CASE WHEN email IS NULL OR NOT (length(trim(email, ' ')) - length(replace(trim(email, ' '), '@', '')) = 1
         AND strpos(trim(email, ' '), '@') > 1
         AND regexp_matches(split_part(trim(email, ' '), '@', 2), '(?s).\\..')) THEN 'bad_email' END,
    CASE WHEN hire_date IS NULL THEN 'missing_hire_date' END,
    CASE WHEN hire_date > DATE '2025-06-15' THEN 'future_hire_date' END,
    CASE WHEN salary IS NULL THEN 'missing_salary' END,
    CASE WHEN salary <= 0 THEN 'nonpositive_salary' END,
    CASE WHEN length(first_name) > 255 OR length(last_name) > 255 OR length(email) > 255
         OR length(department) > 100 THEN 'too_long' END], lambda x: x IS NOT NULL) AS problems
  FROM employee_bronze) WHERE len(problems) > 0
"""

LOAD_LINEAGE_SQL = """
SELECT employee_id, count(*) AS records, count(DISTINCT source_file) AS files, min(load_time) AS first_load_time,
  max(load_time) AS last_load_time, count(DISTINCT salary) AS distinct_salaries
FROM employee_bronze WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

DUPLICATE_RECORDS_SQL = """
SELECT *, count(*) AS copies FROM employee_bronze GROUP BY ALL HAVING count(*) >= 2
"""

TOP_RESENT_SQL = """
SELECT employee_id, records, CAST(row_number() OVER (ORDER BY records DESC, employee_id) AS INTEGER) AS rank
FROM (SELECT employee_id, count(*) AS records FROM employee_bronze WHERE employee_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""

LATEST_PER_EMPLOYEE_SQL = """
SELECT employee_id, first_name, last_name, email, department, hire_date, salary, load_time, source_file
FROM employee_bronze WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY load_time DESC NULLS LAST, source_file DESC NULLS LAST,
  salary DESC NULLS LAST, hire_date DESC NULLS LAST, department DESC NULLS LAST, email DESC NULLS LAST,
  last_name DESC NULLS LAST, first_name DESC NULLS LAST) = 1
"""

LATE_BRONZE_FILES_SQL = """
WITH f AS (
  SELECT source_file, try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\\d{8}_\\d{6})', 1),
           '%Y%m%d_%H%M%S') AS name_time, min(load_time) AS earliest_load_time, count(*) AS rows
  FROM employee_bronze WHERE source_file IS NOT NULL
    AND regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\\d{8}_\\d{6})', 1) <> ''
  GROUP BY 1, 2)
SELECT source_file, name_time, earliest_load_time, rows,
  (epoch_us(name_time) - epoch_us(earliest_load_time)) / 86400000000.0 AS lag_days
FROM f WHERE earliest_load_time IS NOT NULL AND name_time IS NOT NULL
  AND (epoch_us(name_time) - epoch_us(earliest_load_time)) / 86400000000.0 > 1
"""

OPEN_POSITIONS_SQL = """
SELECT department, count(*) AS rows, count(DISTINCT source_file) AS files,
  CAST(sum(salary) AS DECIMAL(20,2)) AS budget_total, max(load_time) AS latest_load_time
FROM employee_bronze WHERE employee_id = 9999999 GROUP BY department
"""
