"""Weekly full HR extracts (employee_snapshots): change feeds, history and state from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import full_name
from strata.functions.text import changed_columns
from strata.operators.cdc import require_unique_keys, snapshot_diff
from strata.operators.merge import upsert
from strata.operators.scd2 import current_versions
from strata.plans.replay import HistoryMaintainer, StagedFeed, replay_cte
from strata.schemas import EMPLOYEE_SILVER, EMPLOYEE_SNAPSHOTS, TRACKED_COLUMNS
from strata.session import work_dir
from strata.sources.feed import ChangeFeed
from strata.sources.store import TableVersions
from strata.sources.tables import read_table, write_parquet

KEY = "employee_id"
DATE = "snapshot_date"
FEED_COLUMNS = [DATE, KEY, *TRACKED_COLUMNS, "_action", "_is_update"]
SNAPSHOT_FEED_SCHEMA = T.StructType([T.StructField(DATE, T.DateType())] + EMPLOYEE_SNAPSHOTS.fields[1:]
                                    + [T.StructField("_action", T.StringType()),
                                       T.StructField("_is_update", T.BooleanType())])


def extracts(spark: SparkSession, root: str) -> DataFrame:
    """The weekly extracts, failing the job if an extract has a NULL or repeated id. The checked rows are
    written, so that the steps of a job don't repeat the check."""
    checked = require_unique_keys(read_table(spark, root, "employee_snapshots"), [DATE, KEY], "employee_snapshots")
    return write_parquet(checked, f"{work_dir(spark, 'extracts')}/employee_snapshots")


def extract_dates(snaps: DataFrame) -> DataFrame:
    """Each extract date with the previous one and its position (1 for the earliest).

    One row per extract date; joins against it are left to adaptive execution, which
    broadcasts it once its real size is known.
    """
    order = Window.orderBy(DATE)
    return snaps.select(DATE).distinct().select(
        DATE, F.lag(DATE).over(order).alias("prev_date"), F.row_number().over(order).alias("position"))


def paired_extracts(snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of each extract after the earliest (``after``) and the previous extract's rows
    relabelled with that later date (``before``), ready to be joined on (date, id)."""
    dates = extract_dates(snaps).where(F.col("prev_date").isNotNull())
    after = snaps.join(dates.select(DATE), DATE, "left_semi")
    before = snaps.join(dates.select(F.col("prev_date").alias(DATE), F.col(DATE).alias("_next")), DATE) \
        .select(F.col("_next").alias(DATE), *[c for c in snaps.columns if c != DATE])
    return before, after


def extract_changes(snaps: DataFrame) -> DataFrame:
    """Change rows turning each extract into the next, labelled with the later date."""
    before, after = paired_extracts(snaps)
    diff = snapshot_diff(before, after, [KEY], TRACKED_COLUMNS, carry=[DATE])
    return diff.select(*FEED_COLUMNS)


def snapshot_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the extract-to-extract changes, one numbered change set per extract date."""
    snaps = extracts(spark, root)
    changes = extract_changes(snaps)
    staged = f"{work_dir(spark, 'snapshot-feed')}/diff"
    changes.repartitionByRange(DATE, KEY).write.partitionBy(DATE).parquet(staged)
    feed = ChangeFeed(spark, f"{work_dir(spark, 'snapshot-feed')}/feed", SNAPSHOT_FEED_SCHEMA)
    later = [r[DATE] for r in extract_dates(snaps).where(F.col("prev_date").isNotNull()).orderBy(DATE).collect()]
    for seq, day in enumerate(later, start=1):
        rows = spark.read.schema(SNAPSHOT_FEED_SCHEMA).parquet(staged).where(F.col(DATE) == F.lit(day))
        feed.publish(seq, rows)
    return feed.read().select(*FEED_COLUMNS)


def snapshot_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Joiners, leavers, changed records, raises and headcount per extract vs the previous."""
    before, after = paired_extracts(extracts(spark, root))
    b = before.select(DATE, KEY, F.struct(*TRACKED_COLUMNS).alias("o"), F.lit(True).alias("_b"))
    a = after.select(DATE, KEY, F.struct(*TRACKED_COLUMNS).alias("n"), F.lit(True).alias("_a"))
    pairs = b.join(a, [DATE, KEY], "full")
    in_b, in_a = F.col("_b").isNotNull(), F.col("_a").isNotNull()
    both = in_b & in_a
    return pairs.groupBy(DATE).agg(
        F.count(F.when(in_a & ~in_b, 1)).alias("joiners"),
        F.count(F.when(in_b & ~in_a, 1)).alias("leavers"),
        F.count(F.when(both & ~F.col("o").eqNullSafe(F.col("n")), 1)).alias("changed"),
        F.count(F.when(both & (F.col("n.salary") > F.col("o.salary")), 1)).alias("raises"),
        F.count(F.when(in_a, 1)).alias("headcount"))


def rebuild_feed(snaps: DataFrame) -> DataFrame:
    """Change sets for rebuilding a history from extracts: the earliest extract as plain
    inserts (set 1), then each later extract's changes; run time = extract date, midnight."""
    dates = extract_dates(snaps)
    first = snaps.join(dates.where(F.col("position") == 1).select(DATE), DATE, "left_semi") \
        .select(DATE, KEY, *TRACKED_COLUMNS, F.lit("INSERT").alias("_action"), F.lit(False).alias("_is_update"))
    feed = first.unionByName(extract_changes(snaps)).join(dates.select(DATE, "position"), DATE)
    return feed.select(*[c for c in FEED_COLUMNS if c != DATE], F.col("position").cast("bigint").alias("change_seq"),
                       F.col(DATE).cast("timestamp_ntz").alias("committed_at"))


def snapshot_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """A type-2 history rebuilt from the extracts, written after each extract date."""
    out = work_dir(spark, "snapshot-history")
    feed = rebuild_feed(extracts(spark, root))
    staged = StagedFeed(feed, f"{out}/feed")
    sets = sorted((r.change_seq, r.t) for r in
                  spark.read.parquet(staged.path).groupBy("change_seq").agg(F.max("committed_at").alias("t")).collect())
    maintainer = HistoryMaintainer(spark, f"{out}/silver")
    maintainer.start_from(spark.createDataFrame([], EMPLOYEE_SILVER))
    for seq, run_ts in sets:
        maintainer.apply(seq, run_ts, staged.set_rows(seq))
    return maintainer.history()


def snapshot_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest-state employee table: each extract upserted by id in date order, ids missing
    from later extracts kept; written after every extract."""
    snaps = extracts(spark, root)
    dates = [r[DATE] for r in extract_dates(snaps).orderBy(DATE).collect()]
    state = TableVersions(spark, f"{work_dir(spark, 'snapshot-state')}/state")
    columns = [KEY, *TRACKED_COLUMNS, "last_seen"]
    for i, day in enumerate(dates, start=1):
        if i in state.log.runs():
            continue
        extract = snaps.where(F.col(DATE) == F.lit(day)).select(KEY, *TRACKED_COLUMNS, F.col(DATE).alias("last_seen"))
        new_state = extract if i == 1 else upsert(state.read(), extract, KEY)
        state.write(i, new_state.select(*columns))
    return state.read()


def current_vs_snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ids only in the warehouse's current view, only in the latest extract, or differing."""
    cur = current_versions(read_table(spark, root, "employee_silver")).where(F.col(KEY).isNotNull())
    snaps = read_table(spark, root, "employee_snapshots")
    last = snaps.where(F.col(DATE) == F.lit(snaps.agg(F.max(DATE)).first()[0]))
    fields = ["full_name", "email", "department", "hire_date", "salary"]
    h = cur.select(KEY, *[F.col(c).alias(f"h_{c}") for c in fields], F.lit(True).alias("_h"))
    s = last.select(KEY, full_name("first_name", "last_name").alias("s_full_name"),
                    *[F.col(c).alias(f"s_{c}") for c in fields[1:]], F.lit(True).alias("_s"))
    pairs = h.join(s, KEY, "full")
    differing = changed_columns([F.col(f"h_{c}") for c in fields], [F.col(f"s_{c}") for c in fields], fields)
    in_h, in_s = F.col("_h").isNotNull(), F.col("_s").isNotNull()
    status = (F.when(in_s & ~in_h, F.lit("only_in_snapshot")).when(in_h & ~in_s, F.lit("only_in_history"))
              .when(F.size(differing) > 0, F.lit("differs")))
    empty = F.array().cast("array<string>")
    return pairs.select(KEY, status.alias("status"), F.when(status == "differs", differing).otherwise(empty).alias("differing")) \
        .where(F.col("status").isNotNull())


# Reference SQL (DuckDB dialect) stating what the extract jobs return.
_PAIRS_CTE = """
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev,
             row_number() OVER (ORDER BY snapshot_date) AS position
      FROM (SELECT DISTINCT snapshot_date FROM employee_snapshots)),
a AS (SELECT s.* FROM employee_snapshots s JOIN d USING (snapshot_date) WHERE d.prev IS NOT NULL),
b AS (SELECT d.snapshot_date, s.employee_id, s.first_name, s.last_name, s.email, s.department, s.hire_date, s.salary
      FROM employee_snapshots s JOIN d ON s.snapshot_date = d.prev),
p AS (SELECT coalesce(a.snapshot_date, b.snapshot_date) AS snapshot_date, coalesce(a.employee_id, b.employee_id) AS employee_id,
        b.employee_id IS NOT NULL AS in_b, a.employee_id IS NOT NULL AS in_a,
        struct_pack(first_name := b.first_name, last_name := b.last_name, email := b.email, department := b.department,
                    hire_date := b.hire_date, salary := b.salary) AS o,
        struct_pack(first_name := a.first_name, last_name := a.last_name, email := a.email, department := a.department,
                    hire_date := a.hire_date, salary := a.salary) AS n
      FROM b FULL JOIN a ON a.snapshot_date = b.snapshot_date AND a.employee_id = b.employee_id)
"""

SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH {_PAIRS_CTE}
SELECT snapshot_date, employee_id, o.* , 'DELETE' AS _action, true AS _is_update FROM p WHERE in_a AND in_b AND o IS DISTINCT FROM n
UNION ALL SELECT snapshot_date, employee_id, n.*, 'INSERT', true FROM p WHERE in_a AND in_b AND o IS DISTINCT FROM n
UNION ALL SELECT snapshot_date, employee_id, n.*, 'INSERT', false FROM p WHERE in_a AND NOT in_b
UNION ALL SELECT snapshot_date, employee_id, o.*, 'DELETE', false FROM p WHERE in_b AND NOT in_a
"""

SNAPSHOT_MOVEMENT_SQL = f"""
WITH {_PAIRS_CTE}
SELECT snapshot_date, count(*) FILTER (WHERE in_a AND NOT in_b) AS joiners, count(*) FILTER (WHERE in_b AND NOT in_a) AS leavers,
  count(*) FILTER (WHERE in_a AND in_b AND o IS DISTINCT FROM n) AS changed,
  count(*) FILTER (WHERE in_a AND in_b AND n.salary > o.salary) AS raises, count(*) FILTER (WHERE in_a) AS headcount
FROM p GROUP BY snapshot_date
"""

SNAPSHOT_STATE_SQL = """
SELECT employee_id, first_name, last_name, email, department, hire_date, salary, snapshot_date AS last_seen
FROM employee_snapshots QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY snapshot_date DESC) = 1
"""

CURRENT_VS_SNAPSHOT_SQL = """
WITH c AS (SELECT employee_id, full_name, email, department, hire_date, salary FROM employee_silver WHERE is_active
             AND employee_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, full_name ASC NULLS LAST,
             email ASC NULLS LAST, department ASC NULLS LAST, hire_date ASC NULLS LAST, salary ASC NULLS LAST,
             annual_bonus ASC NULLS LAST, end_date ASC NULLS LAST) = 1),
s AS (SELECT employee_id, first_name || ' ' || last_name AS full_name, email, department, hire_date, salary
      FROM employee_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM employee_snapshots)),
p AS (SELECT coalesce(c.employee_id, s.employee_id) AS employee_id, c.employee_id IS NOT NULL AS in_h,
        s.employee_id IS NOT NULL AS in_s,
        list_filter([CASE WHEN c.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END,
          CASE WHEN c.email IS DISTINCT FROM s.email THEN 'email' END,
          CASE WHEN c.department IS DISTINCT FROM s.department THEN 'department' END,
          CASE WHEN c.hire_date IS DISTINCT FROM s.hire_date THEN 'hire_date' END,
          CASE WHEN c.salary IS DISTINCT FROM s.salary THEN 'salary' END], lambda x: x IS NOT NULL) AS diff
      FROM c FULL JOIN s ON c.employee_id = s.employee_id)
SELECT employee_id, status, CASE WHEN status = 'differs' THEN diff ELSE []::VARCHAR[] END AS differing FROM (
  SELECT *, CASE WHEN in_s AND NOT in_h THEN 'only_in_snapshot' WHEN in_h AND NOT in_s THEN 'only_in_history'
                 WHEN len(diff) > 0 THEN 'differs' END AS status FROM p) WHERE status IS NOT NULL
"""

SNAPSHOT_HISTORY_REBUILD_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE},
sfeed AS (
  SELECT s.employee_id, s.first_name, s.last_name, s.email, s.department, s.hire_date, s.salary,
         'INSERT' AS _action, false AS _is_update, CAST(d.position AS BIGINT) AS change_seq,
         CAST(s.snapshot_date AS TIMESTAMP) AS committed_at
  FROM employee_snapshots s JOIN d USING (snapshot_date) WHERE d.position = 1
  UNION ALL
  SELECT f.employee_id, f.first_name, f.last_name, f.email, f.department, f.hire_date, f.salary, f._action, f._is_update,
         CAST(d.position AS BIGINT), CAST(f.snapshot_date AS TIMESTAMP)
  FROM ({SNAPSHOT_CHANGE_FEED_SQL.replace("WITH " + _PAIRS_CTE, "")}) f JOIN d USING (snapshot_date)),
nosilver AS (SELECT * FROM employee_silver WHERE false),
{replay_cte("sfeed", "nosilver")}
SELECT employee_id, first_name, last_name, full_name, email, department, hire_date, salary, annual_bonus,
       start_date, end_date, is_active FROM history
"""
