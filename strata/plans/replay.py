"""Maintaining the type-2 history from the change feed, one change set at a time.

The history is kept in a :class:`~strata.sources.store.HistoryVersions` store below the
session's checkpoint folder. Each change set is applied as its own run with run time T = its
``committed_at``, on the history the previous run left, and written before the next starts.
The run log makes the loop resumable: a restart skips logged sets and continues with the
first unlogged one, so no set is lost or applied twice, and a retried set reuses its own T.

The feed is first laid out by change set (one range repartition and one write) so that each
run reads only its own set's files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.relational import changes_of, top_per_key
from strata.operators.scd2 import HISTORY_COLUMNS, apply_change_set, current_versions, version_order
from strata.operators.scd2_batch import activity_before_sets, replay_change_sets, versions_with_sets
from strata.plans.bonus import bonus_silver_rows
from strata.plans.gold import load_report, report_rows
from strata.schemas import EMPLOYEE_GOLD, EMPLOYEE_SILVER, TRACKED_COLUMNS, names
from strata.session import work_dir
from strata.sources.store import HistoryVersions, TableVersions
from strata.sources.tables import read_table, write_parquet

KEY = "employee_id"
SET_COLUMN = "change_seq"


def change_sets(changes: DataFrame) -> list[tuple[int, dt.datetime]]:
    """(set number, run time) of every non-empty change set, ascending. One row per set."""
    rows = changes.groupBy(SET_COLUMN).agg(F.max("committed_at").alias("t")).collect()
    return sorted((r[SET_COLUMN], r.t) for r in rows)


class StagedFeed:
    """The feed laid out in one folder per change set, so a run reads only its own set's files.

    A range repartition on (set, row id) gives each task a contiguous slice: about one file
    per task instead of one per task and set, and a large set is still spread over tasks.
    """

    def __init__(self, changes: DataFrame, path: str):
        self.spark = changes.sparkSession
        self.path = path.rstrip("/")
        self.schema = T.StructType([f for f in changes.schema.fields if f.name != SET_COLUMN])
        spread = [c for c in ("_row_id", "employee_id") if c in changes.columns][:1]
        order = [SET_COLUMN] + spread
        changes.repartitionByRange(*order).write.partitionBy(SET_COLUMN).parquet(self.path)

    def set_rows(self, seq: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{SET_COLUMN}={seq}") \
            .withColumn(SET_COLUMN, F.lit(seq).cast("bigint"))


class HistoryMaintainer:
    """Applies change sets in order to a stored history, writing after every set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = HistoryVersions(spark, f"{root.rstrip('/')}/history", EMPLOYEE_SILVER)

    def start_from(self, history: DataFrame) -> None:
        """Seed the store with a starting history (run 0), unless already seeded."""
        if not self.store.log.runs():
            self.store.write(0, history.select(*HISTORY_COLUMNS))

    def applied(self) -> set[int]:
        return set(self.store.log.runs())

    def apply(self, seq: int, run_ts: dt.datetime, set_rows: DataFrame) -> bool:
        """Apply one set unless it is already logged; returns whether it ran.

        Only active versions feed the merge, and only the store's buckets with ids of the set: no other
        version can change. The run writes these and the versions it closed, then logs the set.
        """
        if seq <= 0:
            raise ValueError("change sets are numbered from 1")
        if seq in self.applied():
            return False
        last = self.store.log.last()
        if last is not None and seq < last:
            raise ValueError(f"change set {seq} arrived after set {last} was applied")
        touched = self.store.touched(set_rows)
        self.store.write(seq, apply_change_set(self.store.active(last, touched), set_rows, run_ts, only_active=True), touched)
        return True

    def history(self, run: int | None = None) -> DataFrame:
        return self.store.read(run).select(*HISTORY_COLUMNS)

    def active(self, run: int | None = None) -> DataFrame:
        return self.store.active(run).select(*HISTORY_COLUMNS)


def replay(spark: SparkSession, history: DataFrame, changes: DataFrame, root: str) -> HistoryMaintainer:
    """Apply every change set of ``changes`` in ascending order, each on the previous result."""
    maintainer = HistoryMaintainer(spark, root)
    maintainer.start_from(history)
    staged = StagedFeed(changes, f"{root.rstrip('/')}/feed-{uuid.uuid4().hex[:12]}")
    for seq, run_ts in change_sets(changes):
        maintainer.apply(seq, run_ts, staged.set_rows(seq))
    return maintainer


def silver_history_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the first change set to the stored history and return the whole new history."""
    changes = read_table(spark, root, "employee_changes").where(F.col(SET_COLUMN) == 1)
    sets = change_sets(changes)
    history = read_table(spark, root, "employee_silver")
    if not sets:
        return history
    _, run_ts = sets[0]
    result = apply_change_set(history, changes, run_ts)
    return write_parquet(result, f"{work_dir(spark, 'employee_silver')}/employee_silver")


def silver_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Bring the history up to date with every published change set, in order."""
    m = replay(spark, read_table(spark, root, "employee_silver"), read_table(spark, root, "employee_changes"),
               work_dir(spark, "history-replay"))
    return m.history()


def ignored_resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Plain inserts the history job ignores because the id already had an active version,
    flagging those whose values differ from that id's current version before the set.

    Only the outcome of the replay matters here, so it uses the one-plan catch-up form: the
    fold gives each (id, set) its activity before the set, and the versions carry the sets
    that opened and closed them. For each id, the best version of each opening set is
    ranked once; an ignored insert then picks, from its id's short list (one entry per
    opening set), the best version open before its set. No insert is paired with every
    version of its id.
    """
    history = read_table(spark, root, "employee_silver")
    changes = read_table(spark, root, "employee_changes")
    activity, _ = activity_before_sets(history, changes)
    versions = versions_with_sets(history, changes).where(F.col("open_seq").isNotNull() & F.col(KEY).isNotNull())
    best_per_open = top_per_key(versions, [KEY, "open_seq"], version_order())
    ranked = best_per_open.withColumn("_rank", F.row_number().over(Window.partitionBy(KEY).orderBy(*version_order())))
    per_id = ranked.groupBy(KEY).agg(F.collect_list(F.struct(
        "_rank", "open_seq", "close_seq", F.struct(*TRACKED_COLUMNS).alias("cur"))).alias("cands"))
    ignored = changes_of(changes, "INSERT", False).where(F.col(KEY).isNotNull()) \
        .join(activity.where(F.col("active_before")).select(KEY, SET_COLUMN), [KEY, SET_COLUMN], "inner")
    seq = F.col(SET_COLUMN)
    open_then = F.filter("cands", lambda c: (c["open_seq"] < seq) & (c["close_seq"].isNull() | (c["close_seq"] >= seq)))
    best = F.array_min(open_then)
    return ignored.join(per_id, KEY, "left").select(
        SET_COLUMN, "_row_id", KEY, (~F.struct(*TRACKED_COLUMNS).eqNullSafe(best["cur"])).alias("differs"))


def unpropagated_delete_report(spark: SparkSession, root: str) -> DataFrame:
    """Hard deletes of the feed, and whether the id is still active in the replayed history
    (computed with the one-plan catch-up replay)."""
    changes = read_table(spark, root, "employee_changes")
    final = replay_change_sets(read_table(spark, root, "employee_silver"), changes)
    active_ids = final.where(F.col("is_active") & F.col(KEY).isNotNull()).select(KEY).distinct() \
        .withColumn("_on", F.lit(True))
    deletes = changes_of(changes, "DELETE", False).select(SET_COLUMN, "_row_id", KEY)
    return deletes.join(active_ids, KEY, "left").select(
        SET_COLUMN, "_row_id", KEY, F.coalesce(F.col("_on"), F.lit(False)).alias("still_active"))


def replay_chain(spark: SparkSession, root: str, out: str,
                 after_history: Callable[[int], None] | None = None) -> DataFrame:
    """Replay the chained history-then-report runs over every change set, keeping state in
    ``out``; calling it again with the same ``out`` resumes where it stopped.

    After each set's history write is committed, the report is computed from that run's
    active versions (as of the run date) and upserted into the previous reporting table at the
    run time. The report step has its own run log: a restart after a failure between the two
    writes finds the set applied to the history but not to the report and completes the
    report step only. ``after_history`` is called between the two steps of a set whose report
    step is pending.
    """
    bonus_store = TableVersions(spark, f"{out}/bonus_silver")
    bonus_store.write(0, bonus_silver_rows(read_table(spark, root, "employee_bonus_bronze")))
    bonus = bonus_store.read(0)
    gold = TableVersions(spark, f"{out}/gold", EMPLOYEE_GOLD)
    if not gold.log.runs():
        gold.write(0, read_table(spark, root, "employee_gold").select(*names(EMPLOYEE_GOLD)))
    maintainer = HistoryMaintainer(spark, f"{out}/silver")
    maintainer.start_from(read_table(spark, root, "employee_silver"))
    changes = read_table(spark, root, "employee_changes")
    staged = StagedFeed(changes, f"{out}/feed-{uuid.uuid4().hex[:12]}")
    reported = set(gold.log.runs())

    def report_step(seq: int, run_ts: dt.datetime, previous: Future | None) -> None:
        if previous is not None:
            previous.result()  # fails if the previous report did: no report is built on a missing one
        if after_history is not None:
            after_history(seq)
        report = report_rows(current_versions(maintainer.active(seq)), bonus, run_ts.date())
        gold.write(seq, load_report(gold.read(), report, run_ts))

    # Two ordered chains: history runs, and report runs that each need their set's history run
    # and the previous report run. History runs don't wait for reports, since every report reads
    # its own run's versions. A failed report ends both chains; after a failed history run the
    # reports of earlier sets are still written. A restart resumes both chains.
    with ThreadPoolExecutor(max_workers=1, thread_name_prefix="report") as reporter:
        reports: list[Future] = []
        for seq, run_ts in change_sets(changes):
            maintainer.apply(seq, run_ts, staged.set_rows(seq))
            if seq not in reported:
                reports.append(reporter.submit(report_step, seq, run_ts, reports[-1] if reports else None))
            for report in reports:
                if report.done():
                    report.result()
        if reports:
            reports[-1].result()
    return gold.read()


def gold_replay_per_change_set(spark: SparkSession, root: str) -> DataFrame:
    """The reporting table as the scheduled history-then-report chain leaves it after every
    published change set (see :func:`replay_chain`)."""
    return replay_chain(spark, root, work_dir(spark, "gold-replay"))


# Reference SQL (DuckDB dialect) for the replay, written in closed form rather than as a loop:
# per id, whether it has an active version before each set follows from a fold over its sets
# (an update's new image always leaves it active; otherwise an old image ends activity, and a
# plain insert starts it only when there was none). Each version then closes at the first
# later set carrying an old image of its id.
def replay_cte(changes: str = "employee_changes", silver: str = "employee_silver") -> str:
    """CTEs ending in ``history``: the closed-form replay of relation ``changes`` onto ``silver``."""
    return f"""
sets AS (SELECT change_seq AS seq, max(committed_at) AS t FROM {changes} GROUP BY 1),
ev AS (SELECT employee_id, change_seq AS seq,
         bool_or(_action = 'INSERT' AND _is_update) AS un, bool_or(_action = 'DELETE' AND _is_update) AS uo,
         bool_or(_action = 'INSERT' AND NOT _is_update) AS pi
       FROM {changes} WHERE employee_id IS NOT NULL GROUP BY 1, 2),
a0 AS (SELECT DISTINCT employee_id FROM {silver} WHERE is_active AND employee_id IS NOT NULL),
ids AS (SELECT employee_id FROM ev UNION SELECT employee_id FROM a0),
grid AS (SELECT i.employee_id, s.seq, row_number() OVER (PARTITION BY i.employee_id ORDER BY s.seq) AS k,
           coalesce(e.un, false) AS un, coalesce(e.uo, false) AS uo, coalesce(e.pi, false) AS pi
         FROM ids i CROSS JOIN sets s LEFT JOIN ev e ON e.employee_id = i.employee_id AND e.seq = s.seq),
fold AS (
  SELECT g.employee_id, g.k, g.seq, (a.employee_id IS NOT NULL) AS before,
         g.un OR ((a.employee_id IS NOT NULL) AND NOT g.uo) OR ((a.employee_id IS NULL) AND g.pi) AS after
  FROM grid g LEFT JOIN a0 a ON a.employee_id = g.employee_id WHERE g.k = 1
  UNION ALL
  SELECT g.employee_id, g.k, g.seq, f.after, g.un OR (f.after AND NOT g.uo) OR (NOT f.after AND g.pi)
  FROM fold f JOIN grid g ON g.employee_id = f.employee_id AND g.k = f.k + 1),
opened AS (
  SELECT c.*, c.change_seq AS open_seq FROM {changes} c
  LEFT JOIN fold f ON f.employee_id = c.employee_id AND f.seq = c.change_seq
  WHERE (c._action = 'INSERT' AND c._is_update)
     OR (c._action = 'INSERT' AND NOT c._is_update AND (c.employee_id IS NULL OR NOT f.before))),
versions AS (
  SELECT employee_id, first_name, last_name, full_name, email, department, hire_date, salary, annual_bonus,
         start_date, 0 AS open_seq FROM {silver} WHERE is_active
  UNION ALL
  SELECT o.employee_id, o.first_name, o.last_name, o.first_name || ' ' || o.last_name, o.email, o.department,
         o.hire_date, o.salary, CAST(o.salary * 0.1 AS DECIMAL(10,2)), s.t, o.open_seq
  FROM opened o JOIN sets s ON s.seq = o.open_seq),
closed AS (
  SELECT v.*, (SELECT min(e.seq) FROM ev e WHERE e.employee_id = v.employee_id AND e.uo AND e.seq > v.open_seq) AS close_seq
  FROM versions v),
history AS (
  SELECT employee_id, first_name, last_name, full_name, email, department, hire_date, salary, annual_bonus,
         start_date, s.t AS end_date, close_seq IS NULL AS is_active, open_seq, close_seq
  FROM closed c LEFT JOIN sets s ON s.seq = c.close_seq
  UNION ALL
  SELECT *, NULL, NULL FROM {silver} WHERE NOT is_active)
"""


_REPLAY_CTE = replay_cte()

REPLAY_SQL = f"""
WITH RECURSIVE {_REPLAY_CTE}
SELECT employee_id, first_name, last_name, full_name, email, department, hire_date, salary, annual_bonus,
       start_date, end_date, is_active FROM history
"""

UNPROPAGATED_DELETE_SQL = f"""
WITH RECURSIVE {_REPLAY_CTE}
SELECT d.change_seq, d._row_id, d.employee_id,
       d.employee_id IS NOT NULL AND d.employee_id IN (SELECT employee_id FROM history WHERE is_active AND employee_id IS NOT NULL) AS still_active
FROM employee_changes d WHERE d._action = 'DELETE' AND NOT d._is_update
"""

IGNORED_RESEND_SQL = f"""
WITH RECURSIVE {_REPLAY_CTE},
ignored AS (
  SELECT c.change_seq, c._row_id, c.employee_id, c.first_name, c.last_name, c.email, c.department, c.hire_date, c.salary
  FROM employee_changes c JOIN fold f ON f.employee_id = c.employee_id AND f.seq = c.change_seq
  WHERE c._action = 'INSERT' AND NOT c._is_update AND f.before),
cur AS (
  SELECT i.change_seq, i._row_id, i.employee_id,
         (i.first_name, i.last_name, i.email, i.department, i.hire_date, i.salary) AS ins,
         (h.first_name, h.last_name, h.email, h.department, h.hire_date, h.salary) AS cur,
         row_number() OVER (PARTITION BY i.change_seq, i._row_id ORDER BY h.start_date DESC, h.full_name ASC NULLS LAST,
           h.email ASC NULLS LAST, h.department ASC NULLS LAST, h.hire_date ASC NULLS LAST, h.salary ASC NULLS LAST,
           h.annual_bonus ASC NULLS LAST) AS rn
  FROM ignored i JOIN history h ON h.employee_id = i.employee_id AND h.open_seq IS NOT NULL
    AND h.open_seq < i.change_seq AND (h.close_seq IS NULL OR h.close_seq >= i.change_seq))
SELECT change_seq, _row_id, employee_id, ins IS DISTINCT FROM cur AS differs FROM cur WHERE rn = 1
"""

SILVER_APPLY_SQL = """
WITH f AS (SELECT * FROM employee_changes WHERE change_seq = 1),
t AS (SELECT max(committed_at) AS t FROM f),
closing AS (SELECT DISTINCT employee_id FROM f WHERE _action = 'DELETE' AND _is_update AND employee_id IS NOT NULL),
active_ids AS (SELECT DISTINCT employee_id FROM employee_silver WHERE is_active AND employee_id IS NOT NULL)
SELECT h.employee_id, h.first_name, h.last_name, h.full_name, h.email, h.department, h.hire_date, h.salary, h.annual_bonus,
  h.start_date,
  CASE WHEN h.is_active AND h.employee_id IN (SELECT employee_id FROM closing) THEN (SELECT t FROM t) ELSE h.end_date END,
  CASE WHEN h.is_active AND h.employee_id IN (SELECT employee_id FROM closing) THEN false ELSE h.is_active END
FROM employee_silver h
UNION ALL
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name, email, department, hire_date, salary,
  CAST(salary * 0.1 AS DECIMAL(10,2)), (SELECT t FROM t), NULL, true
FROM f WHERE (_action = 'INSERT' AND _is_update)
   OR (_action = 'INSERT' AND NOT _is_update AND (employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM active_ids)))
"""


def _gold_replay_sql() -> str:
    from strata.plans.bonus import BONUS_SILVER_SQL
    from strata.plans.gold import TITLE_CASE_SQL
    from strata.plans.history import MONTHS_SQL
    months = MONTHS_SQL.format(h="c.hire_date", d="CAST(c.t AS DATE)")
    return f"""
WITH RECURSIVE {_REPLAY_CTE},
runs AS (SELECT seq, t FROM sets),
state AS (
  SELECT r.seq, r.t, h.* FROM runs r JOIN history h
    ON h.is_active IS NOT NULL AND h.open_seq IS NOT NULL AND h.open_seq <= r.seq
   AND (h.close_seq IS NULL OR h.close_seq > r.seq)),
cur AS (
  SELECT * FROM state QUALIFY row_number() OVER (PARTITION BY seq, employee_id ORDER BY start_date DESC,
    full_name ASC NULLS LAST, email ASC NULLS LAST, department ASC NULLS LAST, hire_date ASC NULLS LAST,
    salary ASC NULLS LAST, annual_bonus ASC NULLS LAST, close_seq ASC NULLS LAST) = 1),
rep AS (
  SELECT c.seq, c.t, c.employee_id AS id, {TITLE_CASE_SQL.format(s='c.full_name')} AS name, c.email AS email_address,
    CAST(coalesce(c.salary + c.annual_bonus, 0) AS DECIMAL(10,2)) AS total_salary,
    CASE WHEN c.department IN ('HR', 'Hr', 'hr', 'hR') THEN 'Human Resource'
         WHEN c.department = 'IT' THEN 'Information Technology' ELSE c.department END AS department_name,
    CASE WHEN {months} > 72 THEN 'Senior Consulant' WHEN {months} > 48 THEN 'Consultant' ELSE 'Analyst' END AS job_level,
    CASE WHEN b.performance_score >= 5 THEN 'High Performer' WHEN b.performance_score > 3 THEN 'Average Performer'
         ELSE 'Low Performer' END AS performance_status
  FROM cur c LEFT JOIN ({BONUS_SILVER_SQL}) b ON c.employee_id = b.employee_id),
last_rep AS (SELECT * FROM rep WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT g.id, CASE WHEN l.id IS NULL THEN g.name ELSE l.name END, CASE WHEN l.id IS NULL THEN g.email_address ELSE l.email_address END,
  CASE WHEN l.id IS NULL THEN g.total_salary ELSE l.total_salary END,
  CASE WHEN l.id IS NULL THEN g.department_name ELSE l.department_name END,
  CASE WHEN l.id IS NULL THEN g.job_level ELSE l.job_level END,
  CASE WHEN l.id IS NULL THEN g.performance_status ELSE l.performance_status END,
  CASE WHEN l.id IS NULL THEN g.load_time ELSE l.t END
FROM employee_gold g LEFT JOIN last_rep l ON g.id = l.id
UNION ALL
SELECT id, name, email_address, total_salary, department_name, job_level, performance_status, t FROM last_rep
WHERE id NOT IN (SELECT id FROM employee_gold WHERE id IS NOT NULL)
UNION ALL
SELECT id, name, email_address, total_salary, department_name, job_level, performance_status, t FROM rep WHERE id IS NULL
"""


GOLD_REPLAY_SQL = _gold_replay_sql()
