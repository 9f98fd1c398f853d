"""Histories from raw records, also for an id with so many that its time line is cut."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans.backfill import BACKFILL_SQL, RECALL_SQL, bad_export_recall, bronze_history_backfill, history_from_records
from strata.schemas import EMPLOYEE_BRONZE
from tests.compare import assert_same_rows, data_root, duck

DAY = dt.datetime(2025, 3, 1)


def slow_history(records):
    """(id, salary, start, end) of every version, found record by record. Made-up records differ in salary only."""
    latest = {}
    for employee, salary, time in records:
        latest[employee, time] = max(latest.get((employee, time), salary), salary)
    versions = []
    for employee in sorted({e for e, _ in latest}):
        before = None
        for (_, time), salary in sorted((k, v) for k, v in latest.items() if k[0] == employee):
            if salary != before:
                if before is not None:
                    versions[-1][3] = time
                versions.append([employee, salary, time, None])
            before = salary
    return sorted(map(tuple, versions), key=str)


@pytest.mark.parametrize("long_timeline", [5, 10_000])
def test_one_dominant_id_equals_a_scan_record_by_record(spark, long_timeline):
    rng = random.Random(11)
    records = [(9999999 if rng.random() < 0.8 else rng.randrange(20), Decimal(rng.choice([100, 200])),
                DAY + dt.timedelta(hours=rng.choice([0, 1, 23, 24, 25, 70, 71, 400, rng.randrange(900)]))) for _ in range(800)]
    rows = [(e, "A", None, None, "IT", None, s, t, "f") for e, s, t in records]
    found = history_from_records(spark.createDataFrame(rows, EMPLOYEE_BRONZE), long_timeline).collect()
    assert sorted(((r.employee_id, r.salary, r.start_date, r.end_date) for r in found), key=str) == slow_history(records)
    assert all(r.is_active == (r.end_date is None) and r.full_name is None and r.annual_bonus == r.salary / 10 for r in found)


@pytest.mark.parametrize("long_timeline", [5, 10_000])
def test_histories_with_and_without_withdrawn_records_come_from_one_scan(spark, long_timeline):
    rng = random.Random(12)
    rows = [(9999999 if rng.random() < 0.6 else rng.choice([None, *range(12)]), rng.choice(["A", None]), None, None, "IT", None,
             rng.choice([None, Decimal(100), Decimal(200)]), rng.choice([None, DAY + dt.timedelta(hours=rng.choice([0, 1, 23, 24, rng.randrange(300)]))]),
             rng.choice(["bad.csv", "e.csv", "f.csv", None])) for _ in range(500)]
    records = spark.createDataFrame(rows + rows[:60], EMPLOYEE_BRONZE)
    bad = F.coalesce(F.col("source_file") == "bad.csv", F.lit(False))
    both = [(r.side, tuple(r)[:-1]) for r in history_from_records(records, long_timeline, bad).collect()]
    for side, own in ((-1, records), (1, records.where(~bad))):
        assert Counter(r for s, r in both if s in (0, side)) == Counter(map(tuple, history_from_records(own, long_timeline).collect()))
    assert {s for s, _ in both} == {-1, 0, 1}


def test_times_of_records(spark):
    rows = [(1, "A", "B", None, None, None, None, None, "x/20240101_000000/e_20250101_120000_7.csv"),
            (1, "A", "C", None, None, None, None, None, "e_20251301_120000.csv"), (1, "A", "D", None, None, None, None, None, None),
            (None, "A", "B", None, None, None, None, DAY, "f"), (1, "A", "B", None, None, None, None, DAY, None)]
    found = history_from_records(spark.createDataFrame(rows, EMPLOYEE_BRONZE)).collect()
    assert [(r.full_name, r.start_date, r.end_date) for r in found] == [("A B", dt.datetime(2025, 1, 1, 12), None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_their_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(bronze_history_backfill(spark, root), duck(root), BACKFILL_SQL)
    assert_same_rows(bad_export_recall(spark, root), duck(root), RECALL_SQL)
