"""Type-2 history: the change-kind truth table and a two-batch scenario through to the report."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.scd2 import apply_change_set, current_versions
from strata.plans.bonus import clean_bonuses
from strata.plans.gold import load_report, report_rows
from strata.schemas import EMPLOYEE_GOLD, EMPLOYEE_SILVER

T1 = dt.datetime(2025, 6, 1)
T2 = dt.datetime(2025, 6, 2)
AS_OF = dt.date(2025, 6, 15)
FEED = ("employee_id long, first_name string, last_name string, email string, department string, hire_date date, "
        "salary decimal(10,2), _action string, _is_update boolean")


def feed(spark, rows):
    out = []
    for action, upd, i, first, last, dept, hire, salary in rows:
        out.append((i, first, last, None if i is None else f"e{i}@example.com", dept,
                    None if hire is None else dt.date.fromisoformat(hire),
                    None if salary is None else Decimal(salary), action, upd))
    return spark.createDataFrame(out, FEED)


# Employees, emails and salaries below are made up for the test.
BATCH1 = [("INSERT", False, 1, "ana", "SILVA", "hr", "2019-06-14", "50000.00"),
          ("INSERT", False, 2, "ben", "okoro", "IT", "2019-06-15", "100.05"),
          ("INSERT", False, 3, "cy", None, "it", "2021-06-14", "70000.00"),
          ("INSERT", False, 8, "dee", "park", "Finance", "2021-06-15", None),
          ("INSERT", False, 9, "eli", "roy", None, None, "40000.00"),
          ("INSERT", False, 9, "eli", "roy", None, None, "40000.00")]
BATCH2 = [("DELETE", True, 1, "ana", "SILVA", "hr", "2019-06-14", "50000.00"),
          ("INSERT", True, 1, "ana", "SILVA", "hr", "2019-06-14", "60000.00"),
          ("INSERT", False, 2, "ben", "okoro", "IT", "2019-06-15", "999.00"),
          ("DELETE", False, 3, "cy", None, "it", "2021-06-14", "70000.00"),
          ("INSERT", False, 13, "fay", "wu", "HR", "2026-01-01", "30000.00")]


def empty_history(spark):
    return spark.createDataFrame([], EMPLOYEE_SILVER)


def bonus_silver(spark):
    # Scores made up for the test.
    scores = {1: "4.5", 2: "5.0", 8: "3.6", 9: "4.8", 13: "4.4"}
    return clean_bonuses(spark.createDataFrame(
        [(i, 2024, Decimal("100.00"), Decimal(s)) for i, s in scores.items()],
        "employee_id long, bonus_year long, annual_bonus decimal(10,2), performance_score decimal(3,1)"))


@pytest.fixture(scope="module")
def histories(spark):
    h1 = apply_change_set(empty_history(spark), feed(spark, BATCH1), T1).cache()
    h2 = apply_change_set(h1, feed(spark, BATCH2), T2).cache()
    return h1, h2


def test_first_batch_opens_every_row(histories):
    h1, _ = histories
    assert h1.count() == 6 and h1.where("is_active").count() == 6
    assert current_versions(h1).count() == 5


def test_second_batch(histories):
    _, h2 = histories
    assert h2.count() == 8 and h2.where("is_active").count() == 7
    ana = sorted((r.start_date, r.end_date, r.is_active, r.salary) for r in h2.where("employee_id = 1").collect())
    assert ana == [(T1, T2, False, Decimal("50000.00")), (T2, None, True, Decimal("60000.00"))]
    assert h2.where("employee_id = 2").count() == 1
    assert h2.where("employee_id = 3 AND is_active").count() == 1


def test_report_after_two_batches(spark, histories):
    _, h2 = histories
    bonus = bonus_silver(spark)
    gold = spark.createDataFrame([], EMPLOYEE_GOLD)
    h1 = histories[0]
    g1 = load_report(gold, report_rows(current_versions(h1), bonus, AS_OF), T1)
    g2 = load_report(g1, report_rows(current_versions(h2), bonus, AS_OF), T2)
    got = {r.id: (r.name, str(r.total_salary), r.department_name, r.job_level, r.performance_status, r.load_time)
           for r in g2.collect()}
    assert got == {
        1: ("Ana Silva", "66000.00", "Human Resource", "Senior Consulant", "High Performer", T2),
        2: ("Ben Okoro", "110.06", "Information Technology", "Consultant", "High Performer", T2),
        3: (None, "77000.00", "it", "Consultant", "Low Performer", T2),
        8: ("Dee Park", "0.00", "Finance", "Analyst", "Average Performer", T2),
        9: ("Eli Roy", "44000.00", None, "Analyst", "High Performer", T2),
        13: ("Fay Wu", "33000.00", "Human Resource", "Analyst", "Average Performer", T2),
    }


def test_update_pair_for_unknown_id_opens_one(spark, histories):
    _, h2 = histories
    h3 = apply_change_set(h2, feed(spark, [("DELETE", True, 77, "x", "y", "IT", "2020-01-01", "1.00"),
                                           ("INSERT", True, 77, "x", "y", "IT", "2020-01-01", "2.00")]), T2)
    assert h3.count() == 9 and h3.where("employee_id = 77 AND is_active").count() == 1


def test_update_of_duplicated_id_closes_both_copies(spark, histories):
    _, h2 = histories
    h3 = apply_change_set(h2, feed(spark, [("DELETE", True, 9, "eli", "roy", None, None, "40000.00"),
                                           ("INSERT", True, 9, "eli", "roy", None, None, "41000.00")]),
                          dt.datetime(2025, 6, 3))
    rows = h3.where("employee_id = 9").collect()
    assert sum(1 for r in rows if r.is_active) == 1 and len(rows) == 3


def test_two_updates_closing_one_row_fail(spark, histories):
    _, h2 = histories
    twice = feed(spark, [("DELETE", True, 1, "ana", "SILVA", "hr", "2019-06-14", "60000.00"),
                         ("DELETE", True, 1, "ana", "SILVA", "hr", "2019-06-14", "60000.00")])
    with pytest.raises(Exception, match="close the same active history row"):
        apply_change_set(h2, twice, dt.datetime(2025, 6, 3)).collect()


def test_id_change_closes_old_and_opens_new(spark, histories):
    _, h2 = histories
    h3 = apply_change_set(h2, feed(spark, [("DELETE", True, 8, "dee", "park", "Finance", "2021-06-15", None),
                                           ("INSERT", True, 80, "dee", "park", "Finance", "2021-06-15", None)]),
                          dt.datetime(2025, 6, 3))
    assert h3.where("employee_id = 8 AND is_active").count() == 0
    assert h3.where("employee_id = 80 AND is_active").count() == 1


def test_null_id_never_matches(spark, histories):
    _, h2 = histories
    h3 = apply_change_set(h2, feed(spark, [("INSERT", False, None, "n", "o", "IT", "2020-01-01", "1.00")]), T2)
    h4 = apply_change_set(h3, feed(spark, [("INSERT", False, None, "n", "o", "IT", "2020-01-01", "1.00")]), T2)
    assert h4.where(F.col("employee_id").isNull()).count() == 2
    bonus = bonus_silver(spark)
    gold = spark.createDataFrame([], EMPLOYEE_GOLD)
    report = report_rows(current_versions(h4), bonus, AS_OF)
    once = load_report(gold, report, T2)
    twice = load_report(once, report, T2)
    assert twice.where(F.col("id").isNull()).count() == 2


def test_report_load_keeps_unmatched_rows_and_fails_on_long_values(spark):
    gold = spark.createDataFrame([(5, "Old", None, Decimal("1.00"), None, "Analyst", "Low Performer", T1),
                                  (None, "Nobody", None, Decimal("0.00"), None, "Analyst", "Low Performer", T1)],
                                 EMPLOYEE_GOLD)
    report = spark.createDataFrame([(6, "x" * 256, None, Decimal("1.00"), None, "Analyst", "Low Performer")],
                                   "id long, name string, email_address string, total_salary decimal(10,2), "
                                   "department_name string, job_level string, performance_status string")
    with pytest.raises(Exception, match="longer than 255"):
        load_report(gold, report, T2).collect()
    ok = load_report(gold, report.withColumn("name", F.lit("Six")), T2)
    assert sorted((r.id or 0, r.load_time) for r in ok.collect()) == [(0, T1), (5, T1), (6, T2)]
