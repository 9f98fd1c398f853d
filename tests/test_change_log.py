"""Version change log on hand-built histories."""

import datetime as dt
from decimal import Decimal

from strata.plans.history import version_change_log
from strata.schemas import EMPLOYEE_SILVER

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def v(i, first, dept, salary, start, end):
    return (i, first, "l", None if first is None else f"{first} l", None, dept, None,
            None if salary is None else Decimal(salary), None, start, end, end is None)


def test_changes_between_consecutive_versions(spark, tmp_path):
    # Histories below are made up for the test.
    rows = [
        v(1, "ann", "IT", "10.00", T1, T2), v(1, "Ann", "IT", "12.00", T2, T3), v(1, "Ann", None, "12.00", T3, None),
        v(2, "bo", "HR", None, T1, T2), v(2, "bo", "HR", None, T2, None),
        v(3, "cy", "IT", "5.00", T1, None),
        v(None, "x", "IT", "1.00", T1, None), v(None, "y", "IT", "1.00", T2, None),
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, EMPLOYEE_SILVER).write.parquet(f"{root}/employee_silver.parquet")
    got = sorted((r.employee_id, r.start_date, r.previous_start_date, tuple(r.changed), r.previous_salary, r.salary)
                 for r in version_change_log(spark, root).collect())
    assert got == [
        (1, T2, T1, ("first_name", "salary"), Decimal("10.00"), Decimal("12.00")),
        (1, T3, T2, ("department",), Decimal("12.00"), Decimal("12.00")),
        (2, T2, T1, (), None, None),
    ]
