"""Salary growth and update-pair audit on hand-built rows."""

import datetime as dt
from decimal import Decimal

from strata.plans.feed import feed_update_pair_audit
from strata.plans.history import salary_growth
from strata.schemas import EMPLOYEE_CHANGES, EMPLOYEE_SILVER

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_salary_growth_ties_and_zero_start(spark, tmp_path):
    def v(i, salary, start):
        return (i, "f", "l", "f l", None, "IT", None, None if salary is None else Decimal(salary), None, start,
                None, True)
    # Salaries below are made up for the test.
    rows = [v(1, "100.00", T1), v(1, "90.00", T1), v(1, "110.00", T2), v(1, "120.00", T2),
            v(2, "0.00", T1), v(2, "50.00", T2),
            v(3, "70.00", T1), v(3, None, T2),
            v(4, "80.00", T1), v(4, "80.00", T1)]
    root = str(tmp_path)
    spark.createDataFrame(rows, EMPLOYEE_SILVER).write.parquet(f"{root}/employee_silver.parquet")
    got = {r.employee_id: (r.first_salary, r.last_salary, round(r.growth_pct, 6))
           for r in salary_growth(spark, root).collect()}
    assert got == {1: (Decimal("100.00"), Decimal("120.00"), 20.0), 4: (Decimal("80.00"), Decimal("80.00"), 0.0)}


def test_update_pair_statuses(spark, tmp_path):
    def c(i, action, row, first="f"):
        return (i, first, "l", None, "IT", None, Decimal("1.00"), None, None, action, True, row, 1, T1)
    # Change rows below are made up for the test.
    rows = [c(1, "DELETE", "a"), c(1, "INSERT", "a", "g"),
            c(2, "DELETE", "b"),
            c(3, "INSERT", "c"),
            c(4, "DELETE", "d"), c(5, "DELETE", "d"),
            c(6, "DELETE", "e"), c(60, "INSERT", "e")]
    root = str(tmp_path)
    spark.createDataFrame(rows, EMPLOYEE_CHANGES).write.parquet(f"{root}/employee_changes.parquet")
    got = {r._row_id: (r.old_id, r.new_id, r.status, r.id_changed, None if r.changed is None else tuple(r.changed))
           for r in feed_update_pair_audit(spark, root).collect()}
    assert got == {"a": (1, 1, "paired", False, ("first_name",)), "b": (2, None, "old_only", None, None),
                   "c": (None, 3, "new_only", None, None), "d": (None, None, "malformed", None, None),
                   "e": (6, 60, "paired", True, ())}
