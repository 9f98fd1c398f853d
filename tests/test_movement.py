"""Weekly extract movement on hand-built extracts."""

import datetime as dt
from decimal import Decimal

from strata.plans.snapshots import snapshot_movement_summary
from strata.schemas import EMPLOYEE_SNAPSHOTS

D1, D2 = dt.date(2025, 1, 5), dt.date(2025, 1, 12)


def test_movement_between_two_extracts(spark, tmp_path):
    def row(day, i, dept, salary):
        return (day, i, "f", "l", None, dept, None, None if salary is None else Decimal(salary))
    # Extract rows below are made up for the test.
    rows = [row(D1, 1, "IT", "10.00"), row(D1, 2, "HR", "20.00"), row(D1, 3, "IT", None), row(D1, 4, "IT", "5.00"),
            row(D2, 1, "IT", "11.00"), row(D2, 2, "hr", "20.00"), row(D2, 3, "IT", "9.00"), row(D2, 5, "IT", "1.00")]
    root = str(tmp_path)
    spark.createDataFrame(rows, EMPLOYEE_SNAPSHOTS).write.parquet(f"{root}/employee_snapshots.parquet")
    got = [tuple(r) for r in snapshot_movement_summary(spark, root).collect()]
    assert got == [(D2, 1, 1, 3, 1, 4)]
