"""The history integrity audit on versions built to break one rule each."""

import datetime as dt
from decimal import Decimal

from strata.plans.history import history_integrity_audit
from strata.schemas import EMPLOYEE_SILVER


def t(day):
    return dt.datetime(2024, 1, day)


def version(i, start, end, active):
    return (i, "f", "l", "f l", None, "IT", None, Decimal("1.00"), Decimal("0.10"), start, end, active)


def test_each_rule(spark, tmp_path):
    # Histories below are made up for the test, one broken rule per id (id 1 is clean).
    rows = [
        version(1, t(1), t(8), False), version(1, t(8), None, True),
        version(2, t(1), None, True), version(2, t(8), None, True),
        version(3, t(1), t(8), True),
        version(4, t(1), None, False),
        version(5, t(8), t(1), False),
        version(6, t(1), t(9), False), version(6, t(8), None, True),
        version(7, t(1), t(5), False), version(7, t(8), None, True),
        version(8, t(1), t(1), False), version(8, t(1), None, True),
        version(None, t(1), None, True), version(None, t(1), None, True),
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, EMPLOYEE_SILVER).write.parquet(f"{root}/employee_silver.parquet")
    got = {r.employee_id: (r.versions, r.active_versions, r.problems)
           for r in history_integrity_audit(spark, root).collect()}
    assert got == {
        2: (2, 2, ["overlap", "several_active"]),
        3: (1, 1, ["closed_but_active", "gap"]),
        4: (1, 0, ["open_but_inactive"]),
        5: (1, 0, ["end_before_start", "gap"]),
        6: (2, 1, ["gap", "overlap"]),
        7: (2, 1, ["gap"]),
    }
