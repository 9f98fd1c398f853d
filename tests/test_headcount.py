"""Weekly headcount on versions built around the week boundaries."""

import datetime as dt
from decimal import Decimal

from strata.plans.history import headcount_by_week
from strata.schemas import EMPLOYEE_SILVER

W0 = dt.datetime(2023, 1, 2)


def week(n, seconds=0):
    return W0 + dt.timedelta(days=7 * n, seconds=seconds)


def version(i, start, end):
    return (i, "f", "l", "f l", None, "IT", None, Decimal("1.00"), Decimal("0.10"), start, end, end is None)


def test_boundaries(spark, tmp_path):
    # Versions below are made up for the test.
    rows = [
        version(1, week(0), week(2)),            # in effect at weeks 0 and 1; end is exclusive
        version(1, week(2), None),               # weeks 2 onward
        version(2, week(1, 1), week(3, 1)),      # starts just after week 1: weeks 2 and 3
        version(3, week(1), None), version(3, week(1), None),   # two copies: one person, two versions
        version(None, week(0), week(1)),         # NULL id: a version, not a person
        version(4, week(-5), week(0)),           # ended exactly at the first instant
        version(5, week(200), None),             # starts after the last instant
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, EMPLOYEE_SILVER).write.parquet(f"{root}/employee_silver.parquet")
    got = {r.week_start: (r.headcount, r.versions) for r in headcount_by_week(spark, root).collect()}
    assert len(got) == 105
    assert got[week(0)] == (1, 2)
    assert got[week(1)] == (2, 3)
    assert got[week(2)] == (3, 4)
    assert got[week(3)] == (3, 4)
    assert got[week(4)] == (2, 3)
    assert got[week(104)] == (2, 3)
