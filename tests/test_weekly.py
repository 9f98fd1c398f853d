"""Weekly runs on full extracts: only changed report rows are published."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans.weekly import WEEKLY_SQL, WeeklyRefresh, weekly_extract_refresh
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_CHANGES
from tests.compare import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_match_their_sql_and_add_up_to_the_last_report(spark, scale):
    root = data_root(scale)
    found = weekly_extract_refresh(spark, root)
    assert_same_rows(found, duck(root), WEEKLY_SQL)


def test_levels_move_with_the_date_and_a_stopped_run_is_finished(spark, tmp_path):
    def changes(run, *rows):
        # Made-up employees: id, action, update, hire date.
        data = [(i, "ann", "lee", None, "HR", hired, None, None, None, action, update, "r", run, dt.datetime(2025, 1, 5))
                for i, action, update, hired in rows]
        return spark.createDataFrame(data, EMPLOYEE_CHANGES)

    bonuses = []
    weekly = WeeklyRefresh(spark, str(tmp_path), lambda: spark.createDataFrame(bonuses, EMPLOYEE_BONUS_BRONZE))
    soon = dt.date(2021, 1, 10)
    weekly.run(1, dt.datetime(2025, 1, 5), changes(1, (1, "INSERT", False, soon), (2, "INSERT", False, None)))
    bonuses.append((2, 2024, None, Decimal(5), dt.datetime(2025, 1, 12)))
    bonuses.append((1, 2024, None, Decimal(5), dt.datetime(2025, 1, 20)))
    write = weekly.changes.write
    weekly.changes.write = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        weekly.run(2, dt.datetime(2025, 1, 12), changes(2, (3, "INSERT", False, None), (2, "DELETE", False, None)))
    weekly.changes.write = write
    again = WeeklyRefresh(spark, str(tmp_path), weekly.bonuses)
    again.run(2, dt.datetime(2025, 1, 12), changes(2))
    rows = sorted((r.snapshot_date.day, r.change, r.id, r.name, r.job_level, r.performance_status) for r in again.published().collect())
    assert rows == [(5, "INSERT", 1, "Ann Lee", "Analyst", "Low Performer"), (5, "INSERT", 2, "Ann Lee", "Analyst", "Low Performer"),
                    (12, "INSERT", 3, "Ann Lee", "Analyst", "Low Performer"), (12, "UPDATE", 1, "Ann Lee", "Consultant", "Low Performer"),
                    (12, "UPDATE", 2, "Ann Lee", "Analyst", "High Performer")]
