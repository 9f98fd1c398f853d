"""Bonuses against salaries on hand-built rows, all made up for the test."""

import datetime as dt
from decimal import Decimal

from strata.plans.history import bonus_to_salary_ratio
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_SILVER


def version(i, department, salary, start, end):
    return (i, "f", "l", "f l", None, department, None, salary and Decimal(salary), None, start, end, end is None)


def test_largest_amount_counts_once_against_the_salary_at_year_end(spark, tmp_path):
    start, new_year = dt.datetime(2023, 1, 2), dt.datetime(2024, 1, 1)
    history = [version(1, "IT", "100.00", start, new_year), version(1, "HR", "200.00", new_year, None),
               version(2, "HR", "300.00", start, None), version(3, "HR", None, start, None),
               version(4, None, "0.00", start, None), version(None, "HR", "1.00", start, None)]
    bonuses = [(1, 2023, "10.00"), (1, 2023, "20.00"), (1, 2023, "20.00"), (1, 2021, "5.00"), (2, 2023, "30.00"),
               (2, 2024, None), (2, None, "9.00"), (3, 2023, "9.00"), (4, 2023, "1.00"), (None, 2023, "9.00")]
    spark.createDataFrame(history, EMPLOYEE_SILVER).write.parquet(str(tmp_path / "employee_silver.parquet"))
    spark.createDataFrame([(i, y, a and Decimal(a), None, None) for i, y, a in bonuses], EMPLOYEE_BONUS_BRONZE) \
        .write.parquet(str(tmp_path / "employee_bonus_bronze.parquet"))
    got = {tuple(r) for r in bonus_to_salary_ratio(spark, str(tmp_path)).collect()}
    assert got == {("HR", 2023, 2, Decimal("50.00"), Decimal("500.00"), 0.1),
                   (None, 2023, 1, Decimal("1.00"), Decimal("0.00"), None)}
