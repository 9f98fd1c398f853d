"""Salary bands over time, with overlapping versions."""

import pytest
from pyspark.sql import functions as F

from strata.plans.bands import SALARY_BAND_SQL, counts_by_week, salary_band_history, spans_in_effect
from strata.plans.history import headcount_by_week
from tests.compare import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bands_match_their_sql_and_add_up_to_the_headcount(spark, scale):
    root = data_root(scale)
    bands = salary_band_history(spark, root).cache()
    assert_same_rows(bands, duck(root), SALARY_BAND_SQL)
    total = {r.week_start: r.n for r in bands.groupBy("week_start").agg(F.sum("employees").alias("n")).collect()}
    assert total == {r.week_start: r.headcount for r in headcount_by_week(spark, root).collect() if r.headcount}


def test_a_later_version_hides_an_earlier_one_while_it_lasts(spark):
    columns = "employee_id long, start_date int, full_name string, email string, department string, hire_date int, salary int, annual_bonus int, end_date int, a long, b long"
    # Made-up versions: the long one shows before, between and after the two short ones.
    rows = [(1, s, None, None, d, None, None, None, None, a, b) for s, d, a, b in [(0, "x", 0, 9), (2, "y", 2, 3), (6, "z", 6, 6), (6, "z", 6, 6)]]
    spans = spans_in_effect(spark.createDataFrame([*rows, (2, 1, None, None, "x", None, None, None, None, 1, 2)], columns))
    found = sorted((r.week, r.department, r.n) for r in counts_by_week(spans, ["department"], 8, "n").collect())
    assert found == [(0, "x", 1), (1, "x", 2), (2, "x", 1), (2, "y", 1), (3, "y", 1), (4, "x", 1), (5, "x", 1), (6, "z", 1), (7, "x", 1)]
