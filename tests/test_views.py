"""The SQL surface: stored tables and derived views answer SQL like the jobs do."""

from strata.plans import gold, history
from strata.plans.views import register_views
from tests.compare import data_root, rows_of_spark


def test_views_answer_like_the_jobs(spark):
    root = data_root("sf0.001")
    names = register_views(spark, root)
    assert {"employee_silver", "employee_current", "employee_report"} <= set(names)
    assert rows_of_spark(spark.sql("SELECT * FROM employee_current")) == rows_of_spark(history.employee_current(spark, root))
    assert rows_of_spark(spark.sql("SELECT * FROM employee_report")) == rows_of_spark(gold.gold_report(spark, root))
