"""Plan shape: no Python UDF and no pairwise (cartesian or nested-loop) join in any job."""

import re

import pytest
from pyspark.sql import functions as F

from strata.operators.relational import parts_for
from strata.plans import backfill, bonus, bronze, feed, gold, history, ingest, snapshots
from tests.compare import data_root

JOBS = [bonus.bonus_bronze_dedup, bonus.bonus_conflicts, bonus.performance_band_by_year, history.employee_current,
        history.history_integrity_audit, history.version_change_log, history.history_changes_between,
        history.headcount_by_week, history.salary_growth, history.approx_salary_quantiles_by_department,
        history.duplicate_person_candidates, history.tenure_job_level, gold.gold_report, gold.gold_reconciliation,
        gold.gold_department_summary, gold.gold_level_performance_matrix, gold.employees_without_bonus,
        bronze.bronze_record_validation, bronze.bronze_latest_per_employee, bronze.top_resent_employees,
        bronze.email_collisions, bronze.late_bronze_files, bronze.approx_distinct_employees_by_day,
        feed.feed_update_pair_audit, feed.change_kind_split, snapshots.snapshot_movement_summary,
        snapshots.current_vs_snapshot_reconciliation, ingest.late_landing_files]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_or_pairwise_join(spark, job):
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in FORBIDDEN if name in plan]


def test_top_one_per_key_limits_before_the_shuffle(spark):
    plan = bronze.bronze_latest_per_employee(spark, data_root("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_a_history_shuffles_the_raw_records_once(spark):
    plan = backfill.history_from_records(bronze.bronze(spark, data_root("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("FileScan")[0].count("Exchange hashpartitioning") == 1


def test_two_histories_shuffle_the_raw_records_once(spark):
    records = bronze.bronze(spark, data_root("sf0.001"))
    plan = backfill.history_from_records(records, withdrawn=F.col("salary").isNull())._jdf.queryExecution().executedPlan().toString()
    assert plan.split("FileScan")[0].count("Exchange hashpartitioning") == 1
    assert plan.count("employee_bronze.parquet") == 1


def test_rows_are_spread_before_grouping_by_nearly_unique_columns(spark):
    for job in (bronze.employee_load_lineage, backfill.bad_export_recall):
        plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"HashAggregate\(.*\n[ :+-]*HashAggregate\(.*\n[ :+-]*Exchange hashpartitioning\(.*REPARTITION_BY_NUM", plan)


def test_distinct_values_of_usual_ids_are_counted_where_their_rows_meet(spark):
    plan = bronze.employee_load_lineage(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    usual = plan[:[m.start() for m in re.finditer("FileScan", plan)][0]]
    assert usual.count("Exchange hashpartitioning") == 1 and "Expand" not in usual


def test_a_larger_table_is_spread_over_more_tasks(spark):
    assert [parts_for(spark.range(rows), rows_per_task=10) for rows in (1000, 10_000)] == [101, 1001]


def test_filters_and_columns_reach_the_scan(spark):
    df = bronze.open_positions_by_department(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(employee_id), EqualTo(employee_id,9999999)]" in plan
    assert "first_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
