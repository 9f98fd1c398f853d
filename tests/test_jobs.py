"""Every job with reference SQL agrees with it on the small and the odd sample tables."""

import pytest

from strata.plans import bonus, bronze, feed, gold, history, ingest, replay, snapshots
from tests.compare import assert_same_rows, data_root, duck

CASES = [
    (bonus.bonus_bronze_dedup, bonus.BONUS_DEDUP_SQL),
    (bonus.bonus_silver_load, bonus.BONUS_SILVER_SQL),
    (bonus.bonus_delete_ids, bonus.BONUS_DELETE_IDS_SQL),
    (bonus.bonus_year_append, bonus.BONUS_YEAR_APPEND_SQL),
    (bonus.bonus_conflicts, bonus.BONUS_CONFLICTS_SQL),
    (bonus.performance_band_by_year, bonus.PERFORMANCE_BAND_BY_YEAR_SQL),
    (history.employee_current, history.CURRENT_SQL),
    (history.employee_as_of, history.EMPLOYEE_AS_OF_SQL),
    (history.bonus_to_salary_ratio, history.BONUS_TO_SALARY_SQL),
    (history.history_integrity_audit, history.HISTORY_INTEGRITY_SQL),
    (history.version_change_log, history.VERSION_CHANGE_LOG_SQL),
    (history.history_changes_between, history.HISTORY_CHANGES_BETWEEN_SQL),
    (history.headcount_by_week, history.HEADCOUNT_BY_WEEK_SQL),
    (history.department_headcount_by_week, history.DEPARTMENT_HEADCOUNT_SQL),
    (history.salary_growth, history.SALARY_GROWTH_SQL),
    (history.duplicate_person_candidates, history.DUPLICATE_PERSON_SQL),
    (history.tenure_job_level, history.TENURE_JOB_LEVEL_SQL),
    (gold.gold_report, gold.GOLD_REPORT_SQL),
    (gold.gold_load, gold.GOLD_LOAD_SQL),
    (gold.gold_report_as_of, gold.GOLD_REPORT_AS_OF_SQL),
    (gold.employees_without_bonus, gold.EMPLOYEES_WITHOUT_BONUS_SQL),
    (gold.gold_reconciliation, gold.GOLD_RECONCILIATION_SQL),
    (gold.gold_department_summary, gold.GOLD_DEPARTMENT_SUMMARY_SQL),
    (gold.gold_level_performance_matrix, gold.GOLD_LEVEL_PERFORMANCE_SQL),
    (bronze.bronze_insert_feed, bronze.BRONZE_INSERT_FEED_SQL),
    (bronze.department_spelling_audit, bronze.DEPARTMENT_SPELLING_SQL),
    (bronze.employee_name_title_case, bronze.NAME_TITLE_CASE_SQL),
    (bronze.email_collisions, bronze.EMAIL_COLLISIONS_SQL),
    (bronze.bronze_record_validation, bronze.RECORD_VALIDATION_SQL),
    (bronze.employee_load_lineage, bronze.LOAD_LINEAGE_SQL),
    (bronze.bronze_duplicate_records, bronze.DUPLICATE_RECORDS_SQL),
    (bronze.top_resent_employees, bronze.TOP_RESENT_SQL),
    (bronze.bronze_latest_per_employee, bronze.LATEST_PER_EMPLOYEE_SQL),
    (bronze.late_bronze_files, bronze.LATE_BRONZE_FILES_SQL),
    (bronze.open_positions_by_department, bronze.OPEN_POSITIONS_SQL),
    (feed.change_kind_split, feed.CHANGE_KIND_SPLIT_SQL),
    (feed.feed_update_pair_audit, feed.FEED_UPDATE_PAIR_SQL),
    (replay.silver_history_apply, replay.SILVER_APPLY_SQL),
    (replay.ignored_resend_report, replay.IGNORED_RESEND_SQL),
    (replay.unpropagated_delete_report, replay.UNPROPAGATED_DELETE_SQL),
    (snapshots.snapshot_change_feed, snapshots.SNAPSHOT_CHANGE_FEED_SQL),
    (snapshots.snapshot_state_upsert, snapshots.SNAPSHOT_STATE_SQL),
    (snapshots.snapshot_movement_summary, snapshots.SNAPSHOT_MOVEMENT_SQL),
    (snapshots.current_vs_snapshot_reconciliation, snapshots.CURRENT_VS_SNAPSHOT_SQL),
    (ingest.late_landing_files, ingest.LATE_LANDING_SQL),
]

SLOW = [
    (replay.silver_history_replay, replay.REPLAY_SQL),
    (snapshots.snapshot_history_rebuild, snapshots.SNAPSHOT_HISTORY_REBUILD_SQL),
    (replay.gold_replay_per_change_set, replay.GOLD_REPLAY_SQL),
]


@pytest.fixture(scope="module")
def cons():
    return {scale: duck(data_root(scale)) for scale in ("sf0.001", "odd")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, cons, job, sql, scale):
    assert_same_rows(job(spark, data_root(scale)), cons[scale], sql)


@pytest.mark.parametrize("job,sql", SLOW, ids=[c[0].__name__ for c in SLOW])
def test_set_by_set_jobs_match_reference_sql(spark, cons, job, sql):
    assert_same_rows(job(spark, data_root("sf0.001")), cons["sf0.001"], sql)


def test_approximate_quantiles_within_rank_error(spark):
    import math
    root = data_root("odd")
    got = history.approx_salary_quantiles_by_department(spark, root).collect()
    cur = history.employee_current(spark, root).where("salary IS NOT NULL").collect()
    groups = {}
    for r in cur:
        groups.setdefault(r.department, []).append(r.salary)
    assert {r.department for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.department])
        n = len(values)
        assert r.employees == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_within_five_percent(spark):
    root = data_root("odd")
    got = {r.load_date: (r.rows, r.distinct_employees)
           for r in bronze.approx_distinct_employees_by_day(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(root).execute(
        "SELECT CAST(load_time AS DATE), count(*), count(DISTINCT employee_id) FROM employee_bronze GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for day, (rows, e) in exact.items():
        assert got[day][0] == rows
        assert 0.95 * e <= got[day][1] <= 1.05 * e
