"""Catalogue of the batch jobs by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import backfill, bands, bonus, bronze, feed, gold, history, ingest, replay, snapshots, weekly

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # hand-entered bonuses
    "bonus_bronze_dedup": bonus.bonus_bronze_dedup,
    "bonus_silver_load": bonus.bonus_silver_load,
    "bonus_year_append": bonus.bonus_year_append,
    "bonus_delete_ids": bonus.bonus_delete_ids,
    "bonus_conflicts": bonus.bonus_conflicts,
    "performance_band_by_year": bonus.performance_band_by_year,
    # raw layer
    "bronze_insert_feed": bronze.bronze_insert_feed,
    "department_spelling_audit": bronze.department_spelling_audit,
    "employee_name_title_case": bronze.employee_name_title_case,
    "email_collisions": bronze.email_collisions,
    "bronze_record_validation": bronze.bronze_record_validation,
    "employee_load_lineage": bronze.employee_load_lineage,
    "bronze_duplicate_records": bronze.bronze_duplicate_records,
    "top_resent_employees": bronze.top_resent_employees,
    "bronze_latest_per_employee": bronze.bronze_latest_per_employee,
    "approx_distinct_employees_by_day": bronze.approx_distinct_employees_by_day,
    "late_bronze_files": bronze.late_bronze_files,
    "open_positions_by_department": bronze.open_positions_by_department,
    "bronze_history_backfill": backfill.bronze_history_backfill,
    "bad_export_recall": backfill.bad_export_recall,
    "late_landing_files": ingest.late_landing_files,
    # change feed and history
    "change_kind_split": feed.change_kind_split,
    "feed_update_pair_audit": feed.feed_update_pair_audit,
    "silver_history_apply": replay.silver_history_apply,
    "silver_history_replay": replay.silver_history_replay,
    "ignored_resend_report": replay.ignored_resend_report,
    "unpropagated_delete_report": replay.unpropagated_delete_report,
    "employee_current": history.employee_current,
    "employee_as_of": history.employee_as_of,
    "history_integrity_audit": history.history_integrity_audit,
    "version_change_log": history.version_change_log,
    "history_changes_between": history.history_changes_between,
    "headcount_by_week": history.headcount_by_week,
    "department_headcount_by_week": history.department_headcount_by_week,
    "salary_band_history": bands.salary_band_history,
    "bonus_to_salary_ratio": history.bonus_to_salary_ratio,
    "salary_growth": history.salary_growth,
    "approx_salary_quantiles_by_department": history.approx_salary_quantiles_by_department,
    "duplicate_person_candidates": history.duplicate_person_candidates,
    "tenure_job_level": history.tenure_job_level,
    # report
    "gold_report": gold.gold_report,
    "gold_load": gold.gold_load,
    "gold_report_as_of": gold.gold_report_as_of,
    "employees_without_bonus": gold.employees_without_bonus,
    "gold_reconciliation": gold.gold_reconciliation,
    "gold_department_summary": gold.gold_department_summary,
    "gold_level_performance_matrix": gold.gold_level_performance_matrix,
    "gold_replay_per_change_set": replay.gold_replay_per_change_set,
    # weekly extracts
    "snapshot_change_feed": snapshots.snapshot_change_feed,
    "snapshot_history_rebuild": snapshots.snapshot_history_rebuild,
    "snapshot_state_upsert": snapshots.snapshot_state_upsert,
    "snapshot_movement_summary": snapshots.snapshot_movement_summary,
    "weekly_extract_refresh": weekly.weekly_extract_refresh,
    "current_vs_snapshot_reconciliation": snapshots.current_vs_snapshot_reconciliation,
}
