"""Column expressions for the business rules; all built from Spark's JVM-side functions."""

from strata.functions.rules import (
    ANALYST, AVERAGE_PERFORMER, CONSULTANT, HIGH_PERFORMER, HUMAN_RESOURCE, INFORMATION_TECHNOLOGY,
    LOW_PERFORMER, SENIOR_CONSULTANT, full_name, job_level, normalize_department, percent_of,
    performance_status, round_score, tenure_months, total_compensation, try_number, whole_units,
)
from strata.functions.text import changed_columns, fold_text, title_case, valid_email

__all__ = [
    "ANALYST", "AVERAGE_PERFORMER", "CONSULTANT", "HIGH_PERFORMER", "HUMAN_RESOURCE", "INFORMATION_TECHNOLOGY",
    "LOW_PERFORMER", "SENIOR_CONSULTANT", "changed_columns", "fold_text", "full_name", "job_level",
    "normalize_department", "percent_of", "performance_status", "round_score", "tenure_months", "title_case",
    "total_compensation", "try_number", "valid_email", "whole_units",
]
