"""Declared schemas of the warehouse tables, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SCORE = T.DecimalType(3, 1)
SUM_OF_MONEY = T.DecimalType(20, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEE_COLUMNS = (
    ("employee_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("department", T.StringType()),
    ("hire_date", T.DateType()),
    ("salary", MONEY),
)

EMPLOYEE_BRONZE = _struct(*EMPLOYEE_COLUMNS, ("load_time", T.TimestampNTZType()), ("source_file", T.StringType()))

CHANGE_COLUMNS = (("_action", T.StringType()), ("_is_update", T.BooleanType()))

EMPLOYEE_CHANGES = _struct(*[(f.name, f.dataType) for f in EMPLOYEE_BRONZE.fields], *CHANGE_COLUMNS,
                           ("_row_id", T.StringType()), ("change_seq", T.LongType()),
                           ("committed_at", T.TimestampNTZType()))

EMPLOYEE_SILVER = _struct(
    ("employee_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("department", T.StringType()),
    ("hire_date", T.DateType()),
    ("salary", MONEY),
    ("annual_bonus", MONEY),
    ("start_date", T.TimestampNTZType()),
    ("end_date", T.TimestampNTZType()),
    ("is_active", T.BooleanType()),
)

EMPLOYEE_BONUS_BRONZE = _struct(
    ("employee_id", T.LongType()),
    ("bonus_year", T.LongType()),
    ("annual_bonus", MONEY),
    ("performance_score", SCORE),
    ("load_time", T.TimestampNTZType()),
)

EMPLOYEE_BONUS_SILVER = _struct(*[(f.name, f.dataType) for f in EMPLOYEE_BONUS_BRONZE.fields[:4]])

EMPLOYEE_GOLD = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("email_address", T.StringType()),
    ("total_salary", MONEY),
    ("department_name", T.StringType()),
    ("job_level", T.StringType()),
    ("performance_status", T.StringType()),
    ("load_time", T.TimestampNTZType()),
)

# Declared VARCHAR lengths of the reporting table's text columns.
GOLD_TEXT_LIMITS = {
    "name": 255,
    "email_address": 255,
    "department_name": 100,
    "job_level": 50,
    "performance_status": 50,
}

EMPLOYEE_SNAPSHOTS = _struct(("snapshot_date", T.DateType()), *EMPLOYEE_COLUMNS)

# Columns an employee version is compared on when deciding whether a record changed.
TRACKED_COLUMNS = ("first_name", "last_name", "email", "department", "hire_date", "salary")

# The id HR exports use for open positions rather than a person.
PLACEHOLDER_ID = 9999999


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
