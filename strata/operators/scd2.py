"""Type-2 employee history: applying change sets, the current view and point-in-time views.

A version is a row with ``start_date``, ``end_date`` (NULL while open) and ``is_active``. A
closed version's ``end_date`` equals its successor's ``start_date``, so a version is in effect
during the half-open interval ``[start_date, end_date)``.

Effect of one change set at run time T (ids match by equality against the history as it was
before the run; NULL never matches):

=========  ===========  ==========================================================
_action    _is_update   effect
=========  ===========  ==========================================================
DELETE     true         closes every active version of the id (is_active false, end T)
INSERT     false        opens a version only if the id has no active version
INSERT     true         always opens a version (no check that anything changed)
DELETE     false        nothing: hard deletes do not reach the history
=========  ===========  ==========================================================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import full_name, percent_of
from strata.functions.time import ntz
from strata.operators.merge import merge
from strata.operators.relational import active_rows, changes_of, top_per_key
from strata.schemas import EMPLOYEE_SILVER, names

KEY = "employee_id"
HISTORY_COLUMNS = names(EMPLOYEE_SILVER)

# Tie-break among versions that start at the same instant: these columns ascending, NULLs last.
VERSION_TIEBREAK = ("full_name", "email", "department", "hire_date", "salary", "annual_bonus", "end_date")


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ntz(value)


def new_versions(rows: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Open one version per employee row: derived full name and 10% bonus, start at ``run_ts``."""
    return rows.select(*[expr.alias(name) for name, expr in version_values(run_ts).items()])


def version_values(run_ts: dt.datetime | Column) -> dict[str, Column]:
    """History column -> expression over a feed row, for a version opened at ``run_ts``."""
    return {
        "employee_id": F.col("employee_id"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "full_name": full_name("first_name", "last_name"),
        "email": F.col("email"),
        "department": F.col("department"),
        "hire_date": F.col("hire_date"),
        "salary": F.col("salary"),
        "annual_bonus": percent_of("salary"),
        "start_date": _ts(run_ts),
        "end_date": F.lit(None).cast("timestamp_ntz"),
        "is_active": F.lit(True),
    }


def apply_change_set(history: DataFrame, changes: DataFrame, run_ts: dt.datetime | Column,
                     only_active: bool = False) -> DataFrame:
    """Apply one change set at one run time; returns the whole history after the run.

    Closing old images and opening versions for new keys is one conditional merge on the
    active versions; new update images are appended. Inactive versions bypass every join
    (``only_active`` says the input holds active versions only, so there is nothing to
    bypass). Fails if two update rows would close the same active version.
    """
    ts = _ts(run_ts)
    is_old_image = (F.col("_action") == "DELETE") & F.col("_is_update")
    is_plain_insert = (F.col("_action") == "INSERT") & ~F.col("_is_update")
    values = version_values(ts)
    merged = merge(
        history.select(*HISTORY_COLUMNS), changes, [KEY],
        target_if=None if only_active else F.col("is_active"),
        update_if=is_old_image,
        updates={"is_active": F.lit(False), "end_date": ts},
        insert_if=is_plain_insert,
        inserts=values,
        cardinality_error="two update rows close the same active history row",
    )
    return merged.unionByName(new_versions(changes_of(changes, "INSERT", True), ts))


def scd2_close(history: DataFrame, changes: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """The history with every active version of an old update image's id closed at ``run_ts``."""
    ts = _ts(run_ts)
    return merge(history.select(*HISTORY_COLUMNS), changes, [KEY], target_if=F.col("is_active"),
                 update_if=(F.col("_action") == "DELETE") & F.col("_is_update"),
                 updates={"is_active": F.lit(False), "end_date": ts},
                 cardinality_error="two update rows close the same active history row")


def scd2_insert_new(history: DataFrame, changes: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Versions opened by plain inserts whose id has no active version (NULL ids always open)."""
    inserts = changes_of(changes, "INSERT", False)
    present = active_rows(history).select(KEY).join(inserts.select(KEY), on=KEY, how="left_semi")
    fresh = inserts.join(present, on=KEY, how="left_anti")
    return new_versions(fresh, run_ts)


def scd2_append_version(changes: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Versions opened by new update images; these always open."""
    return new_versions(changes_of(changes, "INSERT", True), run_ts)


def version_order() -> list[Column]:
    """Latest start first, then the deterministic tie-break."""
    return [F.col("start_date").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in VERSION_TIEBREAK]


def current_versions(history: DataFrame) -> DataFrame:
    """One current version per id (NULL ids one group): filter to active rows, then keep the
    latest. Filtering first matters: an id whose latest version is closed but which still has
    an older active one keeps that one."""
    latest = top_per_key(active_rows(history), [KEY], version_order())
    return latest.select(KEY, "full_name", "email", "department", "hire_date", "salary", "annual_bonus",
                         "start_date", "end_date", "is_active")


def in_effect(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """Versions in effect at ``at`` ([start_date, end_date) contains it); ``is_active`` ignored."""
    t = _ts(at)
    return history.where((F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t)))


def versions_as_of(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """Each non-NULL id's record at ``at``: its latest version in effect then."""
    effective = in_effect(history.where(F.col(KEY).isNotNull()), at)
    return top_per_key(effective, [KEY], version_order()).select(
        KEY, "full_name", "email", "department", "hire_date", "salary", "annual_bonus", "start_date", "end_date")
