"""Time-zone-free timestamp helpers.

The warehouse's timestamps are wall-clock values without a zone (``timestamp_ntz``). Literals are
built from text and differences are taken with ``timestamp_diff``, so results do not depend on
the session or the Python process time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock value."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both wall-clock timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)
