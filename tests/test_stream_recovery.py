"""History maintenance survives a re-executed micro-batch and refuses out-of-order sets."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans.replay import HistoryMaintainer
from strata.schemas import EMPLOYEE_CHANGES, EMPLOYEE_SILVER
from strata.session import work_dir
from strata.streaming.history import apply_batch


def batch(spark, rows):
    # Change rows below are made up for the test.
    data = [(i, "f", "l", None, "IT", None, Decimal(s), None, None, action, upd, f"{seq:032x}", seq,
             dt.datetime(2025, 1, 1) + dt.timedelta(days=7 * seq)) for i, action, upd, s, seq in rows]
    return spark.createDataFrame(data, EMPLOYEE_CHANGES)


def test_reexecuted_batch_applies_nothing_twice(spark):
    m = HistoryMaintainer(spark, work_dir(spark, "recovery"))
    m.start_from(spark.createDataFrame([], EMPLOYEE_SILVER))
    first = batch(spark, [(1, "INSERT", False, "10.00", 1), (2, "INSERT", False, "20.00", 2),
                          (1, "DELETE", True, "10.00", 2), (1, "INSERT", True, "11.00", 2)])
    assert apply_batch(m, first) == [1, 2]
    before = sorted(map(tuple, m.history().collect()), key=str)
    assert apply_batch(m, first) == []
    assert sorted(map(tuple, m.history().collect()), key=str) == before
    assert m.history().where("employee_id = 1 AND is_active").first().salary == Decimal("11.00")


def test_out_of_order_set_is_refused(spark):
    m = HistoryMaintainer(spark, work_dir(spark, "order"))
    m.start_from(spark.createDataFrame([], EMPLOYEE_SILVER))
    apply_batch(m, batch(spark, [(1, "INSERT", False, "10.00", 3)]))
    with pytest.raises(ValueError, match="arrived after"):
        apply_batch(m, batch(spark, [(2, "INSERT", False, "10.00", 2)]))
