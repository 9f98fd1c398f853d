"""The stored history: a run rewrites only the parts that its ids fall into. Employees are made up."""

import datetime as dt
from decimal import Decimal

from strata.plans.replay import HistoryMaintainer
from strata.schemas import EMPLOYEE_CHANGES, EMPLOYEE_SILVER
from strata.sources import fs
from strata.sources.store import HistoryVersions
from strata.sources.tables import conform

DAY = dt.datetime(2025, 1, 1)


def changes(spark, run, *rows):
    data = [(i, "f", "l", None, None, None, Decimal(run), None, None, action, update, "r", run, DAY) for i, action, update in rows]
    return spark.createDataFrame(data, EMPLOYEE_CHANGES)


def test_a_set_of_one_row_rewrites_one_bucket(spark, tmp_path):
    whole, parted = (HistoryMaintainer(spark, f"{tmp_path}/{name}") for name in ("whole", "parted"))
    parted.store = HistoryVersions(spark, f"{tmp_path}/parted/history", EMPLOYEE_SILVER, rows_per_bucket=10)
    start = [(i, "a", "b", "a b", None, None, None, None, None, DAY, None, True) for i in [*range(100), None]]
    sets = [[(5, "DELETE", True), (5, "INSERT", True)], [(i, "INSERT", False) for i in range(90, 130)], [(7, "DELETE", True)], [(None, "INSERT", False)]]
    for store in (whole, parted):
        store.start_from(spark.createDataFrame(start, EMPLOYEE_SILVER))
        for run, rows in enumerate(sets, start=1):
            assert store.apply(run, DAY + dt.timedelta(run), changes(spark, run, *rows))
            assert not store.apply(run, DAY, changes(spark, run, *rows))
    for run in range(5):
        assert sorted(map(tuple, parted.history(run).collect()), key=str) == sorted(map(tuple, whole.history(run).collect()), key=str)
        assert parted.active(run).count() == whole.active(run).count()
    written = [len(fs.glob(spark, f"{tmp_path}/parted/history/run=00000000{run}/attempt=*/part=active/bucket=*")) for run in range(5)]
    assert written[0] == 11 and written[1] == 1 and written[2] > 5 and written[3] <= 1 and written[4] == 1


def test_a_large_history_is_written_by_many_tasks_one_file_each(spark, tmp_path):
    start = spark.range(250_000).selectExpr("id AS employee_id", "timestamp_ntz'2025-01-01' AS start_date", "true AS is_active")
    HistoryMaintainer(spark, str(tmp_path)).start_from(conform(start, EMPLOYEE_SILVER))
    files = fs.glob(spark, f"{tmp_path}/history/run=000000000/attempt=*/part=active/bucket=*/*.parquet")
    assert len(files) == len({path.rsplit("/", 2)[1] for path in files}) == 3
