"""Ingest, the feed and the chain after stops, late files and idle runs. Employees are made up."""

import datetime as dt
import os

from strata.plans.ingest import RawLayer
from strata.plans.pipeline import Medallion
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_GOLD, EMPLOYEE_SILVER
from strata.sources import fs
from strata.sources.feed import ChangeFeed
from strata.streaming import ingest

HEADER = "employee_id,first_name,last_name,email,department,hire_date,salary,load_time,source_file\n"


def put(root, name, ids, bad=False, age_days=0):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(HEADER + "".join(f"{i},A,B,a@b,HR,2020-01-01,{'x' if bad else 100},2025-01-01 00:00:00,f\n" for i in ids))
    when = dt.datetime.now().timestamp() - 86400 * age_days
    os.utime(path, (when, when))


def ids(frame):
    return sorted(r[0] for r in frame.select("employee_id").collect())


def test_an_old_file_that_arrives_late_is_loaded(spark, tmp_path):
    landing, raw = f"{tmp_path}/landing", RawLayer(spark, f"{tmp_path}/raw")
    put(landing, "new.csv", [1])
    ingest.ingest_landing(spark, landing, raw, f"{tmp_path}/checkpoint").awaitTermination()
    put(landing, "old é %.csv", [2], age_days=10)
    ingest.ingest_landing(spark, landing, raw, f"{tmp_path}/checkpoint").awaitTermination()
    assert ids(raw.rows()) == [1, 2]
    assert {r.file_path for r in raw.log().collect()} == {"new.csv", "old é %.csv"}


def test_an_empty_marker_counts_as_absent(spark, tmp_path):
    path = f"{tmp_path}/marker"
    open(path, "w").close()
    assert not fs.has_content(spark, path) and fs.glob(spark, path, filled=True) == []
    assert fs.create_once(spark, path, "first") and not fs.create_once(spark, path, "second")
    assert fs.read_text(spark, path) == "first"


def test_a_stop_while_publishing_repeats_no_row(spark, tmp_path, monkeypatch):
    landing, raw, feed = f"{tmp_path}/landing", RawLayer(spark, f"{tmp_path}/raw"), ChangeFeed(spark, f"{tmp_path}/feed")
    put(landing, "a.csv", [1, 2])
    ingest.ingest_landing(spark, landing, raw, f"{tmp_path}/checkpoint").awaitTermination()
    with monkeypatch.context() as patch:
        patch.setattr(feed, "publish", lambda *_: 1 / 0)
        try:
            ingest.publish_new_loads(spark, raw, feed)
        except ZeroDivisionError:
            pass
    assert ingest.publish_new_loads(spark, raw, feed) == [1]
    assert ingest.publish_new_loads(spark, raw, feed) == []
    assert ids(feed.read()) == [1, 2]


def test_idle_and_rejected_runs_change_nothing(spark, tmp_path):
    landing, chain = f"{tmp_path}/landing", Medallion(spark, f"{tmp_path}/state")
    empty = [spark.createDataFrame([], s) for s in (EMPLOYEE_SILVER, EMPLOYEE_GOLD, EMPLOYEE_BONUS_BRONZE)]
    chain.start(*empty)
    put(landing, "bad.csv", [9], bad=True)
    for day in (1, 2):
        assert chain.run_once(landing, dt.datetime(2025, 10, day)).count() == 0
    assert chain.gold.log.runs() == [0]
    put(landing, "good.csv", [7])
    rows = chain.run_once(landing, dt.datetime(2025, 12, 25)).collect()
    assert [(r.id, r.load_time) for r in rows] == [(7, dt.datetime(2025, 12, 25))]
