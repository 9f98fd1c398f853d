"""CSV landing objects built by the test: parsing, selection, all-or-nothing loads, ingest."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans.ingest import RawLayer, load_landing
from strata.plans.pipeline import Medallion
from strata.schemas import EMPLOYEE_GOLD, EMPLOYEE_SILVER
from strata.sources.landing import validate_objects
from strata.streaming.ingest import ingest_landing

HEADER = "employee_id,first_name,last_name,email,department,hire_date,salary,load_time,source_file\n"


def put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "landing")
    # Records below are made up for the test, including deliberately broken ones.
    put(root, "hr/a.csv", HEADER + '1,"x,y","say ""hi""","multi\nline",IT,2020-01-02,100.005,2025-01-01 00:00:00,a.csv\n'
                                   '2,,"",\\N, padded ,2020-01-02,5,,\n')
    put(root, "hr/csvdir/b.txt", HEADER.replace("\n", "\r\n") + "3,c,d,e@x.io,HR,2021-03-04,10,2025-01-02 03:04:05,b.txt\r\n")
    put(root, "hr/c.txt", "notes, not data\n")
    put(root, "hr/short.csv", HEADER + "4,a,b,c,d,2020-01-02,1,2025-01-01 00:00:00,s\n5,a,b,c,d,2020-01-02,1\n")
    put(root, "hr/badvalue.csv", HEADER + "6,a,b,c,d,2020-13-02,1,2025-01-01 00:00:00,s\n")
    put(root, "hr/header_only.csv", HEADER)
    put(root, "hr/zero.csv", "")
    return root


def test_fields_parse_by_the_csv_rules(spark, landing):
    rows = {r.employee_id: r for r in load_landing(spark, landing, os.path.join(landing, "..", "raw")).collect()}
    assert set(rows) == {1, 2, 3}
    one, two = rows[1], rows[2]
    assert (one.first_name, one.last_name, one.email) == ("x,y", 'say "hi"', "multi\nline")
    assert one.salary == Decimal("100.01") and one.load_time == dt.datetime(2025, 1, 1)
    assert (two.first_name, two.last_name, two.email, two.department) == (None, "", None, " padded ")
    assert two.load_time is None and two.source_file is None
    assert rows[3].source_file == "b.txt"


def test_validation_reports_every_listed_object(spark, landing):
    listing = spark.createDataFrame([(p,) for p in ["hr/a.csv", "hr/csvdir/b.txt", "hr/c.txt", "hr/short.csv",
                                                    "hr/badvalue.csv", "hr/header_only.csv", "hr/zero.csv"]],
                                    "file_path string")
    got = {r.file_path: (r.matched, r.records, r.bad_records, r.status)
           for r in validate_objects(spark, landing, listing).collect()}
    assert got == {"hr/a.csv": (True, 2, 0, "loaded"), "hr/csvdir/b.txt": (True, 1, 0, "loaded"),
                   "hr/c.txt": (False, None, None, "ignored"), "hr/short.csv": (True, 2, 1, "rejected"),
                   "hr/badvalue.csv": (True, 1, 1, "rejected"), "hr/header_only.csv": (True, 0, 0, "empty"),
                   "hr/zero.csv": (True, 0, 0, "empty")}


def test_each_object_loads_once(spark, landing, tmp_path):
    raw_root = str(tmp_path / "raw")
    first = load_landing(spark, landing, raw_root)
    assert first.count() == 3
    put(landing, "hr/a.csv", HEADER + "99,changed,after,load,IT,2020-01-02,1,2025-01-01 00:00:00,a.csv\n")
    put(landing, "hr/new.csv", HEADER + "7,n,e,w,IT,2020-01-02,1,2025-01-01 00:00:00,new.csv\n")
    second = load_landing(spark, landing, raw_root)
    assert [r.employee_id for r in second.collect()] == [7]
    raw = RawLayer(spark, raw_root)
    assert raw.rows().count() == 4
    assert {(r.file_path, r.status) for r in raw.not_loaded().collect()} == {
        ("hr/short.csv", "rejected"), ("hr/badvalue.csv", "rejected"), ("hr/header_only.csv", "empty"),
        ("hr/zero.csv", "empty")}


def test_streaming_ingest_survives_restarts(spark, landing, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    checkpoint = str(tmp_path / "checkpoint")
    ingest_landing(spark, landing, raw, checkpoint).awaitTermination()
    ingest_landing(spark, landing, raw, checkpoint).awaitTermination()
    assert raw.rows().count() == 3
    put(landing, "hr/a.csv", HEADER + "99,rewritten,in,place,IT,2020-01-02,1,2025-01-01 00:00:00,a.csv\n")
    put(landing, "hr/later.csv", HEADER + "8,l,a,t,IT,2020-01-02,1,2025-01-01 00:00:00,later.csv\n")
    ingest_landing(spark, landing, raw, checkpoint).awaitTermination()
    assert sorted(r.employee_id for r in raw.rows().collect()) == [1, 2, 3, 8]


def test_pipeline_restart_after_failure_between_history_and_report(spark, landing, tmp_path):
    pipeline = Medallion(spark, str(tmp_path / "state"))
    pipeline.start(spark.createDataFrame([], EMPLOYEE_SILVER), spark.createDataFrame([], EMPLOYEE_GOLD),
                   spark.createDataFrame([], "employee_id long, bonus_year long, annual_bonus decimal(10,2), "
                                             "performance_score decimal(3,1), load_time timestamp_ntz"))
    run_ts = dt.datetime(2025, 10, 1)
    original = pipeline._refresh_report

    def broken(*args, **kwargs):
        raise RuntimeError("report step interrupted")

    pipeline._refresh_report = broken
    with pytest.raises(RuntimeError):
        pipeline.run_once(landing, run_ts)
    pipeline._refresh_report = original
    assert pipeline.history.applied() == {0, 1} and pipeline.gold.log.runs() == [0]

    restarted = Medallion(spark, str(tmp_path / "state"))
    gold = restarted.run_once(landing, dt.datetime(2025, 10, 2))
    assert restarted.gold.log.runs() == [0, 1]
    assert restarted.history.applied() == {0, 1}
    assert sorted(r.id for r in gold.collect()) == [1, 2, 3]
    assert {r.load_time for r in gold.collect()} == {run_ts}
    assert restarted.run_once(landing, dt.datetime(2025, 10, 3)).where(F.col("load_time") > run_ts).count() == 0


def test_appended_rows_are_published_once_as_plain_inserts(spark, landing, tmp_path):
    from strata.sources.feed import ChangeFeed
    from strata.streaming.ingest import publish_new_loads

    raw = RawLayer(spark, str(tmp_path / "raw"))
    feed = ChangeFeed(spark, str(tmp_path / "feed"))
    ingest_landing(spark, landing, raw, str(tmp_path / "checkpoint")).awaitTermination()
    assert publish_new_loads(spark, raw, feed) == [1]
    assert publish_new_loads(spark, raw, feed) == []
    put(landing, "hr/later.csv", HEADER + "8,l,a,t,IT,2020-01-02,1,2025-01-01 00:00:00,later.csv\n")
    ingest_landing(spark, landing, raw, str(tmp_path / "checkpoint")).awaitTermination()
    assert publish_new_loads(spark, raw, feed) == [2]
    rows = feed.read().collect()
    assert sorted(r.employee_id for r in rows) == [1, 2, 3, 8]
    assert {(r._action, r._is_update) for r in rows} == {("INSERT", False)}
    assert all(r.committed_at is not None and len(r._row_id) == 32 for r in rows)
    assert len({r._row_id for r in rows}) == len(rows)


def test_loads_append_after_an_attached_table(spark, landing, tmp_path):
    existing = str(tmp_path / "existing")
    spark.createDataFrame([(42, "o", "l", "d", "IT", None, None, None, None)],
                          "employee_id long, first_name string, last_name string, email string, department string, "
                          "hire_date date, salary decimal(10,2), load_time timestamp_ntz, source_file string") \
        .write.parquet(existing)
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.attach("000-existing", existing)
    added = load_landing(spark, landing, raw.root)
    assert sorted(r.employee_id for r in added.collect()) == [1, 2, 3]
    assert sorted(r.employee_id for r in raw.rows().collect()) == [1, 2, 3, 42]
