"""Landing objects of any name and ending: record places, rejects, archiving. All objects are made up."""

import os

import pytest

from strata.plans.ingest import RawLayer, load_landing
from strata.sources.landing import rejected_objects
from strata.sources.objects import list_objects, move_objects, raw_records, write_objects
from strata.streaming.ingest import archive_loaded, ingest_landing, landing_inventory

HEADER = "employee_id,first_name,last_name,email,department,hire_date,salary,load_time,source_file\n"
GOOD = "{},A,B,a@b,HR,2020-01-01,100,2025-01-01 00:00:00,f"


def objects(spark, root, contents):
    write_objects(spark.createDataFrame(list(contents.items()), "file_path string, content string"), root)
    return root


def test_listing_finds_every_object(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c", "x/d", "x/_y/e é+%.csv", "x/y/z/u/v/w.csv"]
    root = objects(spark, f"{tmp_path}/in", {name: name for name in names} | {"x/empty": ""})
    assert {r.file_path: r.size for r in list_objects(spark, root).collect()} == {n: len(n.encode()) for n in names} | {"x/empty": 0}
    assert {r.file_path for r in list_objects(spark, f"file://{root}").collect()} == {*names, "x/empty"}
    assert list_objects(spark, f"{tmp_path}/none").count() == 0


def test_records_keep_their_place_and_text(spark, tmp_path):
    text = 'h\r\n1,"a\nb\r\nc",""""\r\n\n  \n2,x"y\n3,"""",z\r\n"q",r\r4,"open\nfor ever'
    root = objects(spark, f"{tmp_path}/in", {"o": text, "empty": "", "header": "h", "last": "h\nx"})
    found = sorted(tuple(r) for r in raw_records(list_objects(spark, root), root).collect())
    assert found == [("last", 1, 2, "x"), ("o", 1, 2, '1,"a\nb\r\nc",""""'), ("o", 2, 6, "  "), ("o", 3, 7, '2,x"y'), ("o", 4, 8, '3,"""",z'),
                     ("o", 5, 9, '"q",r\r4,"open\nfor ever')]


def test_mixed_endings_and_hidden_names_load(spark, tmp_path):
    mixed = HEADER + GOOD.format(1) + "\r\n" + GOOD.format(2) + "\n" + GOOD.format(3) + "\r\n"
    root = objects(spark, f"{tmp_path}/in", {"mixed.csv": mixed, "_a.csv": HEADER + GOOD.format(4), ".b/csv": HEADER + GOOD.format(5)})
    rows = load_landing(spark, root, f"{tmp_path}/raw").collect()
    assert sorted((r.employee_id, r.source_file) for r in rows) == [(i, "f") for i in range(1, 6)]


def test_rejected_objects_show_the_first_misfit(spark, tmp_path):
    good = GOOD.format(1).replace("A", '"A\nA"')
    root = objects(spark, f"{tmp_path}/in", {
        "short.csv": f"{HEADER}{good}\n{good}\r\n5, x\r\n6\n", "value.csv": f"{HEADER}{GOOD.format('x')}\n", "good.csv": HEADER + good,
        "note.txt": "a\nb\n", "zero.csv": ""})
    assert sorted(tuple(r) for r in rejected_objects(spark, root).collect()) == [("short.csv", 3, 6, "5, x"), ("value.csv", 1, 2, GOOD.format("x"))]


def test_a_stop_between_loading_and_archiving_loses_and_repeats_nothing(spark, tmp_path):
    landing, archive, raw = f"{tmp_path}/in", f"{tmp_path}/kept", RawLayer(spark, f"{tmp_path}/raw")
    objects(spark, landing, {"x/a.csv": HEADER + GOOD.format(1), "b.csv": HEADER, "bad.csv": HEADER + "1\n", "n.txt": "n"})
    raw.load(landing)
    # The run stops here, after one of two moves.
    assert move_objects(list_objects(spark, landing).where("file_path = 'b.csv'"), landing, archive) == 1
    objects(spark, landing, {"x/c.csv": HEADER + GOOD.format(2) + "\n" + GOOD.format(3)})
    for _ in range(2):
        ingest_landing(spark, landing, raw, f"{tmp_path}/checkpoint", archive_root=archive).awaitTermination()
        assert {(r.file_path, r.place, r.rows) for r in landing_inventory(spark, landing, archive, raw).collect()} == {
            ("x/a.csv", "archive", 1), ("b.csv", "archive", 0), ("x/c.csv", "archive", 2), ("bad.csv", "landing", 0), ("n.txt", "landing", 0)}
        assert sorted(r.employee_id for r in raw.rows().collect()) == [1, 2, 3]
    assert archive_loaded(spark, landing, archive, raw) == 0 and not os.path.exists(f"{landing}/x/a.csv")


@pytest.mark.parametrize("size", [10, 10_001])
def test_long_objects_keep_all_records(spark, tmp_path, size):
    root = objects(spark, f"{tmp_path}/in", {"a.csv": "h\n" + "".join(f"{i}\n" for i in range(size))})
    found = raw_records(list_objects(spark, root), root).selectExpr("count(*)", "max(record_number)", "max(line_number)").first()
    assert tuple(found) == (size, size, size + 1)
