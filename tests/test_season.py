"""Declared tables, entering a season's bonuses, and report rows without room. All employees are made up."""

import datetime as dt
from decimal import Decimal

from strata.plans.bonus_season import enter_season
from strata.plans.pipeline import Medallion
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_GOLD, EMPLOYEE_SILVER
from strata.sources.declared import DeclaredTable
from strata.sources.objects import write_objects

HEADER = "employee_id,first_name,last_name,email,department,hire_date,salary,load_time,source_file\n"
ENTERED = dt.datetime(2025, 4, 1)


def active(spark, *ids):
    rows = [(i, "a", "b", "a b", None, "IT", None, Decimal(100), Decimal(10), dt.datetime(2024, 1, 1), None, True) for i in ids]
    return spark.createDataFrame(rows, EMPLOYEE_SILVER)


def test_omitted_columns_take_their_default_and_given_nulls_stay(spark, tmp_path):
    table = DeclaredTable(spark, f"{tmp_path}/it's", EMPLOYEE_BONUS_BRONZE, {"load_time": "localtimestamp()"})
    table.set_default("load_time", ENTERED)
    table.insert(spark.createDataFrame([(1, 5), (1, 5)], "employee_id long, bonus_year long"), ["employee_id", "bonus_year"])
    table.insert(spark.createDataFrame([(2, None)], "employee_id long, load_time timestamp_ntz"), ["employee_id", "load_time"])
    again = DeclaredTable(spark, table.path, EMPLOYEE_BONUS_BRONZE)
    assert sorted(map(tuple, again.read().collect())) == [(1, 5, None, None, ENTERED)] * 2 + [(2, None, None, None, None)]
    assert again.read().schema == EMPLOYEE_BONUS_BRONZE


def test_a_season_moves_bands(spark, tmp_path):
    def bonuses(rows):
        return spark.createDataFrame([(i, y, None, Decimal(s), None) for i, y, s in rows], EMPLOYEE_BONUS_BRONZE)

    stored = bonuses([(1, 2023, "5.0"), (2, 2023, "4.0"), (3, 2023, "5.0"), (9, 2023, "5.0")])
    entries = bonuses([(1, 2024, "3.0"), (2, 2024, "4.4"), (4, 2024, "4.5"), (4, 2024, "4.5"), (9, 2024, "1.0"), (None, 2024, "5.0")]).drop("load_time")
    moved = enter_season(spark, str(tmp_path), stored, entries, active(spark, 1, 2, 3, 4, None), spark.createDataFrame([], EMPLOYEE_GOLD), ENTERED)
    assert sorted(map(tuple, moved.collect())) == [(1, Decimal("5.0"), Decimal("3.0"), "High Performer", "Low Performer"),
                                                   (4, None, Decimal("5.0"), "Low Performer", "High Performer")]
    kept = spark.read.parquet(f"{tmp_path}/employee_bonus_bronze")
    assert kept.where(f"load_time = timestamp_ntz'{ENTERED}'").count() == 6 and kept.where("load_time is null").count() == 4


def test_rows_without_room_are_set_aside_and_later_bonuses_count(spark, tmp_path):
    chain, landing = Medallion(spark, f"{tmp_path}/state"), f"{tmp_path}/landing"
    chain.start(active(spark), spark.createDataFrame([], EMPLOYEE_GOLD), spark.createDataFrame([], EMPLOYEE_BONUS_BRONZE))

    def land(name, *records):
        write_objects(spark.createDataFrame([(name, HEADER + "\n".join(records))], "file_path string, content string"), landing)

    land("a.csv", "1,A,B,,IT,2020-01-01,100,,", f"2,A,{'x' * 300},,IT,2020-01-01,100,,", "3,A,B,,IT,2020-01-01,99999999,,")
    rows = chain.run_once(landing, ENTERED).collect()
    assert [(r.id, r.performance_status) for r in rows] == [(1, "Low Performer")]
    assert sorted((r.id, r.total_salary) for r in chain.set_aside().collect()) == [(2, 110), (3, Decimal("109999998.90"))]
    chain.enter_bonuses(spark.createDataFrame([(1, 2025, Decimal(5))], "employee_id long, bonus_year long, performance_score decimal(3,1)"))
    assert chain.run_once(landing, ENTERED).first().performance_status == "Low Performer"
    land("b.csv", "4,A,B,,IT,2020-01-01,100,,")
    rows = Medallion(spark, f"{tmp_path}/state").run_once(landing, ENTERED + dt.timedelta(1)).collect()
    assert sorted((r.id, r.performance_status) for r in rows) == [(1, "High Performer"), (4, "Low Performer")]
