"""Typed tables and small relational helpers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.relational import changes_of, presentation_order, top_per_key
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_GOLD, GOLD_TEXT_LIMITS
from strata.sources.tables import append_rows, bind_by_position, conform, enforce_text_limits, insert_rows

T0 = dt.datetime(2025, 1, 2, 3, 4, 5)


def test_conform_casts_and_fills_defaults_but_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([(1, "2024", "10.005", None)], "employee_id int, bonus_year string, "
                                                              "annual_bonus string, load_time timestamp_ntz")
    out = conform(df, EMPLOYEE_BONUS_BRONZE, {"load_time": F.lit(T0)}).first()
    assert out.bonus_year == 2024 and out.annual_bonus == Decimal("10.01") and out.load_time is None
    filled = conform(df.drop("load_time"), EMPLOYEE_BONUS_BRONZE, {"load_time": F.lit(T0).cast("timestamp_ntz")})
    assert filled.first().load_time == T0 and filled.first().performance_score is None


def test_bind_by_position_ignores_names(spark):
    df = spark.createDataFrame([(7, 2023, Decimal("1.00"), Decimal("4.5"), None)],
                               "a long, b long, c decimal(10,2), d decimal(3,1), e timestamp_ntz")
    out = bind_by_position(df, EMPLOYEE_BONUS_BRONZE)
    assert out.columns == EMPLOYEE_BONUS_BRONZE.names and out.first().employee_id == 7
    with pytest.raises(ValueError):
        bind_by_position(df.drop("e"), EMPLOYEE_BONUS_BRONZE)


def test_insert_rows_fills_load_time_only_when_omitted(spark):
    rows = insert_rows(spark, EMPLOYEE_BONUS_BRONZE, [(1, 2023, Decimal("5.00"), Decimal("4.5"))],
                       ["employee_id", "bonus_year", "annual_bonus", "performance_score"], load_time=T0)
    assert rows.first().load_time == T0


def test_append_rows_keeps_stored_rows_repeats_and_nulls(spark, tmp_path):
    columns = ["employee_id", "bonus_year", "annual_bonus", "performance_score"]
    first = insert_rows(spark, EMPLOYEE_BONUS_BRONZE, [(1, 2023, Decimal("5.00"), None)], columns, load_time=T0)
    path = str(tmp_path / "bonuses")
    append_rows(first, EMPLOYEE_BONUS_BRONZE, path)
    append_rows(first.toDF("a", "b", "c", "d", "e"), EMPLOYEE_BONUS_BRONZE, path)
    unstamped = spark.createDataFrame([(2, None, None, None, None)], EMPLOYEE_BONUS_BRONZE)
    stored = append_rows(unstamped, EMPLOYEE_BONUS_BRONZE, path)
    assert stored.schema.names == EMPLOYEE_BONUS_BRONZE.names
    assert sorted((r.employee_id, r.annual_bonus, r.load_time) for r in stored.collect() if r.employee_id == 1) == \
        [(1, Decimal("5.00"), T0)] * 2
    assert [tuple(r) for r in stored.where("employee_id = 2").collect()] == [(2, None, None, None, None)]


def test_text_limits_fail_before_writing(spark, tmp_path):
    long_name = "x" * (GOLD_TEXT_LIMITS["department_name"] + 1)
    df = spark.createDataFrame([(1, "a", "b", Decimal("1.00"), long_name, "Analyst", "Low Performer", T0)],
                               EMPLOYEE_GOLD)
    with pytest.raises(Exception, match="department_name longer than 100"):
        enforce_text_limits(df, GOLD_TEXT_LIMITS, "employee_gold").write.parquet(str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_presentation_order_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (3,), (1,)], "k long")
    assert [r.k for r in presentation_order(df, "k").collect()] == [1, 3, None]


def test_changes_of_matches_action_text_exactly(spark):
    df = spark.createDataFrame([("INSERT", False), ("insert", False), ("INSERT", True), ("DELETE", None)],
                               "_action string, _is_update boolean")
    assert changes_of(df, "INSERT", False).count() == 1
    assert changes_of(df, "DELETE", True).count() == 0


def test_top_per_key_groups_null_keys_together(spark):
    df = spark.createDataFrame([(None, 1), (None, 5), (1, 2)], "k long, v long")
    got = {r.k: r.v for r in top_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got == {None: 5, 1: 2}
