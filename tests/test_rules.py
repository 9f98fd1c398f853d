"""Boundary values of the business rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import (full_name, job_level, percent_of, performance_status, round_score, tenure_months,
                              title_case, total_compensation, try_number, valid_email)
from strata.operators.relational import delete_where


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_percent_of_rounds_half_up(spark):
    assert one(spark, percent_of, Decimal("100.05"), "decimal(10,2)") == Decimal("10.01")


@pytest.mark.parametrize("text,expected", [("4.5", 5), ("-2.5", -3), ("1e3", 1000), ("x", None), ("", None),
                                           ("1,000", None), (" 7 ", 7)])
def test_try_number(spark, text, expected):
    got = one(spark, try_number, text, "string")
    assert (None if got is None else int(got)) == expected


# Names below are made up for the test.
@pytest.mark.parametrize("text,expected", [
    ("mary-jane o'neil", "Mary-Jane O'neil"), ("j.r. mcDONALD", "J.R. Mcdonald"), ("éLODIE 3rd", "Élodie 3rd"),
    ("", ""), (None, None), ("  two  spaces ", "  Two  Spaces ")])
def test_title_case(spark, text, expected):
    assert one(spark, title_case, text, "string") == expected


def test_title_case_ignores_input_case(spark):
    df = spark.createDataFrame([("ÅSA o'BRIEN-smith",)], "v string")
    a, b = df.select(title_case(F.col("v")), title_case(F.lower("v"))).first()
    assert a == b


def test_total_compensation_overflow(spark):
    df = spark.createDataFrame([(Decimal("90909090.90"),), (None,)], "s decimal(10,2)")
    got = [r.t for r in df.select(total_compensation("s", percent_of("s")).alias("t")).collect()]
    assert got == [Decimal("99999999.99"), Decimal("0.00")]
    bad = spark.createDataFrame([(Decimal("90909090.91"),)], "s decimal(10,2)")
    with pytest.raises(Exception):
        bad.select(total_compensation("s", percent_of("s"))).collect()


@pytest.mark.parametrize("hire,as_of,months", [(dt.date(2019, 6, 14), dt.date(2025, 6, 15), 72.03225806),
                                               (dt.date(2018, 2, 28), dt.date(2024, 2, 29), 72.0),
                                               (dt.date(2026, 1, 1), dt.date(2025, 6, 15), -6.5483871)])
def test_tenure_months(spark, hire, as_of, months):
    df = spark.createDataFrame([(hire,)], "h date")
    assert df.select(tenure_months("h", F.lit(as_of)).alias("m")).first().m == pytest.approx(months, abs=1e-8)


@pytest.mark.parametrize("months,level", [(72.03, "Senior Consulant"), (72.0, "Consultant"), (48.03, "Consultant"),
                                          (48.0, "Analyst"), (None, "Analyst"), (-3.0, "Analyst")])
def test_job_level(spark, months, level):
    assert one(spark, job_level, months, "double") == level


@pytest.mark.parametrize("score,band", [("3.4", "Low Performer"), ("3.5", "Average Performer"),
                                        ("4.4", "Average Performer"), ("4.5", "High Performer"), (None, "Low Performer")])
def test_rounded_score_bands(spark, score, band):
    value = None if score is None else Decimal(score)
    assert one(spark, lambda c: performance_status(round_score(c)), value, "decimal(3,1)") == band


def test_full_name_null_if_either_part_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, "b")], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["a b", None, None]


def test_delete_where_keeps_null_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert sorted([r.k for r in delete_where(df, F.col("k").isin(1)).collect()], key=str) == [2, None]


@pytest.mark.parametrize("email,ok", [("a@b.c", True), (" a@b.co ", True), ("@b.c", False), ("a@@b.c", False),
                                      ("a@bc", False), ("a@.c", False), ("a@b.", False), ("a@b..c", True)])
def test_email_shape(spark, email, ok):
    assert one(spark, valid_email, email, "string") is ok
