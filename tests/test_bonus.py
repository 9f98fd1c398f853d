"""The hand-entered bonus seed: insert, copies, delete, one row per employee, cleaning."""

from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.relational import delete_keys
from strata.plans.bonus import clean_bonuses, dedup_bonuses
from strata.schemas import EMPLOYEE_BONUS_BRONZE
from strata.sources.tables import insert_rows

# Bonuses made up for the test, at the limits of rounding: id -> (amount, score, cleaned amount, cleaned score).
KEPT = {101: ("1200.49", "0.4", "1200.00", "0.0"), 102: ("1200.50", "0.5", "1201.00", "1.0"),
        103: ("0.00", "2.5", "0.00", "3.0"), 104: ("99999.99", "4.9", "100000.00", "5.0")}
DELETED = [105, 106, 107]


def seed(spark):
    rows = [(i, 2024, Decimal(v[0]), Decimal(v[1])) for i, v in KEPT.items()]
    rows += [(i, 2024, Decimal("10.00"), Decimal("1.0")) for i in DELETED]
    rows += [r for r in rows if r[0] in (101, 105)]
    return insert_rows(spark, EMPLOYEE_BONUS_BRONZE, rows, ["employee_id", "bonus_year", "annual_bonus",
                                                             "performance_score"])


def test_deleted_ids_go_and_copies_count_once(spark):
    bronze = seed(spark)
    assert bronze.count() == 9
    assert bronze.where(F.col("load_time").isNotNull()).count() == 0
    kept = delete_keys(bronze, "employee_id", spark.createDataFrame([(i,) for i in DELETED], "employee_id long"))
    assert kept.count() == 5
    silver = {r.employee_id: (str(r.annual_bonus), str(r.performance_score)) for r in
              clean_bonuses(dedup_bonuses(kept)).collect()}
    assert silver == {i: v[2:] for i, v in KEPT.items()}


def test_dedup_prefers_latest_year_then_amount_then_score(spark):
    rows = [(1, 2022, Decimal("9000.00"), Decimal("5.0")), (1, 2024, Decimal("10.00"), None),
            (1, 2024, Decimal("10.00"), Decimal("1.0")), (1, None, Decimal("99999.00"), Decimal("5.0")),
            (None, 2023, Decimal("1.00"), Decimal("1.0")), (None, 2024, None, Decimal("1.0"))]
    df = spark.createDataFrame(rows, "employee_id long, bonus_year long, annual_bonus decimal(10,2), "
                                     "performance_score decimal(3,1)")
    got = {r.employee_id: (r.bonus_year, r.annual_bonus, r.performance_score) for r in dedup_bonuses(df).collect()}
    assert got == {1: (2024, Decimal("10.00"), Decimal("1.0")), None: (2024, None, Decimal("1.0"))}


def test_cleaning_rounds_amounts_and_scores(spark):
    rows = [(1, 2024, Decimal("3658.14"), Decimal("4.4")), (2, 2024, Decimal("2401.50"), Decimal("3.5")),
            (3, 2024, None, None)]
    df = spark.createDataFrame(rows, "employee_id long, bonus_year long, annual_bonus decimal(10,2), "
                                     "performance_score decimal(3,1)")
    got = {r.employee_id: (str(r.annual_bonus), None if r.performance_score is None else str(r.performance_score))
           for r in clean_bonuses(df).collect()}
    assert got == {1: ("3658.00", "4.0"), 2: ("2402.00", "4.0"), 3: ("0.00", None)}


def test_conflicts_count_copies_with_nulls_equal(spark, tmp_path):
    from strata.plans.bonus import bonus_conflicts
    # Bonus rows below are made up for the test.
    rows = [(1, 2023, Decimal("5.00"), None, None), (1, 2023, Decimal("5.00"), None, None),
            (1, 2024, Decimal("6.00"), Decimal("4.5"), None),
            (2, None, None, None, None), (2, None, None, None, None),
            (3, 2023, Decimal("1.00"), Decimal("1.0"), None),
            (None, 2023, Decimal("1.00"), Decimal("1.0"), None), (None, 2023, Decimal("1.00"), Decimal("1.0"), None)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "employee_id long, bonus_year long, annual_bonus decimal(10,2), "
                                "performance_score decimal(3,1), load_time timestamp_ntz") \
        .write.parquet(f"{root}/employee_bonus_bronze.parquet")
    got = {r.employee_id: tuple(r)[1:] for r in bonus_conflicts(spark, root).collect()}
    assert got == {1: (3, 2, 2, 1, 1), 2: (2, 0, 0, 0, 1)}
