"""Load lineage of ids with few and with many rows, on rows with missing and repeated values."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from strata.plans.bronze import LOAD_LINEAGE_SQL, employee_load_lineage
from strata.schemas import EMPLOYEE_BRONZE
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("many_rows", [0, 20, 10_000])
def test_counts_are_the_same_however_many_rows_an_id_has(spark, tmp_path, many_rows):
    rng = random.Random(13)
    rows = [(rng.choice([None, 1, 2, 3, *[9999999] * 4]), "A", None, None, "IT", None, rng.choice([None, Decimal(1), Decimal(2), Decimal(3)]),
             rng.choice([None, dt.datetime(2025, 1, rng.randrange(1, 28))]), rng.choice([None, "", "a.csv", "A.csv"])) for _ in range(100)]
    bare = (4, None, None, None, None, None, None, None, None)
    spark.createDataFrame([*rows, *rows[:20], bare, bare], EMPLOYEE_BRONZE).coalesce(1).write.parquet(f"{tmp_path}/employee_bronze.parquet")
    con = duck(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW employee_bronze AS SELECT * FROM read_parquet('{tmp_path}/employee_bronze.parquet/*.parquet')")
    assert_same_rows(employee_load_lineage(spark, str(tmp_path), many_rows), con, LOAD_LINEAGE_SQL)
