"""Property tests: equivalent formulations agree on generated inputs."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.cdc import apply_diff, snapshot_diff
from strata.operators.dominance import dominance_count
from strata.operators.merge import upsert
from strata.operators.relational import top_per_key
from strata.operators.scd2 import apply_change_set
from strata.operators.scd2_batch import replay_change_sets
from strata.schemas import EMPLOYEE_SILVER

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
IDS = st.one_of(st.none(), st.integers(1, 4))
FEED = ("employee_id long, first_name string, last_name string, email string, department string, hire_date date, "
        "salary decimal(10,2), _action string, _is_update boolean, change_seq long, committed_at timestamp_ntz")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@st.composite
def change_sets(draw):
    sets = []
    for seq in range(1, draw(st.integers(1, 4)) + 1):
        rows, updated = [], set()
        for _ in range(draw(st.integers(0, 5))):
            i = draw(IDS)
            kind = draw(st.sampled_from(["plain", "update", "hard", "old_only"]))
            salary = Decimal(draw(st.integers(1, 9))) * 1000
            if kind in ("update", "old_only") and (i in updated):
                kind = "plain"
            if kind == "plain":
                rows.append((i, "INSERT", False, salary))
            elif kind == "hard":
                rows.append((i, "DELETE", False, salary))
            else:
                updated.add(i)
                rows.append((i, "DELETE", True, salary))
                if kind == "update":
                    rows.append((draw(IDS), "INSERT", True, salary + 1))
        sets.append((seq, rows))
    return sets


@st.composite
def start_history(draw):
    rows = []
    for _ in range(draw(st.integers(0, 5))):
        i = draw(IDS)
        active = draw(st.booleans())
        rows.append((i, active))
    return rows


def as_history(spark, rows):
    t0 = dt.datetime(2024, 12, 30)
    data = [(i, "f", "l", "f l", None, "IT", None, Decimal("5.00"), Decimal("0.50"), t0,
             None if active else dt.datetime(2024, 12, 31), active) for i, active in rows]
    return spark.createDataFrame(data, EMPLOYEE_SILVER)


def as_feed(spark, sets):
    data = []
    for seq, rows in sets:
        t = dt.datetime(2025, 1, 1) + dt.timedelta(days=7 * seq)
        for i, action, upd, salary in rows:
            data.append((i, "f", "l", None, "IT", None, salary, action, upd, seq, t))
    return spark.createDataFrame(data, FEED)


@SETTINGS
@given(start=start_history(), sets=change_sets())
def test_one_plan_replay_equals_set_by_set(spark, start, sets):
    history = as_history(spark, start)
    feed = as_feed(spark, sets)
    looped = history
    for seq, _ in sets:
        t = dt.datetime(2025, 1, 1) + dt.timedelta(days=7 * seq)
        looped = apply_change_set(looped, feed.where(F.col("change_seq") == seq), t)
    assert bag(replay_change_sets(history, feed)) == bag(looped)


@SETTINGS
@given(before=st.dictionaries(st.integers(1, 6), st.sampled_from(["a", "b", None]), max_size=6),
       after=st.dictionaries(st.integers(1, 6), st.sampled_from(["a", "b", None]), max_size=6))
def test_applying_a_diff_gives_the_new_extract(spark, before, after):
    b = spark.createDataFrame(list(before.items()), "k long, v string")
    a = spark.createDataFrame(list(after.items()), "k long, v string")
    diff = snapshot_diff(b, a, ["k"], ["v"])
    assert bag(apply_diff(b, diff, ["k"], ["v"])) == bag(a.select("k", "v"))
    unchanged = {k for k in before if k in after and before[k] == after[k]}
    assert not {r.k for r in diff.collect()} & unchanged


@SETTINGS
@given(target=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.integers(0, 3)), max_size=6),
       source=st.dictionaries(st.integers(1, 5), st.integers(0, 3), max_size=5))
def test_upsert_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, "id long, v long")
    s = spark.createDataFrame(list(source.items()), "id long, v long")
    once = upsert(t, s, "id")
    assert bag(upsert(once, s, "id")) == bag(once)
    assert once.count() == len(target) + len(set(source) - {i for i, _ in target if i is not None})


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 2), st.integers(0, 2)),
                     min_size=1, max_size=12))
def test_top_per_key_does_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "k long, a long, b long")
    order = [F.col("a").desc(), F.col("b").desc()]
    one = top_per_key(df.repartition(1), ["k"], order)
    many = top_per_key(df.repartition(5), ["k"], order)
    assert bag(one) == bag(many)


@SETTINGS
@given(points=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 20)), st.integers(0, 20)), max_size=30))
def test_dominance_count_matches_pairwise_count(spark, points):
    rows = [(i, x, y) for i, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows, "id long, x long, y long")
    got = {r.id: r["count"] for r in dominance_count(df, "id", "x", "y", buckets=4).collect()}
    want = {i: 0 if x is None else sum(1 for _, xj, yj in rows if xj is not None and xj > x and yj < y)
            for i, x, y in rows}
    assert got == want
