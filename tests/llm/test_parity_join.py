"""The similarity join against all pairs compared by brute force."""

import os
import random
import re

import pytest

from strata.llm import parity_join
from strata.sources.tables import read_table


def shingles(text, size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and min(len(s), len(t)) * 100 >= 80 * max(len(s), len(t)):
                common = len(s & t)
                if 100 * common >= 80 * (len(s) + len(t) - common):
                    x, y = sorted((top(a), top(b)))
                    parent[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def check(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = parity_join.similar_documents(docs, **options).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)
    assert len(got) == len(rows)


def made_up_rows(seed):
    """Random texts with exact copies, edits around the threshold, and a shared passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = [f"p{i}" for i in range(40)]
    rows = [None, "", "  \n", "one", "one", "two words", "Two  WORDS", "a b c d e", "a b c d", "é É", "é x"]
    for _ in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 8, 20, 60, 150, 700]))]
        if rng.random() < 0.5:
            at = rng.randrange(len(base))
            base = base[:at] + passage + base[at:]
        rows.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3, 14])):
            near = list(base)
            for _ in range(int(len(near) * rng.choice([0, 0.01, 0.02, 0.03]))):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            rows.append(" ".join(near))
    rng.shuffle(rows)
    return [(i * 7 - 50, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    check(spark, made_up_rows(seed))


def test_equals_all_pairs_when_every_group_is_a_crowd(spark):
    check(spark, made_up_rows(3)[:150], crowd=2)


def test_equals_all_pairs_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "SHINGLES_PER_BUCKET", 2000)
    rows = made_up_rows(4)
    check(spark, [*rows[:150], (10_001, None), (10_002, rows[20][1])], crowd=3)


def test_only_the_fullest_band_is_dealt_into_all_buckets(spark):
    sizes = [100] * 90 + [1000] * 3 + [7, 0]
    shingles = parity_join._shingles_by_band(spark.createDataFrame([(n,) for n in sizes], "n_shingles long"), 0.8)
    assert shingles.sum() == sum(sizes) and sorted(shingles[shingles > 0]) == [7, 3000, 9000]
    by_band = parity_join._buckets_by_band(shingles, 0.8, 30)
    assert sorted(by_band[by_band > 1]) == [10, 10, 30, 30] and by_band.min() == 1


def test_near_copies_made_of_common_passages(spark):
    passages = [[f"p{p}x{i}" for i in range(30)] for p in range(15)]
    # The first is the rarest passage; only the last two texts are alike.
    chosen = [(0, p) for p in range(1, 10)] + [(a, b) for b in range(15) for a in range(1, b)] + [(0, 14)] * 2
    check(spark, [(i, " ".join([*passages[a], f"w{i}", *passages[b]])) for i, (a, b) in enumerate(chosen)])


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, a long, component string")
    assert parity_join.similar_documents(docs).collect() == []
    docs = spark.createDataFrame([(1, "x y z", 5, "q"), (2, "x y z", 6, None), (None, "x y z", 7, "")],
                                 "doc_id long, text string, a long, component string")
    got = {(r.doc_id, r.component_id) for r in parity_join.similar_documents(docs).collect()}
    assert got == {(1, 1), (2, 1), (None, None)}


def test_sample_documents(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    check(spark, rows)
