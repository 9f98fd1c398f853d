"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

from strata.llm.periodic_runs import find_runs, summarise


def slow_runs(words):
    """All (start, length, period), found word by word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        size, letters = rng.choice([3, 30, 90, 400]), rng.choice(["a", "ab", "abc", "abcdefghé"])
        words = [rng.choice(letters) * rng.choice([1, 1, 2]) for _ in range(size)]
        start = rng.randrange(size)
        period = rng.randint(1, 1 + (size - start) // 4)
        words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
        yield rng.choice([" ", "\t ", "\n"]).join(words)


def test_runs_equal_a_word_by_word_search(spark):
    texts = dict(enumerate([*repetitive_texts(250, 5), "", " \n", "one", "x " * 5, "x " * 6, "x " * 5000, "A a A a A a A a"]))
    docs = spark.createDataFrame([*texts.items(), (1000, None)], "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(rows) == len(texts) + 1 and rows[1000].runs == [] and rows[1000].collapsed == ""
    for doc_id, text in texts.items():
        words, want = text.split(), slow_runs(text.split())
        assert [tuple(r) for r in rows[doc_id].runs] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert rows[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert rows[doc_id].n_words == len(words)


def test_summary(spark):
    docs = spark.createDataFrame([(1, "p " + "a b c " * 5 + "q " + "d e " * 4), (1, "a b"), (2, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' as runs", "1 as start")
    rows = sorted(summarise(find_runs(docs)).collect())
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[0]) == (1, 0, None, None, None, None, empty, hashlib.sha256(b"a b").hexdigest())
    assert tuple(rows[1]) == (1, 2, 1, 15, 3, 5000, hashlib.sha256(b"1,15,3\n17,8,2\n").hexdigest(),
                              hashlib.sha256(b"p a b c q d e").hexdigest())
    assert tuple(rows[2]) == (2, 0, None, None, None, None, empty, empty)
    assert find_runs(docs.limit(0)).count() == 0
