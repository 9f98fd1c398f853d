"""The n-gram automaton against plain dictionaries of counts."""

import math
import random
from collections import Counter

import pytest

from strata.llm import ngram_model

SCHEMA = "doc_id long, held_out boolean, text string, score int"


def tokens_of(text):
    return [*(text or "").lower().split(), "</s>"]


class Plain:
    """Every n-gram's count in a dictionary; a probability leans on that of the shorter context."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            line = ["<s>", *tokens_of(text)]
            for i in range(1, len(line)):
                for start in range(max(0, i - 2), i + 1):
                    self.counts[tuple(line[start:i + 1])] += 1
                    self.contexts[tuple(line[start:i])] += 1
        self.kinds = sum(len(gram) == 1 for gram in self.counts)

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 0.1) / (self.contexts[()] + 0.1 * (self.kinds + 1))
        below = self.probability(context[1:], word)
        return (self.counts[*context, word] + ngram_model.PRIOR * below) / (self.contexts[context] + ngram_model.PRIOR)

    def score(self, text):
        line = ["<s>", *tokens_of(text)]
        return sum(math.log10(self.probability(tuple(line[max(0, i - 2):i]), line[i])) for i in range(1, len(line)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    say = lambda: " ".join(rng.choices("abcdefghijklmnop", range(16, 0, -1), k=rng.randrange(40)))
    texts = [say() for _ in range(300)]
    odd = [None, "", " \n", "A", "a a a a a a a", "never seen before", "ü 漢字 a", "a " * 30_000, texts[0], texts[0]]
    return [(i, i % 10 == 0, text, 7) for i, text in enumerate(texts + odd)] + [(5, False, texts[5], 7), (None, None, "a b", None)]


@pytest.mark.parametrize("block_bytes, partitions", [(1 << 23, 1), (6000, 7)])
def test_scores_equal_those_of_plain_counts(spark, rows, block_bytes, partitions):
    plain = Plain([text for _, out, text, _ in rows if not out])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = sorted(ngram_model.score(docs, block_bytes).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r, (doc_id, out, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        line = tokens_of(text)
        assert (r.doc_id, r.held_out, r.n_tokens, r.train_tokens) == (doc_id, bool(out), len(line), plain.contexts[()])
        assert r.n_known == sum(plain.counts[word,] > 0 for word in line)
        assert r.base_score == pytest.approx(sum(math.log10(plain.probability((), word)) for word in line))
        assert r.score == pytest.approx(plain.score(text))


def test_probabilities_sum_to_one(rows):
    plain = Plain([text for _, _, text, _ in rows])
    for context in [(), ("a",), ("a", "b"), ("<s>", "a"), ("new", "a"), ("new",)]:
        known = sum(plain.probability(context, gram[0]) for gram in list(plain.counts) if len(gram) == 1)
        assert known + plain.probability(context, "never seen") == pytest.approx(1)


def test_a_copy_of_a_training_text_is_likelier_than_its_words_in_another_order(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(400)]
    turned = " ".join(reversed(texts[3].split()))
    docs = spark.createDataFrame([*((i, False, t, 0) for i, t in enumerate(texts)), (900, True, texts[3], 0), (901, True, turned, 0)], SCHEMA)
    got = {r.doc_id: r for r in ngram_model.score(docs).collect()}
    assert got[900].base_score == pytest.approx(got[901].base_score) and got[900].score > got[901].score + 60
