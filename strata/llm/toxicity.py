"""Toxicity scores by weak supervision.

Terms (words, and the first letters of words, which stand for stems) that toxic documents have far
more often than others become lexicon voters; patterns such as several different terms in one
text vote too. A generative label model estimates for every voter how often it fires on toxic and
on clean documents, and how voters depend on each other, by expectation maximisation over labelled
and unlabelled texts. A logistic regression on the terms is trained on the posterior labels and
scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.blocks import KeyTable, lowered, slices, span_hashes, word_spans
from strata.llm.linear import fit_logistic, sigmoid

PREFIXES = (4, 5, 6, 8)
TERMS = 600
# Byte values between words: all of ASCII but letters and digits.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(term hash, text) of every word and word start."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, ends, first = word_spans(data, offsets, _APART)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = span_hashes(data, starts, [ends, *(np.minimum(starts + n, ends) for n in PREFIXES)])
    keep = [np.ones(len(starts), bool), *(ends - starts > n for n in PREFIXES)]
    return (np.concatenate([(h + np.uint64(i > 0))[k] for i, (h, k) in enumerate(zip(hashes, keep))]),
            np.concatenate([text[k] for k in keep]))


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each kind that have a term, for each batch."""
    for batch, data, offsets in slices(lowered(batches), limit=1 << 22):
        terms, text = _terms(data, offsets)
        toxic = np.asarray(batch.column("toxic")).astype(bool)
        order = np.lexsort((text, terms))
        terms, text = terms[order], text[order]
        fresh = np.ones(len(terms), bool)
        fresh[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
        terms, hit = terms[fresh], toxic[text[fresh]]
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.zeros(0, np.int64)
        bad = np.add.reduceat(hit.astype(np.int64), first) if len(first) else first
        yield pa.RecordBatch.from_arrays([pa.array(terms[first].view(np.int64)), pa.array(bad),
                                          pa.array(np.diff(first, append=len(terms)) - bad)], ["term", "bad", "good"])


class Lexicon:
    """Terms and their weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray | None = None):
        self.table, self.weights = KeyTable(terms), weights

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) of the terms that texts have."""
        terms, text = _terms(data, offsets)
        at = self.table.find(terms)
        size = len(self.table.keys)
        pairs, times = np.unique(text[at >= 0] * size + at[at >= 0], return_counts=True)
        return pairs // size, pairs % size, times

    def features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``counts``, with three patterns after the terms: any, several, and many mentions."""
        text, term, times = self.counts(data, offsets)
        size, n = len(self.table.keys) - 1, len(offsets) - 1
        mentions = np.bincount(text, times, n)
        extra = [np.flatnonzero(mentions >= least) for least in (1, 6, 12)]
        return (np.concatenate([text, *extra]), np.concatenate([term, *(np.full(len(x), size + i) for i, x in enumerate(extra))]),
                np.ones(len(text) + sum(map(len, extra))))


def _votes(lexicon: Lexicon):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(lowered(batches)):
            text, voter, _ = lexicon.features(data, offsets)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(voter[order].astype(np.int32)))], ["toxic", "voters"])
    return run


def label_model(votes: np.ndarray, known: np.ndarray, steps: int = 20) -> np.ndarray:
    """Posterior chance that each document is toxic, from 0/1 votes. ``known``: 1, 0 or -1 (no label);
    a label is one more voter, whose errors are estimated like the others'."""
    posterior = np.where(known >= 0, known, (known == 1).sum() / max(1, (known >= 0).sum())).astype(np.float64)
    share = np.ones(votes.shape[1])
    for step in range(steps if len(votes) else 0):
        bad, good = posterior.sum() + 1e-9, (1 - posterior).sum() + 1e-9
        fires = [np.clip((weight @ votes + 0.1) / (size + 0.2), 1e-4, 1 - 1e-4) for weight, size in ((posterior, bad), (1 - posterior, good))]
        if step == 0 and len(votes) > 1:
            # Votes that move together beyond what the label explains count as one.
            rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
            norm = np.sqrt((rest * rest).sum(0)) + 1e-9
            share = 1 / np.maximum(1, (np.abs(rest.T @ rest) / np.outer(norm, norm)).sum(0))
        silent = np.log(1 - fires[0]) - np.log(1 - fires[1])
        loud = np.log(fires[0]) - np.log(fires[1])
        odds = np.log(bad / good) + votes @ (share * (loud - silent)) + (share * silent).sum()
        right = np.clip([(posterior[known == 1].sum() + 1) / (posterior[known >= 0].sum() + 2),
                         ((1 - posterior)[known == 0].sum() + 1) / ((1 - posterior)[known >= 0].sum() + 2)], 0.01, 0.99)
        odds += np.where(known == 1, np.log(right[0] / (1 - right[1])), np.where(known == 0, np.log((1 - right[0]) / right[1]), 0))
        fresh = sigmoid(odds)
        if np.abs(fresh - posterior).max() < 1e-3:
            break
        posterior = fresh
    return posterior


def _sample(rows: DataFrame, count: int) -> DataFrame:
    """About ``count`` rows, or all if fewer, picked by the hash of their doc_id."""
    share = min(1.0, count / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < share * 1_000_000)


def train(docs: DataFrame, labels: DataFrame, labelled: int = 16_000, unlabelled: int = 4_000) -> Lexicon:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic); NULL labels count as none.

    About ``labelled`` labelled documents and ``unlabelled`` others are used, or all if fewer.
    """
    docs = docs.select("doc_id", "text")
    labels = _sample(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), labelled)
    others = _sample(docs.select("doc_id"), unlabelled).select("doc_id", F.lit(-1).alias("toxic"))
    chosen = labels.select("doc_id", F.col("toxic").cast("int")).unionByName(others).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    counts = sample.where("toxic >= 0").mapInArrow(_term_counts, "term long, bad long, good long") \
        .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    size = chosen.where("toxic >= 0").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    lift = (F.col("bad") + 0.1) / ((size.bad or 0) + 1) / ((F.col("good") + 0.5) / ((size.good or 0) + 1))
    terms = counts.withColumn("gain", F.col("bad") * F.log(lift)).where((F.col("bad") >= 3) & (lift >= 8)) \
        .orderBy(F.desc("gain"), "term").limit(TERMS).select("term").toArrow()
    lexicon = Lexicon(terms.column("term").to_numpy().view(np.uint64))
    found = sample.mapInArrow(_votes(lexicon), "toxic int, voters array<int>").toArrow()
    votes = np.zeros((found.num_rows, len(terms) + 3), np.float32)
    for row, voters in enumerate(found.column("voters").to_pylist()):
        votes[row, voters] = 1
    posterior = label_model(votes, found.column("toxic").to_numpy())
    lexicon.weights = fit_logistic(votes, posterior)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on) to documents
    with a ``text``. A NULL text counts as empty and gets the score of a text without any term.
    Columns of these names are replaced; all others are kept."""
    docs = docs.drop("score", "predicted")
    kept = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for batch in batches:
            totals = []
            for part, data, offsets in slices(lowered([batch.select(["text"])])):
                text, term, _ = lexicon.features(data, offsets)
                totals.append(np.bincount(text, lexicon.weights[term], part.num_rows) + lexicon.weights[-1])
            chance = sigmoid(np.concatenate(totals)) if totals else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                                             [*kept, "score", "predicted"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                                              T.StructField("predicted", T.IntegerType())]))
