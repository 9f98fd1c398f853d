"""Scoring texts with a weighted backoff automaton of all n-grams of a corpus.

Words, pairs and triples of words are smoothed towards the next shorter ones with Dirichlet weights.
Every n-gram seen in training is a state or an arc of the automaton, however rare. An arc reads a
word at its log-probability in the state's context; where there is none, the failure arc drops the
oldest word of the context at the price of its backoff weight. One pass from left to right carries
the state and adds up the weights.

The whole automaton fits into no task. Texts are therefore spread over blocks, and a block gets
just the part that its texts can reach: it sends its distinct n-grams, with their counts in its
own training texts, to buckets by hash; each bucket adds up the counts of all blocks and answers.
A block asks for an n-gram once, so very common ones burden no bucket. Scores don't depend on how
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import free_memory, mix, slices, words

# The start and the end of a text. The end is counted as a word.
BEGIN, END = np.uint64(0x51C3), np.uint64(0x7E9D)
# What an unseen word counts for, and how many words' worth of evidence the shorter context is.
UNSEEN, PRIOR = 0.1, 2.0
BLOCK_BYTES = 8 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 48


def _with_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and each text's first token and the end."""
    hashes, first = words(data, offsets)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _grams(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of the word, pair and triple that end at each token, one row each. Odd keys are words. The
    first token of a text ends no triple: its key there is 0."""
    before = np.concatenate([[BEGIN], hashes[:-1]])
    before[first[:-1]] = BEGIN
    pairs = mix(before * _STEP + hashes)
    triples = mix(np.concatenate([[BEGIN], before[:-1]]) * _STEP + pairs)
    keys = np.stack([hashes, pairs, triples]) >> np.uint64(64 - _KEY_BITS)
    keys[0] |= np.uint64(1)
    keys[1:] &= ~np.uint64(1)
    keys[2, first[:-1]] = 0
    return keys


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes of equal rank side by side, which compress well; the first byte is the width."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :packed[0]] = planes.T
    return values.view("<u8")[:, 0]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, index = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(index, np.concatenate(counts), len(found)).astype(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts, held = [], [], 0
    for _, data, offsets in slices(batches):
        own = np.unique(_with_ends(data, offsets)[0], return_counts=True)
        keys, counts, held = [*keys, own[0]], [*counts, own[1]], held + len(own[0])
        if held > 2_000_000:
            own = _summed(keys, counts)
            keys, counts, held = [own[0]], [own[1]], len(own[0])
            if held > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(own[0].view(np.int64)), pa.array(own[1])], ["word", "count"])
                keys, counts, held = [], [], 0
    if keys:
        own = _summed(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(own[0].view(np.int64)), pa.array(own[1])], ["word", "count"])


def _ask(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """A block's distinct n-grams by bucket, with their counts in the block's training texts."""
    cuts = np.array([(i << _KEY_BITS) // buckets for i in range(buckets + 1)], np.uint64)

    def run(block: pa.Table) -> pa.Table:
        marked = []
        for batch, data, offsets in slices(block.to_batches()):
            hashes, first = _with_ends(data, offsets)
            learned = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
            marked.append((_grams(hashes, first) << np.uint64(1) | learned.astype(np.uint64)).ravel())
        # The lowest bit tells whether the n-gram stands in a training text; so one sort groups and counts.
        marked = np.sort(np.concatenate(marked))
        keys = marked >> np.uint64(1)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        found, amounts = keys[starts], np.add.reduceat(marked & np.uint64(1), starts)
        ends = np.searchsorted(found, cuts)
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if b > a]
        return pa.table({
            "block": pa.array([block.column("block")[0].as_py()] * len(parts), pa.int64()),
            "bucket": pa.array([i for i, _, _ in parts], pa.int64()),
            "grams": pa.array([_packed(np.diff(found[a:b], prepend=cuts[i])) for i, a, b in parts], pa.binary()),
            "counts": pa.array([_packed(amounts[a:b]) for _, a, b in parts], pa.binary())})
    return run


def _answer(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The counts over all blocks of the n-grams that each block asked for, in the same order."""
    def run(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(g.as_py()), dtype=np.uint64) for g in asked.column("grams")]
        _, index = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(index, np.concatenate([_unpacked(c.as_py()) for c in asked.column("counts")])).astype(np.int64)[index]
        ends = np.cumsum([0, *map(len, keys)]).tolist()
        answers = pa.array([_packed(totals[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        free_memory()
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), "totals": answers})
    return run


class Automaton:
    """The part of the automaton that a block of texts can reach. An n-gram's number is its place among the sorted keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int, kinds: int):
        self.counts = counts
        self.all = tokens + UNSEEN * (kinds + 1)
        # The price of the failure arc out of each state; nothing for contexts never seen.
        self.back = np.log10(PRIOR / (counts + PRIOR))
        self.end = np.searchsorted(keys, (END >> np.uint64(64 - _KEY_BITS)) | np.uint64(1))

    def arcs(self, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given the numbers of the n-grams that end at each token: log-probabilities of the arcs that read it
        from the empty, the word's and the pair's state, and the failure prices of the word's and the pair's
        state that it leads to. A missing arc is 0."""
        seen = self.counts[at]
        seen[2, first[:-1]] = 0
        context = np.roll(seen[:2], 1, axis=1)
        # As many texts begin as end.
        context[0, first[:-1]], context[1, first[:-1]] = self.counts[self.end], 0
        single = (seen[0] + UNSEEN) / self.all
        double = (seen[1] + PRIOR * single) / (context[0] + PRIOR)
        triple = (seen[2] + PRIOR * double) / (context[1] + PRIOR)
        weights = np.log10(np.stack([single, double, triple]))
        weights[1:][seen[1:] == 0] = 0
        return weights, self.back[at[:2]]

    def score(self, weights: np.ndarray, back: np.ndarray) -> float:
        """log10 probability of a text's tokens. The state is the pair just read, or after a missing arc
        the word; it is carried as the prices of its failure arcs."""
        total, pair, word = 0.0, 0.0, float(self.back[self.end])
        for single, double, triple, next_word, next_pair in zip(*weights.tolist(), *back.tolist()):
            if triple:
                total += triple
            elif double:
                total += pair + double
            else:
                total += pair + word + single
            pair, word = next_pair, next_word
        return total


def _traverse(tokens: int, kinds: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        parts, grams = [], []
        for batch, data, offsets in slices(block.to_batches()):
            hashes, first = _with_ends(data, offsets)
            parts.append((batch, first))
            grams.append(_grams(hashes, first))
        keys, places = np.unique(np.concatenate(grams, axis=1), return_inverse=True)
        del grams
        totals = answers.sort_by("bucket").column("totals")
        model = Automaton(keys, np.concatenate([_unpacked(t.as_py()) for t in totals]).astype(np.int64), tokens, kinds)
        found, done = [], 0
        for batch, first in parts:
            at = places[:, done:done + first[-1]]
            done += first[-1]
            weights, back = model.arcs(at, first)
            known = model.counts[at[0]] > 0
            cuts = first.tolist()
            found.append(pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)),
                pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])), pa.array(np.full(batch.num_rows, tokens, np.int64)),
                pa.array(np.add.reduceat(weights[0], first[:-1])),
                pa.array([model.score(weights[:, a:b], back[:, a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.float64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(found)
    return run


def score(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score documents (doc_id, held_out, text) with a model of those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-0.1 unigrams) and ``score`` (the automaton's
    log10 probability). A NULL text is empty: its end alone. Repeated rows count and are scored each;
    other columns are ignored. Without any training text every word is the only one there is, with
    probability 1. A block holds texts of about ``block_bytes``; a longer text makes a longer block.
    """
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    learned = docs.where("not held_out").select("text").mapInArrow(_count_words, "word long, count long") \
        .groupBy("word").agg(F.sum("count").alias("count")).agg(F.sum("count"), F.count(F.lit(1))).first()
    tokens, kinds = learned[0] or 0, learned[1]
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = size // block_bytes + 1
    spread = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    answers = spread.groupBy("block").applyInArrow(_ask(blocks), "block long, bucket long, grams binary, counts binary") \
        .groupBy("bucket").applyInArrow(_answer(blocks), "block long, bucket long, totals binary")
    return spread.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _traverse(tokens, kinds), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
