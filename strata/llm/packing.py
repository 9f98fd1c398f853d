"""Packing tokenised documents into training sequences with a steady mixture of sources.

Each source is a queue of documents. Windows of ``window`` tokens are served round robin: a
source gets its share of every window, and the part of a token that it is still owed is carried
over as its deficit. How many tokens a source has had after any number of windows then follows
from its share alone, so all tasks cut their own documents at once and agree on every window;
no tokens are shuffled. Windows are laid end to end and cut into sequences. What is left at the end
goes into sequences whose lengths are powers of two, so there is no padding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.blocks import free_memory, materialise

# Sources with less than this share of all tokens wait in one common queue.
LEAST_SHARE = 1 / 1024
# Cached token ids of pieces of text, for each task.
CACHE = 400_000
# A space that doesn't begin a word.
_DOUBLE = re.compile(r" (?=\s|$)").search


# How such a tokenizer cuts text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoder(path: str):
    """(encoder, cache of ids, added tokens) of a byte-level BPE tokenizer file. The file writes each byte as a
    visible character: printable ones as themselves, the others as U+0100 and on, in order."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], [token["content"] for token in content.get("added_tokens") or []]
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: ids don't follow the order of merges")
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token)}
    ranks = {token: i for token, i in ranks.items() if len(token) == 1 or i <= merged[-1]}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), {}, added


@lru_cache(maxsize=1)
def _whole_tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def encode(path: str, texts: list[str]) -> list[np.ndarray]:
    """Token ids (uint32) of each text. The name of an added token in a text is that token; the
    few texts with one go through the ``tokenizers`` package, which knows the rules for each.

    Text is never joined across a space that a visible character follows, so texts are cut
    there and the ids of recurring pieces are taken from a cache.
    """
    encoder, cache, added = _encoder(path)
    found = []
    for text in texts:
        if any(name in text for name in added):
            found.append(np.array(_whole_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32))
            continue
        pieces = text.split(" ")
        if _DOUBLE(text):
            found.append(np.array(encoder.encode_ordinary(text), np.uint32))
            continue
        ids = [np.array(encoder.encode_ordinary(pieces[0]), np.uint32).tobytes()]
        for piece in pieces[1:]:
            own = cache.get(piece)
            if own is None:
                own = array("I", encoder.encode_ordinary(" " + piece)).tobytes()
                if len(cache) < CACHE:
                    cache[piece] = own
            ids.append(own)
        found.append(np.frombuffer(b"".join(ids), np.uint32))
    return found


def _tokens(path: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queued = TaskContext.get().partitionId(), {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                ids = [np.append(x, np.uint32(end_id)) for x in encode(path, piece.column("text").to_pylist())]
                before = []
                for source, own in zip(piece.column("source").to_pylist(), ids):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(own)
                small = all(x.max() < 65536 for x in ids)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), piece.column("source"), pa.array([part] * len(ids), pa.int32()),
                    pa.array(before, pa.int64()), pa.array(list(map(len, ids)), pa.int64()),
                    pa.array([x.astype(np.uint16).tobytes() if small else x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "source", "part", "before", "doc_tokens", "ids"])
        # The worker lives on, perhaps for other work.
        _encoder.cache_clear()
        free_memory()
    return run


class Schedule:
    """Where every token of every queue goes. ``totals``: tokens of each queue; ``weights``:
    whole numbers in the proportions that windows should have."""

    def __init__(self, totals: list[int], weights: list[int], window: int, length: int):
        self.totals, self.weights, self.window, self.length = totals, weights, window, length
        self.all = sum(weights)
        self.tokens = sum(totals)
        self.layout: dict[int, tuple[list[int], list[int]]] = {}

    def served(self, queue: int, windows: int) -> int:
        """Tokens of a queue in the first windows."""
        return min(self.totals[queue], windows * self.window * self.weights[queue] // self.all)

    def _starts(self, window: int) -> tuple[list[int], list[int]]:
        if window not in self.layout:
            if len(self.layout) > 4096:
                self.layout.clear()
            done = [self.served(q, window) for q in range(len(self.totals))]
            at, starts = sum(done), []
            for q, had in enumerate(done):
                starts.append(at)
                at += self.served(q, window + 1) - had
            self.layout[window] = done, starts
        return self.layout[window]

    def sequence(self, at: int) -> tuple[int, int, int]:
        """(sequence, offset there, tokens left there) of a position in the packed stream."""
        whole, rest = divmod(self.tokens, self.length)
        if at < whole * self.length:
            return at // self.length, at % self.length, self.length - at % self.length
        at -= whole * self.length
        while True:
            size = 1 << rest.bit_length() - 1
            if at < size:
                return whole, at, size - at
            at, rest, whole = at - size, rest - size, whole + 1

    def cut(self, queue: int, position: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the pieces of ``count`` tokens from a queue."""
        start = 0
        window = position * self.all // (self.window * self.weights[queue])
        while start < count:
            while self.served(queue, window + 1) <= position + start:
                window += 1
            done, starts = self._starts(window)
            at = starts[queue] + position + start - done[queue]
            sequence, offset, free = self.sequence(at)
            length = min(count - start, free, self.served(queue, window + 1) - position - start)
            yield start, length, sequence, offset
            start += length


def _cut(schedule: Schedule):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                rows = batch.slice(begin, 512).to_pydict()
                out = []
                for doc, queue, position, count, ids in zip(*(rows[c] for c in ("doc_id", "queue", "position", "doc_tokens", "ids"))):
                    ids = np.frombuffer(ids, np.uint16 if len(ids) == 2 * count else np.uint32).astype("<u4")
                    merged = None
                    for start, length, sequence, offset in schedule.cut(queue, position, count):
                        if merged and merged[3] == sequence and merged[4] + merged[2] == offset:
                            merged[2] += length
                            continue
                        if merged:
                            out.append((*merged, ids[merged[1]:merged[1] + merged[2]].tobytes(), count))
                        merged = [doc, start, length, sequence, offset]
                    out.append((*merged, ids[merged[1]:merged[1] + merged[2]].tobytes(), count))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 5, pa.binary(), pa.int64()))],
                    ["doc_id", "start", "length", "sequence_id", "offset", "ids", "doc_tokens"])
    return run


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, window: int = 1 << 16, end_id: int = 0,
         mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Pack documents (doc_id, source, text) into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every executor can read.
    ``mixture`` gives the wanted share of each source; without it sources keep their share of the
    corpus. A source that runs dry leaves its place to the others. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``sequence_id``,
    ``offset`` in the sequence, ``ids`` (little-endian 32-bit) and ``doc_tokens``. Every
    document ends with ``end_id``; a NULL or empty text is that token alone. Documents without
    a source share a queue with those of an empty one; repeated rows are packed as often as
    they occur. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = materialise(docs.mapInArrow(_tokens(tokenizer, end_id),
                                         "doc_id long, source string, part int, before long, doc_tokens long, ids binary"), "tokens")
    parts = tokens.groupBy("part", "source").agg(F.sum("doc_tokens").alias("held"))
    sources = parts.groupBy("source").agg(F.sum("held").alias("held"))
    total = sources.agg(F.sum("held")).first()[0]
    schema = "doc_id long, start long, length long, sequence_id long, offset long, ids binary, doc_tokens long"
    if not total:
        return docs.sparkSession.createDataFrame([], schema)
    large = [(r.source, r.held) for r in sources.where(F.col("held") >= total * LEAST_SHARE).orderBy("source").collect()]
    names = [name for name, _ in large]
    totals = [held for _, held in large]
    totals.append(total - sum(totals))
    weights = totals if mixture is None else [
        max(1, round(1e6 * mixture.get(name, 0))) for name in names] + [max(1, round(1e6 * (1 - sum(mixture.get(n, 0) for n in names))))]
    kept = [i for i, held in enumerate(totals) if held]
    schedule = Schedule([totals[i] for i in kept], [weights[i] for i in kept], window, length)
    queue = F.coalesce(F.array_position(F.lit(names), F.col("source")), F.lit(0)).cast("int") if names else F.lit(0)
    queue = F.when(queue > 0, queue - 1).otherwise(len(schedule.totals) - 1)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.withColumn("queue", queue).withColumn("base", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    # Written first, so that Spark knows its size and needn't shuffle the tokens if it is small.
    bases = materialise(bases.select("part", "source", "queue", "base"), "queue-starts")
    placed = tokens.join(bases, ["part", "source"])
    return placed.select("doc_id", "queue", (F.col("base") + F.col("before")).alias("position"), "doc_tokens", "ids") \
        .mapInArrow(_cut(schedule), schema)
