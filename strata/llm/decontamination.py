"""Finding passages of benchmark items in documents, also with a few edits.

An item within a given number of edits of a passage shares many of its character q-grams with it,
each on about the same diagonal (place in the document minus place in the item): every edit
destroys at most q of them. So the shared q-grams are counted in overlapping bands of diagonals,
regions with enough of them for the edit budget are retained, and a banded alignment verifies each.
Letters A-Z match in either case and any ASCII white space matches any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import KeyTable, slices

# Length of q-grams, and of those for items too short to share any of them after a few edits.
Q, SHORT_Q, SHORT_BYTES = 8, 5, 32
# Text of items searched for in one scan of the documents.
BLOCK_BYTES = 8 << 20
# No text or item has more bytes, so a band of diagonals has a number below 2**BAND_BITS.
LONGEST, BAND_BITS = 1 << 31, 33

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    if len(data) < q:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - q + 1,), "<u8", data.tobytes() + bytes(8 - q), 0, (1,))
    return words if q == 8 else words & np.uint64((1 << 8 * q) - 1)


def align(item: np.ndarray, text: np.ndarray, low: int, width: int, anchored: bool) -> tuple[int, int]:
    """(edits, end) of the best alignment of the whole item along diagonals low to low + width - 1.
    ``anchored``: it starts at the text's first byte; else anywhere in the band."""
    lanes = np.arange(width)
    padded = np.full(len(item) + width + max(0, -low) + len(text) + abs(low) + 1, -1, np.int16)
    shift = max(0, -low)
    padded[shift:shift + len(text)] = text
    at = low + lanes
    cost = np.where((at < 0) | (at > len(text)), 1 << 20, np.abs(at) if anchored else 0)
    for i in range(len(item)):
        there = padded[low + shift + i:low + shift + i + width]
        step = cost + (there != item[i])
        step[there < 0] = 1 << 20
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - lanes) + lanes
        cost[(low + i + 1 + lanes > len(text)) | (low + i + 1 + lanes < 0)] = 1 << 20
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(item)


class Items:
    """Benchmark items, none shorter than ``q`` bytes, prepared for searching."""

    def __init__(self, rows: list[tuple[int, str]], edit_rate: float, q: int = Q):
        self.q = q
        self.ids = [i for i, _ in rows]
        self.texts = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for _, t in rows]
        size = np.array([len(t) for t in self.texts])
        self.budget = np.minimum((size * edit_rate).astype(int), (size - q) // q)
        self.least = size - q + 1 - q * self.budget
        grams = np.concatenate([_grams(t, q) for t in self.texts])
        order = np.argsort(grams, kind="stable")
        self.item = np.repeat(np.arange(len(rows)), size - q + 1)[order]
        self.place = np.concatenate([np.arange(n - q + 1) for n in size])[order]
        keys, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.table = KeyTable(keys)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of every passage, places in bytes of its text."""
        data = _FOLD[data]
        found = self.table.find(_grams(data, self.q))
        at = np.flatnonzero(found >= 0)
        times = self.count[found[at]]
        hit = np.repeat(self.first[found[at]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        item, text = self.item[hit], np.searchsorted(offsets, at, "right") - 1
        diagonal = at - offsets[text] - self.place[hit] + LONGEST
        stride = self.budget[item] + 1
        # Only pairs of text and item that share a q-gram are numbered: all possible ones, times the
        # diagonals, can exceed 64 bits.
        pairs, near = np.unique(text * len(self.ids) + item, return_inverse=True)
        near = near << BAND_BITS
        keys = np.concatenate([near + diagonal // stride + 1, near + diagonal // stride])
        bands, index, counts = np.unique(keys, return_inverse=True, return_counts=True)
        least = self.least[pairs[bands >> BAND_BITS] % len(self.ids)]
        # A q-gram of the item counts once, however often the document repeats it.
        full = np.flatnonzero((counts >= least)[index])
        once = np.unique(np.stack([index[full], np.tile(self.place[hit], 2)[full]]), axis=1)[0]
        good = np.bincount(once, minlength=len(bands)) >= least
        passages = {}
        for key in bands[good].tolist():
            text, item = divmod(int(pairs[key >> BAND_BITS]), len(self.ids))
            step, pattern = int(self.budget[item]) + 1, self.texts[item]
            low = ((key & (1 << BAND_BITS) - 1) - 1) * step - LONGEST
            own = data[offsets[text]:offsets[text + 1]]
            region = own[max(0, low):max(0, low + 3 * step + len(pattern))]
            exact = region.tobytes().find(pattern.tobytes())
            if exact >= 0:
                start = max(0, low) + exact
                passages[text, item, start + len(pattern)] = start, 0
                continue
            edits, end = align(pattern, region, min(0, low), 2 * step, False)
            if edits > self.budget[item]:
                continue
            end += max(0, low)
            back = own[max(0, end - len(pattern) - step):end][::-1]
            start = end - align(pattern[::-1], back, -step, 2 * step + 1, True)[1]
            known = passages.get((text, item, end))
            if known is None or edits < known[1]:
                passages[text, item, end] = start, edits
        return [(text, item, start, end, edits) for (text, item, end), (start, edits) in sorted(passages.items())]


def _blocks(items: DataFrame, edit_rate: float) -> Iterator[Items]:
    """The items in blocks of bounded size, short ones apart; those below SHORT_Q bytes are left out."""
    size = F.octet_length("text")
    for chosen, q in ((size >= SHORT_BYTES, Q), ((size >= SHORT_Q) & (size < SHORT_BYTES), SHORT_Q)):
        block, held = [], 0
        for row in items.where(chosen).select("item_id", "text").toLocalIterator():
            block.append((row.item_id, row.text))
            held += len(row.text.encode())
            if held > BLOCK_BYTES:
                yield Items(block, edit_rate, q)
                block, held = [], 0
        if block:
            yield Items(block, edit_rate, q)


def find_passages(docs: DataFrame, items: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """Passages of benchmark items (item_id, text) in documents (doc_id, text).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (bytes of the document's UTF-8 text) and
    ``edits``, at most ``edit_rate`` of the item's bytes. An item counts only as a whole. NULL or
    empty texts have no passages; an item of less than SHORT_Q bytes is no passage of its own. Repeated
    rows give repeated results; other columns are ignored. The documents are read once for every
    BLOCK_BYTES of items.
    """
    schema = "doc_id long, item_id long, start long, end long, edits int"
    results = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, edit_rate):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch, data, offsets in slices(batches):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[t], block.ids[i], start, end, edits) for t, i, start, end, edits in block.search(data, offsets)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.int32()))],
                                                     ["doc_id", "item_id", "start", "end", "edits"])
        results = results.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return results


def without_passages(docs: DataFrame, items: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    for block in _blocks(items, edit_rate):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, *_ in shared.value.search(data, offsets)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
