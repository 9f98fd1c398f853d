"""Texts as NumPy arrays inside Arrow tasks: slices of bounded size, word hashes and shingles.

Words are runs of bytes other than ASCII white space, with A-Z folded to lower case. All
functions work on the UTF-8 bytes of many texts at once, so no per-word Python objects exist.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import work_dir

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLDED]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the session's checkpoint folder and read it back, so that later
    steps neither repeat its work nor depend on any executor."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(column: str, parts: int, part: int) -> Column:
    """Whether the crc32 of an id's decimal text, modulo ``parts``, is ``part``: rows kept back from
    training. A NULL id is not held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets); a NULL text counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def free_memory() -> None:
    """Give memory that Arrow and the C library hold back to the system; Python workers live on after a task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole texts of at most ``limit`` bytes (a longer text stands
    alone), each with its bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            own = offsets[start:end + 1]
            yield batch.slice(start, end - start), data[own[0]:own[-1]], own - own[0]
            start = end
    free_memory()


def lowered(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches with a text column in lower case (all scripts) and NULL as empty text."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        yield batch.set_column(at, column, pc.utf8_lower(batch.column(column).fill_null("")))


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start and end of every word in order, index of each text's first word and the end);
    ``apart`` marks the byte values between words."""
    solid = ~apart[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (~np.concatenate([[False], solid[:-1]]) | edge[:-1]))
    ends = np.flatnonzero(solid & (~np.concatenate([solid[1:], [False]]) | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The words themselves, one value each."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: list[np.ndarray]) -> list[np.ndarray]:
    """64-bit hashes of the spans from ``starts`` to each array of ``ends``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)), out=total[1:])
    scale = _power(_INVERSE, len(data) + 1)[starts]
    return [mix((total[end] - total[starts]) * scale) for end in ends]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word in order, index of each text's first word and the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, [ends])[0], first


class KeyTable:
    """Positions of distinct 64-bit keys, found by one hashed look-up for most keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.shift = np.uint64(64 - max(4, int(len(keys) * 3).bit_length()))
        self.slots = np.full(1 << 64 - int(self.shift), len(keys), np.int32)
        place = (keys * _BASE) >> self.shift
        self.slots[place] = np.arange(len(keys))
        rest = np.flatnonzero(self.slots[place] != np.arange(len(keys)))
        self.rest = rest[np.argsort(keys[rest])]
        self.shared = np.zeros(len(self.slots), bool)
        self.shared[place[rest]] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key; -1 for unknown ones."""
        slot = (keys * _BASE) >> self.shift
        at = self.slots[slot]
        wrong = (self.keys[at] != keys) | (at == len(self.keys) - 1)
        at[wrong] = -1
        missed = np.flatnonzero(wrong & self.shared[slot])
        if len(self.rest) and len(missed):
            near = np.minimum(np.searchsorted(self.keys[self.rest], keys[missed]), len(self.rest) - 1)
            hit = self.keys[self.rest[near]] == keys[missed]
            at[missed[hit]] = self.rest[near[hit]]
        return at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles; a text with fewer
    words has one shingle holding them all, one without words has none."""
    hashes, first = words(data, offsets)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(rolled[a:b - size + 1])
            keep = np.ones(len(own), bool)
            keep[1:] = own[1:] != own[:-1]
            sets.append(own[keep])
        elif b > a:
            value = np.uint64(b - a)
            for h in hashes[a:b]:
                value = np.uint64((int(value) * int(_BASE) + int(h)) & (1 << 64) - 1)
            sets.append(mix(np.array([value], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
