"""Document fingerprints that add up: one wide vector per paragraph, summed modulo powers of two.

A paragraph (a line of text) is hashed to a vector of lanes, and a document's fingerprint is the
sum of its paragraphs' vectors. So the order of paragraphs doesn't matter, and a paragraph can
be inserted or deleted by adding or subtracting its vector, without the rest of the document.

The first lanes (modulo 2**64) hold a digest of the whole paragraph and settle equality. The others
(modulo 2**16) get +1 or -1 for every short window of the paragraph's bytes; documents that
share windows have vectors in a similar direction, which measures their likeness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.blocks import mix, slices

EXACT, LANES, WIDTH = 4, 128, 12


def vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(digest lanes, content lanes) of each text."""
    n = len(offsets) - 1
    exact, raw, owners = np.zeros((n, EXACT), np.uint64), data.tobytes(), []
    digests = []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = raw[a:b].split(b"\n") if b > a else []
        digests += [blake2b(p, digest_size=8 * EXACT).digest() for p in own]
        owners += [i] * len(own)
    if digests:
        first = np.searchsorted(owners, np.unique(owners))
        exact[np.unique(owners)] = np.add.reduceat(np.frombuffer(b"".join(digests), np.uint64).reshape(-1, EXACT), first)
    content = np.zeros(n * LANES, np.int64)
    places = len(data) - WIDTH + 1
    if places > 0:
        breaks = np.zeros(len(data) + 1, np.int32)
        breaks[1:] = data == 10
        starts = np.zeros(len(data) + 1, np.int32)
        np.add.at(starts, offsets[1:-1], 1)
        breaks, owner = np.cumsum(breaks), np.cumsum(starts)
        whole = (breaks[WIDTH:] == breaks[:places]) & (owner[WIDTH - 1:-1] == owner[:places])
        word = np.ndarray((len(data) - 7,), "<u8", raw, 0, (1,))
        h = mix(word[:places] * np.uint64(0x9E3779B97F4A7C15) + word[WIDTH - 8:WIDTH - 8 + places])
        lane = owner[:places].astype(np.int64) * LANES + (h >> np.uint64(57)).astype(np.int64)
        up = (h & np.uint64(1)).astype(bool)
        content += np.bincount(lane[whole & up], minlength=len(content)) - np.bincount(lane[whole & ~up], minlength=len(content))
    return exact, content.reshape(n, LANES).astype(np.uint16)


def _hex(exact: np.ndarray, content: np.ndarray) -> list[str]:
    wide = np.concatenate([exact.astype("<u8").view(np.uint8), content.astype("<u2").view(np.uint8)], axis=1)
    return [row.tobytes().hex() for row in wide]


def _lanes(fingerprints: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    none = "00" * (8 * EXACT + 2 * LANES)
    wide = np.frombuffer(bytes.fromhex("".join(x or none for x in fingerprints)), np.uint8).reshape(-1, 8 * EXACT + 2 * LANES)
    return (np.ascontiguousarray(wide[:, :8 * EXACT]).view("<u8"), np.ascontiguousarray(wide[:, 8 * EXACT:]).view("<u2"))


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint (hex) of a text column. NULL counts as an empty text, whose fingerprint
    is all zeros: it has no paragraphs. Equal texts have equal fingerprints; all columns and rows
    are kept."""
    schema = T.StructType([f for f in rows.schema.fields if f.name != name] + [T.StructField(name, T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, text):
            columns = {c: batch.column(c) for c in batch.schema.names if c != name}
            columns[name] = pa.array(_hex(*vectors(data, offsets)), pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(run, schema)


def combined(first: Column, second: Column, insert: bool = True) -> Column:
    """The fingerprint after inserting (or deleting) the paragraphs of ``second``."""
    @F.pandas_udf("string")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        (exact_a, content_a), (exact_b, content_b) = _lanes(a), _lanes(b)
        return pd.Series(_hex(exact_a + exact_b, content_a + content_b) if insert else
                         _hex(exact_a - exact_b, content_a - content_b), dtype=object)
    return run(first, second)


def likeness(first: Column, second: Column) -> Column:
    """How alike two fingerprints' documents are: 1 if equal, near 0 if they share nothing, else
    about the share of the longer text that both have."""
    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (_lanes(s)[1].view("<i2").astype(np.float64) for s in (a, b))
        most = np.maximum((x * x).sum(1), (y * y).sum(1))
        near = np.clip((x * y).sum(1) / np.maximum(most, 1), 0, 1)
        return pd.Series(np.where(a.fillna("") == b.fillna(""), 1.0, np.minimum(near, 1 - 1e-9)))
    return run(first, second)
