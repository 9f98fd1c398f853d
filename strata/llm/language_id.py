"""Language identification by prediction by partial matching (PPM) over bytes.

For every language a context tree of the last bytes, up to ``ORDER`` deep, holds how often each
byte followed. A byte is coded in the deepest known context; a byte that never followed there
costs an escape to the next shorter context, and in the end one of 256 equal codes. The trees
are frozen after training, so the code length of every (context, byte) is computed once, and
a text's length in bits under each language is a sum of table look-ups. The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.blocks import KeyTable, lowered, materialise, slices

ORDER = 4
UNKNOWN = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it (zeros before a text's start), latest lowest."""
    grams = np.zeros(len(data), np.uint64)
    for back in range(ORDER, -1, -1):
        grams <<= np.uint64(8)
        grams[back:] |= data[:len(data) - back]
    for back in range(ORDER):
        at = offsets[:-1] + back
        at = at[at < offsets[1:]]
        grams[at] &= np.uint64((1 << 8 * (back + 1)) - 1)
    return grams


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in slices(lowered(batches), limit=1 << 20):
        grams = _grams(data, offsets)
        lang = np.repeat(np.asarray(batch.column("lang").to_numpy(zero_copy_only=False), dtype=object).astype(str), np.diff(offsets))
        for name in np.unique(lang):
            keys, counts = np.unique(grams[lang == name], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                             ["lang", "gram", "count"])


def _columns(rows: np.ndarray) -> list[np.ndarray]:
    """A table's columns, each with a zero at the end for unknown keys (-1)."""
    return [np.append(column, 0).astype(np.float32) for column in rows.T]


class LanguageModel:
    """Frozen context trees of several languages."""

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray):
        """``counts``: occurrences of each gram (rows) in each language (columns)."""
        self.languages, self.codes, self.escapes = languages, [], []
        below = None
        for order in range(ORDER + 1):
            own = grams & np.uint64((1 << 8 * (order + 1)) - 1)
            keys, index = np.unique(own, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, index, counts)
            contexts, parent = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0)
            shorter = np.full(seen.shape, 8.0) if below is None else below[1][np.searchsorted(below[0], keys & np.uint64((1 << 8 * order) - 1))]
            bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1))[parent] - np.log2(np.maximum(seen, 1)), escape[parent] + shorter)
            below = keys, bits
            self.codes.append((KeyTable(keys), _columns(bits)))
            self.escapes.append((KeyTable(contexts), _columns(escape)))

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text (rows) under each language (columns)."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return out
        grams, place = _grams(data, offsets), None
        for order in range(ORDER, -1, -1):
            own = grams & np.uint64((1 << 8 * (order + 1)) - 1)
            at = self.codes[order][0].find(own)
            missed = np.flatnonzero(at < 0)
            for k, column in enumerate(self.codes[order][1]):
                if place is None:
                    out[full, k] += np.add.reduceat(column[at], offsets[full], dtype=np.float64)
                else:
                    out[:, k] += np.bincount(place, column[at], len(out))
            if not len(missed):
                return out
            place = (np.searchsorted(offsets, missed, "right") - 1) if place is None else place[missed]
            grams = grams[missed]
            above = self.escapes[order][0].find((own[missed]) >> np.uint64(8))
            for k, column in enumerate(self.escapes[order][1]):
                out[:, k] += np.bincount(place, column[above], len(out))
        return out + 8.0 * np.bincount(place, minlength=len(out))[:, None]


def train(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Count contexts in whole texts of (doc_id, text, lang) rows, about ``per_language`` of each
    language or all if fewer, picked by the hash of their id. Rows without a language are left out."""
    docs = docs.where("lang is not null").select("doc_id", "text", "lang")
    # Written first, so that Spark knows how small it is and doesn't shuffle texts by language.
    held = materialise(docs.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "languages")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    picked = docs.join(held, "lang").where(draw * F.col("rows") < per_language).select("text", "lang")
    found = picked.mapInArrow(_count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()
    names = np.asarray(found.column("lang").to_pylist(), dtype=str)
    languages, column = np.unique(names, return_inverse=True)
    grams, row = np.unique(found.column("gram").to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    np.add.at(counts, (row, column), found.column("count").to_numpy())
    return LanguageModel([str(x) for x in languages], grams, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the language's posterior share, 0 to 1) and ``bits_per_byte`` (the text's
    code length under that language) to documents with a ``text``.

    A text in a language that wasn't learned gets the nearest one too, but its code is longer than the
    text itself, 8 bits per byte. A NULL text or one without any letter is ``und`` with score 0, as is every
    text if no language was learned. Columns of these names are replaced; all others are kept."""
    docs = docs.drop("lang_pred", "score", "bits_per_byte")
    letters = "_letters"
    while letters in docs.columns:
        letters += "_"
    lettered = docs.withColumn(letters, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            low = next(lowered([batch.select(["text"])]))
            best, share, length = [], [], []
            for _, data, offsets in slices([low], limit=1 << 20):
                if not model.languages:
                    break
                bits = model.bits(data, offsets)
                chosen = bits.argmin(1)
                best.append(chosen)
                length.append(bits.min(1) / np.maximum(1, np.diff(offsets)))
                share.append(1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1))
            known = np.asarray(batch.column(letters)) & bool(model.languages)
            best = np.concatenate(best) if best else np.zeros(batch.num_rows, np.int64)
            share = np.concatenate(share) if share else np.zeros(batch.num_rows)
            length = np.concatenate(length) if length else np.zeros(batch.num_rows)
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in docs_columns), pa.array(names, pa.string()),
                                              pa.array(np.where(known, share, 0.0)), pa.array(length)],
                                             [*docs_columns, "lang_pred", "score", "bits_per_byte"])

    docs_columns = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("bits_per_byte", T.DoubleType())])
    return lettered.mapInArrow(run, schema)
