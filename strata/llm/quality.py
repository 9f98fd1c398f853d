"""A quality classifier by co-training on two views of a document.

One view is the text's content: how often it has each pair of neighbouring bytes. The other is its
metadata: source, language, declared length, and the layout of its lines. A classifier for each view
starts from the labelled documents. In every round each of them labels the unlabelled documents
that it is most certain of, and the other view learns from those. In the end both are calibrated
and combined on labelled documents that neither was trained on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.blocks import mix, slices
from strata.llm.linear import fit_logistic, sigmoid

CONTENT, NAMES, LAYOUT = 512, 64, 6
_SLOT = (mix(np.arange(65536, dtype=np.uint64)) % np.uint64(CONTENT)).astype(np.int64)
COLUMNS = ["text", "source", "lang", "n_chars"]


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(byte pairs in order, with pairs that cross texts set to the pair of a byte and nothing;
    number of pairs of each text)."""
    pair = data.astype(np.int64) << 8
    pair[:-1] |= data[1:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    pair[ends] &= 0xFF00
    return pair, np.diff(offsets)


def _metadata(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Indicators of hashed source and language, then length and layout."""
    n = batch.num_rows
    out = np.zeros((n, NAMES + LAYOUT), np.float32)
    for name in ("source", "lang"):
        for row, value in enumerate(batch.column(name).to_pylist()):
            out[row, zlib.crc32(f"{name}={value}".encode()) % NAMES] = 1
    declared = np.nan_to_num(batch.column("n_chars").cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False))
    total = np.concatenate([[0], np.cumsum(data == 10)])
    breaks, size = np.diff(total[offsets]), np.diff(offsets)
    line = np.log1p(size / (breaks + 1))
    out[:, NAMES:] = np.stack([np.log1p(np.maximum(declared, 0)) / 10, declared <= 0, np.log1p(breaks) / 5, line / 10, breaks == 0,
                               (line / 10) ** 2], 1)
    return out


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in slices(batches):
        pair, size = _pairs(data, offsets)
        slot = np.repeat(np.arange(batch.num_rows), size) * CONTENT + _SLOT[pair]
        content = np.bincount(slot, minlength=batch.num_rows * CONTENT).reshape(-1, CONTENT) / np.maximum(1, size)[:, None]
        both = np.hstack([np.sqrt(content), _metadata(batch, data, offsets)]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array([r.tobytes() for r in both], pa.binary())],
                                         ["doc_id", "label", "features"])


class Model:
    """Weights of both views and of their combination."""

    def __init__(self, features: np.ndarray, label: np.ndarray, check: np.ndarray, rounds: int, certain: float):
        """``label``: 1, 0 or -1 (none); ``check``: labelled rows kept for calibration."""
        views = [features[:, :CONTENT], features[:, CONTENT:]]
        open_rows = label < 0
        target = [np.where(open_rows | check, -1, label) for _ in views]
        for turn in range(rounds + 1):
            self.weights = [fit_logistic(x[y >= 0], y[y >= 0].astype(float), penalty=0.1) for x, y in zip(views, target)]
            if turn == rounds:
                break
            for own in (0, 1):
                chance = sigmoid(views[own] @ self.weights[own][:-1] + self.weights[own][-1])
                sure = open_rows & (np.maximum(chance, 1 - chance) >= certain)
                target[1 - own] = np.where(sure & (target[1 - own] < 0), chance >= 0.5, target[1 - own])
        odds = np.stack([x @ w[:-1] + w[-1] for x, w in zip(views, self.weights)], 1)
        scale = [fit_logistic(odds[check][:, [k]], label[check].astype(float), penalty=1e-3) for k in (0, 1)]
        calibrated = np.stack([odds[:, k] * scale[k][0] + scale[k][1] for k in (0, 1)], 1)
        joint = fit_logistic(calibrated[check], label[check].astype(float), penalty=1e-3)
        self.scale, self.joint = scale, joint

    def score(self, features: np.ndarray) -> np.ndarray:
        views = features[:, :CONTENT], features[:, CONTENT:]
        odds = [(x @ w[:-1] + w[-1]) * s[0] + s[1] for x, w, s in zip(views, self.weights, self.scale)]
        return sigmoid(odds[0] * self.joint[0] + odds[1] * self.joint[1] + self.joint[2])


def train(docs: DataFrame, labels: DataFrame, labelled: int = 12_000, unlabelled: int = 6_000, rounds: int = 3,
          certain: float = 0.97) -> Model:
    """Learn from documents (doc_id, text, source, lang, n_chars) and labels (doc_id, quality).

    About ``labelled`` labelled documents and ``unlabelled`` others are used, or all if fewer,
    picked by the hash of their id. A quarter of the labelled ones calibrates the views.
    """
    def pick(rows: DataFrame, count: int) -> DataFrame:
        share = min(1.0, count / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share * 1_000_000)

    known = pick(labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")), labelled)
    others = pick(docs.select("doc_id"), unlabelled).select("doc_id", F.lit(-1).alias("label"))
    chosen = known.unionByName(others).groupBy("doc_id").agg(F.max("label").alias("label"))
    found = docs.select("doc_id", *COLUMNS).join(F.broadcast(chosen), "doc_id").mapInArrow(
        _features, "doc_id long, label int, features binary").toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(-1, CONTENT + NAMES + LAYOUT)
    label = found.column("label").to_numpy()
    check = (label >= 0) & (mix(found.column("doc_id").to_numpy().astype(np.int64).view(np.uint64)) % np.uint64(4) == 0)
    return Model(features, label, check, rounds, certain)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher: better) to documents with the columns ``text``, ``source``,
    ``lang`` and ``n_chars``, any of which may be NULL. A column of that name is replaced; all others
    and all rows are kept."""
    docs = docs.drop("quality_score")
    kept = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            part = batch.select(COLUMNS)
            part = part.append_column("doc_id", pa.nulls(len(part), pa.int64())).append_column("label", pa.nulls(len(part), pa.int32()))
            for features in _features([part]):
                wide = np.frombuffer(b"".join(features.column("features").to_pylist()), np.float32)
                found.append(shared.value.score(wide.reshape(len(features), -1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate(found) if found else np.zeros(0))],
                                             [*kept, "quality_score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())]))
