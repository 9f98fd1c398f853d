"""Periodic runs: stretches of words that a text repeats over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that holds at
least four periods and six words, and that no neighbouring word extends. Every run of period ``q``
contains a whole multiple of ``3q``, so for each period it is enough to compare the words ``q``
apart on the grid of such multiples and to extend each match to both sides.

An extension is the longest common prefix of two suffixes. Only the suffixes that start in a
difference cover are sorted: any two positions meet the cover together after fewer than ``COVER``
words, which are compared directly, and from there a sparse table over the sorted suffixes has the
rest. All texts of a slice are searched at once, with a word of its own between each two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import slices, spelled, word_spans

# Every difference modulo COVER lies between two members of MEMBERS.
COVER, MEMBERS = 13, (0, 1, 3, 9)
MIN_WORDS, MIN_PERIODS = 6, 4
# Pairs of words compared at a time.
_STEP = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def _shift_table() -> np.ndarray:
    """Words from two positions, given by their residues, to where both are in the cover."""
    inside = np.isin(np.arange(2 * COVER) % COVER, MEMBERS)
    return np.array([[next(d for d in range(COVER) if inside[a + d] and inside[b + d]) for b in range(COVER)]
                     for a in range(COVER)])


_SHIFT = _shift_table()


class CommonPrefixes:
    """Lengths of the common prefixes of suffixes. The first and the last word must be unique."""

    def __init__(self, words: np.ndarray):
        top = int(words.max()) + 1
        self.size = len(words)
        self.words = np.concatenate([words, np.arange(top, top + COVER)])
        self.place = None

    def _sort(self) -> None:
        """Order the suffixes of the cover and tabulate the least common prefixes of ranges."""
        at = np.concatenate([np.arange(m, self.size, COVER) for m in MEMBERS])
        number = np.full(self.size + COVER, -1)
        number[at] = np.arange(len(at))
        blocks = self.words[at[:, None] + np.arange(COVER)].astype(">u4")
        rank = np.unique(np.ascontiguousarray(blocks).view(f"V{4 * COVER}").ravel(), return_inverse=True)[1].ravel()
        levels = [rank]
        while rank.max() < len(at) - 1:
            after = at + (COVER << len(levels) - 1)
            follower = np.where(after < self.size, rank[number[np.minimum(after, self.size)]] + 1, 0)
            rank = np.unique(rank * (len(at) + 1) + follower, return_inverse=True)[1].ravel()
            levels.append(rank)
        order = np.empty(len(at), np.int64)
        order[rank] = at
        left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(at) - 1, np.int64)
        for k in reversed(range(len(levels))):
            inside = (left < self.size) & (right < self.size)
            same = np.zeros(len(left), bool)
            same[inside] = levels[k][number[left[inside]]] == levels[k][number[right[inside]]]
            for place in (left, right, common):
                place[same] += COVER << k
        common += self._direct(left, right, np.full(len(left), COVER))
        self.place = np.full(self.size, -1)
        self.place[at] = rank
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _direct(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``limit``, by comparing them."""
        common, open_ = np.zeros(len(a), np.int64), np.flatnonzero(limit > 0)
        for k in range(COVER):
            open_ = open_[self.words[a[open_] + k] == self.words[b[open_] + k]]
            common[open_] += 1
            open_ = open_[limit[open_] > k + 1]
            if not len(open_):
                break
        return common

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each two different suffixes."""
        shift = _SHIFT[a % COVER, b % COVER]
        common = self._direct(a, b, shift)
        rest = np.flatnonzero((common == shift) & (self.words[a + shift] == self.words[b + shift]))
        if len(rest):
            if self.place is None:
                self._sort()
            a, b = self.place[a[rest] + shift[rest]], self.place[b[rest] + shift[rest]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                own = np.flatnonzero(level == k)
                common[rest[own]] += np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return common


def _grids(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of all words to compare with the one a period later, in parts."""
    periods = np.arange(1, longest // MIN_PERIODS + 1)
    counts = np.maximum(0, -(-(size - periods) // ((MIN_PERIODS - 1) * periods)))
    ends = np.cumsum(counts)
    start = 0
    while start < len(periods):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _STEP, "right")))
        period = np.repeat(periods[start:end], counts[start:end])
        first = np.repeat(ends[start:end] - counts[start:end], counts[start:end])
        nth = np.arange(len(period)) + (ends[start - 1] if start else 0) - first
        yield nth * period * (MIN_PERIODS - 1), period
        start = end


def runs_in(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of all runs, ordered by start and period. ``words`` are numbers; the
    first, the last and those between two texts are unique. ``longest``: words of the longest text."""
    found = [np.zeros((0, 3), np.int64)]
    ahead, back = CommonPrefixes(words), CommonPrefixes(words[::-1])
    last = len(words) - 1
    for at, period in _grids(len(words), longest):
        same = words[at] == words[at + period]
        at, period = at[same], period[same]
        end = at + period + ahead.of(at, at + period)
        start = at + 1 - back.of(last - at, last - at - period)
        enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        if enough.any():
            found.append(np.unique(np.stack([start, end, period], axis=1)[enough], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also has the multiples of its period; the least comes first.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(words: pa.LargeBinaryArray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    before = np.concatenate([[0], np.cumsum(kept)])[first].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(before), words.filter(pa.array(kept)).cast(pa.large_string()))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        starts, ends, first = word_spans(data, offsets)
        words = spelled(data, starts, ends)
        texts = len(offsets) - 1
        counts = np.diff(first)
        # The texts in a row, each between two marks that no other place has.
        numbers = np.arange(len(starts) + texts + 1)
        place = np.arange(len(starts)) + np.repeat(np.arange(texts), counts) + 1
        numbers += len(starts)
        numbers[place] = words.dictionary_encode().indices.to_numpy()
        runs = runs_in(numbers, int(counts.max()))
        repeated = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 1], -1)
        kept = np.cumsum(repeated)[place] == 0
        opening = first[:-1] + np.arange(texts) + 1
        owner = np.searchsorted(opening, runs[:, 0], "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in (runs[:, 0] - opening[owner], runs[:, 1] - runs[:, 0], runs[:, 2])],
            ["start", "length", "period"])
        cuts = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), spans),
             _joined(words, kept, first).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document (doc_id, text).

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length`` and
    ``period`` in words; by start, then period) and ``collapsed``: the text's words joined by single
    spaces, without those that repeat an earlier period of a run. Words are separated by ASCII white
    space and compared exactly. A NULL, empty or blank text has no runs and collapses to an empty
    text. Repeated rows each get their row; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def summarise(found: DataFrame) -> DataFrame:
    """One short row per document of ``find_runs``: how many runs it has, the one with the most periods
    (ties: smallest start, then period; NULLs without a run) and digests of all runs and of the
    collapsed text."""
    # Word numbers are far below 2 ** 26, so different ratios of two give different doubles.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("earlier"), (-r["period"]).alias("shorter"), r.alias("run")))
    most = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"),
        most["period"].alias("period"), F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
