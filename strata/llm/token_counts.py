"""Counting the tokens of texts without encoding most of their words.

The tokenizer lowers and cuts a text into pieces and merges each piece by itself. A piece that equals
a vocabulary entry is usually one token, but only if the merges lead there. ``Shortcut`` proves this
for every entry once, before any text is read, and likewise which characters are only lowered. Counting
then looks pieces up among the proven ones, and only the others are merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.blocks import slices, spelled, word_spans

# Counts of merged pieces that each Python worker keeps, and the longest such piece in characters.
CACHED_PIECES, CACHED_LENGTH = 1 << 17, 64
# Characters from here on may combine with others, so the tokenizer itself prepares words with them.
_COMBINING = 0x300


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _spelling() -> list[str]:
    """How the vocabulary writes each byte: printable ones as themselves, the others as U+0100 and on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Shortcut:
    """What is proven about a tokenizer: ``whole``, the pieces of text that are one token, ``pattern``,
    which cuts pieces, and ``odd``, which finds words that only the tokenizer itself may count."""

    def __init__(self, path: str):
        tokenizer = _tokenizer(path)
        steps = json.loads(tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or not steps[0]["invert"] \
                or steps[1]["add_prefix_space"] or steps[1]["use_regex"]:
            raise ValueError(f"{path}: not a byte-level tokenizer that drops the space between pieces")
        self.pattern = steps[0]["pattern"]["Regex"]
        suffix = tokenizer.model.end_of_word_suffix or ""
        byte = {c: b for b, c in enumerate(_spelling())}
        self.whole = set()
        for entry in tokenizer.get_vocab(with_added_tokens=False):
            piece = entry.removesuffix(suffix)
            if piece and entry.endswith(suffix) and len(tokenizer.model.tokenize(piece)) == 1:
                # Parts of characters are entries too, but never a piece of text.
                self.whole.add(bytes(byte[c] for c in piece).decode("utf-8", "replace"))
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        changed = [re.escape(chr(c)) for c in range(_COMBINING) if normalise(chr(c)) != chr(c).lower()]
        names = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([f"[{''.join(changed)}{chr(_COMBINING)}-\U0010ffff]", *names])


def _count(path: str, shortcut: Shortcut):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, whole, spelling = _tokenizer(path), shortcut.whole, _spelling()
        odd, cut = re.compile(shortcut.odd).search, regex.compile(shortcut.pattern).findall

        def merged(piece: str) -> int:
            return len(tokenizer.model.tokenize("".join([spelling[b] for b in piece.encode()])))

        cached = lru_cache(maxsize=CACHED_PIECES)(merged)

        def count(word: str) -> int:
            if odd(word):
                return len(tokenizer.encode(word, add_special_tokens=False).ids)
            word = word.lower()
            if word in whole:
                return 1
            return sum(1 if piece in whole else cached(piece) if len(piece) <= CACHED_LENGTH else merged(piece)
                       for piece in cut(word))

        for rows, data, offsets in slices(batches, limit=1 << 21):
            starts, ends, first = word_spans(data, offsets)
            words = spelled(data, starts, ends).dictionary_encode()
            sizes = np.array(list(map(count, words.dictionary.cast(pa.large_string()).to_pylist())), np.int64)
            before = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(np.diff(before[first]), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The number of tokens of every whole document (doc_id, text).

    ``tokenizer`` is the path of a ``tokenizers`` file, readable by every executor: a byte-level BPE
    that drops white space. The counts are those of its ``encode`` without added begin and end tokens;
    the name of a special token inside a text counts as that token. Returns ``doc_id``, ``n_bytes``
    (UTF-8) and ``n_tokens``; a NULL text counts as empty and has no tokens. Repeated rows each get
    their row; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _count(tokenizer, Shortcut(tokenizer)), "doc_id long, n_bytes long, n_tokens long")
