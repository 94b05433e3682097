"""Removal of word passages that an earlier document already holds.

The search follows recompression. Within a text, runs of one symbol and then
neighbouring pairs of symbols are replaced by new symbols, round after round. A new
symbol's name is a hash of what it replaces, so every task gives the same passage the
same name and no dictionary has to be shared. Around each symbol lies the stretch of
words that alone decides how it was formed. Wherever those words stand, in whatever
document, the same symbol with the same stretch appears.

1. Each window of ``width`` words picks one symbol whose deciding stretch lies inside
   it, or the whole window where there is none. Equal windows pick equally, so windows
   that share no symbol with another document cannot repeat and go no further.
2. The remaining windows are compared whole, by a 64-bit hash of their words. Those that
   also start in a document with a smaller id mark their words for removal.

All grouping keys are hashes that are aggregated before the shuffle, and joins read
written tables, so adaptive execution can split a passage that very many documents share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.batches import text_slices
from tablescrub.llm.storage import Workspace

ROUNDS = 2

_WORD = regex.compile(r"[^\x20\x09-\x0D]+")
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and products of them stay well distributed."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Passages:
    """The words of several texts in one row of hashes, with a separator around each text."""

    def __init__(self, texts: list[bytes | None]):
        words: list[bytes] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = text.split() if text else []
            counts[i] = len(found)
            words += found
        self.counts = counts
        self.start = np.cumsum(counts + 1) - counts
        size = len(words) + len(texts) + 1
        self.owner = np.repeat(np.arange(len(texts) + 1), np.append(counts, 0) + 1)
        is_word = np.ones(size, bool)
        is_word[np.append(self.start - 1, size - 1)] = False
        self.hashes = _mix(np.arange(size, dtype=np.uint64))
        if words:
            self.hashes[is_word] = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        self._gaps = np.append(0, np.cumsum(~is_word))
        powers = np.full(size, _FACTOR, np.uint64)
        powers[0] = 1
        self._sums = np.append(np.uint64(0), np.cumsum(self.hashes * np.cumprod(powers), dtype=np.uint64))
        powers[1:] = _INVERSE
        self._unshift = np.append(np.cumprod(powers), np.uint64(0))

    def windows(self, width: int) -> np.ndarray:
        """First positions of all windows of ``width`` words that lie in one text."""
        if len(self.hashes) < width:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self._gaps[width:] == self._gaps[:-width])

    def span_hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the words in ``[first, last)``, equal for equal words at any place."""
        value = (self._sums[last] - self._sums[first]) * self._unshift[first]
        return _mix(value + (last - first).astype(np.uint64))


def _symbols(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deciding stretches ``[first, last)`` of the symbols left after all rounds, in order."""
    size = len(names)
    first = np.arange(size)
    last = first + 1
    for _ in range(ROUNDS):
        # Runs: equal neighbours become one symbol, which the symbols beside it delimit.
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        ends = np.append(starts[1:], len(names))
        length = (ends - starts).astype(np.uint64)
        before, after = np.append(-1, first)[starts], np.append(last, size + 1)[ends]
        names = np.where(length == 1, names[starts], _mix(names[starts] + length))
        first, last = np.minimum(before, first[starts]), np.maximum(after, last[ends - 1])
        # Pairs: a symbol of the left kind joins a following one of the right kind.
        right = (_mix(names) & np.uint64(1)) == 1
        heads = np.append(~right[:-1] & right[1:], False)
        tails = np.append(False, heads[:-1])
        names = np.where(heads, _mix(names * np.uint64(3) + np.append(names[1:], np.uint64(0))), names)
        first, last = (np.where(right & ~tails, np.append(-1, first[:-1]), first),
                       np.where(~right, np.append(last[1:], size + 1), last))
        names, first, last = names[~tails], first[~tails], last[~tails]
    return first, last


def _window_keys(text: _Passages, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts, and for each the hash of the stretch that stands for it."""
    windows = text.windows(width)
    if not len(windows):
        return windows, np.zeros(0, np.uint64)
    first, last = _symbols(text.hashes)
    fits = (last - first <= width) & (first >= 0) & (last <= len(text.hashes))
    first, last = first[fits], last[fits]
    names = text.span_hash(first, last)
    # The widest stretch wins; among equally wide ones, the smallest hash.
    rank = ((last - first).astype(np.uint64) << np.uint64(58)) | (~names >> np.uint64(6))
    low = np.searchsorted(first, windows)
    high = np.searchsorted(last, windows + width, side="right")
    best, chosen = np.zeros(len(windows), np.uint64), np.full(len(windows), -1)
    for step in range(int((high - low).max(initial=0))):
        at = np.flatnonzero(low + step < high)
        place = low[at] + step
        better = rank[place] > best[at]
        best[at[better]], chosen[at[better]] = rank[place[better]], place[better]
    keys = text.span_hash(windows, windows + width)
    found = chosen >= 0
    keys[found] = names[chosen[found]]
    return windows, keys


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _key_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                text = _Passages(part.column("text").to_pylist())
                windows, keys = _window_keys(text, width)
                owner = text.owner[windows]
                fresh = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
                yield pa.record_batch({"key": _signed(keys[fresh]),
                                       "doc": part.column("doc").take(pa.array(owner[fresh]))})
    return run


def _window_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                text = _Passages(part.column("text").to_pylist())
                windows, keys = _window_keys(text, width)
                shared = part.column("keys")
                wanted = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                holder = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
                owner = text.owner[windows]
                tag = _mix(np.arange(len(shared) + 1, dtype=np.uint64))
                hit = np.isin(keys ^ tag[owner], wanted ^ tag[holder])
                windows, owner = windows[hit], owner[hit]
                yield pa.record_batch({
                    "window": _signed(text.span_hash(windows, windows + width)),
                    "doc": part.column("doc").take(pa.array(owner)),
                    "place": pa.array((windows - text.start[owner]).astype(np.int32))})
    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                text, places = text.as_py(), places.values if places.is_valid else None
                if places is None:
                    texts.append(text)
                    totals.append(len(text.encode("utf-8", "replace").split()) if text else 0)
                    removed.append(0)
                    continue
                spans = [m.span() for m in _WORD.finditer(text)]
                change = np.zeros(len(spans) + 1, np.int64)
                places = places.to_numpy()
                np.add.at(change, places, 1)
                np.add.at(change, places + width, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                parts = []
                for i in kept.tolist():
                    if parts:
                        parts.append(text[spans[i - 1][1]:spans[i][0]])
                    parts.append(text[slice(*spans[i])])
                texts.append("".join(parts))
                totals.append(len(spans))
                removed.append(len(spans) - len(kept))
            yield pa.record_batch({"doc": batch.column("doc"), "text": pa.array(texts, pa.string()),
                                   "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "carried": batch.column("carried")})
    return run


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 13,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Cut every word that lies in a passage of ``width`` words an earlier document also holds.

    Returns ``id_col``, ``text`` (what is left, with its white space), ``n_words`` and
    ``n_removed``, then the columns named in ``carry``, one row per input row. Other columns
    of ``docs`` are not read, so their names cannot clash. Words are stretches without ASCII white space. Windows are judged on
    the input: a passage is removed even if the earlier document loses it too.

    A null text stays null with no words. A text of fewer than ``width`` words stays whole.
    Rows that repeat an id count as one document and keep what only they share. A row
    without an id is compared with nothing and stays whole. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "repeats")
    carried = F.struct(*[docs[c] for c in carry]) if carry else F.lit(None).cast("int")
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), carried.alias("carried"))
    known = (source.where("doc IS NOT NULL AND text IS NOT NULL")
             .select("doc", F.col("text").cast("binary").alias("text")))
    doc_type = source.schema["doc"].dataType.simpleString()

    keys = work.keep(known.mapInArrow(_key_rows(width), f"key bigint, doc {doc_type}"), "keys")
    shared = work.keep(keys.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                       .where("low < high").select("key"), "shared_keys")
    by_doc = work.keep(keys.join(shared, "key").groupBy("doc").agg(F.collect_set("key").alias("keys")), "keys_by_document")
    work.drop("keys")

    windows = work.keep(known.join(by_doc, "doc").select("doc", "text", "keys")
                        .mapInArrow(_window_rows(width), f"window bigint, doc {doc_type}, place int"), "windows")
    first = work.keep(windows.groupBy("window").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                      .where("low < high").select("window", "low"), "first_holders")
    places = work.keep(windows.join(first, "window").where("doc > low")
                       .groupBy("doc").agg(F.collect_set("place").alias("places")), "places")
    work.drop("windows")
    carried_type = source.schema["carried"].dataType.simpleString()
    cut = source.join(places, "doc", "left").select("doc", "text", "places", "carried").mapInArrow(
        _cut(width), f"doc {doc_type}, text string, n_words bigint, n_removed bigint, carried {carried_type}")
    return cut.select(F.col("doc").alias(id_col), "text", "n_words", "n_removed", *([F.col("carried.*")] if carry else []))
