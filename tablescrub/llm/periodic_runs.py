"""Stretches of text that repeat themselves with a fixed period, found on a grammar.

Word ids are compressed as in Re-Pair: a pair of neighbouring symbols that occurs again is
replaced by a new symbol, frequent pairs first, until no pair is frequent enough to shorten
the text further. What is left is joined two by two until each text is one symbol. Symbols
are named by hashes of what they stand for, so equal passages share them, also across texts.

A run that lies inside some text crosses the boundary between the two halves of exactly one
smallest symbol around it. Runs over that boundary are computed once for each symbol, at its
first place, and copied to every other place where the symbol was made. Of runs with equal
period, only those that no other one contains are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.batches import text_slices

RUN = "struct<start:bigint,length:bigint,period:bigint>"
#: Pairs are no longer replaced by frequency once a round shortens the text by less than this share.
LEAST_GAIN = 0.02
#: Symbols' boundaries are examined in groups of about this many words, to bound memory.
GROUP_WORDS = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them stay well distributed."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix(left * np.uint64(3) + right)


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, its index ``counts`` times over, beside ``first``, ``first + 1``, ..."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - first, counts)


class _Stretches:
    """Names of all stretches of 1, 2, 4, ... words, made when first asked for."""

    def __init__(self, words: np.ndarray):
        self._levels = [words]

    def names(self, level: int) -> np.ndarray:
        while len(self._levels) <= level:
            last, width = self._levels[-1], 1 << (len(self._levels) - 1)
            self._levels.append(_joined(last[:-width], last[width:]) if len(last) > width else last[:0])
        return self._levels[level]

    def same(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``2 ** level`` words from ``i`` and from ``j`` on are equal."""
        names = self.names(level)
        if not len(names):
            return np.zeros(len(i), bool)
        inside = (np.minimum(i, j) >= 0) & (np.maximum(i, j) < len(names))
        return inside & (names[np.where(inside, i, 0)] == names[np.where(inside, j, 0)])

    def matches(self, i: np.ndarray, j: np.ndarray, *, back: bool) -> np.ndarray:
        """How many words from ``i`` and ``j`` on are equal, or up to just before them."""
        count = np.zeros(len(i), np.int64)

        def add(level: int, which: np.ndarray) -> np.ndarray:
            shift = -count[which] - (1 << level) if back else count[which]
            hit = which[self.same(level, i[which] + shift, j[which] + shift)]
            count[hit] += 1 << level
            return hit

        growing, level = np.arange(len(i)), 0
        while len(growing):
            growing = add(level, growing)
            level += 1
        for below in range(level - 2, -1, -1):
            add(below, np.arange(len(i)))
        return count


def _runs_over(text: _Stretches, first: np.ndarray, middle: np.ndarray, last: np.ndarray,
               min_words: int) -> tuple[np.ndarray, ...]:
    """Runs within ``[first, last)`` that hold the words on both sides of ``middle``.

    Returns the index of the symbol, start, end and period of each. A run holds a whole
    period after ``middle`` or before it; there, the word next to ``middle`` recurs one period
    on, within at least half of ``min_words`` words that all do. Of these, as many as
    ``2 ** level`` lie together on one side of it.
    """
    level = (((min_words + 1) // 2 + 2) // 2).bit_length() - 1
    most = (last - first) // 2
    found = []
    for after, room in ((True, last - middle), (False, middle - first)):
        symbol, period = _spread(np.ones(len(first), np.int64), np.minimum(room, most))
        at = middle[symbol] - (1 if after else period)
        back = at + 1 - (1 << level)
        likely = text.same(level, at, at + period) | text.same(level, back, back + period)
        symbol, period, at = symbol[likely], period[likely], at[likely]
        start = np.maximum(at - text.matches(at, at + period, back=True), first[symbol])
        end = np.minimum(at + text.matches(at, at + period, back=False) + period, last[symbol])
        whole = end - start >= np.maximum(min_words, 2 * period)
        found.append((symbol[whole], start[whole], end[whole], period[whole]))
    symbol, start, end, period = (np.concatenate(c) for c in zip(*found, strict=True))
    # A stretch with several periods is a run of the smallest one.
    order = np.lexsort((period, end, start, symbol))
    symbol, start, end, period = symbol[order], start[order], end[order], period[order]
    fresh = np.append(True, (symbol[1:] != symbol[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(symbol)]
    return symbol[fresh], start[fresh], end[fresh], period[fresh]


def _frequent_pairs(pairs: np.ndarray, joinable: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those found twice or more, where no overlapping pair is more frequent."""
    slot = (pairs >> np.uint64(44)).astype(np.int64)
    count = np.bincount(slot[joinable], minlength=1 << 20)[slot]
    rank = np.where(joinable & (count > 1), (count.astype(np.uint64) << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF)), 0)
    # Equal neighbours, as in "a a a a", are one group, of which every other pair is taken.
    heads = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    ranks = rank[heads]
    top = (ranks > np.append(np.uint64(0), ranks[:-1])) & (ranks > np.append(ranks[1:], np.uint64(0)))
    sizes = np.diff(np.append(heads, len(rank)))
    return np.repeat(top, sizes) & ((np.arange(len(rank)) - np.repeat(heads, sizes)) % 2 == 0)


def _symbols(words: np.ndarray, owner: np.ndarray, places: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Round by round, name, first place, boundary and end of each new symbol of ``least`` words or more."""
    names, start, end = words, places, places + 1
    by_frequency = True
    while len(names) > 1:
        joinable = owner[1:] == owner[:-1]
        if not joinable.any():
            return
        pairs = _joined(names[:-1], names[1:])
        if by_frequency:
            heads = _frequent_pairs(pairs, joinable)
            by_frequency = heads.sum() >= LEAST_GAIN * len(names)
        if not by_frequency:
            begins = np.flatnonzero(np.append(True, ~joinable))
            within = np.arange(len(names)) - np.repeat(begins, np.diff(np.append(begins, len(names))))
            heads = joinable & (within[:-1] % 2 == 0)
        at = np.flatnonzero(heads)
        long = at[end[at + 1] - start[at] >= least]
        if len(long):
            yield pairs[long], start[long], end[long], end[long + 1]
        kept = np.append(True, ~heads)
        names, end = names.copy(), end.copy()
        names[at], end[at] = pairs[at], end[at + 1]
        names, start, end, owner = names[kept], start[kept], end[kept], owner[kept]


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of neighbours whose sizes add up to about ``GROUP_WORDS``."""
    group = np.cumsum(sizes) // GROUP_WORDS
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(sizes))
    for begin, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        yield slice(begin, end)


def find_word_runs(words: np.ndarray, owner: np.ndarray, places: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Start, end and period of all maximal runs, ordered by start, then period.

    ``words`` holds 64-bit ids of all words, with a different id before, between and after the
    texts; ``places`` are the positions of the words proper and ``owner`` numbers their texts.
    """
    text = _Stretches(words)
    found = [(np.zeros(0, np.int64),) * 3]
    for names, first, middle, last in _symbols(words[places], owner, places, min_words):
        _, example, symbol = np.unique(names, return_index=True, return_inverse=True)
        by_symbol = np.argsort(symbol, kind="stable")
        copies = np.bincount(symbol)
        begins = np.cumsum(copies) - copies
        for part in _groups((last - first)[example]):
            here = example[part]
            which, start, end, period = _runs_over(text, first[here], middle[here], last[here], min_words)
            which += part.start
            run, place = _spread(begins[which], copies[which])
            shift = first[by_symbol[place]] - first[example[which[run]]]
            found.append((start[run] + shift, end[run] + shift, period[run]))
    start, end, period = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Within a period, a run is maximal if it ends after all runs that start before it.
    base = np.searchsorted(period, period) * np.int64(len(words) + 1)
    reach = np.maximum.accumulate(np.append(-1, (base + end)))[:-1]
    maximal = base + end > reach
    start, end, period = start[maximal], end[maximal], period[maximal]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _run_rows(min_words: int):
    def rows(part: pa.RecordBatch) -> pa.RecordBatch:
        split = [text.split() if text else [] for text in part.column("text").to_pylist()]
        counts = np.array([len(words) for words in split], np.int64)
        begins = np.cumsum(counts + 1) - counts
        owner, places = _spread(begins, counts)
        ids = _mix(np.arange(counts.sum() + len(split) + 1, dtype=np.uint64))
        if len(places):
            ids[places] = pd.util.hash_array(np.array([w for words in split for w in words], dtype=object), categorize=False)
        start, end, period = find_word_runs(ids, owner, places, min_words)
        holder = np.searchsorted(begins, start, side="right") - 1
        offsets = np.searchsorted(holder, np.arange(len(split) + 1)).astype(np.int32)
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        repeated = np.cumsum(change) > 0
        for i in np.unique(holder).tolist():
            gone = repeated[begins[i]:begins[i] + counts[i]]
            split[i] = [word for word, again in zip(split[i], gone.tolist(), strict=True) if not again]
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - begins[holder], end - start, period)],
                                          ["start", "length", "period"])
        return pa.record_batch({"id": part.column("id"), "n_words": pa.array(counts),
                                "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
                                "collapsed": pa.array([b" ".join(words) for words in split], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield rows(part)
    return run


def find_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Periodic runs of each text, and the text with one period left of each.

    Returns ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words,
    ordered by start, then period) and ``collapsed`` (the words outside of runs and in the first
    period of a run, joined by single spaces), one row per input row. A run is as long as its
    period allows, at least twice the period and at least ``min_words`` (2 or more) words, and
    its period is the smallest one. Words are stretches without ASCII white space.

    A null or blank text has no words, no runs and an empty ``collapsed``. Rows are judged one
    by one, so a repeated or null id is nothing special. Other columns are not read, so their
    names cannot clash. An empty table gives an empty result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_run_rows(min_words), f"id {id_type}, n_words bigint, runs array<{RUN}>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))
