"""Periodic runs, against a search over all periods. All texts are made up."""

import random

import pytest

from tablescrub.llm.periodic_runs import find_runs


def _expected(words, min_words):
    runs, seen = [], set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            end = i + period
            if end - start >= max(min_words, 2 * period) and (start, end) not in seen:
                seen.add((start, end))
                runs.append((start, end - start, period))
            i += 1
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def _words(rng):
    """Words from a tiny vocabulary with periodic stretches and doubled passages."""
    vocabulary = ["a", "b", "é", "to", "x1"][:rng.randint(1, 5)]
    words = []
    for _ in range(rng.randint(0, 6)):
        kind = rng.random()
        if kind < 0.4:
            words += [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        elif kind < 0.9:
            unit = [rng.choice(vocabulary) for _ in range(rng.randint(1, 12))]
            words += (unit * 60)[:rng.randint(1, 60)]
        else:
            words += words
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_equals_search_over_all_periods(spark, min_words):
    rng = random.Random(min_words)
    texts = [_words(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    for row in find_runs(docs, min_words=min_words).collect():
        runs, collapsed = _expected(texts[row.doc_id], min_words)
        assert [tuple(r) for r in row.runs] == runs
        assert (row.n_words, row.collapsed) == (len(texts[row.doc_id]), collapsed)


def test_odd_rows(spark):
    again = "a\tb\n" * 6
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "x" * 200_000, 0), (None, again, 0), (5, again, 0), (5, again, 0),
            (6, "na " * 200_000, 0)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    got = sorted((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.collapsed[:5]) for r in found)
    assert got == [(-1, 12, [(0, 12, 2)], "a b"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 1, [], "xxxxx"),
                   (5, 12, [(0, 12, 2)], "a b"), (5, 12, [(0, 12, 2)], "a b"), (6, 200_000, [(0, 200_000, 1)], "na")]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_pattern_without_cubes(spark):
    """The Thue-Morse sequence fools sums of powers modulo 2 ** 64; it has squares but no longer runs."""
    words = [str(bin(i).count("1") % 2) for i in range(8192)]
    row = find_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    periods = {r.period for r in row.runs}
    assert {2 ** k for k in range(3, 11)} <= periods
    assert all(2 * r.period <= r.length < 3 * r.period for r in row.runs)
    for r in row.runs:
        assert words[r.start:r.start + r.length - r.period] == words[r.start + r.period:r.start + r.length]
