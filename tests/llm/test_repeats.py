"""Removal of passages that earlier documents hold, against a direct search."""

import random

from tablescrub.llm.repeats import remove_repeats


def _expected(rows, width=13):
    first = {}
    split = {d: (t or "").split() for d, t in rows}
    for d, words in split.items():
        for i in range(len(words) - width + 1):
            key = tuple(words[i:i + width])
            first[key] = min(first.get(key, d), d)
    out = {}
    for d, words in split.items():
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i:i + width])] < d:
                gone.update(range(i, i + width))
        out[d] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def _texts(seed):
    """Made-up texts over few words, so that runs, near repeats and overlaps are common."""
    rng = random.Random(seed)
    vocabulary = ["a", "b", "the", "é", "x1", "of"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 40))] for _ in range(6)]
    passages.append(["a"] * 30)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 12), (4, "a " * 13), (5, "a " * 14)]
    for i in range(6, 80):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [
                rng.choice(vocabulary) + str(rng.randint(0, 3)) for _ in range(rng.randint(0, 20))]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t ", " "]) for w in words)))
    return rows


def test_equals_direct_search(spark):
    for seed in (1, 2):
        rows = _texts(seed)
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
        expected = _expected(rows)
        assert len(got) == len(rows)
        for r in got:
            n_words, n_removed, kept = expected[r.doc_id]
            assert (r.n_words, r.n_removed) == (n_words, n_removed)
            assert " ".join((r.text or "").split()) == kept


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20))
    rows = [(None, long, 1), (1, long, 2), (1, long, 3), (2, None, 4), (3, "x" * 100_000, 5), (4, long, 6)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words long"))
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in out.collect())
    assert got == [(-1, 20, 0), (1, 20, 0), (1, 20, 0), (2, 0, 0), (3, 1, 0), (4, 20, 20)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
