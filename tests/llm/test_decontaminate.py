"""Benchmark passages in documents, against a direct search for every window."""

import random
import re

from tablescrub.llm.columns import count_plain_words, plain_words
from tablescrub.llm.decontaminate import find_contamination


def _words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items, span=13):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        other = _words(item_text)
        width = min(span, len(other))
        windows = {tuple(other[i:i + width]) for i in range(len(other) - width + 1)} if other else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_direct_search(spark):
    # Made-up texts over few words, so that chance matches and repeated grams occur.
    rng = random.Random(5)
    vocabulary = ["the", "The", "é", "É", "x1", "of", "and"]
    draw = lambda n: [rng.choice(vocabulary) + rng.choice(["", "", "a", "b"]) for _ in range(n)]
    items = [(i, draw(n)) for i, n in enumerate([60, 40, 14, 13, 13, 12, 5, 4, 2, 30])] + [(10, ["a"] * 20), (11, []), (12, draw(1))]
    docs = [(0, None), (1, ""), (2, "a " * 15), (3, "a " * 40), (4, "a " * 12)]
    for i in range(5, 70):
        words = draw(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(items)[1]
            begin = rng.randint(0, len(source))
            words += source[begin:begin + rng.randint(8, 30)] + draw(rng.randint(0, 300))
        docs.append((i, "".join(w + rng.choice([" ", "-", "\n", ". "]) for w in words)))
    items = [(i, " ".join(w)) for i, w in items] + [(13, None)]
    for chosen in (items, [x for x in items if len(_words(x[1])) >= 13]):
        out = find_contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                                 spark.createDataFrame(chosen, "item_id long, text string"))
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in out.collect()}
        assert got == {d: _expected(t, chosen) for d, t in docs}


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, 7), (1, "short", 7), (None, passage, 7)], "doc_id long, text string, n_hit long")
    items = spark.createDataFrame([(3, passage), (3, passage)], "item_id long, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, items).collect())
    assert got == [(-1, 20, 0, []), (1, 1, 20, ["3"]), (1, 20, 20, ["3"])]
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(docs.limit(0), items).count() == 0


def test_words_of_any_character(spark):
    text = "".join(a + chr(c) for c in [*range(1, 0x250), 0x2028, 0xFFFD, 0x1F600, 0x10FFFF] for a in "xZ")
    table = spark.createDataFrame([(text,)], "text string")
    found = table.select(plain_words(table.text).alias("words"), count_plain_words(table.text).alias("n")).first()
    assert found.words == _words(text) and found.n == len(found.words)
