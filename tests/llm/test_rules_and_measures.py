"""Text measurements, the rule ledger and the rule ensemble."""

import random
from collections import Counter

from tablescrub.llm.measures import measure
from tablescrub.llm.rule_ensemble import score_quality, tree_rules
from tablescrub.llm.rule_ledger import BASE, FULL, RULES, ablation, build_ledger, fails


def _expected(text):
    words = (text or "").split()
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = Counter(grams)
    covered = {i + j for i, g in enumerate(grams) if twice[g] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (len(words), sum(map(len, words)), len(set(words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_measurements(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "é|é x\n\n é|é x \né|é x", "x " * 5000]
    texts += ["".join(rng.choice("aab") + rng.choice([" ", " ", "\n", "\t", "#"]) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: tuple(r.m) for r in table.select("doc_id", measure(table.text).alias("m")).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_ledger_policies_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(1, clean), (2, "short"), (3, clean.replace(" ", " # ")), (4, "spam and eggs " * 40), (5, None), (1, clean)]
    ledger = build_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id, r.base, r.full) for r in ledger.select("doc_id", fails(BASE).alias("base"), fails(FULL).alias("full")).collect())
    assert got == [(1, False, False), (1, False, False), (2, True, True), (3, False, True), (4, True, True), (5, True, True)]
    cost = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablation(ledger, FULL).collect()}
    assert cost["few_words"] == (2, 2) and cost["many_symbols"] == (1, 1) and cost["repeated_words"] == (1, 0)


def test_tree_rules():
    printed = ("Tree 0 (weight 1.0):\n    If (feature 2 <= 0.5)\n     If (feature 0 <= 3.0)\n      Predict: 0.0\n"
               "     Else (feature 0 > 3.0)\n      Predict: 1.0\n    Else (feature 2 > 0.5)\n     Predict: 0.0\n")
    assert tree_rules(printed) == {((2, "<=", 0.5),), ((0, "<=", 3.0), (2, "<=", 0.5)), ((0, ">", 3.0), (2, "<=", 0.5)), ((2, ">", 0.5),)}


def test_quality_on_held_out_documents(spark):
    # Made-up texts: good ones are varied prose, bad ones repeat or are full of symbols.
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(20, 150))]
        good = int(rng.random() < 0.7)
        if not good:
            words = words[:3] * 20 if i % 2 else [w + "|" for w in words]
        rows.append((i, " ".join(words), good))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4], "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(scored) == 401 and all(0 <= r.score <= 1 for r in scored.values())
    held_out = [r for r in rows if r[0] % 4 == 0]
    assert sum(scored[i].predicted == good for i, _, good in held_out) >= 0.95 * len(held_out)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_variety_is_judged_alike_at_every_length(spark):
    """Word salad from 300 made-up words fails, and words that keep changing pass, however long the text."""
    salad = lambda n: " ".join(f"w{i * 7919 % 300}{i * i % 2}" if i % 2 else f"w{i * i % 299}" for i in range(n))
    rows = [(n, salad(n)) for n in (1999, 2000, 2001, 9000)] + [(10_000 + n, " ".join(f"v{i % 1500}" for i in range(n))) for n in (1999, 2001, 9000)]
    bit = 1 << [r.name for r in RULES].index("few_distinct_words")
    got = {r.doc_id: bool(r.failures & bit) for r in build_ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i < 10_000 for i, _ in rows}
