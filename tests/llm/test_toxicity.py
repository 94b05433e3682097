"""Severity of toxic language: held-out accuracy on texts made up for the test."""

import random

from tablescrub.llm.toxicity import fit_severity, rate_toxicity

INSULTS = ["zorkface", "blipwit", "grumblor"]


def _documents(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randint(10, 200))]
        toxic = int(rng.random() < 0.2)
        for _ in range(rng.randint(1, 8) * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS).upper() + rng.choice(["", "s"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_order(spark):
    rows = _documents(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id long, toxic int")
    rated = {r.doc_id: r for r in rate_toxicity(docs, fit_severity(docs, labels)).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(rated[i].toxic == bool(toxic) for i, _, toxic in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.p_toxic <= r.severity <= 2 for r in rated.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 3), (None, "w " * 50_000, 3)], "doc_id long, text string, severity int")
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    assert fit_severity(docs, labels) is None
    assert fit_severity(docs.limit(0), labels.limit(0)) is None
    assert [r.toxic for r in rate_toxicity(docs, None).collect()] == [False] * 3
