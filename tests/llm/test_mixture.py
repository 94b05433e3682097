"""Budgets along a tree, and the draws that fill them."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablescrub.llm.mixture import mix_sources, share_budget


def _quotas(spark, leaves, budget, weights):
    table = spark.createDataFrame([(list(p), c) for p, c in leaves.items()], "path array<string>, capacity long")
    return {tuple(r.path): r.quota for r in share_budget(table, budget, weights).collect()}


def test_shortage_goes_to_siblings_first(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 1000}
    # Branch a gets 100 of 200: x can give 10 only, so its sibling y gives 90; b is untouched.
    assert _quotas(spark, leaves, 200, {}) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 50, ("b", "y"): 50}
    # Branch a holds 30 together, so the rest of its share goes to b.
    leaves[("a", "y")] = 20
    assert _quotas(spark, leaves, 200, {}) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 85, ("b", "y"): 85}
    assert _quotas(spark, leaves, 200, {("a",): 0.0, ("b", "x"): 3.0}) == {
        ("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 150, ("b", "y"): 50}
    assert sum(_quotas(spark, leaves, 10**6, {}).values()) == 2030


def _shared(leaves, budget, weights):
    """The same budget, shared out by recursion: ever more goes to all open children until they are full."""
    def hold(prefix):
        if any(weights.get(prefix[:i], 1) == 0 for i in range(1, len(prefix) + 1)):
            return 0.0
        return sum(c for p, c in leaves.items() if p[:len(prefix)] == prefix and all(weights.get(p[:i], 1) for i in range(1, len(p) + 1)))

    def give(prefix, share):
        if prefix in leaves:
            return {prefix: share}
        children = {p[:len(prefix) + 1] for p in leaves if p[:len(prefix)] == prefix}
        given, open_ = dict.fromkeys(children, 0.0), {c for c in children if weights.get(c, 1) > 0 and hold(c) > 0}
        while open_:
            left = share - sum(given[c] for c in children - open_)
            level = left / sum(weights.get(c, 1) for c in open_)
            full = {c for c in open_ if hold(c) <= level * weights.get(c, 1)}
            given |= {c: hold(c) if c in full else level * weights.get(c, 1) for c in open_}
            if not full:
                break
            open_ -= full
        return {leaf: q for c in children for leaf, q in give(c, given[c]).items()}

    return give((), min(budget, hold(())))


def test_random_trees_equal_recursion(spark):
    assert _quotas(spark, {("a", "x"): 1000, ("a", "y"): 10, ("b", "z"): 1000}, 200, {("a", "x"): 0.0}) == {
        ("a", "x"): 0, ("a", "y"): 10, ("b", "z"): 190}
    for seed in range(5):
        rng = random.Random(seed)
        leaves = {tuple(rng.choice("abc") for _ in range(3)): rng.choice([0, 5, 80, 2000]) for _ in range(12)}
        nodes = sorted({p[:i] for p in leaves for i in (1, 2, 3)})
        weights = {n: rng.choice([0.0, 0.5, 3.0]) for n in nodes if rng.random() < 0.5}
        budget = rng.choice([50, 500, 3000])
        expected = _shared(leaves, budget, weights)
        for path, quota in _quotas(spark, leaves, budget, weights).items():
            assert abs(quota - expected[path]) <= 0.51, (seed, path)


def test_draws_fill_quotas(spark):
    rows = [(i, "w " * (i % 7 + 1), "a" if i % 10 else "b", None if i % 5 else "s") for i in range(3000)]
    rows += [(5000, None, "a", "s"), (5001, "", "a", "s"), (None, "w", "a", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_tokens", F.lit("x"))
    options = dict(levels=["lang", "source"], weights={("b",): 1.0, ("a",): 1.0}, budget_share=0.5, max_epochs=3)
    first = mix_sources(docs, **options).collect()
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(docs.repartition(7), **options).collect()))
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    held, drawn, times = defaultdict(int), defaultdict(int), Counter()
    for i, t, lang, source in rows:
        if i is not None:
            held[(lang, source or "(none)")] += words[i]
    for r in first:
        assert r.n_tokens == words[r.doc_id]
        drawn[tuple(r.path)] += r.n_tokens
        times[(r.doc_id, r.epoch)] += 1
    assert max(times.values()) == 1
    budget = sum(held.values()) // 2
    short = 3 * held[("b", "s")]  # the only leaf of b, three times over
    expected = {("b", "s"): min(short, budget / 2)}
    rest = budget - expected[("b", "s")]
    for path in [("a", "(none)"), ("a", "s")]:
        expected[path] = min(3 * held[path], rest / 2)
    expected[("a", "(none)")] = rest - expected[("a", "s")]
    for path, quota in expected.items():
        assert quota - 1 <= drawn[path] < quota + 8
    assert mix_sources(docs.limit(0), **options).count() == 0
