"""The prefix tree of conversations, against a tree built in memory. All chat turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablescrub.llm import prefix_trie
from tablescrub.llm.prefix_trie import build_trie, with_end_digests


def _expected(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        words = len(path[-1][1].split()) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * words
            leaves[path[:depth]] += not children[path]
    return sorted(
        (min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path)).encode()).hexdigest())
        for path, convs in members.items())


def _rows(nodes):
    return sorted((r.conv, r.depth, -1 if r.parent_conv is None else r.parent_conv, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                   r.ends_sha256) for r in nodes.collect())


def _talks(seed, n=150):
    """Conversations over few different turns, so that many share a beginning; some have no turns."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "how are you"), ("assistant", ""), ("assistant", "well thank you very much")]
    talks = {c: tuple(rng.choice(turns) for _ in range(rng.randint(0, 6))) for c in range(n)}
    return talks | {c: (turns[0], turns[3]) for c in range(n, 2 * n)}


def _tables(spark, talks):
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4),
            spark.createDataFrame([(c,) for c in talks], "conv_id long"))


def test_equals_tree_in_memory(spark):
    talks = _talks(1)
    assert _rows(with_end_digests(build_trie(*_tables(spark, talks)))) == _expected(talks)


def test_too_small_a_sketch_only_shuffles_more(spark, monkeypatch):
    """With nearly every counter in use by several nodes, nothing is proven alone, and results stay."""
    talks = _talks(2)
    blocks = prefix_trie._BLOCK_BITS
    monkeypatch.setattr(prefix_trie, "SKETCH_BITS", (blocks, blocks))
    monkeypatch.setattr(prefix_trie, "_cells", lambda nodes, bits: prefix_trie.np.zeros((1, len(nodes)), int))
    assert _rows(with_end_digests(build_trie(*_tables(spark, talks)))) == _expected(talks)


def test_a_sketch_that_clears_only_some_nodes_loses_none(spark, monkeypatch):
    """Where a node of one conversation is not proven alone, but the node above it is, both stay."""
    talks = _talks(4, n=40) | {c: tuple(("user", f"made up {c} {i}") for i in range(6)) for c in range(100, 140)}
    blocks = prefix_trie._BLOCK_BITS
    monkeypatch.setattr(prefix_trie, "SKETCH_BITS", (blocks, blocks))
    monkeypatch.setattr(prefix_trie, "_cells", lambda nodes, bits: (nodes.field(0).to_numpy(zero_copy_only=False) % 300)[None, :])
    assert _rows(with_end_digests(build_trie(*_tables(spark, talks)))) == _expected(talks)


def test_ends_name_the_node_of_each_conversation(spark):
    talks = _talks(3, n=20)
    trie = build_trie(*_tables(spark, talks))
    depths = {r.conv: r.depth for r in trie.ends.join(trie.nodes.select("node", "depth"), "node").collect()}
    assert depths == {c: len(turns) for c, turns in talks.items()}


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, node string, depth string"
    rows = [(1, None, None, "a b", "x", "x"), (1, 0, "user", None, "x", "x"), (2, 0, "", "a b", "x", "x"), (None, 0, "user", "a b", "x", "x"),
            (3, 0, "", "a b", "x", "x"), (3, 0, "", "a b", "x", "x")]
    talks = {1: (("", "a b"), ("user", "")), 2: (("", "a b"),), 3: (("", "a b"), ("", "a b"))}
    turns = spark.createDataFrame(rows, schema)
    assert _rows(with_end_digests(build_trie(turns))) == _expected(talks)
    assert with_end_digests(build_trie(turns.limit(0))).count() == 0
    silent = build_trie(turns.limit(0), turns.select("conv_id")).nodes.select(F.struct("n_convs", "n_ends", "n_leaves", "n_children")).collect()
    assert [tuple(r[0]) for r in silent] == [(3, 3, 1, 0)]
