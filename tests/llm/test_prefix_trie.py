"""The conversation trie against a plain one, on made-up turns."""

import hashlib
import random

import pytest

from cardwise.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"


def _plain(rows, ids=()):
    chats = {i: [] for i in ids if i is not None}
    for i, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if i is not None:
            chats.setdefault(i, []).append((role or "", text or ""))
    nodes = {}
    for i, turns in chats.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(i)
    out = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[:len(path)] == path]
        ends = ",".join(str(i) for i in sorted(members) if len(chats[i]) == len(path))
        childless = [p for p in under if not any(q[:-1] == p for q in nodes if q)]
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(q[:-1] == path for q in nodes if q), len(childless),
                    sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("subtree_conversations", [1, 4, 1000])
def test_equals_a_plain_trie(spark, subtree_conversations):
    pick = random.Random(5)
    rows = [(i, t, pick.choice(["user", "assistant"]), pick.choice(["hi", "so", "é" * 3]), "own")
            for i in range(-3, 60) for t in range(pick.randint(1, 5))]
    rows += [(70, t, "user", "same", "own") for t in range(40)] + [(i, 0, "user", "copy", "own") for i in range(4090, 4100)]
    rows += [(80, None, None, None, "own"), (80, 0, "user", "hi", "own"), (81, 1, "us", "er", "own"), (82, 1, "user", "", "own"),
             (83, 2, "user", "twice", "own"), (83, 2, "user", "twice", "own"), (None, 0, "user", "hi", "own")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = [5, 70, 90, 91, None]
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"), subtree_conversations)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows, ids)


def test_centroids_roll_up_any_tree():
    pick = random.Random(1)
    for size in (1, 2, 3, 10, 200):
        for spread in (1, 3, size):   # a chain, a slim tree, any tree
            parents = [-1] + [pick.randint(max(0, i - spread), i - 1) for i in range(1, size)] + [-1]
            values = [pick.randint(0, 9) for _ in parents]
            want = list(values)
            for i in reversed(range(1, size)):
                want[parents[i]] += want[i]
            prefix_trie.roll_up(parents, got := [list(values), [1] * len(values)])
            assert got[0] == want
    chain = [[1] * 100_000]
    prefix_trie.roll_up(range(-1, 99_999), chain)
    assert chain[0] == list(range(100_000, 0, -1))


def test_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    only = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 1, 0, 1, 0)]
