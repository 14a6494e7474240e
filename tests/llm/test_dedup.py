"""Exact and near copies against brute force, on small made-up rows."""

import hashlib
import random
import re

import numpy as np

from cardwise.llm.exact_dedup import PatriciaTrie, drop_copies, mark_copies
from cardwise.llm.simhash import components, drop_near_copies, fingerprint, link_documents, links

SCHEMA = "doc_id bigint, text string, digest string"


def _words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(500)}" for _ in range(n)]


def test_trie_keeps_the_smallest_owner():
    trie, pick, best = PatriciaTrie(), random.Random(1), {}
    for owner in range(2000):
        text = bytes(pick.choice(b"ab") for _ in range(pick.randrange(9)))
        owner = -owner if owner % 3 else owner
        best[text] = min(owner, best.get(text, owner))
        assert trie.offer(text, owner).owner == best[text]


def test_copies_match_brute_force(spark):
    texts = [None, "", " \n", "a b", "ab", "a  b", "ab\u00a0", "é\tx", "éx", "long " * 50_000, "long" * 50_000, "c"]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(3, "a b", "own"), (None, "ab", "own"), (-5, "a  b", "own")]
    docs = spark.createDataFrame(rows, SCHEMA)
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, _ in rows]
    got = mark_copies(docs).collect()
    assert len(got) == len(rows)
    for digest in {hashlib.sha256(p.encode()).hexdigest() for p in plain}:
        own = [r for r, p in zip(rows, plain) if hashlib.sha256(p.encode()).hexdigest() == digest]
        keep = min(own, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        marked = [r for r in got if r["text_sha256"] == digest]
        assert {(r["keep_id"], r["group_size"]) for r in marked} == {(keep[0], len(own))}
        assert [r["doc_id"] for r in marked if r["kept"]] == [keep[0]]
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(plain))


def test_fingerprints_of_odd_texts():
    assert fingerprint(b"") == fingerprint(b" \n") == 0
    assert fingerprint(b"One TWO") == fingerprint(b"one\ttwo") != 0


def test_links_connect_like_all_pairs(spark):
    pick = random.Random(3)
    prints = {0, 1, 3}
    for _ in range(60):
        start = pick.getrandbits(64)
        for _ in range(pick.randrange(12)):
            prints.add(start)
            for bit in pick.sample(range(64), pick.randrange(1, 5)):
                start ^= 1 << bit
    prints = np.array(sorted(prints), np.uint64)
    signed = prints.view(np.int64).tolist()
    root = {x: x for x in signed}
    for _ in signed:   # spread the smallest label until nothing changes
        new = {x: min(root[signed[j]] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3))
               for i, x in enumerate(signed)}
        if new == root:
            break
        root = new
    got = dict(components(links(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint"))).collect())
    assert {x: got.get(x, x) for x in signed} == root


def test_near_copies_leave_one_row(spark):
    base = _words(1, 3000)
    near = [*base[:1500], "changed", *base[1501:]]
    rows = [(4, " ".join(base), "a"), (2, " ".join(near), "b"), (9, " ".join(base), "c"), (7, " ".join(_words(2, 3000)), "d"),
            (None, None, "e"), (8, "", "f"), (8, "", "f")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["doc_id"]: r["component_id"] for r in link_documents(docs).collect()} == {4: 2, 2: 2, 9: 2, 7: 7, None: 8, 8: 8}
    assert sorted(r["digest"] for r in drop_near_copies(docs).collect()) == ["b", "d", "f"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mark_copies(none).count() == drop_copies(none).count() == 0
    assert link_documents(none).count() == drop_near_copies(none).count() == 0
