"""Mixing, packing, token counts, scoring and quality rules on small made-up rows."""

import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwise.llm import lm_scoring, mixing, packing, quality, tables, token_counts
from cardwise.llm.tokens import TOKENIZER, WordIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
SCHEMA = "doc_id bigint, text string, source string, size string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, f"word{i % 7} other{i % 11} " * (i % 23 + 1), "abc"[i % 3]) for i in range(600)]
    rows += [(703, "one<|endoftext|>two", "b"), (700, None, "a"), (701, "", None), (None, "x y", None), (702, "big " * 30_000, ""), (5, rows[5][1], "c")]
    return rows


def test_mix_comes_near_its_targets(spark, odd):
    got = mixing.mixed_words(_docs(spark, odd)).collect()
    assert len(got) == len(odd)
    names = ["", "a", "b", "c", None]
    size = [sum(len((t or "").split()) for _, t, s in odd if s == name) for name in names]
    weight, target, full = [5, 2, 1, 5, 2], [0.0] * 5, set()
    while True:   # share by weight, stop the overfull, share again
        left = 1.5 * sum(size) - sum(2 * size[i] for i in full)
        free = [i for i in range(5) if i not in full]
        target = [2 * size[i] if i in full else left * weight[i] / sum(weight[j] for j in free) for i in range(5)]
        over = {i for i in free if target[i] > 2 * size[i]}
        if not over:
            break
        full |= over
    for i, name in enumerate(names):
        own = [r for r in got if r["source"] == name]
        assert own[0]["target"] == pytest.approx(target[i]) and own[0]["source_size"] == size[i]
        assert abs(sum(r["taken"] for r in own) - target[i]) <= max(r["size"] for r in own)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    mixed = mixing.mix(_docs(spark, odd))
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    assert mixed.columns == SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
    assert all(words[name] == sum(r["taken"] for r in got if r["source"] == name) for name in names)


def test_word_ids_equal_the_tokenizer():
    encoder = WordIds(PATH, most=3)
    plain, escaped = Tokenizer.from_file(PATH), Tokenizer.from_file(PATH)
    escaped.encode_special_tokens = True
    for text in ("a<|endoftext|>b <|startoftext|><|endoftext|>", "<|endoftext|>", "<|ENDOFTEXT|> <|endoftext |>", "x<|endoftext|>E\u0301",
                 "Don't STOP, it's Émile's naïve café—ok!!", "a\u0301 E\u0301 ΑΣ İx ǅ 12ab3 x_y", "", " \n\t", "한국어 中文 ᄀ가", "\u00a0a\u2003b\x1cc", "<|x|> ***"):
        assert encoder.encode(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids, text
        assert WordIds(PATH, control=False).encode(text.encode()).tolist() == escaped.encode(text, add_special_tokens=False).ids, text


def test_texts_encoded_at_once_have_the_ids_of_each():
    texts = [None, "", " a  b\x0bCaf\u00c9! ", "\x1cx\x85y\u00a0z", "one<|endoftext|>two", "a b a", "  "]
    for column in (pa.array(texts), pa.array(texts).slice(2), pa.array([], "string")):
        found, encoder = WordIds(PATH, most=3).encode_all(column), WordIds(PATH)
        assert [x.tolist() for x in found] == [encoder.encode(x).tolist() for x in tables.text_bytes(column)]


def test_packing_fills_sequences_without_gaps(spark, odd):
    rows = packing.pack(_docs(spark, odd), sequence_tokens=64, group_pieces=5000).collect()
    whole = Counter()
    for r in rows:
        whole[r["doc_id"]] += r["length"]
    plain = Tokenizer.from_file(PATH)
    need = Counter()
    for i, text, _ in odd:
        need[i] += len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    assert whole == need
    bins = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 64 and len(bins) <= 1.02 * sum(need.values()) / 64 + 1


def test_packed_sequences_hold_the_tokens(spark, odd):
    rows = packing.pack(_docs(spark, odd), sequence_tokens=64, group_pieces=300, group_sequences=100).collect()
    plain = Tokenizer.from_file(PATH)
    want = Counter((i, *plain.encode(text or "", add_special_tokens=False).ids, packing.END) for i, text, _ in odd if i != 5)
    whole = {}
    for r in sorted((r for r in rows if r["doc_id"] != 5), key=lambda r: r["start"]):   # 5 occurs twice
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        whole.setdefault(r["doc_id"], [r["doc_id"]]).extend(r["ids"])
    assert Counter(map(tuple, whole.values())) == want
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)


def test_short_texts_leave_no_half_empty_sequences(spark):
    rows = packing.pack(_docs(spark, [(i, "", "a") for i in range(3000)]), sequence_tokens=64, group_pieces=100).collect()
    assert len(rows) == 3000 and len({r["sequence_id"] for r in rows}) == -(-3000 // 64)


def test_tightest_bin():
    open_bins = packing.OpenBins(10)
    for room in (7, 3, 5):
        open_bins.add(room, room)
    assert [open_bins.take(4), open_bins.take(4), open_bins.take(4), open_bins.take(1)] == [(5, 5), (7, 7), None, (3, 3)]


def test_context_limits(spark, odd):
    plain = Tokenizer.from_file(PATH)
    lengths = [len(plain.encode(t or "", add_special_tokens=False).ids) for _, t, _ in odd]
    for r in token_counts.context_limits(_docs(spark, odd)).collect():
        limit = r["max_tokens"]
        assert r["documents"] == lengths.count(limit) and r["longer_documents"] == sum(n > limit for n in lengths)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)


def test_scores(spark, odd):
    got = lm_scoring.score_documents(_docs(spark, odd)).collect()
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    words = lambda t: (t or "").lower().split() + [""]
    counts = Counter(w for i, t, _ in odd if not held(i) for w in words(t))
    n, types = sum(counts.values()), len(counts)
    text = {i: t for i, t, _ in odd}
    assert len(got) == len(odd)
    for r in got:
        own = words(text[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held(r["doc_id"]), len(own), sum(w in counts for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + types + 1)) for w in own))
    unseen = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)   # pairs help on texts not learned from


def test_requests_leave_no_shuffle_files(spark, odd, monkeypatch):
    """Requests for counts are the largest shuffle; later steps need its disk space."""
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.length())) if name.startswith("shuffle")}

    def watched(df, purpose):
        before = shuffles()
        rows = tables.staged_once(df, purpose)
        left.append(shuffles() - before)
        return rows

    left = []
    monkeypatch.setattr(lm_scoring, "staged_once", watched)
    assert lm_scoring.score_documents(_docs(spark, odd)).count() == len(odd)
    assert left == [set()]


def test_totals_of_very_frequent_words():
    """Three blocks that have a word 3 billion times each, one of them held out for tuning."""
    key, seen = (lm_scoring._packed(np.array([x], t)) for x, t in ((8, np.uint64), (3_000_000_000, np.uint32)))
    asked = pa.table({"shard": [0] * 3, "block": [0, 1, 2], "fold": [0, 0, lm_scoring.TUNING], "keys": [key] * 3, "counts": [seen] * 3})
    got = lm_scoring._answer(asked).to_pylist()
    assert [int.from_bytes(r["totals"], "little") for r in got] == [9_000_000_000] * 3
    assert int.from_bytes(got[2]["kept"], "little") == 6_000_000_000


def test_mixture_is_a_distribution():
    weights = lm_scoring.learn_mixture(np.array([[3, 50, 0.5, 0.01], [3, 50, 0, 0.02], [0, 9, 0, 0.01]]), 0.001)
    assert np.allclose(weights.sum(axis=1), 1) and (weights[1:] > 0).all() and weights[0, 0] == 0
    assert 0.3 < weights[3, 0] < 0.6


def test_quality_rules(spark):
    good = lambda i: f"Plain words number {i} go on, " + " ".join(f"{chr(97 + (i * k) % 26)}ord{k * i}" for k in range(1, 80)) + "."
    bad = lambda i: good(i).replace(" ", "### ")
    rows = [(i, (bad if i % 2 else good)(i), "s") for i in range(1, 121)]
    rows += [(500, None, "s"), (501, "few words", "s"), (502, "same again and " * 40, "s"), (None, good(7), "s")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(1, 61)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    docs = _docs(spark, rows)
    got = {r["doc_id"]: r for r in quality.rate_documents(docs, quality.fit_line_field(docs, labels)).collect()}
    assert all(got[i]["kept"] == (i % 2 == 0) for i in range(61, 121)) and got[None]["kept"]
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (500, 501, 502))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 61


def test_viterbi_finds_the_best_path():
    field, pick = quality.LineField(), np.random.default_rng(4)
    field.emit, field.step = pick.normal(size=field.emit.shape), pick.normal(size=(2, 2))
    lines = pick.integers(0, 8, (7, 6)) + 8 * np.arange(6)
    score = lambda path: field.emit[lines].sum(axis=1)[range(7), path].sum() + sum(field.step[a, b] for a, b in zip(path, path[1:]))
    assert score(field.decode(lines).tolist()) == pytest.approx(max(score([n >> i & 1 for i in range(7)]) for n in range(128)))


def test_empty_tables(spark):
    none = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert mixing.mixed_words(none).count() == mixing.mix(none).count() == packing.pack(none).count() == 0
    assert token_counts.context_limits(none).count() == lm_scoring.score_documents(none).count() == 0
    assert quality.keep_good(none, labels).count() == 0


def _most_memory(block_rows):
    tracemalloc.start()
    try:
        for _ in lm_scoring._ask(3)(iter([block_rows])):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_asking_for_counts_holds_one_block_at_a_time():
    block = lm_scoring._Block()
    for i in range(200):
        block.add(i, " ".join(f"w{i * j % 5003}" for j in range(500)).encode())
    row = block.row(0, 0)
    several = pa.Table.from_batches([row] * 8).combine_chunks().to_batches()[0]
    assert _most_memory(several) < 1.2 * _most_memory(row)
