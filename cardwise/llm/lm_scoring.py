"""Scoring texts with a word-pair model smoothed by deleted interpolation.

The chance of a word is a mixture of its relative frequency after the word before it, its
relative frequency anywhere, and an even chance. How the three mix depends on how often
the word before was seen; expectation-maximisation learns it from documents whose counts
were held out.

Documents are gathered into blocks of word numbers. Each block asks once for every
distinct word and word pair it has, adding its own counts: requests are sorted by a 63-bit
hash and dealt out by its leading bits, so the totals of a frequent pair come from one
number per block. The answers return to their blocks, in the order they were asked.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, staged, staged_once, text_bytes

FOLDS = 7
HELD_OUT = 2                # this fold is scored only
TUNING = 3                  # this one is held out of the counts while the mixture is learned
BLOCK_TOKENS = 750_000
SLICE_BYTES = 4 << 20        # of text that a task holds as Python objects
SHARD_KEYS = 1_000_000
_GOLDEN, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NEVER = -99


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which leaves long runs to compress."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


class _Block:
    """Documents of one fold as numbers of their words; word 0 ends each of them."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__, {})
        self.numbers[b""]
        self.ids, self.words, self.tokens = [], [], 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        words = text.lower().split()
        words.append(b"")
        self.ids.append(doc_id)
        self.words.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.tokens += len(words)

    def row(self, block: int, fold: int) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        words = pa.compress(_packed(np.concatenate(self.words)), "zstd", asbytes=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([fold], pa.int32()), pa.array([self.tokens]), pa.array([self.ids], pa.list_(pa.int64())),
             pa.array([[len(x) for x in self.words]], pa.list_(pa.int64())), pa.array([words], pa.binary()),
             pa.array([hashes.tobytes()], pa.binary())],
            ["block", "fold", "tokens", "ids", "sizes", "words", "vocabulary"])


_BLOCK_SCHEMA = ("block bigint, fold int, tokens bigint, ids array<bigint>, sizes array<bigint>, words binary, "
                 "vocabulary binary")


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = count(TaskContext.get().partitionId() << 24)
    blocks: dict[int, _Block] = defaultdict(_Block)
    for batch in parts(batches, SLICE_BYTES):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
            rest = zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS
            fold = rest if rest in (HELD_OUT, TUNING) else 0
            blocks[fold].add(doc_id, text)
            if blocks[fold].tokens >= BLOCK_TOKENS:
                yield blocks.pop(fold).row(next(names), fold)
    for fold, block in blocks.items():
        yield block.row(next(names), fold)


class _Pairs:
    """Words and distinct word pairs of a block, and the order in which it asks for them."""

    def __init__(self, tokens: int, words: bytes, vocabulary: bytes):
        self.words = _unpacked(pa.decompress(words, 4 * tokens, "zstd", asbytes=True), np.uint32)
        self.before = np.concatenate([np.zeros(1, np.uint32), self.words[:-1]])
        codes = self.before.astype(np.uint64) << np.uint64(32) | self.words
        distinct, self.pair, self.seen = np.unique(codes, return_inverse=True, return_counts=True)
        own = np.frombuffer(vocabulary, np.uint64)
        first, second = own[distinct >> np.uint64(32)], own[distinct & np.uint64(0xFFFFFFFF)]
        mixed = (first * _GOLDEN ^ first >> np.uint64(31)) * _ODD + second
        mixed = (mixed ^ mixed >> np.uint64(29)) * _GOLDEN
        self.n_words = len(own)
        keys = np.concatenate([own & ~np.uint64(1), mixed | np.uint64(1)])   # the last bit tells words from pairs
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self) -> np.ndarray:
        return np.concatenate([np.bincount(self.words, minlength=self.n_words), self.seen])[self.order].astype(np.uint32)

    def answers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: the counts of its pair, of the word before, and its own."""
        counts = np.empty(len(data))
        counts[self.order] = data
        words, pairs = counts[:self.n_words], counts[self.n_words:]
        return pairs[self.pair], words[self.before], words[self.words]


def _requests(row: dict, bits: int) -> pa.RecordBatch:
    """What a block asks of each shard, with its own counts."""
    pairs = _Pairs(row["tokens"], row["words"], row["vocabulary"])
    counts = pairs.counts() * np.uint32(row["fold"] != HELD_OUT)
    shards = (pairs.keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(counts), np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    ends = np.append(starts[1:], len(shards))
    n = len(starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[starts]), pa.array([row["block"]] * n), pa.array([row["fold"]] * n, pa.int32()),
         pa.array([_packed(np.diff(pairs.keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
         pa.array([_packed(counts[a:b]) for a, b in zip(starts, ends)], pa.binary())],
        ["shard", "block", "fold", "keys", "counts"])


def _ask(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One block at a time is held as Python objects, and none of its arrays outlive its requests.
        for batch in batches:
            for at in range(batch.num_rows):
                yield _requests(batch.slice(at, 1).to_pylist()[0], bits)
    return ask


_ANSWER_SCHEMA = "shard bigint, block bigint, fold int, totals binary, kept binary, types bigint"


def _answer(requests: pa.Table) -> pa.Table:
    """Totals of one shard's keys in 64 bits, for each block in its own order; ``kept`` leaves the
    tuning fold out. ``types`` is the number of distinct training words in the shard."""
    tuned = np.array([f == TUNING for f in requests["fold"].to_pylist()])
    ends = np.cumsum([len(x.as_buffer()) // 4 for x in requests["counts"]])
    starts = np.append(0, ends[:-1])
    # All blocks' numbers lie in one array each, since copies of them are most of the task's memory.
    keys, counts = np.empty(ends[-1], np.uint64), np.empty(ends[-1], np.uint32)
    for a, b, key, seen in zip(starts, ends, requests["keys"], requests["counts"]):
        np.cumsum(_unpacked(key.as_buffer(), np.uint64), out=keys[a:b])
        counts[a:b] = _unpacked(seen.as_buffer(), np.uint32)
    order = np.argsort(keys).astype(np.uint32)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_word = keys[first] & np.uint64(1) == 0
    del keys
    times = np.diff(first, append=len(order))

    def summed(wanted: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        sums = np.add.reduceat(counts[order], first, dtype=np.uint64)
        each = np.empty(len(order), np.uint64)
        each[order] = np.repeat(sums, times)
        return pa.array([_packed(each[a:b]) if w else None for a, b, w in zip(starts, ends, wanted)], pa.binary()), sums

    totals, sums = summed(np.ones(len(ends), bool))
    types = int((is_word & (sums > 0)).sum())
    del sums
    counts[np.repeat(tuned, ends - starts)] = 0
    kept = summed(tuned)[0] if tuned.any() else pa.nulls(len(ends), pa.binary())
    return pa.table([requests["shard"], requests["block"], requests["fold"], totals, kept, pa.array([types] * len(ends), pa.int64())],
                    names=["shard", "block", "fold", "totals", "kept", "types"])


def _per_block(blocks: DataFrame, answers: DataFrame, column: str, use: Callable, schema: str) -> DataFrame:
    """``use`` on each block: its row and the pair, context and word counts of its tokens."""
    def joined(own: pa.Table, got: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        got = got.sort_by("shard")[column].to_pylist()
        data = np.concatenate([_unpacked(x, np.uint64) for x in got])
        return use(row, *_Pairs(row["tokens"], row["words"], row["vocabulary"]).answers(data))

    answers = answers.select("block", "shard", column)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(joined, schema)


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by how often they were seen: 0, 1, 2-3, 4-7, ..."""
    return np.frexp(context)[1]


def _chances(pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(context, 1), word / max(tokens, 1)


def learn_mixture(cells: np.ndarray, even: float, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation: weights of pair, word and even chance per context bucket.

    ``cells`` has rows of bucket, tokens, mean pair chance and mean word chance. Each bucket
    starts from the weights of all and has one token more of them, so none is ever 0; where
    the context is unknown, the pair's weight goes to the other two.
    """
    weights = np.tile([1 / 3, 1 / 3, 1 / 3], (65, 1))
    buckets, n = cells[:, 0].astype(int), cells[:, 1]
    chances = np.column_stack([cells[:, 2:4], np.full(len(cells), even)])
    for group in (np.zeros_like(buckets), buckets):
        prior = weights[0].copy()
        weights[:] = prior
        for _ in range(rounds if len(cells) else 0):
            parts_ = weights[group] * chances
            parts_ *= (n / parts_.sum(axis=1))[:, None]
            sums = np.tile(prior, (65, 1))
            np.add.at(sums, group, parts_)
            weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 0] = 0
    return weights / weights.sum(axis=1, keepdims=True)


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document's log10 probability, from counts over all folds but ``HELD_OUT``.

    A-Z are lower-cased; the end of a text is a token, so a null text has one. ``base_score``
    is that of single words with one added to each count. Rows without an id are learned
    from; repeated rows count and are scored each.
    """
    blocks = staged(docs.select("doc_id", "text").mapInArrow(_gather, _BLOCK_SCHEMA), "lm-blocks")
    sizes = dict(blocks.groupBy("fold").agg(F.sum("tokens")).collect())
    tokens = sum(n for fold, n in sizes.items() if fold != HELD_OUT)
    bits = max(0, int(sum(sizes.values()) * 0.7 / SHARD_KEYS)).bit_length()
    asked = blocks.mapInArrow(_ask(bits), "shard bigint, block bigint, fold int, keys binary, counts binary")
    answers = staged_once(asked.groupBy("shard").applyInArrow(_answer, _ANSWER_SCHEMA), "lm-answers")
    types = answers.groupBy("shard").agg(F.max("types").alias("types")).agg(F.sum("types")).first()[0] or 0
    even = 1 / (types + 1)

    def tune(row: dict, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> pa.Table:
        """Tokens in cells of like chances, a quarter of a factor of two wide."""
        chances = _chances(pair, context, word, tokens - sizes.get(TUNING, 0))
        with np.errstate(divide="ignore"):
            levels = [np.where(x > 0, np.round(4 * np.log2(x)), _NEVER * 4).astype(np.int64) for x in chances]
        cells, place, n = np.unique(np.column_stack([_bucket(context), *levels]), axis=0, return_inverse=True,
                                    return_counts=True)
        place = place.ravel()
        return pa.table([*map(pa.array, cells.T.astype(np.int64)), pa.array(n), *(pa.array(np.bincount(place, x)) for x in chances)],
                        names=["bucket", "pair_level", "word_level", "n", "pair", "word"])

    held = _per_block(blocks.where(F.col("fold") == TUNING), answers.where(F.col("fold") == TUNING), "kept", tune,
                      "bucket bigint, pair_level bigint, word_level bigint, n bigint, pair double, word double")
    # At most 65 buckets by a few hundred levels each way, however large the corpus.
    cells = (held.groupBy("bucket", "pair_level", "word_level").agg(F.sum("n").alias("n"), F.sum("pair"), F.sum("word"))
             .select("bucket", "n", F.col("sum(pair)") / F.col("n"), F.col("sum(word)") / F.col("n")).collect())
    weights = learn_mixture(np.array(cells, float).reshape(-1, 4), even)

    def score(row: dict, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> pa.Table:
        starts = np.concatenate([[0], np.cumsum(row["sizes"])[:-1]])
        of_pair, of_word = _chances(pair, context, word, tokens)
        mix = weights[_bucket(context)]
        chance = mix[:, 0] * of_pair + mix[:, 1] * of_word + mix[:, 2] * even
        base = np.log10((word + 1) / (tokens + types + 1))
        n = len(starts)
        return pa.table([pa.array(row["ids"], pa.int64()), pa.array([row["fold"] == HELD_OUT] * n), pa.array(row["sizes"], pa.int64()),
                         pa.array(np.add.reduceat(word > 0, starts, dtype=np.int64)), pa.array([tokens] * n, pa.int64()),
                         pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _per_block(blocks, answers, "totals", score,
                      "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                      "base_score double, score double")
