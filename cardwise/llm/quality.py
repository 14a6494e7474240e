"""Quality rules: a linear-chain conditional random field marks each line of a document
as content or boilerplate, and the share of content decides.

The field is fitted to labelled documents, whose label is taken for each of their lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, text_bytes, with_fields

TRAINING_DOCUMENTS = 2_000   # labelled documents the field is fitted to, at most
TRAINING_LINES = 200         # longer ones are left out of the fit
MIN_CONTENT = 0.5
MIN_WORDS = 50
_SYMBOLS = b"#*$%&|<>"
_CONTENT, _BOILERPLATE = 0, 1
_BINS = 8
_WIDTH = 6


def _line_features(line: bytes, words: list[bytes], seen: bool) -> list[int]:
    """One feature of each kind per line, as its number: shares in eight bins and yes or no."""
    chars = sum(map(len, words))
    letters = len(line) - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(line) - len(line.translate(None, b"#*$%&|<>!_=~^{}[]\\/@"))
    values = (min(len(words).bit_length(), _BINS - 1), int(min(marks / len(words), 0.99) * _BINS),
              int(letters / chars * (_BINS - 1)), int((1 - len(set(words)) / len(words)) * _BINS),
              min(int(chars / len(words) / 3), _BINS - 1), int(seen) + 2 * (words[-1][-1:] in b".!?:;"))
    return [kind * _BINS + value for kind, value in enumerate(values)]


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and characters of the lines that have a word, and how many repeat an earlier one."""
    features, sizes, earlier, repeated = [], [], set(), 0
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            seen = line in earlier
            repeated += seen
            earlier.add(line)
            features.append(_line_features(line, words, seen))
            sizes.append(sum(map(len, words)))
    return np.array(features, np.int64).reshape(-1, _WIDTH), np.array(sizes, np.int64), repeated


class LineField:
    """A two-label linear-chain conditional random field."""

    def __init__(self):
        self.emit, self.step = np.zeros((_WIDTH * _BINS, 2)), np.zeros((2, 2))

    def fit(self, lines: list[np.ndarray], labels: list[int], rounds: int = 150, rate: float = 1.0) -> LineField:
        """Gradient ascent on the mean log-likelihood of the label sequences, with a small
        penalty; classes count alike, however many documents each has."""
        if len(set(labels)) < 2:
            return self
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        sizes = np.array([len(lines[i]) for i in order])
        live = np.arange(sizes[0]) < sizes[:, None]
        active = live.sum(axis=0)                  # longest first: at each step the first ones go on
        x = np.concatenate([lines[i] for i in order])
        y, many = np.array([labels[i] for i in order]), Counter(labels)
        weight = (np.array([0.5 / many[label] for label in y]) / sizes)[:, None] * live
        truth = np.eye(2)[y][:, None, :] * live[..., None]
        scores, forward, backward = np.zeros((3, *live.shape, 2))
        for _ in range(rounds):
            scores[live] = self.emit[x].sum(axis=1)
            forward[:, 0], backward[:] = scores[:, 0], 0
            for t, n in enumerate(active[1:], 1):
                forward[:n, t] = np.logaddexp.reduce(forward[:n, t - 1, :, None] + self.step, axis=1) + scores[:n, t]
            for t, n in reversed([*enumerate(active[1:])]):
                backward[:n, t] = np.logaddexp.reduce(self.step + (scores[:n, t + 1] + backward[:n, t + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(forward[np.arange(len(sizes)), sizes - 1], axis=1)
            pull = ((truth - np.exp(forward + backward - total[:, None, None])) * weight[..., None])[live]
            change = np.stack([sum(np.bincount(column, pull[:, label], len(self.emit)) for column in x.T)
                               for label in (_CONTENT, _BOILERPLATE)], axis=1)
            after = live[:, 1:]
            pairs = np.exp((forward[:, :-1] - total[:, None, None])[after][:, :, None] + self.step
                           + (scores + backward)[:, 1:][after][:, None, :])
            real = truth[:, :-1][after][:, :, None] * truth[:, 1:][after][:, None, :]
            self.emit += rate * (change - 1e-3 * self.emit)
            self.step += rate * (((real - pairs) * weight[:, 1:][after][:, None, None]).sum(axis=0) - 1e-2 * self.step)
        return self

    def decode(self, lines: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (Viterbi); content wins ties."""
        scores = self.emit[lines].sum(axis=1).tolist()
        (cc, cb), (bc, bb) = self.step.tolist()
        content, boiler, back = *scores[0], []
        for c, b in scores[1:]:
            to_c, to_b = boiler + bc > content + cc, boiler + bb > content + cb
            back.append((int(to_c), int(to_b)))
            content, boiler = (c + (boiler + bc if to_c else content + cc), b + (boiler + bb if to_b else content + cb))
        labels = [int(boiler > content)]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return np.array(labels[::-1])


def fit_line_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fits the field to at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of
    their id. Without labels of both kinds every line counts as content."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    rare = chosen.where("quality = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS // 2)
    fine = chosen.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS // 2)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = [line_features(text)[0] for text in text_bytes(batch.column("text"))]
            fits = [0 < len(x) <= TRAINING_LINES for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").filter(pa.array(fits)), batch.column("quality").cast(pa.int64()).filter(pa.array(fits)),
                 pa.array([x.ravel() for x, fit in zip(found, fits) if fit], pa.list_(pa.int64()))],
                ["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(rare.unionAll(fine)), "doc_id")
            .mapInArrow(describe, "doc_id bigint, quality bigint, features array<bigint>")
            .dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda r: r["doc_id"])
    return LineField().fit([np.array(r["features"]).reshape(-1, _WIDTH) for r in rows],
                           [_CONTENT if r["quality"] else _BOILERPLATE for r in rows])


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + (h[1:-1] ^ (h[2:] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    twice = count[place] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= twice
    return int(inside.sum())


def _measures(text: bytes, field: LineField) -> tuple:
    words = text.split()
    lines, sizes, repeated_lines = line_features(text)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > 50 * len(words)
    share = float(sizes[field.decode(lines) == _CONTENT].sum() / sizes.sum()) if len(lines) else 0.0
    chars = len(b"".join(words).decode("utf-8", "replace"))
    return (len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), repeated_lines, repeats, failed,
            not failed and share >= MIN_CONTENT, share)


_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")
_TYPES = (*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.float64())


def rate_documents(docs: DataFrame, field: LineField, column: str = "doc_id") -> DataFrame:
    """``column`` of every row with its text's measures, ``content_share`` (of characters in
    words) and ``kept``. A null or blank text has no words and fails."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = list(zip(*(_measures(x, field) for x in text_bytes(batch.column("text"))))) or [()] * len(_NAMES)
            yield pa.RecordBatch.from_arrays([batch.column(column), *map(pa.array, found, _TYPES)], [column, *_NAMES])

    kinds = ("bigint",) * 5 + ("boolean",) * 2 + ("double",)
    fields = ", ".join(map(" ".join, zip(_NAMES, kinds)))
    return docs.select("text", column).mapInArrow(rate, with_fields(docs.select(column), fields))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all columns."""
    rows = docs.select("text", F.struct("*").alias("doc"))
    return rate_documents(rows, fit_line_field(docs, labels), "doc").where("kept").select("doc.*")
