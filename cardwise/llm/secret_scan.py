"""Secret scans: an Aho-Corasick pass finds keywords, regular expressions run anchored
at these hits only, and tokens that carry a checksum must pass it."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, texts_of

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_holds(match: re.Match) -> bool:
    """Tokens of 30 random characters, then their CRC-32 in six base-62 digits."""
    value = 0
    for digit in match[2]:
        value = value * 62 + _DIGITS.index(digit)
    return value == zlib.crc32(match[1].encode())


# Pattern and test of each kind; a match that fails the test still takes its characters.
_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    "github": (re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _checksum_holds),
    "npm": (re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _checksum_holds),
}
# Lower-case keywords. A run of hex digits starts with one of all runs of three.
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "hex": tuple(map("".join, product("0123456789abcdef", repeat=3))),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets of a text as (kind, start, end) in code points, by start, then kind as
    listed; leftmost and not overlapping within a kind."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = text.translate(_LOWER)
    free, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in _automaton().iter(lower):
        start = last - size + 1
        if start < free[kind]:
            continue
        pattern, holds = _RULES[kind]
        match = pattern.match(text, start)
        if match:
            free[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in parts(batches):
        found = [[dict(zip(("kind", "start", "end"), x)) for x in spans(text or "")]
                 for text in texts_of(batch).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start and end, for every row; empty for
    null texts and those without a secret."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id bigint, secrets array<struct<kind string, start bigint, end bigint>>")


def _joined(spans_column: Column) -> Column:
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs).select(
        "doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined(of(*BASE_KINDS)), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
