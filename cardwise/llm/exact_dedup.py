"""Exact deduplication with Patricia tries.

Texts are equal when they are the same after deleting white space. Of equal texts
the row with the most code points in the original text stays, then the one with the
smallest ``doc_id`` (null last).

A first pass inserts each Arrow batch into a trie of its own, so a text that many
rows share leaves every task once per batch. The surviving rows are dealt out by
length and content hash and sorted, best row first. The trie of one length and hash
is a finished subtree when the next one begins: its rows are out and it is dropped,
while Spark's sort keeps the rest on disk.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, staged, text_bytes, texts_of, with_fields

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, and the
    smallest owner of the text that ends here."""

    __slots__ = ("edge", "children", "owner")

    def __init__(self, edge: bytes):
        self.edge, self.children, self.owner = edge, {}, None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings in a compressed radix trie."""

    def __init__(self):
        self.root = Node(b"")

    def offer(self, text: bytes, owner) -> Node:
        """Inserts ``text``; its terminal node keeps the smallest owner offered."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.edge, at):
                n = _shared(child.edge, text[at:at + len(child.edge)])
                upper = node.children[text[at]] = Node(child.edge[:n])
                child.edge = child.edge[n:]
                upper.children[child.edge[0]] = child
                child = upper
            node, at = child, at + len(child.edge)
        if node.owner is None or owner < node.owner:
            node.owner = owner
        return node


def _described(batch: pa.RecordBatch) -> tuple[list[bytes], list[int]]:
    """Texts without white space, and the code points of the originals."""
    originals = texts_of(batch)
    texts = [x.translate(None, WHITE_SPACE) for x in text_bytes(originals)]
    return texts, pc.fill_null(pc.utf8_length(originals), 0).cast(pa.int64()).to_pylist()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        texts, points = _described(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(points, pa.int64()),
             pa.array([hashlib.sha256(x).digest() for x in texts], pa.binary())], ["doc_id", "points", "digest"])


def _best_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        texts, points = _described(batch)
        ids, trie = batch.column("doc_id").to_pylist(), PatriciaTrie()
        ends = [trie.offer(text, (-n, i is None, i or 0, row))
                for row, (text, n, i) in enumerate(zip(texts, points, ids))]
        best = [row for row, end in enumerate(ends) if end.owner[3] == row]
        kept = batch.take(pa.array(best, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array([len(texts[i]) for i in best], pa.int64()),
             pa.array([zlib.crc32(texts[i]) for i in best], pa.int64()),
             pa.array([points[i] for i in best], pa.int64()),
             pa.array([hashlib.sha256(texts[i]).digest() for i in best], pa.binary())],
            [*kept.schema.names, "length", "hash", "points", "digest"])


def _best_of_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by length and hash, best first."""
    current, trie, row = None, PatriciaTrie(), 0
    for batch in batches:
        best = np.zeros(batch.num_rows, bool)
        classes = zip(batch.column("length").to_pylist(), batch.column("hash").to_pylist())
        for i, (of, text) in enumerate(zip(classes, text_bytes(texts_of(batch)))):
            if of != current:
                current, trie = of, PatriciaTrie()
            row += 1
            best[i] = trie.offer(text.translate(None, WHITE_SPACE), row).owner == row
        yield batch.filter(pa.array(best))


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: the row that stays, as ``doc`` (all its columns),
    ``doc_id``, ``points`` (code points) and ``digest`` (SHA-256 of the text without
    white space)."""
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    local = with_fields(rows, "length bigint, hash bigint, points bigint, digest binary")
    dealt = (rows.mapInArrow(_best_of_batch, local).repartition("length", "hash")
             .sortWithinPartitions("length", "hash", F.desc("points"), F.asc_nulls_last("doc_id")))
    return dealt.mapInArrow(_best_of_class, local)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: exactly one of equal texts, with all columns.
    Null and blank texts are equal to each other."""
    return text_owners(docs).select("doc.*")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Rows that repeat both id and text differ in nothing; one of them is kept.
    """
    seen = (docs.select("doc_id", "text").mapInArrow(_digests, "doc_id bigint, points bigint, digest binary")
            .groupBy("digest", "doc_id", "points").agg(F.count(F.lit(1)).alias("rows")))
    seen = staged(seen, "exact-rows")
    owners = text_owners(docs.select("doc_id", "text")).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("points").alias("keep_points"))
    texts = staged(seen.groupBy("digest").agg(F.sum("rows").alias("group_size")).join(owners, "digest"), "exact-texts")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("points") == F.col("keep_points"))
    return (seen.join(texts, "digest")
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "keep_id", "group_size", (stays & (F.col("row") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
