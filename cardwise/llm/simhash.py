"""Near-duplicates by 64-bit SimHash fingerprints.

Fingerprints link when they differ in at most three bits. Cut into two halves, such a
pair has one half that differs in at most one bit. So every fingerprint is indexed
under each half with each of its bits taken out: 64 signatures. Linked pairs share at
least one, an equality on which they are gathered and verified.

Only distinct fingerprints are indexed. In a signature shared by many of them a search
from neighbour to neighbour yields links that connect what is linked there, not all
pairs. Chance collisions of the 31 remaining bits grow with the square of the distinct
fingerprints: about one in 2^31 pairs per signature is compared in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, staged, text_bytes, with_fields

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased: a bit is 1 if it is set in
    over half of the shingle hashes. No word: 0; fewer words than a shingle: all of them."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        block = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, columns: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``columns`` of ``docs`` and ``fingerprint`` (the 64 bits as a signed long); a null
    text counts as empty."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            prints = np.array([fingerprint(x, shingle_words) for x in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(prints.view(np.int64))],
                                             [*columns, "fingerprint"])

    rows = docs.select(*dict.fromkeys([*columns, "text"]))
    return rows.mapInArrow(add, with_fields(docs.select(*columns), "fingerprint bigint"))


def _spanning(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints which ``max_bits`` or fewer bits connect."""
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield from zip(repeat(here), found)


def _links(max_bits: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by signature; the last one's rows wait for the next batch."""
        held = np.empty((2, 0), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1, append=rows[0, -1:] + 1))
            sizes, prints = np.diff(edges), rows[1].view(np.uint64)
            two = edges[:-1][sizes == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
            pairs = [np.stack([prints[two], prints[two + 1]])]
            for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
                more = list(_spanning(prints[start:start + size], max_bits))
                if more:
                    pairs.append(np.array(more, np.uint64).T)
            a, b = np.concatenate(pairs, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            held = np.concatenate([held, rows], axis=1)
            last = np.searchsorted(held[0], held[0, -1])
            if last:
                yield found(held[:, :last])
                held = held[:, last:]
        if held.shape[1]:
            yield found(held)
    return verify


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` > ``b`` of the distinct ``fingerprint`` values that connect all linked
    ones. ``max_bits`` is 3 at most: a half then differs in one bit at most."""
    if max_bits > 3:
        raise ValueError("two halves find up to 3 differing bits")
    at = F.explode(F.sequence(F.lit(0), F.lit(63)))
    rows = prints.select("fingerprint", at.alias("at"))
    mask = F.expr("shiftleft(1L, at % 32)")
    half = F.expr("(CASE WHEN at < 32 THEN fingerprint ELSE shiftrightunsigned(fingerprint, 32) END) & 4294967295L")
    signature = F.expr("shiftleft(CAST(at AS BIGINT), 32)").bitwiseOR(half.bitwiseAND(F.bitwise_not(mask)))
    return (rows.select(signature.alias("signature"), "fingerprint")
            .repartition("signature").sortWithinPartitions("signature")
            .mapInArrow(_links(max_bits), "a bigint, b bigint").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for pairs a > b.

    Large and small stars in turn: every node's larger, then its smaller neighbours move
    to the smallest one, until nothing moves.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = staged(edges, "star")
    now, before = state(edges), None
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = staged(edges, "star")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "star")
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_classes(prints: DataFrame, order: str, max_bits: int = MAX_BITS) -> DataFrame:
    """For each distinct ``fingerprint``: ``first``, the smallest ``order`` value of all rows
    that links connect it to."""
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(order).alias("own")), "prints")
    roots = components(links(distinct, max_bits))
    of = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
          .select("fingerprint", "own", F.coalesce("root", "fingerprint").alias("root")))
    first = of.groupBy("root").agg(F.min("own").alias("first"))
    return staged(of.join(first, "root").select("fingerprint", "first"), "near-classes")


def link_documents(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint and component: the smallest ``doc_id`` that a
    chain of links reaches. Repeated rows stay repeated; null ids count only if a
    component has no other."""
    prints = staged(fingerprints(docs, ["doc_id"]), "doc-prints")
    classes = near_classes(prints, "doc_id").withColumnRenamed("fingerprint", "_of")
    return (prints.join(classes, F.col("fingerprint") == F.col("_of"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.col("first").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest
    ``doc_id`` (null last), then text hash. Rows equal in both are one document."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = fingerprints(docs.select("text", key.alias("key"), F.struct("*").alias("doc")), ["key", "doc"])
    prints = staged(fingerprints(docs.select("text", key.alias("key")), ["key"]), "doc-prints")
    stays = near_classes(prints, "key").groupBy("first").agg(F.count(F.lit(1)))
    kept = rows.join(stays, F.col("key").eqNullSafe(F.col("first")), "left_semi")
    return kept.dropDuplicates(["key"]).select("doc.*")
