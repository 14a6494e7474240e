"""Packing documents into training sequences by best-fit decreasing.

Documents are encoded where they lie and their pieces written once, with their ids. Only
keys and lengths are packed; the places found are joined back to the pieces. Pieces are
dealt evenly into groups, each packed longest first: a segment tree over the room left in
open sequences finds the fullest one that still takes a piece. A group leaves one sequence
at most that is not even half full. It is sized to fill ``group_sequences`` or more, so
that this is one in a thousand for short texts too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import parts, staged
from cardwise.llm.tokens import TOKENIZER, word_ids

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
GROUP_SEQUENCES = 1_000
# Texts and pieces handled at once, small because the ids of both are held in memory.
PART_BYTES = 4 << 20
BATCH_PIECES = 250
END = 0


class OpenBins:
    """Open bins by remaining room, under a segment tree that counts them."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, room: int, bin_no: int) -> None:
        self.bins[room].append(bin_no)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the tightest bin with room for ``length``, as its room and number."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()


def pieces(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer: str = TOKENIZER) -> DataFrame:
    """Documents as pieces of at most ``sequence_tokens`` ids, an end id after each text:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.
    A null text is empty and gives one piece with the end id alone."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in parts(batches, PART_BYTES):
            rows, found = [], []
            for row, own in enumerate(encoder.encode_all(batch.column("text"))):
                ids = np.append(own, np.uint32(END)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                    own = ids[start:start + sequence_tokens]
                    rows.append((row, piece, start, len(own), zlib.crc32(own.tobytes())))
                found.append(ids)
            row, piece, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            ends = np.append(0, np.cumsum(numbers[1])).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int32)))
            cut_batch = pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers), ids],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            for at in range(0, len(rows), BATCH_PIECES):
                yield cut_batch.slice(at, BATCH_PIECES)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>")


def _packed(sequence_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group, longest piece first."""
        group, open_bins, made = None, None, 0
        for batch in batches:
            places = []
            for of, length in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if of != group:
                    group, open_bins, made = of, OpenBins(sequence_tokens), 0
                room, bin_no = open_bins.take(length) or (sequence_tokens, made)
                made += bin_no == made
                if room > length:
                    open_bins.add(room - length, bin_no)
                places.append((of << 32 | bin_no, sequence_tokens - room))
            sequence, offset = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])
    return pack


def pack(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer: str = TOKENIZER,
         group_pieces: int = GROUP_PIECES, group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """Every piece of every document, its token ids included, with its ``sequence_id`` and
    ``offset`` there.

    Texts longer than a sequence are cut into full pieces and a rest; repeated rows are
    packed as often as they occur; an empty table gives no sequences. A group has about
    ``group_pieces``, or more where those would not fill ``group_sequences``.
    """
    cut = staged(pieces(docs, sequence_tokens, tokenizer).withColumn("row", F.monotonically_increasing_id()), "pieces")
    n, tokens = cut.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, min(-(-n // group_pieces), tokens // (group_sequences * sequence_tokens)))
    dealt = (cut.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
             .repartition("group").sortWithinPartitions("group", F.desc("length"), "row"))
    places = dealt.mapInArrow(_packed(sequence_tokens), "row bigint, sequence_id bigint, offset bigint")
    return cut.join(places, "row").drop("row")
