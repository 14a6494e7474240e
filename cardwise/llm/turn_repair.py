"""Repairing the order of speakers in conversations with the cheapest edits.

A repaired conversation has an optional system turn and then pairs of a user and an
assistant turn. What is still to come is summed up by a vector: the least cost of
finishing from each state of that pattern. Less its smallest entry there are only a few
dozen such vectors, so tables say for every block of turns which vector it leads to.
Conversations are read from their end, a block at a time; then each block is expanded
again, backward to its start, and edits are chosen from the front, where equally cheap
ones can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.tables import staged

# Where each state goes with a turn of the system, user or assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
AT_END = (0, 3)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# A turn as a number: its role's initial (other ones: "o"), and 4 more if it is truncated; the
# last one must be deleted.
INITIALS = "suao"
BROKEN = 2 * len(INITIALS)
SYMBOLS = BROKEN + 1
BLOCK = 4
_TARGET = {"u": "user", "a": "assistant"}


def _closed(costs: list[int]) -> list[int]:
    """The costs when turns may be inserted first."""
    costs = list(costs)
    for _ in costs:
        for state, moves in enumerate(NEXT):
            costs[state] = min([costs[state], *(INSERT + costs[to] for initial, to in moves.items() if initial != "s")])
    return costs


def _options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in a state, as initial, cost and next state."""
    found = [("D", DELETE, state)]
    if symbol != BROKEN:
        extra, initial = TRUNCATED * (symbol >= len(INITIALS)), INITIALS[symbol % len(INITIALS)]
        if initial in NEXT[state]:
            found.append(("K", KEEP + extra, NEXT[state][initial]))
        found += [("R", REROLE + extra, to) for initial, to in NEXT[state].items() if initial != "s"]
    return found


def _before(symbol: int, costs: tuple[int, ...]) -> list[int]:
    """The costs of finishing when this turn comes first."""
    return _closed([min(cost + costs[to] for _, cost, to in _options(symbol, state)) for state in range(len(NEXT))])


class BlockTables:
    """Every vector that can occur, less its smallest entry, and where turns and blocks of turns lead."""

    def __init__(self, block: int = BLOCK):
        end = _closed([0 if state in AT_END else 1 << 20 for state in range(len(NEXT))])
        self.vectors, self.number = [tuple(end)], {tuple(end): 0}
        rows = []
        for vector in self.vectors:   # grows while it is read
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in self.number:
                    self.number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                rows.append((self.number[costs], least))
        self.one = np.array(rows).reshape(-1, SYMBOLS, 2)
        # A block's number has its first turn as the highest digit; its last turn is read first.
        to, cost = np.arange(len(self.vectors))[:, None], np.zeros((len(self.vectors), 1), np.int64)
        for _ in range(block):
            cost = np.moveaxis(cost[..., None] + self.one[to, :, 1], -1, 1).reshape(len(to), -1)
            to = np.moveaxis(self.one[to, :, 0], -1, 1).reshape(len(to), -1)
        self.size, self.to, self.cost = block, to, cost
        self.digits = SYMBOLS ** np.arange(block)[::-1]

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """The least cost, and the initials of the cheapest edits in order, ties by the least text."""
        rows = np.frombuffer(symbols, np.uint8).astype(np.int64)
        odd = len(rows) % self.size
        vector, cost, after = 0, 0, []
        for number in (rows[odd:].reshape(-1, self.size) @ self.digits)[::-1].tolist():
            after.append(vector)
            cost += int(self.cost[vector, number])
            vector = int(self.to[vector, number])
        after.append(vector)
        for symbol in symbols[:odd][::-1]:
            vector, more = self.one[vector, symbol].tolist()
            cost += more
        cost += self.vectors[vector][0]
        state, audit = 0, []
        for start, end in zip([0, *range(odd, len(rows), self.size)], range(odd, len(rows) + 1, self.size)):
            steps = [after.pop()]
            for symbol in symbols[start:end][::-1]:
                steps.append(int(self.one[steps[-1], symbol, 0]))
            for symbol, now, then in zip(symbols[start:end], steps[::-1], steps[-2::-1]):
                edits, state = self._edits(symbol, now, then, state)
                audit.append(edits)
        while state not in AT_END:
            audit.append("I")
            state = next(iter(NEXT[state].values()))
        return cost, "".join(audit)

    @lru_cache(None)
    def _edits(self, symbol: int, now: int, then: int, state: int) -> tuple[str, int]:
        """The edits up to and with a turn, and the state after it."""
        owed = self.one[then, symbol, 1]
        inserted = ""
        while True:
            left = self.vectors[now][state] + owed
            fits = [(edit, to) for edit, cost, to in _options(symbol, state) if cost + self.vectors[then][to] == left]
            fits += [("I", to) for initial, to in NEXT[state].items()
                     if initial != "s" and INSERT + self.vectors[now][to] == self.vectors[now][state]]
            edit, state = min(fits)
            inserted += edit
            if edit != "I":
                return inserted, state


@lru_cache(1)
def block_tables() -> BlockTables:
    """The worker's tables; kept between tasks."""
    return BlockTables()


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("digest")]


def _filled(turns: DataFrame) -> DataFrame:
    """The columns in use: null roles and texts are empty, rows without a conversation are left out."""
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role, text)
            .select("*", F.substring("text", 1, 16).alias("start"), _digest()))


def turn_faults(filled: DataFrame) -> DataFrame:
    """The turns without their texts, each with its place ``at`` in the conversation, its role's ``initial`` and its
    first ``fault``: blank, duplicate, truncated or none."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    in_chat = Window.partitionBy("conv_id").orderBy(*_in_order())
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("at")
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*".!?"), "truncated").otherwise("")
    rows = filled.select("conv_id", "turn", "role", "start", "digest", F.when(last == "", " ").otherwise(last).alias("text"))
    return (rows.withColumn("at", F.row_number().over(in_chat)).withColumn("copy", F.row_number().over(copies))
            .select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))


_AUDIT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, whose turns come in order."""
    def finished() -> tuple:
        cost, audit = block_tables().repair(bytes(symbols))
        gaps = before - first + 1 - distinct if distinct else 0
        return chat, gaps, *(faults[f] for f in ("blank", "duplicate", "truncated")), illegal, cost, audit

    chat, names = None, [f.split()[0] for f in _AUDIT.split(", ")]
    for batch in batches:
        out = []
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if conv_id != chat:
                if chat is not None:
                    out.append(finished())
                chat, symbols, faults = conv_id, bytearray(), {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
                first = before = spoke = None
                distinct = illegal = 0
            if turn is not None and turn != before:
                first, before, distinct = turn if first is None else first, turn, distinct + 1
            illegal += spoke is not None and spoke + initial not in ("su", "ua", "au")
            spoke = initial
            faults[fault] += 1
            known = INITIALS.index(initial) if initial in ("s", "u", "a") else len(INITIALS) - 1
            symbols.append(BROKEN if fault in ("blank", "duplicate") else known + len(INITIALS) * (fault == "truncated"))
        yield _rows(out, names)
    if chat is not None:
        yield _rows([finished()], names)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    text = ("audit", "role", "text", "repaired_sha256")
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in text else pa.int64()) for n, c in zip(names, columns)], names)


def audit(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by their first fault, neighbours that may not follow each other,
    and the cheapest repair as its ``cost`` and the initials of its edits (Delete, Insert, Keep, Rerole)."""
    return (turn_faults(_filled(turns)).repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .select("conv_id", "turn", "initial", "fault").mapInArrow(_audited, _AUDIT))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits; each conversation's audit comes before its turns."""
    def inserted() -> Iterator[tuple]:
        nonlocal state, at, made
        while at < len(edits) and edits[at] == "I":
            initial, state = next((i, to) for i, to in NEXT[state].items() if i != "s")
            at, made = at + 1, made + 1
            yield chat, made, _TARGET[initial], ""

    chat, edits, at, made, state = None, "", 0, 0, 0
    for batch in batches:
        out = []
        for conv_id, found, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if found is not None:
                out += inserted()
                chat, edits, at, made, state = conv_id, found, 0, 0, 0
                continue
            out += inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            initial = role[0] if edit == "K" else next(i for i in NEXT[state] if i != "s")
            state, made = NEXT[state][initial], made + 1
            out.append((chat, made, role if edit == "K" else _TARGET[initial], text))
        yield _rows(out, ["conv_id", "turn", "role", "text"])
    yield _rows(list(inserted()), ["conv_id", "turn", "role", "text"])


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 1, ``role`` and ``text``, in order within each partition.

    ``audits`` are those of ``audit``. An inserted turn has an empty text. Texts are shuffled once and pass by one after
    another, so a conversation of any length needs no more memory than its edits."""
    rows = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_repaired, "conv_id bigint, turn bigint, role string, text string"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chat = state = None
    for batch in batches:
        out = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != chat:
                if state:
                    out.append((chat, state.hexdigest()))
                chat, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        yield _rows(out, ["conv_id", "repaired_sha256"])
    if state:
        yield _rows([(chat, state.hexdigest())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The rows of ``audit`` with a digest of each repaired conversation.

    Turns are ordered by ``turn``, null first, equal ones by role and text. Null roles and texts are empty; repeated
    rows are duplicates; rows without a ``conv_id`` are left out; other columns are not read. ``conversations`` lists
    ids that may have no turns: they have nothing to repair. An empty table gives an empty report.
    """
    audits = staged(audit(turns), "turn-audits")
    digests = repair(turns, audits).mapInArrow(_digested, "conv_id bigint, repaired_sha256 string")
    report = audits.join(digests, "conv_id", "left")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
        report = report.join(ids, "conv_id", "full")
    return (report.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"])
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
