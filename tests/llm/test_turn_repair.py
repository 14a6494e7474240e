"""Repair of conversations against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from cardwise.llm import turn_repair

SCHEMA = "conv_id bigint, turn int, role string, text string, audit string"
SPACE = " \t\n\v\f\r"


def _cheapest(roles, faults):
    """Cost, edits and kept turns of the cheapest edits, equal ones by their initials: a plain best-first search."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, row, initials, kept = heapq.heappop(queue)
        if row == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, kept
        state = row, initials[-1:]
        if state in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", row, initials + role[0], (*kept, (role, None))))
        if row < len(roles):
            heapq.heappush(queue, (cost + 2, edits + "D", row + 1, initials, kept))
            if faults[row] not in ("blank", "duplicate"):
                extra = 5 * (faults[row] == "truncated")
                heapq.heappush(queue, (cost + extra, edits + "K", row + 1, initials + (roles[row][:1] or "?"), (*kept, (roles[row], row))))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, edits + "R", row + 1, initials + role[0], (*kept, (role, row))))


def _plain(rows):
    """The report's row of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        faults.append("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                      else "" if text.strip(SPACE)[-1] in ".!?" else "truncated")
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, edits, kept = _cheapest([r[1] for r in rows], faults)
    text = "\n".join(f"{role}:{'' if row is None else rows[row][2]}" for role, row in kept)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_cheapest_edits():
    pick, tables = random.Random(2), turn_repair.block_tables()
    assert len(tables.vectors) < 200
    for _ in range(4000):
        symbols = bytes(pick.choices(range(turn_repair.SYMBOLS), weights=[2, 6, 6, 1, 1, 2, 2, 1, 2], k=pick.randint(0, 11)))
        roles = ["suao"[s % 4] for s in symbols]
        faults = ["blank" if s == turn_repair.BROKEN else "truncated" if s > 3 else "" for s in symbols]
        assert tables.repair(symbols) == _cheapest(roles, faults)[:2], symbols


@pytest.mark.parametrize("block", [1, 2, 3])
def test_blocks_of_any_length_agree(block):
    pick, tables = random.Random(block), turn_repair.BlockTables(block)
    for _ in range(200):
        symbols = bytes(pick.choices(range(turn_repair.SYMBOLS), k=pick.randint(0, 60)))
        assert tables.repair(symbols) == turn_repair.block_tables().repair(symbols)


def test_report(spark):
    pick = random.Random(9)
    texts = ["Done.", "Cut off", "Why? ", "", " \n", "Ok!", "Fine.\n", "No. ", "é.", "More text."]
    rows = [(i, pick.choice([None, *range(9)]) if i % 3 == 0 else t, pick.choice(["system", "user", "assistant", "assistant", "tool", None]),
             pick.choice(texts + [None]), "own") for i in range(150) for t in range(pick.randint(1, 8))]
    rows += [(200, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "own") for t in range(3000)] + [(None, 1, "user", "Hi.", "own")]
    ids = spark.createDataFrame([(5,), (301,), (302,), (301,), (None,)], "conv_id bigint")
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()}
    assert set(got) == {*range(150), 200, 301, 302}
    for i in range(150):
        assert got[i] == _plain([r[1:4] for r in rows if r[0] == i]), i
    assert got[200][5:7] == (0, "K" * 3000)
    assert got[301] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
