"""Repair of conversations, against a search through all edits. All messages are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from logtally.llm import conversations
from logtally.llm.conversations import conversation_audits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int, at string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def expected(rows: list[tuple[str, str]]) -> tuple:
    """Counts of faults and misplaced roles, then cost, edits and digest of the best of all repairs of ``(role, text)`` rows."""
    faults = []
    for at, (role, text) in enumerate(rows):
        body = text.strip(" \t\n\x0b\x0c\r")
        again = (role, text) in rows[:at]
        faults.append("blank" if not body else "duplicate" if again else "" if body[-1] in ".!?" else "truncated")

    @lru_cache(None)
    def best(at: int, state: str, inserted: int = 0) -> tuple | None:
        ways = [(0, "", ())] if at == len(rows) and state in ("", "a") else []

        def go(edit: str, cost: int, role: str | None = None, text: str = "") -> None:
            if role is None or role[:1] and role[0] in FOLLOWS[state]:
                rest = best(at + (edit != "I"), role[0] if role else state, inserted + 1 if edit == "I" else 0)
                if rest:
                    ways.append((cost + rest[0], edit + rest[1], ((f"{role}:{text}",) if role else ()) + rest[2]))

        if inserted < 3:
            for role in ROLES.values():
                go("I", 5, role)
        if at < len(rows):
            go("D", 2)
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                go("K", extra, *rows[at])
                for role in ROLES.values():
                    go("R", extra + 1, role, rows[at][1])
        return min(ways, default=None)

    cost, edits, lines = best(0, "")
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("bits", [10, 1])
def test_cheapest_repair(spark, monkeypatch, bits):
    """With one bit, conversations are cut into pieces of two messages, and two of those are taken together at a time."""
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    monkeypatch.setattr(conversations, "GROUP_BITS", bits)
    draw, rows = random.Random(5), {}
    for number in range(60):
        roles = draw.choices(["user", "assistant", "system", "tool", "", "usher"], [8, 8, 3, 1, 1, 1], k=draw.randint(1, 9))
        rows[number] = [(r, draw.choice(["Yes.", "No!", "Why?", "cut o", "", " \n", "é. ", "x" * 3000 + "."])) for r in roles]
    rows[70] = [("user", "Again.")] * 40
    table = [(k, turn, *row, 7, "own") for k, found in rows.items() for turn, row in enumerate(found)]
    audits = conversation_audits(repair_conversations(spark.createDataFrame(table, SCHEMA).repartition(5))).collect()
    assert {r.conversation: tuple(r)[2:] for r in audits} == {k: expected(found) for k, found in rows.items()}
    assert {r.gaps for r in audits} == {0}


def test_nulls_gaps_and_order(spark):
    rows = [(1, 9, "assistant", "B."), (1, None, "user", "A."), (1, 5, "user", "C."), (1, 5, "assistant", "D."), (None, None, None, None)]
    rows += [(None, 3, "user", "Q?"), (None, 4, "assistant", "R."), (2, 2**63 - 1, "user", "E."), (2, -(2**63), "user", "F.")]
    found = repair_conversations(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA))
    audits = {r.conversation: (r.gaps, r.blank, r.audit) for r in conversation_audits(found).collect()}
    assert audits == {1: (3, 0, "KKKK"), None: (0, 1, "DKK"), 2: (0, 0, "KR")}
    kept = found.messages.where("conversation.id = 1 and edit != 'D'").orderBy("at", "step").collect()
    assert [(r.turn, r.role, r.text) for r in kept] == [(None, "user", "A."), (5, "assistant", "D."), (5, "user", "C."), (9, "assistant", "B.")]


def test_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.messages.count() == conversation_audits(found).count() == 0
