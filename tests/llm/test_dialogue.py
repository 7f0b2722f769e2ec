"""Conversation repair against an exhaustive search for the cheapest edits.

All conversations, and the faults in them, are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from waymark.llm import dialogue
from waymark.llm.dialogue import Turn

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, fault int"


def cheapest(turns: list[Turn]) -> tuple[int, str, str]:
    """Cost, edits and role letters of the best repair, by trying edits in order of their cost."""
    heap, found = [(0, "", 0, "")], []
    while heap and not (found and heap[0][0] > found[0][0]):
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, edits, roles))
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if i < len(turns):
            stay = 5 if turns[i].fault == "truncated" else 0
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, roles))
            if turns[i].fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + stay, edits + "K", i + 1, roles + turns[i].role[:1]))
                for x in "ua":
                    heapq.heappush(heap, (cost + stay + 1, edits + "R", i + 1, roles + x))
        for x in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", i, roles + x))
    return min(found)


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(400):
        turns = [Turn(1, i, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "Usher", " "]), "x",
                      rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for i in range(rng.choice([0, 1, 3, 5, 7, 10]))]
        edits = list(dialogue.repaired(turns))
        roles = "".join(e.new_role[0] for e in edits if e.edit != "D")
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits), roles) == cheapest(turns)


def test_turns_leave_once_all_parses_agree():
    read = 0

    def turns():
        nonlocal read
        for i in range(10_000):
            read += 1
            yield Turn(1, i, ("user", "assistant")[i % 2], f"{i}.", None)

    assert next(dialogue.repaired(turns())).edit == "K" and read < 20


CONVERSATIONS = [
    (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."),
    (2, 0, "assistant", "No question."), (2, 1, "user", "Why?"), (2, 3, "user", "  \n"), (2, 4, "user", "Why?"), (2, 6, "assistant", "cut off"),
    (3, None, "system", "Be brief."), (3, 1, None, "Who?"), (3, 2, "assistant", None), (3, 2, "assistant", "Me! \n"), (3, 2, "assistant", "Me! \n"),
    (None, 5, "user", "No id."), (4, None, "user", ""),
]


def test_repair(spark):
    table = spark.createDataFrame([(*r, "", 0) for r in CONVERSATIONS], SCHEMA)
    found = {}
    for r in sorted(dialogue.repair(table).collect(), key=lambda r: r.step):
        found.setdefault(r.conv_id, []).append((r.edit, r.new_role, r.new_text, r.fault))
    assert found[1] == [("K", "user", "Hello?", None), ("K", "assistant", "Hi.", None)]
    # cheaper than to keep the answer that was cut off
    assert found[2][:2] == [("R", "user", "No question.", None), ("R", "assistant", "Why?", None)] and [x[0] for x in found[2][2:]] == ["D"] * 3
    assert found[3] == [("K", "system", "Be brief.", None), ("R", "user", "Who?", None), ("D", None, None, "blank"),
                        ("K", "assistant", "Me! \n", None), ("D", None, None, "duplicate")]
    assert [x[0] for x in found[None]] == ["D"] and [x[0] for x in found[4]] == ["D"]

    lines = {r.conv_id: r for r in dialogue.summaries(table, hashlib.sha256).collect()}
    assert len(lines) == 5
    assert tuple(lines[2])[1:-1] == (2, 1, 1, 1, 2, 8, "RRDDD")
    assert lines[4].repaired_digest == hashlib.sha256().hexdigest()
    assert lines[3].repaired_digest == hashlib.sha256(b"system:Be brief.\nuser:Who?\nassistant:Me! \n").hexdigest()
    assert (lines[3].gaps, lines[4].gaps) == (0, 0)


def test_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert dialogue.repair(table).collect() == [] and dialogue.summaries(table, hashlib.sha256).collect() == []
