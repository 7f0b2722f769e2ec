"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn and then pairs of a user turn and
an answer.  ``RULES`` say so as a grammar over the first letters of roles.  A conversation is read by a
generalised LR parser: while turns may be kept, given another role, deleted or inserted, many
parses are alive, held in one graph-structured stack.  Parses with the same state on top allow
the same continuations, so their tops are merged and only the cheapest edits stay; ties go to
the first in ASCII order of the edits' letters.

Turns stream through a task in order.  They leave it as soon as all living parses agree on their edits,
so that memory depends on how long they differ and not on the length of a conversation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a cut-off turn that stays
# Two inserted turns and a deleted one let any parse go on as another: one that costs more than that is lost
CATCH_UP = 2 * COST[INSERT] + COST[DELETE]
SPEAKERS = ("user", "assistant")  # roles that an edit may give
RULES = (("talk", ()), ("talk", ("pairs",)), ("talk", ("s", "pairs")),
         ("pairs", ("pair",)), ("pairs", ("pairs", "pair")), ("pair", ("u", "a")))
VISIBLE = r"[^\x20\x09-\x0D]"


def automaton(rules: tuple) -> tuple[dict, dict]:
    """LR(0) automaton of a grammar that starts with the first rule's symbol: moves by (state, symbol),
    and per state the rules (symbol, length) that end there."""
    heads = {head for head, _ in rules}

    def closed(items: set) -> frozenset:
        todo = list(items)
        while todo:
            _, body, dot = todo.pop()
            new = {(h, b, 0) for h, b in rules if body[dot:dot + 1] == (h,)} - items
            items |= new
            todo += new
        return frozenset(items)

    states = [closed({(h, b, 0) for h, b in rules if h == rules[0][0]})]
    moves = {}
    for number, state in enumerate(states):
        for symbol in sorted({body[dot] for _, body, dot in state if dot < len(body)} | (heads & {rules[0][0]} if number == 0 else set())):
            target = closed({(h, b, d + 1) for h, b, d in state if b[d:d + 1] == (symbol,)})
            if target not in states:
                states.append(target)
            moves[number, symbol] = states.index(target)
    return moves, {n: [(h, len(b)) for h, b, d in state if d == len(b)] for n, state in enumerate(states)}


MOVES, ENDED = automaton(RULES)


class Top(NamedTuple):
    """A node of the graph-structured stack, with the nodes that may lie below it."""
    state: int
    below: frozenset[Top]


BOTTOM = Top(0, frozenset())


def reduced(tops: list[Top]) -> set[Top]:
    """The tops and all those that rules ending there lead to."""
    todo, found = list(tops), set()
    while todo:
        top = todo.pop()
        if top in found:
            continue
        found.add(top)
        for head, size in ENDED[top.state]:
            bases = {top}
            for _ in range(size):
                bases = {b for base in bases for b in base.below}
            todo += [Top(MOVES[b.state, head], frozenset({b})) for b in bases if (b.state, head) in MOVES]
    return found


@lru_cache(maxsize=4096)
def shift(top: Top, letter: str) -> tuple[Top, ...]:
    """Tops after a turn whose role starts with ``letter``, those that can end or take another turn."""
    state = MOVES.get((top.state, letter))
    if state is None:
        return ()
    return tuple(t for t in reduced([Top(state, frozenset({top}))]) if any((t.state, x) in MOVES for x in "sua"))


@lru_cache(maxsize=4096)
def complete(top: Top) -> bool:
    """Whether the conversation may end here."""
    return any(t.state == MOVES[0, RULES[0][0]] for t in reduced([top]))


class Turn(NamedTuple):
    conv_id: object
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None  # blank, duplicate, truncated


Living = dict[int, tuple[int, str, Top]]  # cost, edits that parses differ in, stack; by state on top


def offer(living: Living, cost: int, edits: str, top: Top) -> bool:
    """Add a parse, merging it with one of the same top; whether it is the better one."""
    old = living.get(top.state)
    if old is not None:
        top = Top(top.state, top.below | old[2].below)
        if old[:2] <= (cost, edits):
            living[top.state] = (*old[:2], top)
            return False
    living[top.state] = (cost, edits, top)
    return True


def choices(top: Top, role: str | None, edit: str) -> Iterator[tuple[Top, str | None]]:
    """Stacks that an edit leads to, with the role that the turn then has."""
    if edit == DELETE:
        yield top, None
    for given in ((role,) if edit == KEEP else SPEAKERS if edit in (REROLE, INSERT) else ()):
        for after in shift(top, (given or "")[:1]):
            yield after, given


def with_inserts(living: Living) -> Living:
    todo = list(living)
    while todo:
        cost, edits, top = living[todo.pop()]
        todo += [after.state for after, _ in choices(top, None, INSERT) if offer(living, cost + COST[INSERT], edits + INSERT, after)]
    return living


def read(living: Living, turn: Turn) -> Living:
    """Parses after one more turn."""
    after: Living = {}
    for cost, edits, top in with_inserts(living).values():
        for edit in (DELETE,) if turn.fault in ("blank", "duplicate") else (DELETE, KEEP, REROLE):
            more = COST[edit] + (TRUNCATED_COST if turn.fault == "truncated" and edit != DELETE else 0)
            for new, _ in choices(top, turn.role, edit):
                offer(after, cost + more, edits + edit, new)
    least = min(cost for cost, _, _ in after.values())
    return {state: parse for state, parse in after.items() if parse[0] <= least + CATCH_UP}


class Edit(NamedTuple):
    """What became of a turn; an inserted one has only conv_id, edit, cost, new_role and new_text."""
    conv_id: object
    turn: int | None
    role: str | None
    fault: str | None
    edit: str
    cost: int
    new_role: str | None
    new_text: str | None


def repaired(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, whose turns come in order."""
    living: Living = {0: (0, "", BOTTOM)}
    waiting: list[Turn] = []
    settled = BOTTOM  # where the edits that have left lead

    def leave(edits: str) -> Iterator[Edit]:
        nonlocal settled
        used = 0
        for edit in edits:
            turn = Turn(conv_id, None, None, "", None) if edit == INSERT else waiting[used]
            used += edit != INSERT
            settled, role = next(iter(choices(settled, turn.role, edit)))
            stays = turn.fault == "truncated" and edit != DELETE
            yield Edit(conv_id, turn.turn, turn.role, turn.fault, edit, COST[edit] + TRUNCATED_COST * stays,
                       role, None if edit == DELETE else turn.text)
        del waiting[:used]

    conv_id = None
    for turn in turns:
        conv_id = turn.conv_id
        waiting.append(turn)
        living = read(living, turn)
        agreed = os.path.commonprefix([edits for _, edits, _ in living.values()])
        if agreed:
            yield from leave(agreed)
            living = {state: (cost, edits[len(agreed):], top) for state, (cost, edits, top) in living.items()}
    yield from leave(min(parse[:2] for parse in with_inserts(living).values() if complete(parse[2]))[1])


def in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their faults; each conversation in one partition, in order.

    Only the sort sees whole conversations, and it spills to disk."""
    text = F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, f"({VISIBLE})[\\x20\\x09-\\x0D]*\\z", 1)
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = conversations.select("conv_id", F.col("turn").cast("bigint"), "role", "text").repartition("conv_id")
    fault: Column = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
                     .when(~last.isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("copy", F.row_number().over(seen)).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def stream(ordered: DataFrame, fn: Callable[[Iterator[Edit]], Iterator[tuple]], schema: str, rows: int = 1_000) -> DataFrame:
    """Repair ordered turns and pass the edits of each conversation to ``fn``, which yields output rows."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in found], schema=arrow)

        turns = (Turn(*(v.as_py() for v in row)) for b in batches for row in zip(*b.columns, strict=True))
        found = []
        for _, conversation in groupby(turns, key=lambda turn: turn.conv_id):
            for row in fn(repaired(conversation)):
                found.append(row)
                if len(found) == rows:
                    yield batch(found)
                    found = []
        if found:
            yield batch(found)

    return ordered.mapInArrow(run, schema)


def _id_type(conversations: DataFrame) -> str:
    return conversations.schema["conv_id"].dataType.simpleString()


def repair(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``edit`` (K, R, D or I), ``cost``, ``new_role`` and ``new_text``, and inserted turns.

    ``step`` numbers the edits of a conversation.  Turns are read by ``turn`` (null first), then role and
    text.  A null text is blank, a null role begins with no letter.  Blank turns and repeated ones (same role
    and text) must go; turns that do not end in ``.``, ``!`` or ``?`` cost extra if they stay.  Rows without a
    conv_id form one conversation; an empty table gives an empty result."""
    schema = (f"conv_id {_id_type(conversations)}, turn bigint, role string, fault string, edit string, cost bigint, "
              "new_role string, new_text string, step bigint")
    return stream(in_order(conversations), lambda edits: ((*edit, step) for step, edit in enumerate(edits)), schema)


def summaries(conversations: DataFrame, digest: Callable[[], object]) -> DataFrame:
    """``repair`` summed up per conversation: gaps in the turn numbers, turns by fault, illegal successions
    of roles, cost, the edits' letters (``audit``), and the ``digest`` of the repaired ``role:text`` lines.

    ``digest`` makes an object with ``update`` and ``hexdigest``, as those of hashlib."""
    def sum_up(edits: Iterator[Edit]) -> Iterator[tuple]:
        first = last = before = None
        distinct = illegal = cost = lines = 0
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        audit, repaired_text = [], digest()
        for e in edits:
            if e.edit != INSERT:
                letter = (e.role or "")[:1]
                illegal += before is not None and before + letter not in ("su", "ua", "au")
                before = letter
                if e.turn is not None:
                    distinct += e.turn != last
                    first, last = e.turn if first is None else first, e.turn
                if e.fault:
                    faults[e.fault] += 1
            if e.edit != DELETE:
                repaired_text.update(f"{chr(10) if lines else ''}{e.new_role}:{e.new_text}".encode())
                lines += 1
            cost += e.cost
            audit.append(e.edit)
        gaps = 0 if first is None else last - first + 1 - distinct
        yield e.conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), repaired_text.hexdigest()

    schema = (f"conv_id {_id_type(conversations)}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
              "illegal bigint, cost bigint, audit string, repaired_digest string")
    return stream(in_order(conversations), sum_up, schema)
