"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Every turn is kept (free), given the user's or the assistant's role
(1) or deleted (2); an empty turn may be inserted anywhere (5). Blank and repeated turns
must go; a cut-off turn that stays costs 5 more.

What follows a turn matters only through four numbers: the cost of the rest, given what
the repaired conversation ends on so far. Less their minimum, few such vectors exist, so
the step over every block of ``BLOCK`` turns is computed once for each vector and looked up
afterwards (the Four-Russians method). Blocks are taken from the last to the first; then
each is expanded from the vector behind it, to choose the first edit in the alphabet among
the cheapest.

Defined results: a null role, text or turn is one space where it is compared or written,
and null turns come first; turns of one number are ordered by role and a digest of the
text; a repeated row is a repeated turn; a null conversation id is a conversation of its
own; texts are read whole and never gathered, but one task reads a conversation's turns one
after the other, since a digest of its text has no parts. An empty table gives no rows.
Only the columns named here are read, so others may have any name.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends on
AFTER = (USER, USER, ASSISTANT, USER)  # the turn that an insertion or a new role makes, by state
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
MUST_GO = "-"
SYMBOLS = (*"suao", *"SUAO", MUST_GO)  # initial of the role (o: any other), as a capital if the turn is cut off
CODE = {symbol: i for i, symbol in enumerate(SYMBOLS)}
BLOCK = 4


def with_insertions(costs: tuple) -> tuple:
    """The costs when turns may be inserted first; three insertions never pay."""
    once = [min(costs[s], INSERT + costs[AFTER[s]]) for s in range(4)]
    return tuple(min(costs[s], INSERT + once[AFTER[s]]) for s in range(4))


LAST = with_insertions((0, float("inf"), float("inf"), 0))  # behind the last turn


def edits(symbol: str, state: int):
    """(initial, cost, next state) of each edit of a turn, in the order of the alphabet."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        more = CUT_OFF if symbol.isupper() else 0
        kept = KEPT[symbol.lower()].get(state)
        if kept is not None:
            yield "K", more, kept
        yield "R", RENAME + more, AFTER[state]


def before(symbol: str, costs: tuple) -> tuple:
    """The costs in front of a turn, from those behind it."""
    return with_insertions(tuple(min(cost + costs[to] for _, cost, to in edits(symbol, s)) for s in range(4)))


class Tables:
    """All cost vectors, less their minimum, and the step over one turn and over each block of turns."""

    def __init__(self):
        self.vectors, number, steps, i = [LAST], {LAST: 0}, [], 0
        while i < len(self.vectors):
            for symbol in SYMBOLS:
                costs = before(symbol, self.vectors[i])
                least = min(costs)
                rest = tuple(c - least for c in costs)
                if rest not in number:
                    number[rest] = len(self.vectors)
                    self.vectors.append(rest)
                steps.append((number[rest], least))
            i += 1
        self.one = np.array(steps).reshape(-1, len(SYMBOLS), 2)
        self.to, self.cost = self.one[..., 0], self.one[..., 1]
        for _ in range(BLOCK - 1):  # one more turn in front
            to, cost = self.one[self.to, :, 0], self.cost[..., None] + self.one[self.to, :, 1]
            self.to, self.cost = (np.moveaxis(x, -1, 1).reshape(len(self.vectors), -1) for x in (to, cost))


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


@lru_cache(maxsize=1 << 16)
def expand(symbols: bytes, behind: int, state: int) -> tuple[str, int]:
    """Edits of one block from a state, given the number of the vector behind it, and the state they end in."""
    costs = [tables().vectors[behind]]
    for code in reversed(symbols):
        costs.append(before(SYMBOLS[code], costs[-1]))
    out, now = [], costs.pop()
    for code in symbols:
        after = costs.pop()
        while True:
            options = dict((edit, (cost, to)) for edit, cost, to in edits(SYMBOLS[code], state))
            best = min(edit for edit, value in [*((e, c + after[to]) for e, (c, to) in options.items()),
                                                ("I", INSERT + now[AFTER[state]])] if value == now[state])
            out.append(best)
            state = AFTER[state] if best == "I" else options[best][1]
            if best != "I":
                break
        now = after
    return "".join(out), state


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost of the cheapest repair of these turns, and its edits (first in the alphabet among equals)."""
    t, head = tables(), len(codes) % BLOCK
    vector, total, behind = 0, 0, bytearray()
    for at in range(len(codes) - BLOCK, head - 1, -BLOCK):
        behind.append(vector)
        a, b, c, d = codes[at:at + BLOCK]
        block = ((a * len(SYMBOLS) + b) * len(SYMBOLS) + c) * len(SYMBOLS) + d
        vector, total = int(t.to[vector, block]), total + int(t.cost[vector, block])
    behind.append(vector)
    for code in reversed(codes[:head]):
        vector, total = int(t.one[vector, code, 0]), total + int(t.one[vector, code, 1])
    total += t.vectors[vector][NOTHING]
    out, state = expand(codes[:head], behind.pop(), NOTHING)
    out = [out]
    for at in range(head, len(codes), BLOCK):
        found, state = expand(codes[at:at + BLOCK], behind.pop(), state)
        out.append(found)
    if state in (SYSTEM, USER):
        out.append("II" if state == SYSTEM else "I")
    return total, "".join(out)


def repaired(audit: str, turns):
    """The turns that edits leave, as (role, text)."""
    state = NOTHING
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "K":
            state = KEPT[role[0]][state]
            yield role, text
        elif edit != "D":
            state = AFTER[state]
            yield "user" if state == USER else "assistant", text


def per_conversation(columns: tuple, fields: list, handle):
    """An Arrow function that gives each conversation's turns to ``handle``, one at a time, and packs the rows it makes."""
    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *fields])
        turns = (row for batch in chain([first], batches) for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))))
        found = ((key, *row) for key, own in groupby(turns, key=itemgetter(0)) for row in handle(row[1:] for row in own))
        for part in batched(found, 500):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return run


def described(turns: DataFrame) -> DataFrame:
    """What the rules need to know of each turn."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    said = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    state = F.when(said == "", "blank").when(F.right(said, F.lit(1)).isin(*".!?"), "whole").otherwise("cut off")
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"), state.alias("state"))


def examine(turns):
    """Faults, missing numbers, cost and edits of one conversation, from its sorted ``(turn, role, state)``."""
    codes, new, last, numbers = bytearray(), False, None, None
    count = {"blank": 0, "duplicate": 0, "cut off": 0, "illegal": 0}
    for turn, role, state in turns:
        if state == "first":
            new = True
            continue
        fault = "duplicate" if state != "blank" and not new else state
        new = False
        if fault != "whole":
            count[fault] += 1
        if last is not None and last + role[:1] not in ("su", "ua", "au"):
            count["illegal"] += 1
        last = role[:1]
        if turn is not None:
            lowest, highest, n = numbers or (turn, None, 0)
            numbers = lowest, turn, n + (turn != highest)
        initial = last if last in ("s", "u", "a") else "o"
        codes.append(CODE[{"whole": initial, "cut off": initial.upper()}.get(fault, MUST_GO)])
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    yield gaps, *count.values(), *cheapest_edits(bytes(codes))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults by kind, the cost of the cheapest repair and its edits.

    ``audit`` holds one letter for each edit: K(eep), R(ename), D(elete) or I(nsert).
    """
    known = described(turns).select("conv_id", "turn", "role", "digest", "state", F.lit(1).alias("mark"))
    # Where each role and text first occurs. The mark sorts before the turn itself, so no earlier turns are remembered.
    first = known.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("at")).select(
        "conv_id", "at.turn", "role", "digest", F.lit("first").alias("state"), F.lit(0).alias("mark"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    run = per_conversation(("turn", "role", "state"), [*((c, pa.int64()) for c in counts), ("audit", pa.string())], examine)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string"
    return (known.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "mark")
            .select("conv_id", "turn", "role", "state").mapInArrow(run, schema))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns (``conv_id, position, role, text``); those of one conversation stand together, in order.

    The edits travel as a row that sorts before the conversation's turns, so no turn waits in memory.
    """
    known = described(turns).select("conv_id", F.lit(1).alias("mark"), "turn", "role", "digest", "text")
    plan = repairs.select("conv_id", F.lit(0).alias("mark"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                          F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))

    def edit(own):
        _, audit = next(own)
        return ((i, *turn) for i, turn in enumerate(repaired(audit, own)))

    run = per_conversation(("role", "text"), [("position", pa.int64()), ("role", pa.string()), ("text", pa.string())], edit)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string"
    return (known.unionByName(plan).repartition("conv_id").sortWithinPartitions("conv_id", "mark", "turn", "role", "digest")
            .select("conv_id", "role", "text").mapInArrow(run, schema))


def digests(repaired_turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation written as ``role:text`` lines, from ``apply_repairs`` as it stands."""
    def digest(own):
        sha = hashlib.sha256()
        for i, (role, text) in enumerate(own):
            sha.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield sha.hexdigest(),

    schema = f"conv_id {repaired_turns.schema['conv_id'].dataType.simpleString()}, sha256 string"
    return repaired_turns.mapInArrow(per_conversation(("role", "text"), [("sha256", pa.string())], digest), schema)
