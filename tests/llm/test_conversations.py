"""Conversation repair against a search over all edits."""

import heapq
import random

from vlake.llm import conversations as cv
from tests.llm.plain import sha256

SPACES = " \t\n\x0b\x0c\r"


def plain_edits(symbols):
    """Cheapest edits of a row of symbols, the first in the alphabet among equals, by trying all in order of cost."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(symbols) and last in ("", "a"):
            return cost, audit
        turn = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", at, turn))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last))
            if symbol != cv.MUST_GO:
                more, role = 5 * symbol.isupper(), symbol.lower()
                heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, turn))
                if role == turn or role == "s" and not last:
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role))


def plain_repair(turns):
    """turns: (turn, role, text) in order. All columns of the result and the repaired lines."""
    symbols, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns]
    for _, role, text in turns:
        said = text.strip(SPACES)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        symbol = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += {None: symbol, "truncated": symbol.upper()}.get(fault, cv.MUST_GO)
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = plain_edits(symbols)
    lines, rest = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rest)
        if edit != "D":
            last = lines[-1][0] if lines else ""
            lines.append((role if edit == "K" else "assistant" if last == "u" else "user") + ":" + text)
    return (gaps, *faults.values(), illegal, cost, audit), "\n".join(lines)


def test_edits_of_random_symbols():
    rng = random.Random(2)
    for _ in range(600):
        symbols = "".join(rng.choice("suuaauaUAo-S") for _ in range(rng.randint(0, 8)))
        assert cv.cheapest_edits(bytes(cv.CODE[s] for s in symbols)) == plain_edits(symbols), symbols


def test_conversations(spark):
    rng = random.Random(4)
    # chat turns made up for the test, some of them blank, repeated or cut off
    texts = ["Yes.", "No!", "Why?", "and then", "Good. ", "", " \n", None, "Fine.\t", "é?", "x" * 4000 + "."]
    talks = {c: [(n, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
                 for n in [None, *sorted(rng.sample(range(12), rng.randint(0, 9)))][rng.randint(0, 1):]] for c in range(60)}
    talks[None] = [(1, "user", "Hm."), (2, "user", "Hm."), (2, "user", "Hm.")]
    talks[99] = [(n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(1, 3001)]
    rows = [(c, *t, "extra") for c, own in talks.items() for t in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = cv.find_repairs(turns)
    report = {r[0]: tuple(r)[1:] for r in found.collect()}
    digests = dict(cv.digests(cv.apply_repairs(turns, found)).collect())
    lines = {}
    for r in sorted(cv.apply_repairs(turns, found).collect(), key=lambda r: r["position"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert set(report) == {c for c, own in talks.items() if own}
    for c, own in talks.items():
        if own:
            expected, text = plain_repair(own)
            assert report[c] == expected
            assert "\n".join(lines.get(c, [])) == text and digests.get(c, sha256("")) == sha256(text)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cv.find_repairs(none).count() == 0
    assert cv.digests(cv.apply_repairs(none, cv.find_repairs(none))).count() == 0
