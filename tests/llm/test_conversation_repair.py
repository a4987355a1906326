"""Conversation repair against a plain search for the cheapest edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from churnwise.llm import conversation_repair
from churnwise.llm.repair_tables import repair_tables

MESSAGES = ["Hello.", "And then?", "cut off", "", " \t", "Yes!\n", "3.5 is\x0b", None]
ROLES = ["user", "assistant", "system", "tool", None]


def cheapest(turns):
    """(cost, edits, repaired turns) of (role, text, must go, truncated) rows, by trying edits in order of cost."""
    open_ways, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, roles, said = heapq.heappop(open_ways)
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, said
        if (k, roles[-1:]) in seen:
            continue
        seen.add((k, roles[-1:]))
        ways = [("I", 5, k, role, "") for role in ("user", "assistant")]
        if k < len(turns):
            role, text, must_go, truncated = turns[k]
            heapq.heappush(open_ways, (cost + 2, edits + "D", k + 1, roles, said))
            if not must_go:
                ways.append(("K", 5 * truncated, k + 1, role, text))
                ways += [("R", 1 + 5 * truncated, k + 1, new, text) for new in ("user", "assistant")]
        for edit, price, after, role, text in ways:
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                heapq.heappush(open_ways, (cost + price, edits + edit, after, roles + role[:1], (*said, (role, text))))


def expected_report(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows]
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits, said = cheapest(turns)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, edits, digest


def test_tables_give_the_cheapest_edits_first_in_alphabetical_order():
    draw = random.Random(1)
    for _ in range(2000):
        symbols = [draw.randrange(9) for _ in range(draw.randint(0, 11))]
        turns = [("suax"[s % 4], "", s == 8, 4 <= s < 8) for s in symbols]
        cost, edits = repair_tables().cheapest(bytes(symbols))
        assert (cost, "".join(e.edits for e in edits)) == cheapest(turns)[:2], symbols


def test_reports_equal_a_plain_search(spark):
    draw, conversations = random.Random(2), {}
    for k in range(300):
        numbers = sorted(draw.sample(range(30), draw.randint(1, 9)))
        if k % 5 == 0:
            numbers[0] = None
        conversations[2**60 + k] = [(turn, draw.choice(ROLES), draw.choice(MESSAGES)) for turn in numbers]
    conversations[-1] = [(k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(3001)]
    conversations[5] = [(0, "user", "Twice."), (0, "user", "Twice."), (1, "assistant", "Fine.")]
    rows = [(id, *row, "x") for id, turns in conversations.items() for row in turns]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_reports(table).collect()}
    assert found == {id: expected_report(turns) for id, turns in conversations.items()}
    assert conversation_repair.repair_reports(table.limit(0)).count() == 0


def test_repaired_turns_are_regular(spark):
    rows = [(None, 1, "assistant", "Hi."), (None, 2, "user", "Hello?"), (3, 1, None, None)]
    steps = conversation_repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["edit"], r["role"]) for r in steps if r["conv_id"] is None] in (
        [("R", "user"), ("R", "assistant")], [("D", None), ("K", "user"), ("I", "assistant")])
    assert [(r["edit"], r["fault"]) for r in steps if r["conv_id"] == 3] == [("D", "blank")]
