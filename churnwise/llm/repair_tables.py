"""Cheapest edits that give a sequence of turns a regular order, by tables of whole blocks.

The cost of finishing a conversation depends on the last role so far: none, system, user or
assistant. These four costs, less their minimum, take few different values, so for each of them
and every possible block of ``BLOCK`` turns a table holds the costs before the block. A
conversation is read backward one block at a time; then each block is expanded, again backward,
to find for every turn the first edit in alphabetical order that belongs to a cheapest repair.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added for a truncated turn that is not deleted.
TRUNCATED_COST = 5
BLOCK = 4
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that an inserted or changed turn must have after each last role.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = (None, "system", "user", "assistant")
#: A turn's symbol is its role's place in "sua", or 3, and 4 more if truncated.
MUST_GO, _NOTHING = 8, 9
_SYMBOLS = 10
_NEVER = 10**6


def role_after(last: int) -> str:
    """Name of the role that an inserted or changed turn gets after the last role."""
    return _ROLES[_NEXT[last]]


def _edits(symbol: int, last: int) -> list[tuple[str, int, int]]:
    """(edit, last role afterwards, cost) for a turn; inserting leaves the turn to be edited."""
    found = [(DELETE, last, COST[DELETE]), (INSERT, _NEXT[last], COST[INSERT])]
    if symbol != MUST_GO:
        role, extra = symbol % 4 + 1, TRUNCATED_COST * (symbol >= 4)
        if role == _NEXT[last] or (role == _SYSTEM and last == _NONE):
            found.append((KEEP, role, COST[KEEP] + extra))
        found.append((REROLE, _NEXT[last], COST[REROLE] + extra))
    return found


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, COST[INSERT] + costs[_NEXT[last]]) for last, c in enumerate(costs)]
    return tuple(costs)


def _before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs by last role before a turn, from those after it."""
    if symbol == _NOTHING:
        return after
    return _with_insertions([
        min(cost + after[role] for edit, role, cost in _edits(symbol, last) if edit != INSERT) for last in range(4)])


class Edits(NamedTuple):
    """Edits before and of one turn, and the last role after them."""

    edits: str
    last: int


class RepairTables:
    """The tables of all blocks; ``costs`` lists the different cost vectors."""

    def __init__(self):
        self.end = _with_insertions([0, _NEVER, _NEVER, 0])
        self.costs, places, steps = [self.end], {self.end: 0}, []
        for after in self.costs:  # grows while new vectors are found
            row = []
            for symbol in range(_SYMBOLS):
                before = _before(after, symbol)
                least = min(before)
                level = tuple(c - least for c in before)
                if level not in places:
                    places[level] = len(self.costs)
                    self.costs.append(level)
                row.append((places[level], least))
            steps.append(row)
        self._step = np.array([[to for to, _ in row] for row in steps])
        added = np.array([[least for _, least in row] for row in steps])
        # Blocks are read from their last turn on; a block's number has its first turn in front.
        to, cost = np.arange(len(self.costs))[:, None], np.zeros((len(self.costs), 1), np.int64)
        for _ in range(BLOCK):
            cost = (cost[:, None, :] + added[to].swapaxes(1, 2)).reshape(len(self.costs), -1)
            to = self._step[to].swapaxes(1, 2).reshape(len(self.costs), -1)
        self.blocks, self.block_costs = to, cost
        self._edits = [[[self._first(a, s, last) for last in range(4)] for s in range(_SYMBOLS)] for a in self.costs]
        self._steps = self._step.tolist()

    @staticmethod
    def _first(after: tuple[int, ...], symbol: int, last: int) -> Edits:
        """The alphabetically first of the cheapest ways to get past a turn."""
        if symbol == _NOTHING:
            return Edits("", last)
        before, edits = _before(after, symbol), ""
        while True:
            for edit, role, cost in sorted(_edits(symbol, last)):
                if before[last] == cost + (before if edit == INSERT else after)[role]:
                    edits, last = edits + edit, role
                    break
            if edit != INSERT:
                return Edits(edits, last)

    def cheapest(self, symbols: bytes) -> tuple[int, list[Edits]]:
        """Cost of the best repair and its edits turn by turn, trailing insertions with the last."""
        if not symbols:
            return 0, []
        padding = -len(symbols) % BLOCK
        filled = np.frombuffer(bytes([_NOTHING]) * padding + symbols, np.uint8).reshape(-1, BLOCK)
        numbers = filled.astype(np.int64) @ _SYMBOLS ** np.arange(BLOCK)[::-1]
        after, now, cost = np.empty(len(numbers), np.int64), 0, 0
        for k in range(len(numbers) - 1, -1, -1):
            after[k] = now
            cost += int(self.block_costs[now, numbers[k]])
            now = int(self.blocks[now, numbers[k]])
        cost += self.costs[now][_NONE]
        found, last = [], _NONE
        for block, now in zip(filled.tolist(), after.tolist()):
            inside = []
            for symbol in reversed(block):
                inside.append(self._edits[now][symbol])
                now = self._steps[now][symbol]
            for choices in reversed(inside):
                found.append(choices[last])
                last = choices[last].last
        found = found[padding:]
        missing = {_SYSTEM: 2, _USER: 1}.get(last, 0)
        if missing:
            found[-1] = Edits(found[-1].edits + INSERT * missing, _ASSISTANT)
        return cost, found


@cache
def repair_tables() -> RepairTables:
    """The tables of this Python process."""
    return RepairTables()
