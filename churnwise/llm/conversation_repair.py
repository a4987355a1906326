"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A regular conversation has an optional system turn, then user and assistant in turn. Faults are
found per turn, and the cheapest edits that make a conversation regular come from tables of
whole blocks of turns (see ``repair_tables``).

All turns of a conversation pass one task in order, twice: first only their roles and faults,
from which the edits follow, then the turns themselves. So a task holds one byte or so per turn
and never the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.repair_tables import COST, DELETE, INSERT, KEEP, MUST_GO, REROLE, TRUNCATED_COST, repair_tables, role_after

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\x0b\x0c\r"
_REGULAR_PAIRS = ("su", "ua", "au")
_STEPS = ("turn", "fault", "was", "edit", "role", "text")
_REPORT = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256")


def _fault(earlier: Column) -> Column:
    """The first fault of a turn, else null; ``earlier`` says that the turn repeats another."""
    said = F.rtrim("text", F.lit(_SPACES))
    return (
        F.when(said == "", BLANK).when(earlier, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED))


def _symbol() -> Column:
    """What the repair tables need to know of a turn."""
    role = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    place = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    return F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO).otherwise(
        place + F.when(F.col("fault") == TRUNCATED, 4).otherwise(0)).cast("int")


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), like)] if rows
        else [pa.array([], field.type) for field in like], schema=like)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations, whose turns come in order: all their symbols, then their texts."""
    conversation, symbols, edits, last = object(), bytearray(), iter(()), 0
    for batch in batches:
        done = []
        for id, content, turn, role, text, fault, symbol in zip(*(column.to_pylist() for column in batch.columns)):
            if not content:
                if id != conversation:
                    conversation, symbols = id, bytearray()
                symbols.append(symbol)
                continue
            if symbols:
                edits, last, symbols = iter(repair_tables().cheapest(bytes(symbols))[1]), 0, bytearray()
            for edit in next(edits).edits:
                if edit == INSERT:
                    new = role_after(last)
                    done.append((id, None, None, None, edit, new, ""))
                else:
                    new = None if edit == DELETE else role if edit == KEEP else role_after(last)
                    done.append((id, turn, fault, role, edit, new, None if edit == DELETE else text))
                if new is not None:
                    last = "sua".index(new[0]) + 1
        schema = pa.schema([("id", batch.schema.field(0).type), ("turn", pa.int64()), *((n, pa.string()) for n in _STEPS[1:])])
        yield _batch(done, schema)


def repair_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conversation, turn, fault, was, edit, role, text): one row per edit, in order.

    ``edit`` is K (keep), R (give the turn the role it needs), D (delete) or I (insert an empty
    turn), ``was`` the role before and ``role`` and ``text`` what the repaired conversation has;
    both are null for deleted turns. Rows of one conversation follow each other in one partition.

    Turns are taken by number, nulls first, equal numbers by role and text. A null role or text
    counts as one space. Blank turns and repetitions of an earlier turn's role and text are
    deleted. Turns without a conversation id form one conversation. An empty table gives an
    empty result.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("id"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"))
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    # The window needs no other distribution than that of the conversations.
    known = rows.repartition("id").withColumn("copy", F.row_number().over(same)).withColumn("fault", _fault(F.col("copy") > 1))
    order = known.withColumns({"symbol": _symbol(), "tie": F.xxhash64("role", "text"), "content": F.explode(F.array(F.lit(False), F.lit(True)))})
    only = lambda name: F.when(F.col("content"), F.col(name)).alias(name)
    stream = order.sortWithinPartitions("id", "content", F.asc_nulls_first("turn"), "tie", "copy").select(
        "id", "content", "turn", only("role"), only("text"), only("fault"), "symbol")
    kind = rows.schema["id"].dataType.simpleString()
    return stream.mapInArrow(_repaired, f"id {kind}, turn long, {', '.join(f'{n} string' for n in _STEPS[1:])}").withColumnRenamed("id", conversation)


class _Report:
    """What is known of one conversation after some of its edits."""

    def __init__(self, id):
        self.id, self.faults, self.audit, self.digest = id, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], hashlib.sha256()
        self.first = self.latest = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.written = False

    def add(self, turn, fault, was, edit, role, text) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.initial is not None and self.initial + was[:1] not in _REGULAR_PAIRS:
                self.illegal += 1
            self.initial = was[:1]
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update((f"\n{role}:{text}" if self.written else f"{role}:{text}").encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return self.id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order."""
    report, schema = None, None
    for batch in chain(batches, [None]):
        done = []
        if batch is not None:
            schema = pa.schema([("id", batch.schema.field(0).type), *((n, pa.int64()) for n in _REPORT[:6]), *((n, pa.string()) for n in _REPORT[6:])])
            for id, *step in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or id != report.id:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(id)
                report.add(*step)
        elif report is not None:
            done.append(report.row())
        if done:
            yield _batch(done, schema)


def repair_reports(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

    ``gaps`` is how many turn numbers are missing; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault, and ``illegal`` neighbours out of order. ``audit`` joins
    the edits, ``cost`` is what they cost together, and the digest is that of the repaired
    turns as ``role:text`` lines. Odd input: see ``repair_turns``.
    """
    steps = repair_turns(turns, conversation, turn, role, text).withColumnRenamed(conversation, "id")
    kind = steps.schema["id"].dataType.simpleString()
    columns = ", ".join([f"{n} long" for n in _REPORT[:6]] + [f"{n} string" for n in _REPORT[6:]])
    return steps.mapInArrow(_reported, f"id {kind}, {columns}").withColumnRenamed("id", conversation)
