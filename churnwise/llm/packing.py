"""Packing of examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of tokens that bear loss. Each
example is a vector of what it needs of the three, and an open sequence takes the example
whose needs point most towards the room that it has left (the largest dot product of the two,
each in units of its limit) until none fits. Then the best example is cut to fill the rest.

Documents are tokenized and packed in the task that reads them: nothing is shuffled, and a
task holds one pool of waiting examples of bounded size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.subwords import piece_encoder, tokenizer_file
from churnwise.llm.tables import exact_id
from churnwise.sources.tables import read_table

END_ID = 1
#: Tokens that wait for a place before sequences are filled, and that a result batch holds.
_POOL_TOKENS = 400_000
_RESULT_TOKENS = 2_000_000
PIECES = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Room of one sequence, and the shortest piece that cutting may leave."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    min_piece: int = 16


class Packer:
    """Places examples of one task; ``take`` and ``finish`` yield pieces with their places."""

    def __init__(self, limits: SequenceLimits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.waiting: list[tuple] = []  # (example, start, ids, tokens without loss before the rest)
        self.tokens = 0

    def take(self, example, ids: np.ndarray, prompt: int = 0) -> Iterator[tuple]:
        """Add an example whose first ``prompt`` tokens bear no loss."""
        start = 0
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while len(ids) - start >= whole:  # fills a sequence by itself
            cut = self._longest(len(ids) - start, max(0, prompt - start), self.room)
            yield self._piece(example, start, ids[start : start + cut], max(0, prompt - start), 0)
            self.sequence += 1
            start += cut
        if start < len(ids):
            self.waiting.append((example, start, ids[start:].copy(), max(0, prompt - start)))
            self.tokens += len(ids) - start
        if self.tokens >= _POOL_TOKENS:
            yield from self._fill(_POOL_TOKENS // 4)

    def finish(self) -> Iterator[tuple]:
        yield from self._fill(0)

    def _longest(self, tokens: int, prompt: int, room: np.ndarray) -> int:
        return int(min(tokens, room[0], prompt + room[2]))

    def _piece(self, example, start: int, ids: np.ndarray, prompt: int, offset: int) -> tuple:
        return example, start, len(ids), max(0, len(ids) - prompt), self.sequence, offset, ids

    def _fill(self, leave: int) -> Iterator[tuple]:
        """Fill sequences until at most ``leave`` tokens wait.

        Examples of equal needs wait together, so a choice looks at different needs only.
        """
        groups: dict[tuple, deque] = {}
        for waiting in self.waiting:
            groups.setdefault(self._needs(waiting), deque()).append(waiting)
        needs = np.array(list(groups), np.float64).reshape(-1, 3)
        places, queues = {need: k for k, need in enumerate(groups)}, list(groups.values())
        here = np.ones(len(queues), bool)
        while self.tokens > leave:
            room, offset = self.room.copy(), 0
            while room.min() >= 1 and here.any():
                score = needs @ (room / self.room**2)
                score[~here] = -1
                fits = (needs <= room).all(axis=1)
                best = int(np.argmax(np.where(fits, score, -1)))
                if not (fits[best] and here[best]):
                    best = int(np.argmax(score))
                example, start, ids, prompt = queues[best][0]
                cut = self._longest(len(ids), prompt, room)
                if cut < len(ids):
                    cut = min(cut, len(ids) - self.limits.min_piece)
                    if cut < self.limits.min_piece:
                        break
                yield self._piece(example, start, ids[:cut], prompt, offset)
                offset += cut
                room -= (cut, 1, max(0, cut - prompt))
                self.tokens -= cut
                queues[best].popleft()
                here[best] = bool(queues[best])
                if cut < len(ids):
                    rest = (example, start + cut, ids[cut:], max(0, prompt - cut))
                    place = places.setdefault(self._needs(rest), len(queues))
                    if place == len(queues):
                        queues.append(deque())
                        needs, here = np.vstack([needs, self._needs(rest)]), np.append(here, True)
                    queues[place].append(rest)
                    here[place] = True
            self.sequence += 1
        self.waiting = [waiting for queue in queues for waiting in queue]

    @staticmethod
    def _needs(waiting: tuple) -> tuple[int, int, int]:
        _, _, ids, prompt = waiting
        return len(ids), 1, max(0, len(ids) - prompt)


def pack_documents(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", prompt: str | None = None,
    end_id: int = END_ID, limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Pieces of documents with their places in sequences, and their ids as little-endian 32-bit integers.

    ``prompt`` may name a column of text that goes before ``text`` and bears no loss. Null or
    empty texts are just the end id. Sequence ids are unique but not consecutive; they follow
    from the partition, so that a task that runs again gives the same ones. Repeated rows are
    packed each for itself; an empty table gives an empty result.
    """
    columns = [exact_id(id).alias("id"), F.col(text).alias("text")]
    columns += [F.col(prompt).alias("prompt")] if prompt else []

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        rows, tokens = [], 0

        def table() -> pd.DataFrame:
            examples = [r[0] for r in rows]
            return pd.DataFrame({
                "doc_id": pd.array([e[0] for e in examples], "Int64"), "start": [r[1] for r in rows],
                "length": [r[2] for r in rows], "loss_tokens": [r[3] for r in rows],
                "doc_tokens": [e[1] for e in examples], "sequence_id": [r[4] for r in rows],
                "offset": [r[5] for r in rows], "ids": [r[6].astype("<u4").tobytes() for r in rows]})

        def pieces() -> Iterator[tuple]:
            end = np.array([end_id], np.uint32)
            for batch in batches:
                before = encoder.encode(batch["prompt"].tolist()) if prompt else repeat(end[:0])
                keys = [None if pd.isna(k) else int(k) for k in batch["id"]]
                for key, first, rest in zip(keys, before, encoder.encode(batch["text"].tolist())):
                    ids = np.concatenate([first, rest, end])
                    yield from packer.take((key, len(ids)), ids, len(first))
            yield from packer.finish()

        for piece in pieces():
            rows.append(piece)
            tokens += piece[2]
            if tokens >= _RESULT_TOKENS:
                yield table()
                rows, tokens = [], 0
        if rows:
            yield table()

    return docs.select(*columns).mapInPandas(packed, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
