"""Adaptive arithmetic coding of blocks of token ids by mixed contexts.

Three models predict each id: how often ids have occurred (order 0), and the ids that lately
followed the one before it (order 1) and the two before it (order 2). Their probabilities are
mixed into one distribution, with weights learned for each level of success that the two
contexts have had, and the id is coded by its range in that mixture. The block is cut into
lanes that are coded in step by one model, so that each step is a few array operations; the
decoder repeats the same steps. All of it is integer arithmetic, alike on every machine.

Blocks share nothing: each starts with an empty model and carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_TOKENS = 1 << 20
_LANES, _LEAST_STEPS = 4096, 128
#: Ids in the block, lanes, size of the vocabulary, bytes that follow, checksum of the ids.
HEADER = struct.Struct("<5I")
#: Order-0 frequencies add up to 2 ** _ID_BITS, the weights of the orders to 2 ** _WEIGHT_BITS.
_ID_BITS, _WEIGHT_BITS = 20, 10
_BITS = _ID_BITS + _WEIGHT_BITS
#: Followers remembered by a context of order 1 and of order 2, as powers of two.
_MEMORY_BITS = (4, 3)
_PAIRS = 1 << 16
#: Level 0 is a context never seen; the others count its recent successes.
_LEVELS = 6
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)
#: The level that follows each, first for a context that was wrong, then for one that was right.
_NEXT_LEVELS = np.clip([np.arange(_LEVELS) - 1, np.arange(_LEVELS) + 1], 1, _LEVELS - 1).astype(np.uint8).reshape(-1)


class _Context:
    """For each context, the ids that lately followed it; each stands for an equal probability."""

    def __init__(self, contexts: int, memory_bits: int, kind: type):
        self.size, self.part = 1 << memory_bits, np.int32(_ID_BITS - memory_bits)
        self.followers = np.zeros((contexts, self.size), kind)
        self.levels = np.zeros(contexts, np.uint8)

    def look(self, at: np.ndarray, held: np.ndarray) -> None:
        """Copy what followed these contexts to ``held``, a row for each place in memory."""
        self.at, self.level = at, self.levels.take(at, mode="clip")
        held[:] = self.followers.take(at, axis=0, mode="clip").T

    def weigh(self, weight: np.ndarray) -> None:
        """Take the weight of this order, for each lane."""
        self.each = weight << self.part

    def mass(self, chosen: np.ndarray) -> np.ndarray:
        """The weighted frequency of the chosen followers, of 2 ** _BITS."""
        return self.each * np.add.reduce(chosen, axis=0, dtype=np.uint8).astype(np.int32)

    def learn(self, ids: np.ndarray, right: np.ndarray, slots: np.ndarray) -> None:
        new = np.flatnonzero(self.level == 0)
        if len(new):
            self.followers[self.at[new]] = ids[new, None]
        self.followers.reshape(-1)[self.at * self.size + (slots & (self.size - 1))] = ids
        self.levels[self.at] = _NEXT_LEVELS.take(right * np.uint8(_LEVELS) + self.level, mode="clip")


class _Model:
    """The mixture of the three orders, learned step by step from all lanes at once.

    Frequencies stay below 2 ** 31, and ids are compared in the smallest type that holds them.
    """

    def __init__(self, vocabulary: int, rows: np.ndarray):
        self.vocabulary, self.rows, self.lanes = vocabulary, rows, np.arange(rows.shape[1])
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.int32
        self.one, self.two = _Context(vocabulary, _MEMORY_BITS[0], self.kind), _Context(_PAIRS, _MEMORY_BITS[1], self.kind)
        # What followed the contexts of this step, first of order 1, and room to compare it.
        self.held = np.empty((self.one.size + self.two.size, len(self.lanes)), self.kind)
        self.chosen = np.empty(self.held.shape, bool)
        self.counts = np.zeros(vocabulary, np.int64)
        self.credit = np.ones((3, _LEVELS**2), np.int64)
        self.bits = (vocabulary - 1).bit_length()
        # Numbers that are no ids lie above all of them.
        self.begin = np.full(1 << self.bits, 1 << _ID_BITS, np.int32)
        self.step = self.counted = 0
        self._refresh()

    def _refresh(self) -> None:
        """Turn counts into frequencies, and credit into weights, of fixed sums and none zero."""
        self.counts += np.bincount(self.rows[self.counted : self.step].reshape(-1), minlength=self.vocabulary)
        self.counted = self.step
        spare = (1 << _ID_BITS) - self.vocabulary
        often = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        often[0] += (1 << _ID_BITS) - often.sum()
        self.often = often.astype(np.int32)
        self.begin[: self.vocabulary] = np.cumsum(often) - often
        weights = 1 + self.credit * ((1 << _WEIGHT_BITS) - 3) // self.credit.sum(axis=0)
        weights[0] += (1 << _WEIGHT_BITS) - weights.sum(axis=0)
        self.weights = weights.astype(np.int32)

    def look(self, last: np.ndarray, before: np.ndarray) -> None:
        """Read what the contexts of this step predict, and how far to trust each order."""
        self.one.look(last, self.held[: self.one.size])
        self.two.look((before * 0x9E3B1 + last * 0x85EB5) & (_PAIRS - 1), self.held[self.one.size :])
        self.level = (self.one.level * np.uint8(_LEVELS) + self.two.level).astype(np.intp)
        self.weight, one, two = (weights.take(self.level, mode="clip") for weights in self.weights)
        self.one.weigh(one)
        self.two.weigh(two)

    def _masses(self, compare: np.ufunc, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For both contexts, the weighted frequency of the followers that compare so with the ids."""
        chosen = compare(self.held, ids, out=self.chosen).view(np.uint8)
        return self.one.mass(chosen[: self.one.size]), self.two.mass(chosen[self.one.size :])

    def below(self, ids: np.ndarray) -> np.ndarray:
        """Where the ids' ranges begin in the mixture, of 2 ** _BITS."""
        one, two = self._masses(np.less, ids.astype(self.kind))
        one += two
        one += self.weight * self.begin.take(ids, mode="clip")
        return one

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose ranges hold the values, by bisection."""
        ids = np.zeros(len(values), np.int64)
        for bit in reversed(range(self.bits)):
            ids += (self.below(ids + (1 << bit)) <= values).astype(np.int64) << bit
        return ids

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Take in the ids of this step, the next of ``rows``; returns the sizes of their ranges."""
        small = ids.astype(self.kind)
        parts = self.weight * self.often.take(ids), *self._masses(np.equal, small)
        size = parts[0] + parts[1] + parts[2]
        scale = float(1 << _WEIGHT_BITS)
        for order, part in enumerate(parts):  # quotients of such small numbers round down exactly
            earned = np.bincount(self.level, np.floor(part * scale / size), _LEVELS**2)
            self.credit[order] += earned.astype(np.int64)
        self.one.learn(small, parts[1] > 0, self.lanes + self.step)
        self.two.learn(small, parts[2] > 0, self.lanes + self.step)
        self.step += 1
        if self.step % 16 == 0 or self.step & (self.step - 1) == 0:
            self._refresh()
        return size


def _lanes_of(tokens: int) -> tuple[int, int]:
    lanes = max(1, min(_LANES, tokens // _LEAST_STEPS))
    return lanes, -(-tokens // lanes)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block with its header; ids must be below ``vocabulary``, which is at most a million."""
    lanes, steps = _lanes_of(len(ids))
    rows = np.zeros(lanes * steps, np.int64)
    rows[: len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    everyone = np.arange(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, at = np.zeros((steps + 2, lanes), np.uint64), np.zeros(lanes, np.int64)

    model = _Model(vocabulary, rows)
    last = before = np.zeros(lanes, np.int64)
    for now in rows:
        model.look(last, before)
        unit, old = span >> np.uint64(_BITS), low
        low = old + model.below(now).astype(np.uint64) * unit
        span = model.learn(now).astype(np.uint64) * unit
        over = np.flatnonzero(low < old)  # a carry into the last word, settled at the end
        words[at[over] - 1, over] += np.uint64(1)
        short = np.flatnonzero(span <= _LOW_WORD)
        words[at[short], short] = low[short] >> _WORD
        at[short] += 1
        low[short] <<= _WORD
        span[short] <<= _WORD
        last, before = now, last
    for word in (low >> _WORD, low & _LOW_WORD):
        words[at, everyone] = word
        at += 1
    for k in range(int(at.max()) - 1, 0, -1):
        words[k - 1] += words[k] >> _WORD
    words &= _LOW_WORD
    used = np.arange(len(words)) < at[:, None]
    body = at.astype("<u4").tobytes() + words.T[used].astype("<u4").tobytes()
    return HEADER.pack(len(ids), lanes, vocabulary, len(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def decode_block(header: bytes, body: bytes) -> np.ndarray:
    """The ids of one block; a wrong checksum raises ValueError."""
    tokens, lanes, vocabulary, _, checksum = HEADER.unpack(header)
    steps = -(-tokens // lanes)
    counts = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.zeros((lanes, int(counts.max()) + 2), np.uint64)
    words[np.arange(words.shape[1]) < counts[:, None]] = np.frombuffer(body, "<u4", offset=4 * lanes)
    words = np.ascontiguousarray(words.T)
    code, span, at = (words[0] << _WORD) | words[1], np.full(lanes, 2**64 - 1, np.uint64), np.full(lanes, 2)
    rows = np.empty((steps, lanes), np.int64)
    model = _Model(vocabulary, rows)
    last = before = np.zeros(lanes, np.int64)
    for row in rows:
        model.look(last, before)
        unit = span >> np.uint64(_BITS)
        row[:] = model.find(np.minimum(code // unit, np.uint64((1 << _BITS) - 1)).astype(np.int32))
        code = code - model.below(row).astype(np.uint64) * unit
        span = model.learn(row).astype(np.uint64) * unit
        short = np.flatnonzero(span <= _LOW_WORD)
        code[short] = (code[short] << _WORD) | words[at[short], short]
        at[short] += 1
        span[short] <<= _WORD
        last, before = row, last
    ids = rows.T.reshape(-1)[:tokens].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("A block of token ids doesn't match its checksum")
    return ids
