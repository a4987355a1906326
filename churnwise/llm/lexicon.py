"""A lexicon of words with ids as a minimal automaton that processes map into memory.

Words that end alike share the states of their endings. Each arc also says how many words of
the lexicon come before those it leads to, so that the sum along a word's path is the word's
rank, and the rank leads to its ids. The whole file is a few arrays, read in place.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping, Sequence

import numpy as np

_FIELDS = (("arcs", np.int64), ("targets", np.int64), ("before", np.int64), ("final", np.int64), ("starts", np.int64), ("ids", np.int64))


class _Builder:
    """Adds words in order and shares every state whose future equals an earlier one's."""

    def __init__(self):
        self.states: list[tuple[bool, tuple]] = []  # (final, ((byte, state), ...)), children first
        self.known: dict[tuple, int] = {}
        self.path: list[list] = [[False, []]]  # open states of the last word: [final, arcs]
        self.word = b""

    def _close(self, depth: int) -> None:
        while len(self.path) > depth + 1:
            final, arcs = self.path.pop()
            key = (final, tuple(arcs))
            if key not in self.known:
                self.known[key] = len(self.states)
                self.states.append(key)
            self.path[-1][1].append((self.word[len(self.path) - 1], self.known[key]))

    def add(self, word: bytes) -> None:
        shared = next((i for i, (a, b) in enumerate(zip(word, self.word)) if a != b), min(len(word), len(self.word)))
        self._close(shared)
        self.path += [[False, []] for _ in word[shared:]]
        self.path[-1][0] = True
        self.word = word

    def finish(self) -> list[tuple[bool, tuple]]:
        self._close(0)
        self.states.append((self.path[0][0], tuple(self.path[0][1])))
        return self.states


def compile_lexicon(words: Mapping[bytes, Sequence[int]]) -> bytes:
    """The file of a lexicon that gives each word its ids."""
    builder, order = _Builder(), sorted(words)
    for word in order:
        builder.add(word)
    states = builder.finish()
    sizes: list[int] = []
    arcs, targets, before = [], [], []
    for number, (final, out) in enumerate(states):
        passed = int(final)
        for byte, target in out:
            arcs.append(number * 256 + byte)
            targets.append(target)
            before.append(passed)
            passed += sizes[target]
        sizes.append(passed)
    ids = [words[word] for word in order]
    arrays = (arcs, targets, before, [final for final, _ in states], np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x])
    data = [np.asarray(a, kind) for a, (_, kind) in zip(arrays, _FIELDS)]
    return np.array([len(a) for a in data], np.int64).tobytes() + b"".join(a.tobytes() for a in data)


class Lexicon:
    """Looks words up in a compiled lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = np.frombuffer(data, np.int64, len(_FIELDS))
        place = sizes.nbytes
        for (name, kind), size in zip(_FIELDS, sizes.tolist()):
            setattr(self, name, np.frombuffer(data, kind, size, place))
            place += size * np.dtype(kind).itemsize

    def ranks(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's rank in the lexicon, -1 for words that it lacks."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, rank = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        going = np.arange(len(words)) if len(self.arcs) else np.empty(0, np.int64)
        if not len(self.arcs):
            rank[:] = -1
        for k in range(int(lengths.max(initial=0))):
            going = going[lengths[going] > k]
            arc = state[going] * 256 + letters[starts[going] + k]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            found = self.arcs[at] == arc
            rank[going[~found]] = -1
            going, at = going[found], at[found]
            rank[going] += self.before[at]
            state[going] = self.targets[at]
        return np.where((rank >= 0) & (self.final[state] == 1), rank, -1)
