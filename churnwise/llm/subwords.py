"""Fast token ids of whole texts by a ``tokenizers`` file of the byte-level BPE kind."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import compress, islice

import numpy as np

#: White space and the run of other characters after it. No token of a byte-level BPE spans
#: from a character that isn't white space into white space, so each such piece of a text
#: has the same ids wherever it stands.
_PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
#: Pieces that an encoder remembers; half of them, the most used, survive a clean-up.
_KNOWN_PIECES = 600_000
_SLICE_CHARS = 2_000_000
_BLANKS = " \t\n\r"
#: White space of other kinds with more white space after it.
_RARE_BLANK = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t\n\r]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Piece of text to its number, in order of first sight."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class PieceCache:
    """Ids of texts put together from those of their pieces, each distinct piece spelt once.

    A subclass says how texts are cut (``_cut``) and how new pieces are spelt (``_spell``).
    """

    def __init__(self):
        self._numbers = _Pieces()
        self._ids = np.empty(0, np.uint32)
        self._starts, self._lengths, self._uses = (np.empty(0, np.int64) for _ in range(3))

    def _cut(self, text: str) -> list[str]:
        raise NotImplementedError

    def _spell(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of new pieces in any order, and where each piece's start and how many they are."""
        raise NotImplementedError

    def _whole_text(self, text: str, pieces: np.ndarray) -> np.ndarray | None:
        """Ids of a text that can't be put together from its pieces, else None."""
        return None

    def _forget_rare(self) -> None:
        keep = np.sort(np.argsort(-self._uses, kind="stable")[: _KNOWN_PIECES // 2])
        pieces = list(self._numbers)
        self._numbers = _Pieces((pieces[k], n) for n, k in enumerate(keep.tolist()))
        self._ids = self._gathered(keep)
        self._lengths, self._uses = self._lengths[keep], self._uses[keep] // 2
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _learn(self) -> None:
        new = list(islice(reversed(self._numbers), len(self._numbers) - len(self._lengths)))[::-1]
        if new:
            ids, starts, lengths = self._spell(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + starts])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
            self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])

    def _gathered(self, pieces: np.ndarray) -> np.ndarray:
        lengths = self._lengths[pieces]
        at = np.repeat(self._starts[pieces] - np.cumsum(lengths) + lengths, lengths)
        at += np.arange(len(at))
        return self._ids[at]

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in turn, as unsigned 32-bit integers; null is the empty text."""
        first = 0
        while first < len(texts):
            last, chars = first, 0
            while last < len(texts) and (last == first or chars < _SLICE_CHARS):
                chars += len(texts[last] or "")
                last += 1
            yield from self._slice([t or "" for t in texts[first:last]])
            first = last

    def _slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self._numbers) > _KNOWN_PIECES:
            self._forget_rare()
        numbers = [np.fromiter(map(self._numbers.__getitem__, self._cut(text)), np.int64) for text in texts]
        self._learn()
        self._uses += np.bincount(np.concatenate(numbers), minlength=len(self._uses))
        for text, pieces in zip(texts, numbers):
            whole = self._whole_text(text, pieces)
            yield self._gathered(pieces) if whole is None else whole


class PieceEncoder(PieceCache):
    """Encodes texts as a byte-level BPE tokenizer file does.

    New pieces are joined and encoded together; as each token stands for a known number of
    bytes, the ids can be dealt back to them. A piece that ends in rare white space (a no-break
    space, say) could merge with the white space after it; texts with such a piece are encoded
    whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # In a byte-level vocabulary every character of a token stands for one byte.
        sizes = {i: len(token) for token, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}
        self._bytes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)
        self.vocabulary = len(self._bytes)

    def _encoded(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str]:
        return _PIECE.findall(text)

    def _spell(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A piece without white space before a word or after it would merge with its neighbours.
        joins = np.fromiter((p[0] in _BLANKS and not p[-1].isspace() for p in pieces), bool, len(pieces))
        together = list(compress(pieces, joins))
        joined = self._encoded(["".join(together)])[0]
        sizes = np.fromiter((len(p.encode()) for p in together), np.int64, len(together))
        ends = np.searchsorted(np.cumsum(self._bytes[joined]), np.cumsum(sizes)) + 1
        alone = self._encoded(list(compress(pieces, ~joins)))
        lengths, starts = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        lengths[joins] = np.diff(ends, prepend=0)
        lengths[~joins] = np.fromiter(map(len, alone), np.int64, len(alone))
        starts[joins] = ends - lengths[joins]
        starts[~joins] = len(joined) + np.cumsum(lengths[~joins]) - lengths[~joins]
        return np.concatenate([joined, *alone]), starts, lengths

    def _whole_text(self, text: str, pieces: np.ndarray) -> np.ndarray | None:
        return self._encoded([text])[0] if _RARE_BLANK.search(text) else None


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process, which later tasks of the process use again."""
    return PieceEncoder(path)
