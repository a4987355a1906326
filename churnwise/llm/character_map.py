"""Normalisation by the compiled character map of a SentencePiece model, with source offsets."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

#: Stands for a space inside pieces.
SPACE_MARK = "▁"


def compiled_replacements(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled map: a double-array trie of keys, then the texts they become.

    The blob starts with the trie's size in bytes. In a trie unit, bits 0-7 and 31 hold the
    label, bit 8 says that a key ends here, and the bits from 9 on the way to the children.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, offset=4).astype(np.int64)
    texts = compiled[4 + size :]
    labels, ends = units & 0x800000FF, (units >> 8) & 1
    children = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
    letters = np.arange(1, 256)
    found, open_nodes = {}, [(0, b"")]
    while open_nodes:
        node, key = open_nodes.pop()
        if ends[node]:
            at = int(units[children[node]] & 0x7FFFFFFF)
            found[key.decode()] = texts[at : texts.index(b"\0", at)].decode()
        places = children[node] ^ letters
        places = places[places < len(units)]
        for letter in letters[: len(places)][labels[places] == letters[: len(places)]].tolist():
            open_nodes.append((int(children[node]) ^ letter, key + bytes([letter])))
    return found


@dataclass(frozen=True)
class Normalised:
    """A text as the model reads it, with plain spaces, and where its bytes come from.

    ``source`` holds for every byte and for the end the byte offset in the original text; it is
    None where the text only got the leading space that the model puts before every text.
    """

    text: str
    source: np.ndarray | None

    def offsets(self, bounds: np.ndarray) -> np.ndarray:
        """Original byte offsets of byte positions in the normalised text."""
        return np.maximum(bounds - 1, 0) if self.source is None else self.source[bounds]


class CharacterMap:
    """Replaces, from left to right, the longest key of the map that starts at each place."""

    def __init__(self, compiled: bytes, leading_space: bool, single_spaces: bool):
        self._replaced = compiled_replacements(compiled)
        self._longest = max(map(len, self._replaced), default=0)
        self._leading, self._single = leading_space, single_spaces
        first = {key[0] for key in self._replaced} | {SPACE_MARK}
        self._touched = re.compile("[" + "".join(map(re.escape, sorted(first))) + "]")

    def _parts(self, text: str):
        """(replacement, number of original bytes) for each stretch of the text."""
        at = 0
        while at < len(text):
            for size in range(min(self._longest, len(text) - at), 0, -1):
                if (new := self._replaced.get(text[at : at + size])) is not None:
                    break
            else:
                size, new = 1, text[at]
            yield new.replace(SPACE_MARK, " "), len(text[at : at + size].encode())
            at += size

    def normalise(self, text: str) -> Normalised:
        """The normalised text; texts that no key touches are only given their leading space."""
        if self._leading and text and not self._single and not self._touched.search(text):
            return Normalised(" " + text, None)
        out, source, at, after_space = bytearray(), [], 0, self._single
        for new, size in self._parts(text):
            if after_space:
                new = new.lstrip(" ")
            if new:
                if self._leading and not out:
                    out += b" "
                    source.append(at)
                piece = new.encode()
                out += piece
                source += [at] * len(piece)
                after_space = self._single and new.endswith(" ")
            at += size
        kept = len(out.rstrip(b" ")) if self._single else len(out)
        return Normalised(out[:kept].decode(), np.array([*source, at][: kept + 1], np.int64))
