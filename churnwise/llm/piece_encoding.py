"""Encoding and decoding by a SentencePiece model, with the place of every piece in the text.

A text is first normalised by the model's compiled character map, which records where each byte
comes from. Pieces are then looked up word by word, as none spans from a word into the space
after it, and their bounds are carried back to byte offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.character_map import SPACE_MARK, CharacterMap
from churnwise.llm.subwords import PieceCache, tokenizer_file
from churnwise.sources.tables import read_table

#: Characters of text whose ids a task holds at a time; a longer text is held alone.
_RESULT_CHARS = 4_000_000
_WORD = re.compile(r" *[^ \n]+| +|\n+")
_SCHEMA = "ids array<int>, starts array<int>, decoded string"


class PieceModel(PieceCache):
    """Ids, offsets and decoded texts by a model file of the BPE kind with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models with byte fallback and spaces before words are supported")
        if any(piece.type == kinds.USER_DEFINED for piece in model.pieces):
            raise ValueError(f"{path}: models with user-defined pieces are not supported")
        self.characters = CharacterMap(rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces)
        self._strips = rules.add_dummy_prefix or rules.remove_extra_whitespaces
        self._bytes = [self._content(piece, kinds) for piece in model.pieces]
        self._sizes = np.array([len(b) for b in self._bytes], np.int64)
        self.end_id = model.trainer_spec.eos_id
        # Words can be spelt one by one if no piece goes on after a word's end.
        self._by_word = not any(re.search(rb"[^ ] |\n.|.\n", b, re.DOTALL) for b in self._bytes)
        # The texts that the library gets are normalised already.
        rules.Clear()
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self._library = SentencePieceProcessor(model_proto=model.SerializeToString())

    @staticmethod
    def _content(piece, kinds) -> bytes:
        """The bytes that a piece stands for; control pieces stand for none."""
        if piece.type == kinds.BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        return b"" if piece.type in (kinds.CONTROL, kinds.UNKNOWN) else piece.piece.replace(SPACE_MARK, " ").encode()

    def _cut(self, text: str) -> list[str]:
        return _WORD.findall(text) if self._by_word else [text]

    def _spell(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self._library.encode(pieces, num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for word in found for i in word), np.uint32, int(lengths.sum()))
        return ids, np.cumsum(lengths) - lengths, lengths

    def place(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text and the byte offset where each id's part of the text starts.

        An id's part ends where the next one starts. The end id comes last, at the text's end.
        """
        read = [self.characters.normalise(text or "") for text in texts]
        for text, ids in zip(read, self.encode([r.text for r in read])):
            bounds = np.concatenate([[0], np.cumsum(self._sizes[ids])])
            yield np.append(ids, np.uint32(self.end_id)), text.offsets(bounds)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that the model puts before every text."""
        text = b"".join(map(self._bytes.__getitem__, ids))
        return (text[1:] if self._strips and text[:1] == b" " else text).decode(errors="replace")


@cache
def piece_model(path: str) -> PieceModel:
    """The model of this Python process, which later tasks of the process use again."""
    return PieceModel(path)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of bounded size, each with the place of its first one."""
    sizes = np.cumsum([0, *pc.fill_null(pc.utf8_length(texts), 0).to_pylist()])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + _RESULT_CHARS, "right")) - 1)
        yield first, texts[first:last].to_pylist()
        first = last


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).astype(np.int32)))


def encode_texts(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids, starts, decoded) for every document.

    ``ids`` are those of the model file, an end id last. ``starts`` holds the byte offset in the
    UTF-8 text where each id's part starts; it ends where the next one starts. A character
    that the model spells byte by byte is divided likewise. ``decoded`` is the text of the ids.

    Null and empty texts have the end id only. Repeated rows are encoded each for itself, null
    ids stay null, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for first, texts in _slices(batch.column("text")):
                ids, starts = zip(*pieces.place(texts))
                decoded = pa.array([pieces.decode(i.tolist()) for i in ids], pa.string())
                keys = batch.column("id").slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([keys, _lists(ids), _lists(starts), decoded], ["id", "ids", "starts", "decoded"])

    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, {_SCHEMA}").withColumnRenamed("id", id)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the ids of all ``documents``, and the digest of what they decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
