"""Compact files of token ids, in ascending order of documents.

A file is a row of independent coded blocks, then an Arrow table with the id and the number of
tokens of each document, and a trailer with that table's place and checksum. Documents are
range-partitioned by id, tokenized and written by one task per range, so that a file covers a
range of documents and the place of its first token follows from the sizes of the files before.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm import token_coder as coder
from churnwise.llm.files import located, new_shared_folder, one_task_each, unique_name
from churnwise.llm.subwords import piece_encoder, tokenizer_file
from churnwise.llm.tables import exact_id, materialised
from churnwise.sources.tables import read_table

END_ID = 2
_MAGIC = b"TOKENS01"
_TRAILER = struct.Struct("<QII8s")
_RESULT_TOKENS = 2_000_000


class TokenFileWriter:
    """Writes the ids of documents to an open binary stream."""

    def __init__(self, stream, vocabulary: int):
        self.stream, self.vocabulary = stream, vocabulary
        self.keys: list[int | None] = []
        self.sizes: list[int] = []
        self.parts: list[np.ndarray] = []
        self.waiting = self.tokens = 0
        self.stream.write(_MAGIC)
        self.bytes = len(_MAGIC)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.parts.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        if self.waiting >= coder.BLOCK_TOKENS:
            self._write(whole=True)

    def _write(self, whole: bool) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self.parts])
        end = len(ids) - len(ids) % coder.BLOCK_TOKENS if whole else len(ids)
        for first in range(0, end, coder.BLOCK_TOKENS):
            self._put(coder.encode_block(ids[first : min(end, first + coder.BLOCK_TOKENS)], self.vocabulary))
        self.parts, self.waiting = [ids[end:].copy()], len(ids) - end

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.bytes += len(data)

    def close(self) -> None:
        """Write what waits, the table of documents and the trailer."""
        self._write(whole=False)
        sink = pa.BufferOutputStream()
        table = pa.table({"id": pa.array(self.keys, pa.int64()), "tokens": pa.array(self.sizes, pa.int64())})
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        index, place = sink.getvalue().to_pybytes(), self.bytes
        self._put(index)
        self._put(_TRAILER.pack(place, len(index), zlib.crc32(index), _MAGIC))


def read_token_file(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """(key, ids) of each document of an open, seekable token file, a block at a time."""
    file.seek(file.size() - _TRAILER.size)
    place, size, checksum, magic = _TRAILER.unpack(file.read(_TRAILER.size))
    file.seek(place)
    index = file.read(size)
    if magic != _MAGIC or zlib.crc32(index) != checksum:
        raise ValueError("Not a whole file of token ids")
    table = pa.ipc.open_stream(index).read_all()
    file.seek(len(_MAGIC))
    ids = np.empty(0, np.uint32)
    for key, tokens in zip(table["id"].to_pylist(), table["tokens"].to_pylist()):
        parts, missing = [ids[:tokens]], tokens - len(ids)
        ids = ids[tokens:]
        while missing > 0:
            header = file.read(coder.HEADER.size)
            ids = coder.decode_block(header, file.read(coder.HEADER.unpack(header)[3]))
            parts.append(ids[:missing])
            ids, missing = ids[missing:], missing - len(ids)
        yield key, np.concatenate(parts)


def write_token_files(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write the ids of all documents, each ended by ``end_id``, to new files.

    Returns (path, place, documents, tokens) for each file, ``place`` being its rank among the
    files. Null and empty texts are just the end id; rows without an id come first. Repeated
    rows are written each for itself, and an empty table gives no files.
    """
    folder = new_shared_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = piece_encoder(tokenizer), None
        end = np.array([end_id], np.uint32)
        path = unique_name(folder, ".tokens")
        system, local = located(path)
        for batch in batches:
            if writer is None and len(batch):
                writer = TokenFileWriter(system.open_output_stream(local, compression=None), encoder.vocabulary)
            keys = [None if pd.isna(key) else int(key) for key in batch["id"]]
            for key, ids in zip(keys, encoder.encode(batch["text"].tolist())):
                writer.add(key, np.concatenate([ids, end]))
        if writer:
            writer.close()
            writer.stream.close()
            yield pd.DataFrame({
                "path": [path], "place": [TaskContext.get().partitionId()],
                "documents": [len(writer.keys)], "tokens": [writer.tokens]})

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("id", exact_id("id"))
    return materialised(
        ordered.mapInPandas(write, "path string, place long, documents long, tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids) for each document of the listed files.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    # One row per file, so a running sum over all of them is small.
    before = F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", "place", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["before"].tolist()):
                system, local = located(path)
                rows, tokens = [], 0
                with system.open_input_file(local) as file:
                    for key, ids in read_token_file(file):
                        rows.append((key, start, len(ids), ids.astype("<u4").tobytes()))
                        start, tokens = start + len(ids), tokens + len(ids)
                        if tokens >= _RESULT_TOKENS:
                            yield _table(rows)
                            rows, tokens = [], 0
                if rows:
                    yield _table(rows)

    return one_task_each(placed, "place").mapInPandas(read, "id long, start long, n_tokens long, ids binary")


def _table(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids"])
    return table.assign(id=pd.array([row[0] for row in rows], "Int64"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all ``documents``, read back: place, size and checksum of each document."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
