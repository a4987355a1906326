"""Web archives: writing, normalising to one gzip member per record, and reading by offset.

Crawls often come as one gzip stream per file, which can only be read from the start. The
normaliser inflates such a file once and rewrites each record as a member of its own, next to
an index of offsets, so that any record can be read alone. On the way, records whose payload
another record has too become short revisit records that refer to it.

Tasks write whole files to shared storage. What is shuffled is one narrow row per record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.files import located, new_shared_folder, one_task_each, unique_name
from churnwise.llm.tables import exact_id, materialised
from churnwise.sources.tables import read_table

#: Bytes of records after which a new archive is begun, and rows of a result batch.
ARCHIVE_BYTES = 64 << 20
_RESULT_ROWS = 2_000
#: Payloads of fewer bytes are kept with each record.
MIN_SHARED_BYTES = 0
_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    """A WARC record: its named fields and its block."""

    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in self.fields.items()), f"Content-Length: {len(self.block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + self.block + b"\r\n\r\n"

    @property
    def key(self) -> int | None:
        return _key(self.fields["WARC-Record-ID"])


def _key(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def read_records(stream) -> Iterator[Record]:
    """The records of an inflated stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        size = int(fields.pop("Content-Length"))
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("The archive ends within a record")
        yield Record(fields, block)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(key: int | None, url: str | None, html: str | None, date: str) -> Record:
    """The response record of a page."""
    payload = (html or "").encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{_ID}{'' if key is None else key}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = url.strip().replace("\r", "%0D").replace("\n", "%0A")
    fields |= {"WARC-Payload-Digest": "sha1:" + payload_digest(payload), "Content-Type": "application/http; msgtype=response"}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return Record(fields, head.encode() + payload)


def as_revisit(record: Record, refers_to: int) -> Record:
    """The record without its payload, which the one that it refers to has."""
    fields = record.fields | {
        "WARC-Type": "revisit", "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    return Record(fields, record.block[: record.block.index(b"\r\n\r\n") + 4])


def write_archives(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write pages to archives of one gzip stream each; returns (archive, id, bytes, digest) per record.

    Null html is an empty payload, and a null url gives a record without a target. Every row has
    a record of its own, repeated ones too; an empty table gives no archives.
    """
    folder = new_shared_folder(pages.sparkSession, "crawl-archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, raw, rows, size = None, None, [], 0
        for batch in batches:
            for key, target, text in zip(batch["id"], batch["url"], batch["html"]):
                if out is None:
                    path = unique_name(folder, ".warc.gz")
                    system, local = located(path)
                    raw = system.open_output_stream(local, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6)
                record = page_record(None if pd.isna(key) else int(key), target, text, date)
                out.write(record.to_bytes())
                rows.append((path, record.key, len((text or "").encode()), record.fields["WARC-Payload-Digest"]))
                size += len(record.block)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    raw.close()
                    yield _records(rows)
                    out, rows, size = None, [], 0
        if out:
            out.close()
            raw.close()
            yield _records(rows)

    rows = pages.select(exact_id(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return materialised(rows.mapInPandas(write, "archive string, id long, bytes long, digest string"), "archived-pages")


def _records(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["archive", "id", "bytes", "digest"])
    return table.assign(id=pd.array([row[1] for row in rows], "Int64"))


def shared_payloads(records: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(archive, id, digest, refers_to) per record; of equal payloads the largest id's record keeps it.

    Rows that repeat both the id and the payload keep it each. An id may have several payloads.
    """
    keepers = records.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n"))
    return records.join(keepers.where("n > 1").drop("n"), "digest", "left").select(
        "archive", "id", "digest", F.when((F.col("bytes") >= min_bytes) & (F.col("id") != F.col("keeper")), F.col("keeper")).alias("refers_to"))


def normalise_archives(decisions: DataFrame) -> DataFrame:
    """Rewrite archives with a gzip member per record and an index of offsets beside each.

    ``decisions`` has (archive, id, digest, refers_to) for the records of all archives. Returns the
    (archive, records) written; the index is the archive's name with ``.idx`` and has a line of
    offset, length, type and record id for each record.
    """
    folder = new_shared_folder(decisions.sparkSession, "archives")

    def rewrite(rows: pd.DataFrame) -> pd.DataFrame:
        repeats = rows.dropna(subset=["refers_to"])
        keepers = {(None if pd.isna(i) else int(i), digest): int(k) for i, digest, k in zip(repeats["id"], repeats["digest"], repeats["refers_to"])}
        path = unique_name(folder, ".warc.gz")
        system, source = located(rows["archive"].iloc[0])
        _, target = located(path)
        lines, offset = [], 0
        with (
            system.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream,
            system.open_output_stream(target, compression=None) as out,
        ):
            for record in read_records(stream):
                keeper = keepers.get((record.key, record.fields["WARC-Payload-Digest"]))
                if keeper is not None:
                    record = as_revisit(record, keeper)
                member = gzip.compress(record.to_bytes(), 6, mtime=0)
                out.write(member)
                lines.append(f"{offset}\t{len(member)}\t{record.fields['WARC-Type']}\t{record.fields['WARC-Record-ID']}\n")
                offset += len(member)
        with system.open_output_stream(target + ".idx", compression=None) as index:
            index.write("".join(lines).encode())
        return pd.DataFrame({"archive": [path], "records": [len(lines)]})

    # Rows of decisions are few bytes, archives are many: a stated number of partitions keeps
    # adaptive execution from merging the rewriting of all archives into one task.
    archives = max(1, decisions.select("archive").distinct().count())
    named = decisions.withColumns({"id": exact_id("id"), "refers_to": exact_id("refers_to")})
    written = named.repartition(archives, "archive").groupBy("archive").applyInPandas(rewrite, "archive string, records long")
    return materialised(written, "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """(id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of all records.

    Each record is read by its offset. A revisit has no payload of its own; its size and digest
    are those of the full one.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["archive"]):
            system, local = located(path)
            with system.open_input_stream(local + ".idx", compression=None) as index:
                lines = index.read().decode().splitlines()
            rows = []
            with system.open_input_file(local) as file:
                for line in lines:
                    offset, length = map(int, line.split("\t")[:2])
                    rows.append(_parsed(file.read_at(length, offset)))
                    if len(rows) == _RESULT_ROWS:
                        yield _pages(rows)
                        rows = []
            if rows:
                yield _pages(rows)

    return one_task_each(archives, "archive").mapInPandas(
        read, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def _parsed(member: bytes) -> tuple:
    record = next(read_records(io.BytesIO(gzip.decompress(member))))
    head, _, payload = record.block.partition(b"\r\n\r\n")
    fields = record.fields
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        size = next(int(line[15:]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length:"))
        payload = None
    else:
        size = len(payload)
        if payload_digest(payload) != digest:
            raise ValueError(f"The payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return (record.key, fields.get("WARC-Target-URI"), fields["WARC-Type"], _key(fields.get("WARC-Refers-To")), size, digest, payload)


def _pages(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
    return table.assign(id=pd.array([row[0] for row in rows], "Int64"), refers_to=pd.array([row[3] for row in rows], "Int64"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, normalise the archives and read every record back."""
    records = write_archives(read_table(spark, tables_dir, "pages"))
    archives = normalise_archives(shared_payloads(records))
    return read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
