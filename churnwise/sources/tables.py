"""Readers for the raw exports stored as Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part files).
Reading with the declared schema binds columns by name and lets Catalyst prune unread
columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.schemas import (
    CHECKSUM_MANIFEST_SCHEMA,
    RAW_SCHEMAS,
    SOURCE_FILES_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw export with its declared schema, columns bound by name."""
    return read_table(spark, tables_dir, name, RAW_SCHEMAS[name])


@dataclass(frozen=True)
class RawTables:
    """The five raw exports, dates and flags still text."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "feature_usage": self.feature_usage,
            "support_tickets": self.support_tickets,
            "churn_events": self.churn_events,
        }


def read_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """The five raw exports of a folder."""
    return RawTables(**{name: read_raw_table(spark, tables_dir, name) for name in RAW_SCHEMAS})


def read_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported raw files as a table of (path, modification_time, length, content)."""
    return read_table(spark, tables_dir, "source_files", SOURCE_FILES_SCHEMA)


def read_checksum_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checksum manifest as a table of text lines."""
    return read_table(spark, tables_dir, "checksum_manifest", CHECKSUM_MANIFEST_SCHEMA)


def read_export_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Exported files under ``root`` as (path, modification_time, length, content).

    Paths are made relative to ``root`` so they compare with manifest entries. Uses the
    ``binaryFile`` source, which reads each file whole (at most 2 GB per file).
    """
    base = root.rstrip("/")
    frame = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return frame.select(
        # Drop everything up to and including the root (the scheme prefix too), quoted
        # literally so characters of the root are not read as a pattern.
        F.regexp_replace(F.col("path"), r"^.*?\Q" + base + r"\E/", "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """A checksum manifest text file as a table of lines (column ``line``)."""
    return spark.read.text(path).select(F.col("value").alias("line"))
