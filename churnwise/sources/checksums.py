"""Verification of exported files against a SHA-256 checksum manifest.

Manifest lines are ``HASH<white space>relative/path``; blank lines and lines starting
with ``#`` are skipped. File hashes are computed where the files are read (one task per
file, bytes read whole) and only (path, hash) pairs meet the manifest in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.parsing import FLAG_WHITESPACE

# Hash, then the first run of spaces or tabs, then the path (the rest of the line).
ENTRY_PATTERN = r"(?s)^([^ \t]+)[ \t]+(.*)$"
STATUS_OK, STATUS_MISMATCH, STATUS_MISSING = "OK", "MISMATCH", "MISSING"


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """(expected_hash, path) per manifest entry; repeated lines stay repeated."""
    line = F.col("line")
    entries = manifest.where(
        line.isNotNull() & (F.btrim(line, F.lit(FLAG_WHITESPACE)) != F.lit("")) & ~line.startswith("#")
    )
    stripped = F.regexp_replace(line, r"^\s+", "")
    matched = stripped.rlike(ENTRY_PATTERN)
    return entries.select(
        F.upper(F.when(matched, F.regexp_extract(stripped, ENTRY_PATTERN, 1)).otherwise(stripped)).alias(
            "expected_hash"
        ),
        F.when(matched, F.regexp_extract(stripped, ENTRY_PATTERN, 2)).alias("path"),
    )


def file_hashes(files: DataFrame) -> DataFrame:
    """(path, actual_hash): upper-case hex SHA-256 of each file's bytes."""
    return files.select("path", F.upper(F.sha2(F.col("content"), 256)).alias("actual_hash"))


def verify_checksums(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per manifest entry: path, expected and actual hash, OK / MISMATCH / MISSING."""
    entries = manifest_entries(manifest)
    joined = entries.join(file_hashes(files), "path", "left")
    status = (
        F.when(F.col("actual_hash").isNull(), F.lit(STATUS_MISSING))
        .when(F.col("actual_hash") == F.col("expected_hash"), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MISMATCH))
    )
    return joined.select("path", "expected_hash", "actual_hash", status.alias("status"))


def checksums_pass(report: DataFrame) -> bool:
    """Whether every manifest entry is OK (an empty manifest passes)."""
    return report.where(F.col("status") != STATUS_OK).limit(1).count() == 0
