"""Data-handling jobs: checksum verification of raw exports and the CSV load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.typed import type_table
from churnwise.schemas import RAW_SCHEMAS
from churnwise.sources.checksums import verify_checksums as verify
from churnwise.sources.csv import read_headed_csv
from churnwise.sources.sinks import write_table
from churnwise.sources.tables import read_checksum_manifest, read_source_files


def verify_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest entry checked against the exported files by SHA-256."""
    return verify(read_source_files(spark, tables_dir), read_checksum_manifest(spark, tables_dir))


def load_tables(spark: SparkSession, csv_root: str, output_root: str, multiline: bool = True) -> DataFrame:
    """Read the five raw CSV exports with declared schemas, type them, write Parquet tables.

    Each export is read from ``<csv_root>/<table>`` (a file or a folder of files),
    columns bound by header name, and written to ``<output_root>/<table>``, replacing
    earlier output. Large exports without line breaks inside values are read in parallel with
    ``multiline=False``. Returns one row per table with the rows written and column count.
    """
    out = []
    for table, schema in RAW_SCHEMAS.items():
        raw = read_headed_csv(spark, f"{csv_root.rstrip('/')}/{table}", schema, multiline)
        target = f"{output_root.rstrip('/')}/{table}"
        write_table(type_table(raw, table), target)
        written = spark.read.parquet(target)
        out.append(
            written.agg(F.count("*").alias("rows")).select(
                F.lit(table).alias("table"), "rows", F.lit(len(written.columns)).cast("bigint").alias("columns"),
                F.lit(target).alias("path"),
            )
        )
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


VERIFY_CHECKSUMS_SQL = r"""
WITH m AS (
  SELECT regexp_replace(line, '^\s+', '') AS l FROM checksum_manifest
  WHERE line IS NOT NULL AND trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> ''
    AND NOT starts_with(line, '#')
), e AS (
  SELECT CASE WHEN regexp_matches(l, '(?s)^([^ \t]+)[ \t]+(.*)$')
              THEN upper(regexp_extract(l, '(?s)^([^ \t]+)[ \t]+(.*)$', 1)) ELSE upper(l) END AS expected_hash,
         CASE WHEN regexp_matches(l, '(?s)^([^ \t]+)[ \t]+(.*)$')
              THEN regexp_extract(l, '(?s)^([^ \t]+)[ \t]+(.*)$', 2) END AS path
  FROM m
), f AS (SELECT path, upper(sha256(content)) AS actual_hash FROM source_files)
SELECT e.path, e.expected_hash, f.actual_hash,
       CASE WHEN f.actual_hash IS NULL THEN 'MISSING' WHEN f.actual_hash = e.expected_hash THEN 'OK'
            ELSE 'MISMATCH' END AS status
FROM e LEFT JOIN f ON e.path = f.path
"""
