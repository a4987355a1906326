"""Headed CSV exports read with a declared schema, columns bound by header name.

Spark's CSV reader binds a user schema by position; exports may list their columns in
any order, so every field is read as text under its header name and then cast to the
declared type by name. Missing-value tokens become null; every other value is kept
exactly (outer white space, case and line breaks included).

``multiLine`` parsing (needed for quoted line breaks) reads each file in one task, so a
large export should arrive as many files; the reader parallelises across files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from churnwise.functions.parsing import null_missing_tokens
from churnwise.schemas import RAW_SCHEMAS
from churnwise.sources.tables import RawTables


def read_headed_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read headed CSV file(s) at ``path`` into ``schema``, binding columns by header name.

    Each file's columns are bound by its own header: files of a folder are grouped by header,
    and each group is read with its names. Columns of the schema that a header lacks come out
    null; extra columns are ignored. Non-text values that do not parse as their declared type
    become null. ``multiline=False`` lets Spark split large files where no value holds a line
    break.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()]
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(files) if len(files) > 1 else [path]:
        groups.setdefault(tuple(_csv_rows(spark, file, multiline).columns), []).append(file)
    parts = [_bound(_csv_rows(spark, group, multiline), schema) for group in groups.values()]
    return reduce(DataFrame.unionByName, parts)


def _csv_rows(spark: SparkSession, path: str | list[str], multiline: bool) -> DataFrame:
    """Headed CSV files of one column order, all values text."""
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true" if multiline else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("inferSchema", "false")
        .csv(path)
    )


def _bound(raw: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` taken from ``raw`` by name and typed."""
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = null_missing_tokens(F.col(f"`{field.name}`"))
            value = text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_raw_tables_csv(spark: SparkSession, csv_root: str) -> RawTables:
    """The five raw exports from headed CSV files under ``<csv_root>/<table>``.

    Each export may be one file or a folder of files; columns are bound by header name.
    The result feeds the same typing and feature code as the Parquet readers.
    """
    root = csv_root.rstrip("/")
    return RawTables(
        **{name: read_headed_csv(spark, f"{root}/{name}", schema) for name, schema in RAW_SCHEMAS.items()}
    )
