"""Writers for tables, single-file reports and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output whole.

    Overwrite mode makes a rerun after an interrupted write leave exactly one complete
    copy: the job's commit protocol only publishes files of the finished attempt.
    """
    df.write.mode("overwrite").parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """One headed CSV file (in a folder) of a small report.

    ``coalesce(1)`` funnels the rows through one task, so this is meant for report-sized
    frames only (feature importances, metrics), never for data tables. The header is
    written even when there are no rows.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a report of :func:`write_single_csv`; values may hold line breaks."""
    return spark.read.schema(schema).option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)


def write_text_document(spark: SparkSession, text: str, path: str) -> None:
    """Write one text document (such as a JSON report) as a single-line text file."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text_document(spark: SparkSession, path: str) -> str:
    """Read back a document written by :func:`write_text_document`."""
    rows = spark.read.text(path, wholetext=True).collect()
    return "".join(r["value"] for r in rows)
