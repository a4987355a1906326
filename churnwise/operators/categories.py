"""Categories of text columns as a table, however many there are.

The table holds one row per column and fitted value with the value's place among that column's
indicators, in binary order. Rows find their places by joins, so neither the Spark driver nor a
query plan ever holds a list of categories; only the mode and the number of categories of each
column do reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.session import new_work_dir

TABLE_SCHEMA = "source_column string, category string, position long"


@dataclass
class Categories:
    """Fitted categories: the table, and per column their number and the most frequent one."""

    table: DataFrame
    sizes: dict[str, int]
    modes: dict[str, str | None]

    def places(self, column: str, value: Column, rows: DataFrame, alias: str) -> DataFrame:
        """``rows`` with the place of ``value`` in ``column``, or their number if it has none."""
        known = self.table.where(F.col("source_column") == column).select(
            F.col("category").alias(f"{alias}_category"), F.col("position").alias(alias))
        joined = rows.join(known, value == F.col(f"{alias}_category"), "left").drop(f"{alias}_category")
        return joined.withColumn(alias, F.coalesce(alias, F.lit(self.sizes[column])).cast("double"))

    def save(self, path: str) -> None:
        """Write the table; sizes and modes belong to the metadata of a saved model."""
        self.table.write.mode("overwrite").parquet(path)


def read_category_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``Categories.save`` wrote."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def value_counts(fit: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(source_column, category, rows) of the non-null values of the text columns."""
    entries = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("category")) for c in columns])
    known = fit.select(F.inline(entries)).where(F.col("category").isNotNull())
    return known.groupBy("source_column", "category").agg(F.count("*").alias("rows"))


def fit_categories(fit: DataFrame, columns: Sequence[str]) -> Categories:
    """Categories of the text columns in the fit rows.

    The mode is the most frequent non-null value, ties to the smallest (binary order). Values
    are numbered over sorted ranges, so no task has to sort all values of a column.
    """
    spark = fit.sparkSession
    if not columns:
        return Categories(spark.createDataFrame([], TABLE_SCHEMA), {}, {})
    path = new_work_dir(spark, "category-counts")
    ranged = value_counts(fit, columns).repartitionByRange("source_column", "category")
    ranged.sortWithinPartitions("source_column", "category").withColumn("range", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    # One row per column and range, to tell how many of a column's values lie in earlier ranges.
    ranges = counts.groupBy("source_column", "range").agg(F.count("*").alias("values"), F.min("place").alias("first"))
    earlier = Window.partitionBy("source_column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("values").over(earlier), F.lit(0)) - F.col("first"))
    table = counts.join(starts.select("source_column", "range", "start"), ["source_column", "range"]).select(
        "source_column", "category", (F.col("start") + F.col("place")).alias("position"))
    path = new_work_dir(spark, "categories")
    table.write.parquet(path)
    common = F.min_by("category", F.struct(-F.col("rows"), "category"))
    found = {r["source_column"]: r for r in counts.groupBy("source_column").agg(common.alias("mode"), F.count("*").alias("size")).collect()}
    return Categories(
        read_category_table(spark, path), {c: found[c]["size"] if c in found else 0 for c in columns},
        {c: found[c]["mode"] if c in found else None for c in columns})
