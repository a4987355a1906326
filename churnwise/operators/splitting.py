"""Seeded, stratified train / validation / test split with exact per-class sizes.

Within each label class of ``n`` rows, rows are ranked by a seeded 64-bit hash of the
row key (ties by the key); the first ``round(0.6 n)`` ranks are train, the next ones up
to ``round(0.8 n)`` validation and the rest test (halves round up). The assignment
depends only on the seed and the key, never on partitioning or row order.

A window over a whole class would run in one task per class. Instead the hash's top
bits define 4,096 ordered buckets per class: bucket sizes (a table of bounded size) give
each bucket its starting rank, and row numbers are taken inside buckets only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
DEFAULT_SEED = 42


def split_hash(key: Column, seed: int) -> Column:
    """Seeded 64-bit hash of the key that orders rows within a class."""
    return F.xxhash64(F.lit(int(seed)), key.cast("string"))


def _cut(n: Column, *fractions: float) -> Column:
    """floor(sum of fractions * n + 1/2) computed exactly in integers."""
    f = sum((Fraction(str(fraction)) for fraction in fractions), Fraction(0))
    return F.call_function("div", F.lit(2 * f.numerator) * n + F.lit(f.denominator), F.lit(2 * f.denominator))


def assign_splits(
    df: DataFrame,
    label_col: str = "label",
    key_col: str = "account_id",
    seed: int = DEFAULT_SEED,
    train_fraction: float = 0.6,
    validation_fraction: float = 0.2,
    bucket_bits: int = 12,
) -> DataFrame:
    """``df`` with a ``split`` column: 'train', 'validation' or 'test'."""
    h = split_hash(F.col(key_col), seed)
    keyed = df.withColumns({"_h": h, "_b": F.shiftright(h, 64 - bucket_bits)})
    sizes = keyed.groupBy(label_col, "_b").agg(F.count("*").alias("_size"))
    by_class = Window.partitionBy(label_col)
    before = by_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most (classes x 2^bucket_bits) rows: a bounded table, safe to broadcast.
    starts = sizes.select(
        label_col,
        "_b",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
        F.sum("_size").over(by_class).alias("_n"),
    )
    joined = keyed.join(F.broadcast(starts), [label_col, "_b"], "inner")
    in_bucket = Window.partitionBy(label_col, "_b").orderBy("_h", key_col)
    rank = F.col("_start") + F.row_number().over(in_bucket) - 1
    n = F.col("_n")
    train_end = _cut(n, train_fraction)
    validation_end = _cut(n, train_fraction, validation_fraction)
    ranked = joined.withColumn("_rank", rank)
    split = (
        F.when(F.col("_rank") < train_end, F.lit("train"))
        .when(F.col("_rank") < validation_end, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_h", "_b", "_start", "_n", "_rank")


def with_label(features: DataFrame, flag_col: str = "churn_flag", label_col: str = "label") -> DataFrame:
    """Integer label: 1 when the flag is true, else 0."""
    return features.withColumn(label_col, F.when(F.col(flag_col), F.lit(1)).otherwise(F.lit(0)))


def split_overview(split_rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows, churn rate and percentage per split."""
    agg = split_rows.groupBy("split").agg(
        F.count("*").alias("rows"), F.avg(F.col(label_col).cast("double")).alias("churn_rate")
    )
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)
    return agg.select(
        "split", "rows", "churn_rate", F.bround(F.col("churn_rate") * 100, 1).alias("churn_rate_pct")
    ).orderBy(order)
