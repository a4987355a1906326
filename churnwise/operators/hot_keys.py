"""Joins whose hot keys are divided between tasks, whatever the session's settings.

An account may own a large share of all tickets or subscriptions. A join on the account alone
would send them to one task, and so would the aggregation behind it, which keeps the join's
distribution. Here the rows of hot keys are dealt to slices by hash, and their few counterparts
are repeated per slice. The join then runs on (key, slice), so an aggregation by key starts with
partial results inside every slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot with at least this share of all rows, so at most so many keys are.
HOT_SHARE = 0.002
SLICES = 64
_TRACKED = 10_000


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys that own at least ``share`` of the rows, from one sketch over the key column."""
    top = F.expr(f"approx_top_k({key}, {round(1 / share)}, {_TRACKED})").alias("top")
    found = rows.where(F.col(key).isNotNull()).agg(top, F.count("*").alias("n")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] >= share * found["n"]]


def divided_join(rows: DataFrame, per_key: DataFrame, key: str, row_id: str, slices: int = SLICES) -> DataFrame:
    """Inner join of many ``rows`` with the one row that ``per_key`` has for each key.

    ``row_id`` tells rows of one key apart and chooses their slice. The result has the columns
    of both sides, ``key`` once.
    """
    hot = hot_keys(rows, key)
    if not hot:
        return rows.join(per_key, key)
    is_hot = F.col(key).isin(hot)
    own = F.when(is_hot, F.pmod(F.xxhash64(row_id), F.lit(slices)).cast("int")).otherwise(0)
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_slice", own).join(per_key.withColumn("_slice", F.explode(every)), [key, "_slice"]).drop("_slice")
