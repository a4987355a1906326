"""Small arithmetic and aggregate helpers shared by the feature and metric code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_at(c: Column | str, k: float) -> Column:
    """``k`` when the value is below ``k``, else the value; null stays null.

    Unlike ``greatest``, which skips nulls, this keeps a missing value missing.
    """
    value = _col(c)
    return F.when(value < F.lit(k), F.lit(k)).otherwise(value)


def share_equal(c: Column | str, value: str) -> Column:
    """Aggregate: share of all rows of the group whose value equals ``value`` exactly.

    Null values count in the denominator, so shares of several values may sum below 1.
    """
    return F.avg(F.when(_col(c) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0)))


def share_true(c: Column | str) -> Column:
    """Aggregate: share of rows whose boolean is true (nulls count as not true)."""
    return F.avg(F.when(_col(c), F.lit(1.0)).otherwise(F.lit(0.0)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even."""
    return F.bround(_col(c), digits)
