"""Exact and approximate quantiles of many numeric columns at once.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so the final merge of a global median runs in a single task that holds the whole
column. Here exact quantiles are found by bracketing:

1. quantile sketches, merged across partitions, give two values that enclose each quantile
   with room for the sketch's rank error;
2. one pass counts the values below each bracket and gathers only those inside it, which is a
   few in ten thousand, equal ones together;
3. running counts inside the bracket find the values at the two positions around
   ``q * (n - 1)``, which are interpolated linearly.

A bracket that turns out to miss its positions is widened to the whole column, so the result
never depends on the sketch. The approximate variant returns the sketch's own answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranks on either side of a quantile that its bracket covers, in rank errors of the sketch.
_ROOM = 3


def melt(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Long form (ids..., feature, value DOUBLE) of the given columns, nulls kept."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(*id_cols, F.inline(entries))


def _prob_name(q: float) -> str:
    return f"q{int(round(q * 1000)):04d}"


def _picked(values: DataFrame, brackets: list[tuple]) -> DataFrame:
    """(feature, k, low, high, part) for each bracket that holds both positions of its quantile.

    ``brackets`` lists (feature, k, position, from, to); no bound stands for an open end.
    """
    spark = values.sparkSession
    known = spark.createDataFrame(brackets, "feature string, k int, position double, from double, to double")
    bounds = known.groupBy("feature").agg(F.collect_list(F.struct("k", "position", "from", "to")).alias("brackets"))
    met = values.join(F.broadcast(bounds), "feature").select("feature", "value", F.inline("brackets"))
    # Values below a bracket are counted together, as null.
    inside = met.where("to IS NULL OR value <= to").groupBy(
        "feature", "k", "position", F.when(F.col("from").isNull() | (F.col("value") >= F.col("from")), F.col("value")).alias("value")
    ).agg(F.count("*").alias("rows"))
    running = Window.partitionBy("feature", "k").orderBy(F.asc_nulls_first("value"))
    placed = inside.withColumn("end", F.sum("rows").over(running)).where("value IS NOT NULL")
    at = lambda place: F.max(F.when((F.col("end") - F.col("rows") <= place) & (place < F.col("end")), F.col("value")))
    position = F.col("position")
    return placed.groupBy("feature", "k").agg(
        at(F.floor(position)).alias("low"), at(F.ceil(position)).alias("high"), F.max(position - F.floor(position)).alias("part"))


def exact_quantiles(long: DataFrame, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Per feature: ``non_null`` and one column per probability (linear interpolation).

    Input is a (feature, value) long frame; nulls are ignored. Output columns are named by
    :func:`quantile_column`; a feature without values has no row. ``accuracy`` is that of the
    sketches: a higher one takes more memory and gathers fewer values.
    """
    values = long.where(F.col("value").isNotNull())
    room = _ROOM / accuracy
    bounds = [b for q in probs for b in (max(q - room, 0.0), min(q + room, 1.0))]
    sketched = values.groupBy("feature").agg(
        F.count("*").alias("n"), F.percentile_approx("value", bounds, accuracy).alias("bounds")).collect()
    counts = {r["feature"]: r["n"] for r in sketched}
    brackets = [
        (r["feature"], k, q * (r["n"] - 1), r["bounds"][2 * k] if q > room else None, r["bounds"][2 * k + 1] if q < 1 - room else None)
        for r in sketched for k, q in enumerate(probs)]
    found = {}
    while brackets:
        found |= {(r["feature"], r["k"]): r for r in _picked(values, brackets).collect() if None not in tuple(r)}
        brackets = [(f, k, position, None, None) for f, k, position, *_ in brackets if (f, k) not in found]
    between = lambda r: r["low"] + (r["high"] - r["low"]) * r["part"]
    rows = [(f, n, *(between(found[f, k]) for k in range(len(probs)))) for f, n in counts.items()]
    columns = ", ".join(f"{quantile_column(q)} double" for q in probs)
    return long.sparkSession.createDataFrame(rows, f"feature string, non_null bigint, {columns}")


def quantile_column(q: float) -> str:
    """Name of the output column holding probability ``q``."""
    return _prob_name(q)


def approx_quantiles(long: DataFrame, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per feature: ``non_null`` and approximate quantiles (rank error <= 1/accuracy)."""
    values = long.where(F.col("value").isNotNull())
    qs = F.percentile_approx("value", [float(q) for q in probs], accuracy)
    agg = values.groupBy("feature").agg(F.count("*").alias("non_null"), qs.alias("_qs"))
    return agg.select(
        "feature",
        "non_null",
        *[F.col("_qs")[i].alias(quantile_column(q)) for i, q in enumerate(probs)],
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (nulls ignored) as driver-side fitted statistics."""
    if not columns:
        return {}
    q = exact_quantiles(melt(df, columns), [0.5])
    found = {r["feature"]: r[quantile_column(0.5)] for r in q.collect()}
    return {c: found.get(c) for c in columns}


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Sketch-based median of each column (nulls ignored) as driver-side statistics."""
    if not columns:
        return {}
    q = approx_quantiles(melt(df, columns), [0.5], accuracy)
    found = {r["feature"]: r[quantile_column(0.5)] for r in q.collect()}
    return {c: found.get(c) for c in columns}
