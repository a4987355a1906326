"""Threshold tuning and exact evaluation of scored rows.

Every function takes a scored DataFrame with an integer ``label`` (1 = churned) and a
double ``score`` (the churn probability), plus optional group columns, so the same code
evaluates any model, any split and any segment.

Scale design:

* Scored rows are first reduced to one row per distinct (group, score) with positive and
  negative counts -- a partially aggregated pass that is the only work proportional to
  the input.
* Threshold sweeps bucket each row by how many thresholds it reaches (a binary search
  built from ``when`` expressions) and aggregate per bucket, so 91 thresholds cost one
  pass and a table of at most 92 rows per group.
* Exact ROC AUC and average precision need running totals in descending score order.
  Instead of one global window, the distinct scores are range-partitioned, each range's
  totals give it a starting offset, and running sums are taken inside each range. No
  task ever holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import ratio_or_zero
from churnwise.session import checkpoint_root

# Thresholds k / 100 for k = 5..95, as doubles.
DEFAULT_THRESHOLDS: tuple[float, ...] = tuple(k / 100 for k in range(5, 96))
DEFAULT_THRESHOLD = 0.5

METRIC_COLUMNS = ("threshold", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")
COUNT_COLUMNS = ("tn", "fp", "fn", "tp")


def thresholds_reached(score: Column, thresholds: Sequence[float]) -> Column:
    """How many of the ascending ``thresholds`` are <= ``score`` (binary search)."""
    ts = sorted(float(t) for t in thresholds)

    def search(lo: int, hi: int) -> Column:
        # Answer lies in [lo, hi]: at least lo thresholds reached, at most hi.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(score >= F.lit(ts[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, len(ts))


def _clean(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored.where(F.col("score").isNotNull() & F.col("label").isNotNull()).select(
        *group_cols, F.col("label").cast("int").alias("label"), F.col("score").cast("double").alias("score")
    )


def threshold_sweep(
    scored: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """F1 and confusion counts at each threshold (prediction = score >= threshold)."""
    ts = sorted(float(t) for t in thresholds)
    n_t = len(ts)
    rows = _clean(scored, group_cols)
    buckets = rows.groupBy(*group_cols, thresholds_reached(F.col("score"), ts).alias("bucket")).agg(
        F.sum("label").cast("bigint").alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    # At most len(thresholds) + 1 bucket entries per group: a bounded array.
    per_group = buckets.groupBy(*group_cols).agg(
        F.collect_list(F.struct("bucket", "pos", "neg")).alias("b"),
        F.coalesce(F.sum("pos"), F.lit(0).cast("bigint")).alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0).cast("bigint")).alias("N"),
    )
    grid = F.array(*[F.lit(t) for t in ts])
    # For threshold k, true and false positives are the rows of buckets above k.
    per_threshold = F.transform(
        F.sequence(F.lit(0), F.lit(n_t - 1)),
        lambda k: F.struct(
            F.element_at(grid, k + 1).alias("threshold"),
            F.aggregate(
                F.filter("b", lambda e: e["bucket"] > k),
                F.struct(F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp")),
                lambda acc, e: F.struct(
                    (acc["tp"] + e["pos"]).alias("tp"), (acc["fp"] + e["neg"]).alias("fp")
                ),
            ).alias("c"),
        ),
    )
    exploded = per_group.select(*group_cols, "P", "N", F.inline(per_threshold))
    tp, fp = F.col("c.tp"), F.col("c.fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    return exploded.select(
        *group_cols,
        F.col("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def best_threshold(sweep: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The threshold with the highest F1 (smallest threshold on ties), to two decimals."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("f1"), F.asc("threshold")) if group_cols else None
    if w is None:
        top = sweep.orderBy(F.desc("f1"), F.asc("threshold")).limit(1)
    else:
        top = sweep.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    return top.select(*group_cols, F.round("threshold", 2).alias("threshold"), "f1")


def confusion_counts(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, group_cols: Sequence[str] = ()
) -> DataFrame:
    """tn, fp, fn, tp at ``threshold`` (inclusive), one row per group."""
    rows = _clean(scored, group_cols)
    pred = F.col("score") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    agg = rows.groupBy(*group_cols) if group_cols else rows
    return agg.agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def metrics_from_counts(counts: DataFrame, threshold: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall and F1 of the churn class from confusion counts."""
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    return counts.select(
        *group_cols,
        F.lit(float(threshold)).alias("threshold"),
        ratio_or_zero(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def threshold_metrics(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Accuracy, precision, recall and F1 at ``threshold``."""
    return metrics_from_counts(confusion_counts(scored, threshold, group_cols), threshold, group_cols)


def classification_report(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    return report_from_counts(confusion_counts(scored, threshold, group_cols), group_cols)


def report_from_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The classification report of confusion counts (tn, fp, fn, tp per group)."""
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    total = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f0 = ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    f1 = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    acc = ratio_or_zero(tp + tn, total)

    def weighted(a, b):
        return ratio_or_zero(a * s0 + b * s1, total)

    def entry(label, precision, recall, f1_score, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1_score.cast("double").alias("f1_score"),
            support.cast("bigint").alias("support"),
        )

    entries = F.array(
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("accuracy", F.lit(None), F.lit(None), acc, total),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    )
    return counts.select(*group_cols, F.inline(entries))


def score_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (group, score): positives and negatives with that score."""
    rows = _clean(scored, group_cols)
    return rows.groupBy(*group_cols, "score").agg(
        F.sum("label").cast("bigint").alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def ranked_score_counts(counts: DataFrame, group_cols: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Adds ``tp_incl`` / ``fp_incl``: rows of the group scoring >= this score.

    Distinct scores are range-partitioned by (group, descending score) and materialised
    once with a reliable checkpoint, so every later step sees the same ranges. Range
    totals (a small table) give each range its offset; running sums inside each range
    then yield exact cumulative counts without a global window.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        counts.repartitionByRange(n, *[F.col(c) for c in group_cols], F.col("score").desc())
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*group_cols, "part").agg(F.sum("pos").alias("part_pos"), F.sum("neg").alias("part_neg"))
    before = Window.partitionBy(*group_cols).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "part",
        F.coalesce(F.sum("part_pos").over(before), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("part_neg").over(before), F.lit(0)).alias("off_neg"),
    )
    running = (
        Window.partitionBy(*group_cols, "part")
        .orderBy(F.col("score").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    renamed = offsets.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("part").alias("_part"), "off_pos", "off_neg"
    )
    # Null-safe on the group keys: a null segment is a group of its own.
    cond = [ranged[c].eqNullSafe(renamed[f"_g_{c}"]) for c in group_cols] + [ranged["part"] == renamed["_part"]]
    joined = ranged.join(renamed, cond, "inner")
    return joined.select(
        *group_cols,
        "score",
        "pos",
        "neg",
        (F.col("off_pos") + F.sum("pos").over(running)).alias("tp_incl"),
        (F.col("off_neg") + F.sum("neg").over(running)).alias("fp_incl"),
    )


def evaluate(
    scored: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Threshold metrics, exact ROC AUC and average precision, and confusion counts.

    One pass over the scored rows builds the per-score counts; everything else is
    computed from them. ROC AUC counts tied (positive, negative) pairs as one half and is
    null when a class is absent; average precision is the step-wise sum of precision at
    each distinct score weighted by that score's share of positives, null without
    positives.
    """
    ranked = ranked_score_counts(score_counts(scored, group_cols), group_cols)
    t = F.lit(float(threshold))
    pos, neg = F.col("pos"), F.col("neg")
    tp_before = F.col("tp_incl") - pos
    zero = F.lit(0).cast("bigint")
    summary = (ranked.groupBy(*group_cols) if group_cols else ranked).agg(
        F.coalesce(F.sum(pos), zero).alias("P"),
        F.coalesce(F.sum(neg), zero).alias("N"),
        F.coalesce(F.sum(F.when(F.col("score") >= t, pos).otherwise(0)), zero).alias("tp"),
        F.coalesce(F.sum(F.when(F.col("score") >= t, neg).otherwise(0)), zero).alias("fp"),
        # Pairs of a positive and a negative: more than a BIGINT holds from billions of rows on.
        F.sum(neg.cast("decimal(19,0)") * (2 * tp_before + pos).cast("decimal(19,0)")).cast("double").alias("auc_twice"),
        F.sum(pos * (F.col("tp_incl") / (F.col("tp_incl") + F.col("fp_incl")))).alias("ap_sum"),
    )
    P, N = F.col("P"), F.col("N")
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = P - tp, N - fp
    return summary.select(
        *group_cols,
        t.alias("threshold"),
        ratio_or_zero(tp + tn, P + N).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.when((P > 0) & (N > 0), F.col("auc_twice") / (2.0 * P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("ap_sum") / P).alias("average_precision"),
        tn.cast("bigint").alias("tn"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tp.cast("bigint").alias("tp"),
    )


def evaluate_at_best_thresholds(
    scored: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """All metrics of each group at the threshold with the group's own highest F1."""
    by_f1 = Window.partitionBy(*group_cols).orderBy(F.desc("f1"), F.asc("threshold"))
    best = threshold_sweep(scored, thresholds, group_cols).withColumn("_r", F.row_number().over(by_f1)).where("_r = 1")
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    best = best.select(
        *(F.col(c).alias(f"_{c}") for c in group_cols), "threshold",
        ratio_or_zero(tp + tn, tp + tn + fp + fn).alias("accuracy"), ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"), "f1", *COUNT_COLUMNS)
    ranking = evaluate(scored, DEFAULT_THRESHOLD, group_cols).select(*group_cols, "roc_auc", "average_precision")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols))
    return ranking.join(best, same).select(
        *group_cols, "threshold", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision", *COUNT_COLUMNS)


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve; ties count half."""
    return evaluate(scored, DEFAULT_THRESHOLD, group_cols).select(*group_cols, "roc_auc")


def average_precision(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Step-wise area under the precision-recall curve."""
    return evaluate(scored, DEFAULT_THRESHOLD, group_cols).select(*group_cols, "average_precision")
