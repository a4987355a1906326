"""Evaluation operators on small hand-built scored sets with known answers."""

from __future__ import annotations

import pytest

from churnwise.operators import evaluation as ev


def _scored(spark, pairs, group=None):
    rows = [(group, float(s), int(y)) for s, y in pairs]
    return spark.createDataFrame(rows, "plan_tier string, score double, label int")


def test_ties_count_half_in_roc_and_ap(spark):
    scored = _scored(spark, [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.4, 0), (0.1, 0)])
    row = ev.evaluate(scored, 0.5).first()
    assert row["roc_auc"] == pytest.approx(7 / 9)
    assert row["average_precision"] == pytest.approx(34 / 45)


def test_perfect_ranking_scores_one_everywhere(spark):
    scored = _scored(spark, [(0.9, 1), (0.2, 0), (0.7, 1), (0.1, 0)])
    row = ev.evaluate(scored, 0.5).first()
    for name in ("accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"):
        assert row[name] == pytest.approx(1.0)
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (2, 0, 0, 2)


def test_best_threshold_prefers_highest_f1(spark):
    scored = _scored(spark, [(0.9, 1), (0.4, 0), (0.6, 1), (0.2, 0)])
    sweep = ev.threshold_sweep(scored, thresholds=(0.3, 0.5, 0.7))
    f1 = {r["threshold"]: r["f1"] for r in sweep.collect()}
    assert f1[0.3] == pytest.approx(0.8) and f1[0.5] == pytest.approx(1.0) and f1[0.7] == pytest.approx(2 / 3)
    assert ev.best_threshold(sweep).first()["threshold"] == 0.5


def test_threshold_is_inclusive_on_exact_grid_values(spark):
    scored = _scored(spark, [(20 / 50, 1), (20 / 40, 0)])
    sweep = {r["threshold"]: r for r in ev.threshold_sweep(scored).collect()}
    assert sweep[0.4]["tp"] == 1 and sweep[0.5]["fp"] == 1 and sweep[0.41]["tp"] == 0
    assert len(sweep) == 91


def test_classification_report_matches_known_matrix(spark):
    pairs = [(0.1, 0)] * 70 + [(0.9, 0)] * 8 + [(0.1, 1)] * 7 + [(0.9, 1)] * 15
    report = {r["label"]: r for r in ev.classification_report(_scored(spark, pairs), 0.5).collect()}
    assert report["1"]["precision"] == pytest.approx(15 / 23)
    assert report["1"]["recall"] == pytest.approx(15 / 22)
    assert report["1"]["f1_score"] == pytest.approx(2 / 3)
    assert report["macro avg"]["f1_score"] == pytest.approx(0.784946, abs=1e-6)
    assert report["weighted avg"]["f1_score"] == pytest.approx(0.851183, abs=1e-6)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 100


def test_one_class_group_has_null_auc_and_null_group_is_kept(spark):
    a = _scored(spark, [(0.3, 0), (0.6, 0)], group="Basic")
    b = _scored(spark, [(0.3, 1), (0.6, 0), (0.9, 1)], group=None)
    out = {r["plan_tier"]: r for r in ev.evaluate(a.unionByName(b), 0.5, ("plan_tier",)).collect()}
    assert out["Basic"]["roc_auc"] is None and out["Basic"]["average_precision"] is None
    assert out[None]["roc_auc"] == pytest.approx(0.5)


def test_results_do_not_depend_on_partitioning(spark):
    pairs = [((i * 37) % 101 / 101, i % 3 == 0) for i in range(500)]
    scored = _scored(spark, pairs)
    base = ev.evaluate(scored, 0.5).first()
    other = ev.evaluate(scored.repartition(13), 0.5).first()
    assert base["roc_auc"] == pytest.approx(other["roc_auc"], abs=1e-12)
    assert base["average_precision"] == pytest.approx(other["average_precision"], abs=1e-12)


def _brute(rows, t):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    tp = sum(1 for s in pos if s >= t)
    fp = sum(1 for s in neg if s >= t)
    auc = None
    if pos and neg:
        auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    ap = None
    if pos:
        ap = 0.0
        for s in sorted({s for s, _ in rows}, reverse=True):
            at = [y for v, y in rows if v >= s]
            ps = sum(1 for v, y in rows if v == s and y == 1)
            ap += ps / len(pos) * (sum(at) / len(at))
    return tp, fp, auc, ap


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grouped_evaluation_matches_brute_force(spark, seed):
    import random

    rnd = random.Random(seed)
    groups = ["Basic", "Pro", None, "Enterprise"]
    rows = []
    for _ in range(400):
        g = rnd.choice(groups)
        score = rnd.choice([0.1, 0.25, 0.4, 0.5, 0.5, 0.75, 0.9]) if rnd.random() < 0.7 else rnd.random()
        label = int(rnd.random() < score)
        rows.append((g, score, label))
    rows.append(("Only", 0.3, 0))
    df = spark.createDataFrame(rows, "plan_tier string, score double, label int").repartition(seed + 3)
    got = {r["plan_tier"]: r for r in ev.evaluate(df, 0.5, ("plan_tier",)).collect()}
    assert set(got) == set(groups) | {"Only"}
    for g in got:
        mine = [(s, y) for gg, s, y in rows if gg == g]
        tp, fp, auc, ap = _brute(mine, 0.5)
        assert got[g]["tp"] == tp and got[g]["fp"] == fp
        assert got[g]["tp"] + got[g]["fp"] + got[g]["fn"] + got[g]["tn"] == len(mine)
        if auc is None:
            assert got[g]["roc_auc"] is None
        else:
            assert got[g]["roc_auc"] == pytest.approx(auc, abs=1e-12)
        if ap is None:
            assert got[g]["average_precision"] is None
        else:
            assert got[g]["average_precision"] == pytest.approx(ap, abs=1e-12)
    sweep = {(r["plan_tier"], r["threshold"]): r for r in ev.threshold_sweep(df, group_cols=("plan_tier",)).collect()}
    for g in groups:
        mine = [(s, y) for gg, s, y in rows if gg == g]
        for t in (0.05, 0.4, 0.5, 0.77, 0.95):
            tp, fp, _, _ = _brute(mine, t)
            assert (sweep[(g, t)]["tp"], sweep[(g, t)]["fp"]) == (tp, fp)


@pytest.mark.parametrize(
    "tn,fp,fn,tp,accuracy,precision,recall,f1",
    [
        (71, 7, 10, 12, 0.8300, 0.6316, 0.5455, 0.5854),
        (65, 13, 7, 15, 0.8000, 0.5357, 0.6818, 0.6000),
        (74, 4, 11, 11, 0.8500, 0.7333, 0.5000, 0.5946),
        (70, 8, 7, 15, 0.8500, 0.6522, 0.6818, 0.6667),
    ],
)
def test_published_confusion_matrices(spark, tn, fp, fn, tp, accuracy, precision, recall, f1):
    pairs = [(0.1, 0)] * tn + [(0.9, 0)] * fp + [(0.1, 1)] * fn + [(0.9, 1)] * tp
    row = ev.threshold_metrics(_scored(spark, pairs), 0.5).first()
    assert row["accuracy"] == pytest.approx(accuracy, abs=5e-5)
    assert row["precision"] == pytest.approx(precision, abs=5e-5)
    assert row["recall"] == pytest.approx(recall, abs=5e-5)
    assert row["f1"] == pytest.approx(f1, abs=5e-5)


def test_empty_scored_set_gives_zero_counts(spark):
    empty = spark.createDataFrame([], "score double, label int")
    sweep = ev.threshold_sweep(empty).collect()
    assert len(sweep) == 91 and all((r["tp"], r["fp"], r["fn"], r["tn"], r["f1"]) == (0, 0, 0, 0, 0.0) for r in sweep)
    row = ev.evaluate(empty, 0.5).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (0, 0, 0, 0)
    assert row["accuracy"] == 0.0 and row["roc_auc"] is None and row["average_precision"] is None
