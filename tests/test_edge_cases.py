"""Inputs that ordinary tables rarely hold: time-zone gaps, mixed headers, empty tables, large counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation, preprocessing, profiling, splitting
from churnwise.operators.snapshots import snapshot_dates
from churnwise.plans import trend_jobs
from churnwise.schemas import RAW_SCHEMAS
from churnwise.sources.csv import read_headed_csv
from churnwise.sources.sinks import read_report_csv, write_single_csv


def test_account_age_counts_whole_days_where_a_midnight_is_missing(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
        accounts = spark.createDataFrame(
            [("A", dt.datetime(2023, 4, 28), False), ("B", dt.datetime(2023, 4, 28, 12), False), ("C", None, False)],
            "account_id string, signup_date timestamp_ntz, churn_flag boolean")
        churn = spark.createDataFrame([], "account_id string, churn_date timestamp_ntz")
        end = F.lit("2024-12-31").cast("timestamp_ntz")
        ages = {r["account_id"]: r["account_age_days"] for r in snapshot_dates(accounts, churn, end).collect()}
        assert ages == {"A": 613, "B": 612, "C": None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_files_with_other_column_orders_are_bound_by_their_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("account_id,industry\nA-1,Edu\n")
    (tmp_path / "b.csv").write_text("industry,account_id,extra\nFin,A-2,x\n")
    for multiline in (True, False):
        rows = read_headed_csv(spark, str(tmp_path), RAW_SCHEMAS["accounts"], multiline).collect()
        assert sorted((r["account_id"], r["industry"]) for r in rows) == [("A-1", "Edu"), ("A-2", "Fin")]


def test_report_names_survive_spaces_and_line_breaks(spark, tmp_path):
    names = ["industry_Fin ", "industry_Fin", " x", "two\nlines", 'a "quote", comma']
    write_single_csv(spark.createDataFrame([(n, 1.0) for n in names], "feature string, importance double"), f"{tmp_path}/report")
    back = read_report_csv(spark, f"{tmp_path}/report", "feature string, importance double")
    assert sorted(r["feature"] for r in back.collect()) == sorted(names)


def test_integrity_report_lists_the_columns_of_empty_tables(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    rows = profiling.key_integrity_report(tables).collect()
    assert len(rows) == len(profiling.INTEGRITY_COLUMNS)
    assert all(r["rows"] == r["null_values"] == r["distinct_values"] == 0 for r in rows)
    assert sorted(r["orphan_rows"] is None for r in rows) == [False] * 4 + [True] * 5


def test_split_sizes_of_other_fractions(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("account_id"), (F.col("id") % 2).cast("int").alias("label"))
    split = splitting.assign_splits(rows, train_fraction=0.7, validation_fraction=0.1)
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 1400, "validation": 200, "test": 400}


def test_metrics_of_billions_of_rows(spark, monkeypatch):
    n = 3_000_000_000
    counts = spark.createDataFrame([(0.9, n, 0), (0.5, n, n), (0.1, 0, n)], "score double, pos long, neg long")
    monkeypatch.setattr(evaluation, "score_counts", lambda scored, groups: scored)
    row = evaluation.evaluate(counts, 0.5).first()
    assert row["roc_auc"] == pytest.approx(0.875) and row["tp"] == 2 * n


def test_more_than_ten_thousand_categories(spark):
    rows = spark.range(10_500).select(
        F.col("id").cast("string").alias("account_id"), F.col("id").cast("double").alias("seats"),
        F.concat(F.lit("v"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("industry"), (F.col("id") % 2).cast("int").alias("label"))
    fitted = preprocessing.fit_preprocessing(rows)
    row = fitted.design(rows.where("account_id = '10400'")).first()["features"].toArray()
    assert len(row) == 10_501 and row[1 + 10_400] == 1.0 and sum(row[1:]) == 1.0
    hits = fitted.one_hot(rows.where("account_id = '7'")).where("indicator = 1").collect()
    assert [r["feature"] for r in hits] == ["industry_v00007"]


def test_reasons_count_copies_once(spark):
    rows = [(1, "A", "price", 5.0, "yes"), (1, "A", "price", 5.0, "yes"), (2, "A", "price", None, "no"), (3, "B", None, None, "t")]
    frame = spark.createDataFrame(rows, "churn_event_id long, account_id string, reason_code string, refund_amount_usd double, is_reactivation string")
    found = {r["reason_code"]: tuple(r)[1:] for r in trend_jobs.reason_summary(frame).collect()}
    assert found == {"price": (2, 1, 5.0, 0.5), None: (1, 1, 0.0, 0.0)}


def test_months_run_to_the_cutoff(spark):
    usage = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 31, 23), 2, None), ("A", dt.datetime(2024, 3, 1), 3, 1)],
        "account_id string, usage_date timestamp_ntz, usage_count long, error_count long")
    ends = [("A", dt.datetime(2024, 4, 30)), ("B", dt.datetime(2024, 4, 30))]
    snapshots = spark.createDataFrame(ends, "account_id string, snapshot_date timestamp_ntz")
    found = sorted(tuple(r) for r in trend_jobs.monthly_usage(usage, snapshots).collect())
    day = lambda month: dt.date(2024, month, 1)
    assert found == [("A", day(1), 1, 2, 0), ("A", day(2), 0, 0, 0), ("A", day(3), 1, 3, 1), ("A", day(4), 0, 0, 0)]


def test_each_group_gets_its_own_threshold(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.6), ("a", 0, 0.2), (None, 1, 0.3), (None, 0, 0.1), ("c", 0, 0.5)]
    found = {r["g"]: r for r in evaluation.evaluate_at_best_thresholds(
        spark.createDataFrame(rows, "g string, label int, score double"), ("g",)).collect()}
    assert [found[g]["threshold"] for g in ("a", None, "c")] == [0.61, 0.11, 0.05]
    assert [found[g]["f1"] for g in ("a", None, "c")] == [1.0, 1.0, 0.0] and found["c"]["roc_auc"] is None
    assert found["a"]["roc_auc"] == 1.0 and (found["a"]["tn"], found["a"]["tp"]) == (2, 1)
