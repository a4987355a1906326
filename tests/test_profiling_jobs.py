"""Profiling jobs against their SQL statements, plus the approximate variants' bounds."""

from __future__ import annotations

import pytest

from churnwise.plans import profiling_jobs as jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir

CASES = [
    ("table_overview", jobs.TABLE_OVERVIEW_SQL, False),
    ("table_preview", jobs.TABLE_PREVIEW_SQL, True),
    ("target_distribution", jobs.TARGET_DISTRIBUTION_SQL, False),
    ("churn_rate_by_industry", jobs.CHURN_RATE_BY_INDUSTRY_SQL, True),
    ("churn_rate_by_plan_tier", jobs.CHURN_RATE_BY_PLAN_TIER_SQL, True),
    ("numeric_summary", jobs.NUMERIC_SUMMARY_SQL, True),
    ("churned_vs_retained_means", jobs.CHURNED_VS_RETAINED_MEANS_SQL, False),
    ("key_integrity_report", jobs.KEY_INTEGRITY_REPORT_SQL, False),
    ("unparsed_value_report", jobs.UNPARSED_VALUE_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_feature_sql(spark, folder, name, sql, ordered):
    path = tables_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), sql, ordered=ordered)


def _rank_ok(values, got, q):
    """Whether ``got`` is a value whose rank lies within 1% of the exact position."""
    values = sorted(values)
    n = len(values)
    pos = q * (n - 1)
    tol = 0.01 * n
    return any(v == got and abs(i - pos) <= tol for i, v in enumerate(values))


def test_approximate_medians_are_within_rank_tolerance(spark, mid_dir):
    from churnwise.plans.feature_jobs import account_features_frame

    features = account_features_frame(spark, mid_dir).toPandas()
    for row in jobs.approx_feature_medians(spark, mid_dir).collect():
        col = features[row["feature"]].dropna().astype(float).tolist()
        assert row["non_null"] == len(col)
        assert _rank_ok(col, row["median"], 0.5), row["feature"]


def test_approximate_summary_keeps_exact_statistics(spark, mid_dir):
    exact = {r["feature"]: r for r in jobs.numeric_summary(spark, mid_dir).collect()}
    approx = {r["feature"]: r for r in jobs.approx_numeric_summary(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, row in exact.items():
        for stat in ("count", "mean", "std", "min", "max"):
            assert approx[name][stat] == pytest.approx(row[stat])


def test_approximate_quartiles_are_within_rank_tolerance(spark, mid_dir):
    from churnwise.plans.feature_jobs import account_features_frame

    features = account_features_frame(spark, mid_dir).toPandas()
    for row in jobs.approx_numeric_summary(spark, mid_dir).collect():
        col = features[row["feature"]].dropna().astype(float).tolist()
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(col, row[name], q), (row["feature"], name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_features_within_five_percent(spark, folder):
    import math

    from churnwise.plans import feature_jobs

    path = tables_dir(folder)
    exact = {r["account_id"]: r for r in feature_jobs.usage_features(spark, path).collect()}
    approx = {r["account_id"]: r for r in feature_jobs.approx_unique_features(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        bound = math.ceil(0.05 * row["unique_features_used"])
        assert abs(approx[key]["unique_features_used_approx"] - row["unique_features_used"]) <= bound
        assert approx[key]["usage_event_count"] == row["usage_event_count"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_shares_sum_to_one(spark, folder):
    shares = [r["share"] for r in jobs.target_distribution(spark, tables_dir(folder)).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_one_hot_indicators_sum_to_one_for_known_values(spark, mid_dir):
    from pyspark.sql import functions as F

    from churnwise.plans import model_jobs

    long = model_jobs.one_hot(spark, mid_dir)
    sums = long.groupBy("account_id", "source_column").agg(F.sum("indicator").alias("s"))
    assert sums.where(~F.col("s").isin(0.0, 1.0)).count() == 0
    modes = model_jobs.impute_mode(spark, mid_dir)
    known = modes.select("account_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).isNotNull().alias("known"))
        for c in ("industry", "country", "referral_source", "plan_tier")
    ])))
    joined = sums.join(known, ["account_id", "source_column"])
    assert joined.where(F.col("known") & (F.col("s") != 1.0)).count() == 0
