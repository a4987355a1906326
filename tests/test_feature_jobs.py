"""Feature jobs against their SQL statements on the shared tables, clean and dirty."""

from __future__ import annotations

import pytest

from churnwise.plans import feature_jobs as jobs
from churnwise.plans import feature_sql as ref
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir

CASES = [
    ("observation_end", ref.OBSERVATION_END_SQL),
    ("first_churn_date", ref.FIRST_CHURN_DATE_SQL),
    ("snapshot_dates", ref.SNAPSHOT_DATES_SQL),
    ("subscriptions_at_snapshot", ref.SUBSCRIPTIONS_AT_SNAPSHOT_SQL),
    ("tickets_at_snapshot", ref.TICKETS_AT_SNAPSHOT_SQL),
    ("usage_at_snapshot", ref.USAGE_AT_SNAPSHOT_SQL),
    ("subscription_features", ref.SUBSCRIPTION_FEATURES_SQL),
    ("usage_features", ref.USAGE_FEATURES_SQL),
    ("ticket_submission_features", ref.TICKET_SUBMISSION_FEATURES_SQL),
    ("ticket_resolution_features", ref.TICKET_RESOLUTION_FEATURES_SQL),
    ("support_features", ref.SUPPORT_FEATURES_SQL),
    ("excluded_activity_audit", ref.EXCLUDED_ACTIVITY_AUDIT_SQL),
    ("account_features", ref.ACCOUNT_FEATURES_SQL),
    ("typed_accounts", ref.TYPED_ACCOUNTS_SQL),
    ("typed_subscriptions", ref.TYPED_SUBSCRIPTIONS_SQL),
    ("typed_feature_usage", ref.TYPED_FEATURE_USAGE_SQL),
    ("typed_support_tickets", ref.TYPED_SUPPORT_TICKETS_SQL),
    ("typed_churn_events", ref.TYPED_CHURN_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_feature_sql(spark, folder, name, sql):
    path = tables_dir(folder)
    result = getattr(jobs, name)(spark, path)
    assert_same_rows(result, duck_for(path), sql)


def test_feature_table_has_one_row_per_account(spark, mid_dir):
    features = jobs.account_features_frame(spark, mid_dir)
    accounts = spark.read.parquet(f"{mid_dir}/accounts.parquet")
    assert features.count() == accounts.count()
    assert features.select("account_id").distinct().count() == accounts.count()
    assert len(features.columns) == 55


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_late_activity_for_accounts_observed_to_the_end(spark, folder):
    from pyspark.sql import functions as F

    from churnwise.operators.snapshots import timestamp_literal

    path = tables_dir(folder)
    end = jobs.observation_end(spark, path).first()["observation_end"]
    snaps = jobs.snapshot_dates(spark, path)
    audit = jobs.excluded_activity_audit(spark, path)
    at_end = audit.join(snaps.where(F.col("snapshot_date") == timestamp_literal(end)), "account_id")
    assert at_end.count() > 0
    late = at_end.where((F.col("late_subscriptions") + F.col("late_usage_events") + F.col("late_tickets")) > 0)
    assert late.count() == 0
    assert audit.count() == spark.read.parquet(f"{path}/accounts.parquet").count()


def test_results_do_not_depend_on_the_session_time_zone(spark, mid_dir):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    for name in ("snapshot_dates", "usage_features"):
        here = sorted(tuple(r) for r in getattr(jobs, name)(spark, mid_dir).collect())
        there = sorted(tuple(r) for r in getattr(jobs, name)(other, mid_dir).collect())
        assert here == there, name
