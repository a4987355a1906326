"""Revenue movements and cohort retention: against SQL, and on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.plans import retention_jobs as jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir

JAN, FEB, MAR, APR = (dt.datetime(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("revenue_movements", jobs.REVENUE_MOVEMENTS_SQL), ("cohort_retention", jobs.COHORT_RETENTION_SQL)])
def test_job_matches_sql(spark, folder, name, sql):
    path = tables_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), sql)


def test_revenue_moves_only_where_an_account_changes(spark):
    rows = [
        ("A", JAN, MAR, 10.0), ("A", MAR, None, 15.0),  # one plan replaces another
        ("B", JAN, dt.datetime(2024, 1, 20), 99.0),  # over before the month ends
        ("C", JAN, APR, 7.0), ("D", FEB, None, None), (None, JAN, None, 5.0), ("E", None, None, 5.0),
    ]
    schema = "account_id string, start_date timestamp_ntz, end_date timestamp_ntz, mrr_amount double"
    found = [tuple(r)[1:] for r in jobs.monthly_revenue(spark.createDataFrame(rows, schema)).orderBy("month").collect()]
    assert found == [(0, 17, 0, 0, 0, 17), (17, 0, 0, 0, 0, 17), (17, 0, 5, 0, 0, 22), (22, 0, 0, 0, 7, 15)]
    assert jobs.monthly_revenue(spark.createDataFrame([], schema)).isEmpty()


def test_cohorts_lose_only_accounts_flagged_as_churned(spark):
    accounts = spark.createDataFrame(
        [("A", JAN, True), ("B", JAN, False), ("C", JAN, True), ("D", MAR, True), ("E", None, False)],
        "account_id string, signup_date timestamp_ntz, churn_flag boolean")
    churn = spark.createDataFrame([("A", FEB), ("B", FEB), ("D", JAN)], "account_id string, churn_date timestamp_ntz")
    found = sorted(tuple(r) for r in jobs.retention_by_cohort(accounts, churn, MAR).collect())
    assert found == [
        (JAN.date(), 0, 2, 2, 1.0), (JAN.date(), 1, 2, 1, 0.5), (JAN.date(), 2, 2, 1, 0.5), (MAR.date(), 0, 1, 0, 0.0)]
