"""Validated load, monthly panel, forecasts and worklist: against SQL, rebuilt features and small cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from churnwise.plans import load_jobs
from churnwise.schemas import RAW_SCHEMAS
from churnwise.sources.tables import RawTables, read_raw_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validated_load_matches_sql(spark, folder):
    path = tables_dir(folder)
    assert_same_rows(load_jobs.validated_load(spark, path), duck_for(path), load_jobs.VALIDATED_LOAD_SQL)


def test_events_are_not_sorted_to_find_their_subscription(spark, small_dir):
    judged = load_jobs.judge_rows(read_raw_tables(spark, small_dir))["feature_usage"]
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [subscription_id" in plan


def test_every_row_is_loaded_or_set_aside(spark, tmp_path):
    # Made-up exports: a subscription of an unknown account, and its usage.
    given = {
        "accounts": [{"account_id": "A"}, {"account_id": "A"}],
        "subscriptions": [{"subscription_id": "S", "account_id": "A", "start_date": "2024-01-05"},
                          {"subscription_id": "T", "account_id": "Z", "start_date": "2024-01-05"},
                          {"subscription_id": "U", "account_id": "A", "start_date": "soon"}],
        "feature_usage": [{"usage_id": 1, "subscription_id": "T", "usage_date": "2024-02-01"},
                          {"usage_id": 2, "subscription_id": "U", "usage_date": "2024-02-01"},
                          {"usage_id": None, "subscription_id": "S", "usage_date": "2024-02-01"},
                          {"usage_id": None, "subscription_id": None, "usage_date": None}],
        "support_tickets": [{"ticket_id": "K", "account_id": "A"}] * 3,
        "churn_events": [],
    }
    raw = RawTables(**{name: spark.createDataFrame(
        [tuple(row.get(c) for c in RAW_SCHEMAS[name].names) for row in rows], RAW_SCHEMAS[name]) for name, rows in given.items()})
    counts = {(r[0], r[1]): r[2] for r in load_jobs.load_validated(spark, raw, str(tmp_path)).collect()}
    assert len(counts) == 20
    assert {k: n for k, n in counts.items() if n} == {
        ("accounts", "repeated"): 1, ("accounts", "clean"): 1, ("subscriptions", "clean"): 1, ("subscriptions", "no_account"): 1,
        ("subscriptions", "no_date"): 1, ("feature_usage", "no_account"): 2, ("feature_usage", "clean"): 2,
        ("support_tickets", "repeated"): 2, ("support_tickets", "no_date"): 1}
    aside = spark.read.parquet(f"{tmp_path}/quarantine/subscriptions").collect()
    assert {(r["table_name"], r["outcome"], r["start_date"]) for r in aside} == {
        ("subscriptions", "no_account", "2024-01-05"), ("subscriptions", "no_date", "soon")}
    assert spark.read.parquet(f"{tmp_path}/clean/subscriptions").first()["start_date"] == dt.datetime(2024, 1, 5)
