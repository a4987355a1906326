"""Joins with hot keys in a session without the library's settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.operators import features, snapshots
from churnwise.operators.hot_keys import divided_join, hot_keys


@pytest.fixture(scope="module")
def plain(spark):
    """A session whose joins shuffle and are never planned anew."""
    session = spark.newSession()
    for name, value in {"adaptive.enabled": "false", "autoBroadcastJoinThreshold": "-1", "shuffle.partitions": "16"}.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def tickets(session, rows=20_000):
    """A third of all tickets belong to account 0, some to none."""
    ids = session.range(rows)
    account = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 1000 == 1, None).otherwise(F.col("id") % 4999)
    return ids.select(F.col("id").cast("string").alias("ticket_id"), account.cast("string").alias("account_id"))


def test_only_keys_with_a_large_share_are_hot(plain):
    assert hot_keys(tickets(plain), "account_id") == ["0"]
    assert hot_keys(tickets(plain).limit(0), "account_id") == []


def test_a_hot_account_is_divided_and_its_features_stay(plain):
    rows = tickets(plain)
    end = F.lit("2024-12-31").cast("timestamp_ntz")
    cutoffs = rows.where("account_id is not null").select("account_id").distinct().withColumn("snapshot_date", end)
    joined = divided_join(rows, cutoffs, "account_id", "ticket_id")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows.where("account_id is not null").count() and max(sizes) < 2.5 * sum(sizes) / len(sizes)
    known = rows.withColumns({
        "submitted_at": F.lit("2024-01-01").cast("timestamp_ntz"), "closed_at": F.lit(None).cast("timestamp_ntz"),
        "priority": F.lit("high"), "escalation_flag": F.lit(False),
        **{c: F.lit(1.0) for c in ("resolution_time_hours", "first_response_time_minutes", "satisfaction_score")}})
    found = features.support_features(snapshots.tickets_at_snapshot(known, cutoffs))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan.split("SortMergeJoin")[0].split("Exchange")[-1]
    expected = {r["account_id"]: r["count"] for r in rows.where("account_id is not null").groupBy("account_id").count().collect()}
    assert {r["account_id"]: r["ticket_count"] for r in found.collect()} == expected
