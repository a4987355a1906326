"""Point-in-time feature rules on small hand-built raw tables (dates and flags as text)."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators import features as feat
from churnwise.operators import snapshots as snap
from churnwise.operators.typed import type_tables
from churnwise.schemas import RAW_SCHEMAS
from churnwise.sources.tables import RawTables

ACC = RAW_SCHEMAS["accounts"]
SUB = RAW_SCHEMAS["subscriptions"]
USE = RAW_SCHEMAS["feature_usage"]
TIC = RAW_SCHEMAS["support_tickets"]
CHU = RAW_SCHEMAS["churn_events"]


def account(aid, signup, churn="False"):
    return (aid, f"name {aid}", "FinTech", "US", signup, "organic", "Pro", 5, "False", churn)


def subscription(sid, aid, start, end=None, churn="False", mrr=100.0, arr=1200.0, seats=10, billing="annual",
                 upgrade="False", renew="True"):
    return (sid, aid, start, end, "Pro", seats, mrr, arr, "False", upgrade, "False", churn, billing, renew)


def usage(uid, sid, day, feature="reporting", count=10, secs=120, errors=2, beta="True"):
    return (uid, sid, day, feature, count, secs, errors, beta)


def ticket(tid, aid, submitted, closed, hours, priority, response, satisfaction, escalated):
    return (tid, aid, submitted, closed, hours, priority, response, satisfaction, escalated)


def churn_event(eid, aid, day):
    return (eid, aid, day, "price", 0.0, "False", "False", "False", None)


def tables(spark, accounts=(), subscriptions=(), usages=(), tickets=(), churns=()):
    raw = RawTables(
        accounts=spark.createDataFrame(list(accounts), ACC),
        subscriptions=spark.createDataFrame(list(subscriptions), SUB),
        feature_usage=spark.createDataFrame(list(usages), USE),
        support_tickets=spark.createDataFrame(list(tickets), TIC),
        churn_events=spark.createDataFrame(list(churns), CHU),
    )
    return type_tables(raw)


def test_snapshot_rule_and_age(spark):
    typed = tables(
        spark,
        accounts=[account("A", "2024-01-01", "True"), account("B", "2024-01-10", "True"),
                  account("C", "2024-02-01", "False"), account("D", None, "True")],
        subscriptions=[subscription("S-A", "A", "2024-01-01", "2024-03-10", churn="True"),
                       subscription("S-B", "B", "2024-01-10", "2024-04-01", churn="True"),
                       subscription("S-C", "C", "2024-02-01", "2024-03-01", churn="True")],
        churns=[churn_event(1, "A", "2024-03-05"), churn_event(2, "C", "2024-01-15")],
    )
    end = dt.datetime(2024, 4, 30)
    out = {r["account_id"]: r for r in feat.build_snapshots(typed, end).collect()}
    assert out["A"]["snapshot_date"] == dt.datetime(2024, 3, 4) and out["A"]["account_age_days"] == 63
    assert out["B"]["snapshot_date"] == dt.datetime(2024, 3, 31) and out["B"]["account_age_days"] == 81
    assert out["C"]["snapshot_date"] == end and out["C"]["account_age_days"] == 89
    assert out["D"]["snapshot_date"] == end and out["D"]["account_age_days"] is None


def test_churn_time_of_day_is_kept_and_age_is_whole_days(spark):
    typed = tables(
        spark,
        accounts=[account("A", "2024-01-01 12:00:00", "True")],
        churns=[churn_event(1, "A", "2024-01-03 11:00:00")],
    )
    row = feat.build_snapshots(typed, dt.datetime(2024, 5, 1)).first()
    assert row["snapshot_date"] == dt.datetime(2024, 1, 2, 11, 0)
    assert row["account_age_days"] == 0


def test_subscription_cutoff_keeps_same_day_drops_next_day(spark):
    typed = tables(
        spark,
        accounts=[account("A", "2024-01-01", "True")],
        subscriptions=[subscription("S-1", "A", "2024-02-01"), subscription("S-2", "A", "2024-02-10"),
                       subscription("S-3", "A", "2024-02-11")],
        churns=[churn_event(1, "A", "2024-02-11")],
    )
    snaps = feat.build_snapshots(typed, dt.datetime(2024, 4, 30))
    kept = sorted(r["subscription_id"] for r in snap.subscriptions_at_snapshot(typed.subscriptions, snaps).collect())
    assert kept == ["S-1", "S-2"]


def test_support_views_are_independent(spark):
    typed = tables(
        spark,
        accounts=[account("A", "2024-01-01", "True")],
        tickets=[
            ticket("T-before", "A", "2024-02-09", "2024-02-09 03:00:00", 3.0, "urgent", 20.0, 4.0, "True"),
            ticket("T-open", "A", "2024-02-08", "2024-02-12", 96.0, "low", 40.0, 1.0, "False"),
            ticket("T-after", "A", "2024-02-11", "2024-02-11", 1.0, "high", 5.0, 5.0, "True"),
            ticket("T-bad-submit", "A", "TBD", "2024-02-05", 7.0, "High", 10.0, None, "False"),
        ],
        churns=[churn_event(1, "A", "2024-02-11")],
    )
    snaps = feat.build_snapshots(typed, dt.datetime(2024, 4, 30))
    visible = snap.tickets_at_snapshot(typed.support_tickets, snaps)
    row = feat.support_features(visible).first()
    assert row["ticket_count"] == 2
    assert row["urgent_ticket_rate"] == 0.5 and row["low_priority_ticket_rate"] == 0.5
    assert row["avg_resolution_hours"] == pytest.approx(5.0)
    assert row["avg_satisfaction_score"] == 4.0 and row["escalation_rate"] == 0.5
    assert row["has_escalation"] is True


def test_usage_goes_through_visible_subscriptions_only(spark):
    typed = tables(
        spark,
        accounts=[account("A", "2024-01-01", "True")],
        subscriptions=[subscription("S-1", "A", "2024-01-01")],
        usages=[usage(1, "S-1", "2024-02-09", "reporting", 10, 120, 2, "True"),
                usage(2, "S-1", "2024-02-11", "exports", 99, 999, 9, "False"),
                usage(3, "S-unknown", "2024-02-09", "automation", 50, 500, 5, "True"),
                usage(4, None, "2024-02-09", "automation", 50, 500, 5, "True")],
        churns=[churn_event(1, "A", "2024-02-11")],
    )
    snaps = feat.build_snapshots(typed, dt.datetime(2024, 4, 30))
    visible = snap.subscriptions_at_snapshot(typed.subscriptions, snaps)
    row = feat.usage_features(snap.usage_at_snapshot(typed.feature_usage, visible)).first()
    assert row["usage_event_count"] == 1 and row["total_usage_count"] == 10
    assert row["total_error_count"] == 2 and row["unique_features_used"] == 1
    assert row["beta_feature_rate"] == 1.0 and row["has_usage"] is True


def _whole_table(spark, extra_usage=()):
    return tables(
        spark,
        accounts=[account("A", "2024-01-01", "False"), account("B", "2024-01-10", "False")],
        subscriptions=[subscription("S-1", "A", "2024-01-01", upgrade="True")],
        usages=[usage(1, "S-1", "2024-01-20", "reporting", 20, 300, 2, "False"), *extra_usage],
        tickets=[ticket("T-1", "A", "2024-01-15", "2024-01-16", 24.0, "high", 30.0, 3.0, "False")],
    )


def test_whole_table_defaults_and_ratios(spark):
    typed = _whole_table(spark)
    assert snap.observation_end_value(typed) == dt.datetime(2024, 1, 20)
    rows = {r["account_id"]: r for r in feat.build_account_features(typed).collect()}
    a, b = rows["A"], rows["B"]
    assert a["total_usage_count"] == 20 and a["total_error_count"] == 2 and a["ticket_count"] == 1
    assert a["error_rate"] == pytest.approx(0.1) and a["tickets_per_usage"] == pytest.approx(0.05)
    assert a["usage_per_day"] == pytest.approx(20 / 19)
    assert a["tickets_per_month"] == pytest.approx(1.0) and a["duration_per_month"] == pytest.approx(300.0)
    assert a["arr_per_subscription"] == pytest.approx(1200.0) and a["has_upgrade"] is True
    assert b["subscription_count"] == 0 and b["ticket_count"] == 0 and b["usage_event_count"] == 0
    assert b["has_usage"] is False and b["has_escalation"] is False
    assert b["total_arr"] is None and b["arr_per_subscription"] is None and b["avg_mrr"] is None
    assert list(rows["A"].asDict()) == list(feat.FEATURE_TABLE_COLUMNS)


def test_activity_after_cutoff_leaves_churned_features_unchanged(spark):
    churned = dict(
        accounts=[account("A", "2024-01-01", "True")],
        subscriptions=[subscription("S-1", "A", "2024-01-01")],
        usages=[usage(1, "S-1", "2024-01-20")],
        churns=[churn_event(1, "A", "2024-02-01")],
    )
    base = tables(spark, **churned)
    late = dict(churned)
    late["usages"] = churned["usages"] + [usage(2, "S-1", "2024-02-01", "exports", 99), usage(3, "S-1", "2024-03-01")]
    late["subscriptions"] = churned["subscriptions"] + [subscription("S-2", "A", "2024-02-05")]
    late["tickets"] = [ticket("T-9", "A", "2024-02-02", None, None, "urgent", 1.0, 1.0, "True")]
    after = tables(spark, **late)
    end = dt.datetime(2024, 6, 30)
    one = feat.build_account_features(base, end).first().asDict()
    two = feat.build_account_features(after, end).first().asDict()
    assert one == two
    audit = snap.excluded_activity(after.accounts, after.subscriptions, after.feature_usage,
                                   after.support_tickets, feat.build_snapshots(after, end)).first()
    assert (audit["late_subscriptions"], audit["late_usage_events"], audit["late_tickets"]) == (1, 2, 1)


def test_no_date_anywhere_fails(spark):
    typed = tables(spark, accounts=[account("A", "n/a")])
    with pytest.raises(ValueError):
        snap.observation_end_value(typed)
    with pytest.raises(Exception):
        snap.observation_end_frame(typed).collect()


def test_feature_plan_has_no_python_udfs(spark):
    typed = _whole_table(spark)
    plan = feat.build_account_features(typed)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_usage_join_survives_a_hot_subscription(spark):
    hot = [usage(i, "S-HOT", "2024-01-05", f"f{i % 7}", 1, 1, 0, "False") for i in range(3000)]
    cold = [usage(10_000 + i, f"S-{i}", "2024-01-05", "x", 1, 1, 0, "False") for i in range(50)]
    typed = tables(
        spark,
        accounts=[account("BIG", "2023-01-01")] + [account(f"A{i}", "2023-01-01") for i in range(50)],
        subscriptions=[subscription("S-HOT", "BIG", "2023-01-01")]
        + [subscription(f"S-{i}", f"A{i}", "2023-01-01") for i in range(50)],
        usages=hot + cold,
    )
    rows = {r["account_id"]: r for r in feat.build_account_features(typed).select(
        "account_id", "usage_event_count", "unique_features_used").collect()}
    assert rows["BIG"]["usage_event_count"] == 3000 and rows["BIG"]["unique_features_used"] == 7
    assert sum(r["usage_event_count"] for r in rows.values()) == 3050


def test_flagship_scans_read_only_needed_columns(spark, small_dir):
    import contextlib
    import io

    from churnwise.plans.feature_jobs import account_features_frame

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        account_features_frame(spark, small_dir).explain("formatted")
    plan = buf.getvalue()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas, plan
    for unused in ("feedback_text", "reason_code", "refund_amount_usd", "plan_tier:string,seats:bigint,mrr"):
        assert all(unused not in s for s in schemas), unused
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_usage_is_not_sorted_to_find_its_subscription(spark):
    day = dt.datetime(2024, 1, 1)
    usage = spark.createDataFrame(
        [(1, "S1", day, "export", 2, 3, 0, False), (2, "S1", day + dt.timedelta(days=9), "export", 2, 3, 0, False),
         (3, "S2", day, "export", 2, 3, 0, False), (4, None, day, "export", 2, 3, 0, False)],
        "usage_id long, subscription_id string, usage_date timestamp_ntz, feature_name string, usage_count long, "
        "usage_duration_secs long, error_count long, is_beta_feature boolean")
    owners = spark.createDataFrame([("S1", "A1", day), (None, "A1", day)], "subscription_id string, account_id string, snapshot_date timestamp_ntz")
    seen = snap.usage_at_snapshot(usage, owners)
    assert [(r["usage_id"], r["account_id"]) for r in seen.collect()] == [(1, "A1")]
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
