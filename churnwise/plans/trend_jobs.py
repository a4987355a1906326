"""Jobs on how usage develops and why accounts leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.parsing import parse_flag
from churnwise.operators import features as feat
from churnwise.operators import snapshots as snap
from churnwise.plans.feature_jobs import load_typed_tables
from churnwise.sources.tables import read_raw_table


def reason_summary(churn_events: DataFrame) -> DataFrame:
    """Events, accounts, refunds and reactivation share per reason code of raw churn events.

    Re-sent copies of an event count once. Reasons are compared as exact text, and events
    without one form their own row.
    """
    events = churn_events.dropDuplicates(["churn_event_id"])
    return events.groupBy("reason_code").agg(
        F.count("*").alias("events"),
        F.countDistinct("account_id").alias("accounts"),
        F.coalesce(F.sum("refund_amount_usd"), F.lit(0.0)).alias("total_refund_usd"),
        F.avg(parse_flag("is_reactivation").cast("double")).alias("reactivation_share"),
    )


def monthly_usage(usage: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Usage and errors per account and month, from its first usage to its cutoff.

    ``usage`` holds the events visible at each account's cutoff. Months without any have a row
    of zeros, so that a trend shows the drop; the last month may be cut short by the cutoff.
    """
    month = F.trunc("usage_date", "MM")
    used = usage.groupBy("account_id", month.alias("month")).agg(
        F.count("*").alias("usage_event_count"),
        F.sum("usage_count").alias("total_usage_count"),
        F.sum("error_count").alias("total_error_count"),
    )
    # The cutoff is the day after the snapshot; a month that begins there is not seen.
    last_seen = snap.cutoff_of(F.col("snapshot_date")) - F.expr("INTERVAL '0.000001' SECOND")
    months = (
        used.groupBy("account_id").agg(F.min("month").alias("first"))
        .join(snapshots.select("account_id", F.trunc(last_seen, "MM").alias("last")), "account_id")
        .select("account_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    return months.join(used, ["account_id", "month"], "left").fillna(0)


def churn_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why accounts left: churn events per reason code."""
    return reason_summary(read_raw_table(spark, tables_dir, "churn_events"))


def monthly_usage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage of every account that used a feature before its cutoff."""
    typed = load_typed_tables(spark, tables_dir)
    snapshots = feat.build_snapshots(typed)
    visible = snap.subscriptions_at_snapshot(typed.subscriptions, snapshots)
    return monthly_usage(snap.usage_at_snapshot(typed.feature_usage, visible), snapshots)


CHURN_REASON_SUMMARY_SQL = r"""
WITH e AS (SELECT DISTINCT ON (churn_event_id) * FROM churn_events)
SELECT reason_code, count(*) AS events, count(DISTINCT account_id) AS accounts,
       coalesce(sum(refund_amount_usd), 0.0) AS total_refund_usd,
       avg(CASE WHEN lower(trim(is_reactivation, ' ' || chr(9) || chr(10) || chr(13))) IN ('true', '1', 'yes')
                THEN 1.0 ELSE 0.0 END) AS reactivation_share
FROM e GROUP BY reason_code
"""
