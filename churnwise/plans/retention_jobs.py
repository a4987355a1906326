"""Jobs on what churn costs: revenue movements per month and retention per signup cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import snapshots as snap
from churnwise.plans.feature_jobs import load_typed_tables
from churnwise.plans.feature_sql import FIRST_CHURN_DATE_SQL, OBSERVATION_END_SQL, TYPED_ACCOUNTS_SQL, TYPED_SUBSCRIPTIONS_SQL


def monthly_revenue(subscriptions: DataFrame) -> DataFrame:
    """Recurring revenue from opening to closing for every calendar month.

    A subscription counts at the end of each month from the one it starts in to the one before
    it ends in. So an account's revenue changes only in those two months: changes are summed per
    account and month before anything is ordered, and no row is made for the months between.
    Subscriptions without an account or a start are left out; no subscriptions give no months.
    """
    known = subscriptions.where("account_id IS NOT NULL AND start_date IS NOT NULL").select(
        "account_id", F.trunc("start_date", "MM").alias("start"), F.trunc("end_date", "MM").alias("end"),
        F.coalesce("mrr_amount", F.lit(0.0)).alias("mrr"))
    change = lambda month, sign: F.struct(
        F.col(month).alias("month"), (F.col("mrr") * sign).alias("mrr"), F.lit(sign).alias("subscriptions"))
    changes = (
        known.where("end IS NULL OR end > start")
        .select("account_id", F.explode(F.array(change("start", 1), change("end", -1))).alias("change"))
        .where("change.month IS NOT NULL")
        .groupBy("account_id", "change.month")
        .agg(F.sum("change.mrr").alias("mrr"), F.sum("change.subscriptions").alias("subscriptions")))

    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    after, active = F.sum("mrr").over(so_far), F.sum("subscriptions").over(so_far)
    accounts = changes.select(
        "month", "mrr", after.alias("after"), (after - F.col("mrr")).alias("before"),
        (active > 0).alias("now"), (active > F.col("subscriptions")).alias("earlier"))
    total = lambda case, value: F.coalesce(F.sum(F.when(F.expr(case), F.expr(value))), F.lit(0.0))
    movements = accounts.groupBy("month").agg(
        total("now AND NOT earlier", "after").alias("new_mrr"),
        total("now AND earlier AND mrr > 0", "mrr").alias("expansion_mrr"),
        total("now AND earlier AND mrr < 0", "-mrr").alias("contraction_mrr"),
        total("earlier AND NOT now", "before").alias("churned_mrr"))

    months = known.agg(F.min("start").alias("first"), F.max(F.greatest("start", "end")).alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per calendar month, so a running sum over all of them is small.
    in_order = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.expr("new_mrr + expansion_mrr - contraction_mrr - churned_mrr")
    closing = F.sum(net).over(in_order)
    amount = lambda value, name: (F.round(value, 2) + F.lit(0.0)).alias(name)  # adding 0 turns -0 into 0
    return months.join(movements, "month", "left").fillna(0.0).select(
        "month", amount(closing - net, "opening_mrr"),
        *(amount(F.col(c), c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")),
        amount(closing, "closing_mrr"))


def retention_by_cohort(accounts: DataFrame, first_churn: DataFrame, observation_end: dt.datetime) -> DataFrame:
    """Accounts of each signup month that are still customers after each month.

    Only accounts flagged as churned leave, at their first churn. Flagged accounts without a
    churn date and accounts without a signup date are left out. Accounts are counted per
    cohort and month of leaving first; all that follows is as small as the calendar.
    """
    known = accounts.join(first_churn, "account_id", "left").where(
        "signup_date IS NOT NULL AND (NOT churn_flag OR churn_date IS NOT NULL)")
    cohort = F.trunc("signup_date", "MM")
    month_of = lambda date: F.year(date) * 12 + F.month(date)
    left_after = F.when(F.col("churn_flag"), F.greatest(month_of("churn_date") - month_of("signup_date"), F.lit(0)))
    leaving = known.groupBy(cohort.alias("cohort_month"), left_after.alias("month_number")).agg(F.count("*").alias("left"))

    last = F.lit(observation_end.year * 12 + observation_end.month)
    months = leaving.groupBy("cohort_month").agg(F.sum("left").alias("accounts")).select(
        "cohort_month", "accounts", F.explode(F.sequence(F.lit(0), last - month_of("cohort_month"))).alias("month_number"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    retained = F.col("accounts") - F.coalesce(F.sum("left").over(so_far), F.lit(0))
    return months.join(leaving, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "accounts", retained.alias("retained_accounts"),
        (retained / F.col("accounts")).alias("retention_rate"))


def revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recurring revenue of all subscriptions: new, expansion, contraction and churned."""
    return monthly_revenue(load_typed_tables(spark, tables_dir).subscriptions)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention curve of every signup month up to the observation end."""
    typed = load_typed_tables(spark, tables_dir)
    first_churn = snap.first_churn_dates(typed.subscriptions, typed.churn_events)
    return retention_by_cohort(typed.accounts, first_churn, snap.observation_end_value(typed))


REVENUE_MOVEMENTS_SQL = f"""
WITH s AS (
  SELECT account_id, start_date, end_date, coalesce(mrr_amount, 0) AS mrr
  FROM ({TYPED_SUBSCRIPTIONS_SQL}) WHERE account_id IS NOT NULL AND start_date IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(start_date)),
    date_trunc('month', greatest(max(start_date), max(end_date))), INTERVAL 1 MONTH)) AS month FROM s),
ends AS (
  SELECT m.month, s.account_id, sum(s.mrr) AS mrr FROM months m JOIN s
  ON s.start_date < m.month + INTERVAL 1 MONTH AND (s.end_date IS NULL OR s.end_date >= m.month + INTERVAL 1 MONTH)
  GROUP BY ALL),
pairs AS (
  SELECT coalesce(n.month, p.month + INTERVAL 1 MONTH) AS month, p.mrr AS before, n.mrr AS after
  FROM ends n FULL JOIN ends p ON n.account_id = p.account_id AND n.month = p.month + INTERVAL 1 MONTH)
SELECT CAST(month AS DATE) AS month,
  round(coalesce(sum(before), 0), 2) AS opening_mrr,
  round(coalesce(sum(after) FILTER (before IS NULL), 0), 2) AS new_mrr,
  round(coalesce(sum(after - before) FILTER (after > before), 0), 2) AS expansion_mrr,
  round(coalesce(sum(before - after) FILTER (after < before), 0), 2) AS contraction_mrr,
  round(coalesce(sum(before) FILTER (after IS NULL), 0), 2) AS churned_mrr,
  round(coalesce(sum(after), 0), 2) AS closing_mrr
FROM months LEFT JOIN pairs USING (month) GROUP BY month
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT date_trunc('month', signup_date) AS cohort, CASE WHEN churn_flag THEN churn_date END AS churned
  FROM ({TYPED_ACCOUNTS_SQL}) LEFT JOIN ({FIRST_CHURN_DATE_SQL}) USING (account_id)
  WHERE signup_date IS NOT NULL AND (NOT churn_flag OR churn_date IS NOT NULL)),
months AS (
  SELECT cohort, unnest(generate_series(cohort, (SELECT observation_end FROM ({OBSERVATION_END_SQL})), INTERVAL 1 MONTH)) AS month
  FROM (SELECT DISTINCT cohort FROM a))
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number,
  count(*) AS accounts, count(*) FILTER (churned IS NULL OR churned >= month + INTERVAL 1 MONTH) AS retained_accounts,
  count(*) FILTER (churned IS NULL OR churned >= month + INTERVAL 1 MONTH) / count(*) AS retention_rate
FROM months JOIN a USING (cohort) GROUP BY cohort, month
"""
