"""Feature-building jobs over a folder of raw export tables.

Every job takes the SparkSession and the folder holding the raw tables and returns a
DataFrame; jobs that must persist their output write it under the session's shared
checkpoint folder (or under a folder given by the caller) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import features as feat
from churnwise.operators import snapshots as snap
from churnwise.operators.typed import TypedTables, type_table, type_tables
from churnwise.session import new_work_dir
from churnwise.sources.sinks import write_and_reload
from churnwise.sources.tables import read_raw_table, read_raw_tables


def load_typed_tables(spark: SparkSession, tables_dir: str) -> TypedTables:
    """The five raw exports of ``tables_dir``, typed (lazy)."""
    return type_tables(read_raw_tables(spark, tables_dir))


def write_typed_table(spark: SparkSession, tables_dir: str, table: str, output_path: str) -> DataFrame:
    """Type one raw export and write it; returns the written table."""
    typed = type_table(read_raw_table(spark, tables_dir, table), table)
    return write_and_reload(spark, typed, output_path)


def _typed_job(table: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return write_typed_table(spark, tables_dir, table, new_work_dir(spark, f"typed_{table}"))

    job.__name__ = f"typed_{table}"
    job.__doc__ = f"Type the raw {table} export (dates and flags parsed) and write it."
    return job


typed_accounts = _typed_job("accounts")
typed_subscriptions = _typed_job("subscriptions")
typed_feature_usage = _typed_job("feature_usage")
typed_support_tickets = _typed_job("support_tickets")
typed_churn_events = _typed_job("churn_events")


def observation_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest parsed date over the seven date columns, cut to midnight; fails if none."""
    return snap.observation_end_frame(load_typed_tables(spark, tables_dir))


def first_churn_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the earliest churn instant from events and churned subscriptions."""
    typed = load_typed_tables(spark, tables_dir)
    return snap.first_churn_dates(typed.subscriptions, typed.churn_events)


def snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the observation cutoff and the account's age at it."""
    return feat.build_snapshots(load_typed_tables(spark, tables_dir))


def subscriptions_at_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions started before their account's cutoff."""
    typed = load_typed_tables(spark, tables_dir)
    return snap.subscriptions_at_snapshot(typed.subscriptions, feat.build_snapshots(typed))


def tickets_at_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets visible at their account's cutoff, as submitted and as closed."""
    typed = load_typed_tables(spark, tables_dir)
    return snap.tickets_at_snapshot(typed.support_tickets, feat.build_snapshots(typed))


def usage_at_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage events attributed to accounts through visible subscriptions."""
    typed = load_typed_tables(spark, tables_dir)
    visible = snap.subscriptions_at_snapshot(typed.subscriptions, feat.build_snapshots(typed))
    return snap.usage_at_snapshot(typed.feature_usage, visible)


def excluded_activity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, subscriptions, usage events and tickets at or after its cutoff.

    The snapshots feed three late-activity branches, so they are materialised once.
    """
    typed = load_typed_tables(spark, tables_dir)
    return snap.excluded_activity(
        typed.accounts,
        typed.subscriptions,
        typed.feature_usage,
        typed.support_tickets,
        feat.materialise(feat.build_snapshots(typed)),
    )


def subscription_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, revenue, seat, plan-change and billing features at the cutoff."""
    typed = load_typed_tables(spark, tables_dir)
    visible = snap.subscriptions_at_snapshot(typed.subscriptions, feat.build_snapshots(typed))
    return feat.subscription_features(visible)


def usage_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, usage volume, duration, breadth, error and beta features."""
    return feat.usage_features(usage_at_snapshot(spark, tables_dir))


def _visible_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = load_typed_tables(spark, tables_dir)
    return snap.tickets_at_snapshot(typed.support_tickets, feat.build_snapshots(typed))


def ticket_submission_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, submitted-ticket count and priority shares."""
    return feat.ticket_submission_features(_visible_tickets(spark, tables_dir))


def ticket_resolution_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, features of tickets closed before the cutoff."""
    return feat.ticket_resolution_features(_visible_tickets(spark, tables_dir))


def support_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, submission and resolution features side by side."""
    return feat.support_features(_visible_tickets(spark, tables_dir))


def account_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table as a lazy DataFrame (not written)."""
    return feat.build_account_features(load_typed_tables(spark, tables_dir))


def write_account_features(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Build the feature table, write it (replacing earlier output) and return it."""
    return write_and_reload(spark, account_features_frame(spark, tables_dir), output_path)


def account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship job: one point-in-time feature row per account, written to shared storage."""
    return write_account_features(spark, tables_dir, new_work_dir(spark, "account_features"))


def approx_unique_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, an approximate distinct-feature count before the cutoff."""
    return feat.approx_unique_features(usage_at_snapshot(spark, tables_dir))
