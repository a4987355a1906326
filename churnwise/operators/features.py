"""Per-account feature groups and the point-in-time feature table.

Each feature group is aggregated to one row per account *before* it is joined to the
accounts, which prevents fan-out between the activity tables. All aggregates are
built-in and partially aggregated before their shuffle, so a hot account costs each task one
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import floor_at, share_equal, share_true
from churnwise.operators import snapshots as snap
from churnwise.operators.typed import TypedTables
from churnwise.session import checkpoint_root

SUBSCRIPTION_FEATURES = (
    "avg_mrr", "max_mrr", "avg_arr", "max_arr", "total_arr", "avg_seats", "max_seats",
    "subscription_count", "has_upgrade", "has_downgrade", "auto_renew_rate", "trial_rate",
    "monthly_billing_rate", "annual_billing_rate",
)
USAGE_FEATURES = (
    "total_usage_count", "avg_usage_count", "total_usage_duration_secs",
    "avg_usage_duration_secs", "unique_features_used", "total_error_count", "avg_error_count",
    "beta_feature_rate", "usage_event_count", "has_usage",
)
SUBMISSION_FEATURES = (
    "ticket_count", "urgent_ticket_rate", "high_priority_ticket_rate",
    "medium_priority_ticket_rate", "low_priority_ticket_rate",
)
RESOLUTION_FEATURES = (
    "avg_resolution_hours", "max_resolution_hours", "avg_first_response_minutes",
    "avg_satisfaction_score", "min_satisfaction_score", "escalation_rate", "has_escalation",
)
SUPPORT_FEATURES = SUBMISSION_FEATURES + RESOLUTION_FEATURES

ACCOUNT_COLUMNS = (
    "account_id", "account_name", "industry", "country", "referral_source", "plan_tier",
    "seats", "is_trial", "churn_flag",
)
DERIVED_FEATURES = (
    "tickets_per_month", "usage_per_day", "error_rate", "account_activity_score",
    "errors_per_day", "tickets_per_usage", "tickets_per_feature", "duration_per_month",
    "arr_per_subscription",
)
FEATURE_TABLE_COLUMNS = (
    ACCOUNT_COLUMNS
    + ("account_age_days",)
    + SUBSCRIPTION_FEATURES
    + USAGE_FEATURES
    + SUPPORT_FEATURES
    + DERIVED_FEATURES
)

# Defaults for an account without qualifying rows: counts and rates become 0 and the
# has_ flags false; means, maxima and total_arr stay null.
ZERO_FILLED_COUNTS = (
    "subscription_count", "ticket_count", "usage_event_count", "total_usage_count",
    "total_usage_duration_secs", "total_error_count", "unique_features_used",
)
ZERO_FILLED_RATES = (
    "auto_renew_rate", "trial_rate", "monthly_billing_rate", "annual_billing_rate",
    "beta_feature_rate", "urgent_ticket_rate", "high_priority_ticket_rate",
    "medium_priority_ticket_rate", "low_priority_ticket_rate", "escalation_rate",
)
FALSE_FILLED_FLAGS = ("has_upgrade", "has_downgrade", "has_usage", "has_escalation")

# Ticket priorities with a share feature each, and billing frequencies likewise.
PRIORITY_SHARES = {
    "urgent_ticket_rate": "urgent",
    "high_priority_ticket_rate": "high",
    "medium_priority_ticket_rate": "medium",
    "low_priority_ticket_rate": "low",
}
BILLING_SHARES = {"monthly_billing_rate": "monthly", "annual_billing_rate": "annual"}


def subscription_features(visible_subscriptions: DataFrame) -> DataFrame:
    """Fourteen revenue, seat, plan-change and billing features per account."""
    c = F.col
    return visible_subscriptions.groupBy("account_id").agg(
        F.avg("mrr_amount").alias("avg_mrr"),
        F.max("mrr_amount").alias("max_mrr"),
        F.avg("arr_amount").alias("avg_arr"),
        F.max("arr_amount").alias("max_arr"),
        F.coalesce(F.sum("arr_amount"), F.lit(0.0)).alias("total_arr"),
        F.avg("seats").alias("avg_seats"),
        F.max("seats").alias("max_seats"),
        F.count("subscription_id").alias("subscription_count"),
        F.bool_or(c("upgrade_flag")).alias("has_upgrade"),
        F.bool_or(c("downgrade_flag")).alias("has_downgrade"),
        share_true("auto_renew_flag").alias("auto_renew_rate"),
        share_true("is_trial").alias("trial_rate"),
        *[share_equal("billing_frequency", v).alias(n) for n, v in BILLING_SHARES.items()],
    )


def usage_features(visible_usage: DataFrame) -> DataFrame:
    """Ten volume, duration, breadth, error and beta-share features per account.

    The distinct feature count is exact; Spark plans it as a partial aggregation on
    (account, feature) first, so a hot account never ships its raw rows to one task.
    """
    return (
        visible_usage.groupBy("account_id")
        .agg(
            F.coalesce(F.sum("usage_count"), F.lit(0)).alias("total_usage_count"),
            F.avg("usage_count").alias("avg_usage_count"),
            F.coalesce(F.sum("usage_duration_secs"), F.lit(0)).alias("total_usage_duration_secs"),
            F.avg("usage_duration_secs").alias("avg_usage_duration_secs"),
            F.count_distinct("feature_name").alias("unique_features_used"),
            F.coalesce(F.sum("error_count"), F.lit(0)).alias("total_error_count"),
            F.avg("error_count").alias("avg_error_count"),
            share_true("is_beta_feature").alias("beta_feature_rate"),
            F.count("usage_id").alias("usage_event_count"),
        )
        .withColumn("has_usage", F.col("usage_event_count") > 0)
        .select("account_id", *USAGE_FEATURES)
    )


def _ticket_aggregates(visible_tickets: DataFrame) -> DataFrame:
    """Submission and resolution features from one aggregation over both views.

    Instead of aggregating the two views separately and full-outer-joining them, each
    aggregate reads only its view's rows; ``submitted_rows`` / ``closed_rows`` tell
    which sides an account has.
    """
    sub = F.col("is_submitted")
    closed = F.col("is_closed")

    def on_submitted(expr):
        return F.when(sub, expr)

    def on_closed(expr):
        return F.when(closed, expr)

    priority_shares = [
        F.avg(on_submitted(F.when(F.col("priority") == v, F.lit(1.0)).otherwise(F.lit(0.0)))).alias(n)
        for n, v in PRIORITY_SHARES.items()
    ]
    return visible_tickets.groupBy("account_id").agg(
        F.count_if(sub).alias("submitted_rows"),
        F.count_if(closed).alias("closed_rows"),
        F.count(on_submitted(F.col("ticket_id"))).alias("ticket_count"),
        *priority_shares,
        F.avg(on_closed(F.col("resolution_time_hours"))).alias("avg_resolution_hours"),
        F.max(on_closed(F.col("resolution_time_hours"))).alias("max_resolution_hours"),
        F.avg(on_closed(F.col("first_response_time_minutes"))).alias("avg_first_response_minutes"),
        F.avg(on_closed(F.col("satisfaction_score"))).alias("avg_satisfaction_score"),
        F.min(on_closed(F.col("satisfaction_score"))).alias("min_satisfaction_score"),
        F.avg(on_closed(F.when(F.col("escalation_flag"), F.lit(1.0)).otherwise(F.lit(0.0)))).alias(
            "escalation_rate"
        ),
        F.bool_or(on_closed(F.col("escalation_flag"))).alias("has_escalation"),
    )


def support_features(visible_tickets: DataFrame) -> DataFrame:
    """Submission and resolution features side by side, null for a missing side."""
    agg = _ticket_aggregates(visible_tickets)
    has_sub = F.col("submitted_rows") > 0
    return agg.select(
        "account_id",
        F.when(has_sub, F.col("ticket_count")).alias("ticket_count"),
        *[F.col(n) for n in SUPPORT_FEATURES[1:]],
    )


def ticket_submission_features(visible_tickets: DataFrame) -> DataFrame:
    """Ticket count and the four priority shares over tickets submitted before the cutoff."""
    agg = _ticket_aggregates(visible_tickets)
    return agg.where(F.col("submitted_rows") > 0).select("account_id", *SUBMISSION_FEATURES)


def ticket_resolution_features(visible_tickets: DataFrame) -> DataFrame:
    """Resolution, response, satisfaction and escalation features of closed tickets."""
    agg = _ticket_aggregates(visible_tickets)
    return agg.where(F.col("closed_rows") > 0).select("account_id", *RESOLUTION_FEATURES)


def fill_feature_defaults(features: DataFrame) -> DataFrame:
    """Counts and rates to 0 and has_ flags to false where an account had no rows."""
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ZERO_FILLED_COUNTS}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ZERO_FILLED_RATES})
    fills.update({c: F.coalesce(F.col(c), F.lit(False)) for c in FALSE_FILLED_FLAGS})
    return features.withColumns(fills)


def derive_ratios(features: DataFrame) -> DataFrame:
    """The nine intensity ratios, denominators floored at 1 (null stays null)."""
    c = F.col
    age = c("account_age_days")
    months = floor_at(age / F.lit(30), 1)
    days = floor_at(age, 1)
    usage_per_day = c("total_usage_count") / days
    return features.withColumns(
        {
            "tickets_per_month": c("ticket_count") / months,
            "usage_per_day": usage_per_day,
            "error_rate": c("total_error_count") / floor_at(c("total_usage_count"), 1),
            "account_activity_score": usage_per_day * c("unique_features_used"),
            "errors_per_day": c("total_error_count") / days,
            "tickets_per_usage": c("ticket_count") / floor_at(c("total_usage_count"), 1),
            "tickets_per_feature": c("ticket_count") / floor_at(c("unique_features_used"), 1),
            "duration_per_month": c("total_usage_duration_secs") / months,
            "arr_per_subscription": c("total_arr") / floor_at(c("subscription_count"), 1),
        }
    )


def assemble_account_features(
    accounts: DataFrame,
    snapshots: DataFrame,
    subscription_feats: DataFrame,
    usage_feats: DataFrame,
    support_feats: DataFrame,
) -> DataFrame:
    """Left-join the per-account groups onto the accounts, fill defaults, derive ratios.

    Every right side has one row per account, so each join keeps one row per account.
    All joins share the ``account_id`` key, which lets Spark keep one hash partitioning
    across them instead of reshuffling the growing left side.
    """
    base = accounts.select(*ACCOUNT_COLUMNS).join(
        snapshots.select("account_id", "account_age_days"), "account_id", "left"
    )
    joined = (
        base.join(subscription_feats, "account_id", "left")
        .join(usage_feats, "account_id", "left")
        .join(support_feats, "account_id", "left")
    )
    return derive_ratios(fill_feature_defaults(joined)).select(*FEATURE_TABLE_COLUMNS)


def build_snapshots(typed: TypedTables, observation_end: dt.datetime | None = None) -> DataFrame:
    """Per-account snapshot dates; computes the observation end unless it is given."""
    end = observation_end if observation_end is not None else snap.observation_end_value(typed)
    first = snap.first_churn_dates(typed.subscriptions, typed.churn_events)
    return snap.snapshot_dates(typed.accounts, first, snap.timestamp_literal(end))


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def build_account_features(typed: TypedTables, observation_end: dt.datetime | None = None) -> DataFrame:
    """The point-in-time feature table: one row per account, 55 columns.

    The per-account snapshots feed four branches (visible subscriptions, usage through
    them, tickets, account age). They are materialised once with a reliable checkpoint so
    the accounts, subscriptions and churn events behind them are scanned once, not once
    per branch.
    """
    snapshots = materialise(build_snapshots(typed, observation_end))
    visible_subs = snap.subscriptions_at_snapshot(typed.subscriptions, snapshots)
    visible_usage = snap.usage_at_snapshot(typed.feature_usage, visible_subs)
    visible_tickets = snap.tickets_at_snapshot(typed.support_tickets, snapshots)
    return assemble_account_features(
        typed.accounts,
        snapshots,
        subscription_features(visible_subs),
        usage_features(visible_usage),
        support_features(visible_tickets),
    )


def numeric_feature_columns(features: DataFrame) -> list[str]:
    """BIGINT and DOUBLE columns of a feature table, in column order."""
    return [f.name for f in features.schema.fields if f.dataType.typeName() in ("long", "double")]


def approx_unique_features(visible_usage: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per account: HyperLogLog++ estimate of distinct features used, exact event count.

    The sketch replaces the (account, feature) aggregation of the exact count with one
    fixed-size register array per account: ``relative_sd=0.02`` means 4,096 registers
    (about 3 KB per account group). Small counts are estimated by linear counting, which
    at this size is exact or off by one for the tens to hundreds of features an account
    uses; lower precision saves memory but loosens small counts.
    """
    return visible_usage.groupBy("account_id").agg(
        F.approx_count_distinct("feature_name", relative_sd).cast("bigint").alias("unique_features_used_approx"),
        F.count("usage_id").alias("usage_event_count"),
    )
