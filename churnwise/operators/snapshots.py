"""Point-in-time cutoffs: which activity each account's features may see.

An account that churned is observed up to the day before its first churn instant; every
other account up to the observation end, the latest date found in any table. Activity at
or after the cutoff (``snapshot_date + 1 day``, compared with a strict ``<``) is left out,
so features never leak what happened after churn.

The time bound differs per account, so it stays a join condition: the activity tables
are equi-joined to the per-account cutoffs on their key and then filtered. No join here
emits pairs beyond one row per activity row. Adaptive execution splits the join of a hot
subscription; that of a hot account, whose rows are then aggregated by the same key, is divided
beforehand (see ``hot_keys``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import floor_at
from churnwise.functions.parsing import midnight
from churnwise.operators.hot_keys import divided_join
from churnwise.operators.typed import TypedTables
from churnwise.schemas import DATE_COLUMNS

ONE_DAY = 1


def cutoff_of(snapshot_date: Column) -> Column:
    """Exclusive upper time bound of what an account's features may see."""
    return F.timestamp_add("DAY", F.lit(ONE_DAY), snapshot_date)


def latest_parsed_date(typed: TypedTables) -> DataFrame:
    """One row, ``latest``: the greatest parsed date over all seven date columns.

    Each table contributes a partial maximum computed where it lies; only five values
    are unioned, so the scan is the only work that grows with the data.
    """
    parts = []
    for name, df in typed.as_dict().items():
        cols = [F.col(c) for c in DATE_COLUMNS[name]]
        latest = F.greatest(*cols) if len(cols) > 1 else cols[0]
        parts.append(df.agg(F.max(latest).alias("latest")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(F.max("latest").alias("latest"))


def observation_end_frame(typed: TypedTables) -> DataFrame:
    """One row, ``observation_end``: the latest parsed date cut to midnight.

    Evaluating the frame fails when no date parses at all.
    """
    latest = F.col("latest")
    return latest_parsed_date(typed).select(
        F.when(latest.isNull(), F.raise_error(F.lit("no date in any table parses")))
        .otherwise(midnight(latest))
        .cast("timestamp_ntz")
        .alias("observation_end")
    )


def observation_end_value(typed: TypedTables) -> dt.datetime:
    """The observation end as a Python value (one small aggregate job)."""
    row = latest_parsed_date(typed).select(midnight("latest").alias("end")).first()
    if row is None or row["end"] is None:
        raise ValueError("no date in any table parses, so there is no observation end")
    return row["end"]


def timestamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def first_churn_dates(subscriptions: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Per account, the earliest churn instant (time of day kept).

    Sources are every churn event with a parsed date and every churn-flagged subscription
    with a parsed end date. The minimum is computed with partial aggregation, so a hot
    account costs one partial row per task.
    """
    events = churn_events.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull()).select(
        "account_id", "churn_date"
    )
    ended = subscriptions.where(
        F.col("account_id").isNotNull() & F.col("churn_flag") & F.col("end_date").isNotNull()
    ).select("account_id", F.col("end_date").alias("churn_date"))
    return events.unionByName(ended).groupBy("account_id").agg(F.min("churn_date").alias("churn_date"))


def snapshot_dates(accounts: DataFrame, first_churn: DataFrame, observation_end: Column) -> DataFrame:
    """Per account: ``snapshot_date`` and ``account_age_days``.

    A churn-flagged account with a churn instant is observed until one day before it;
    every other account until ``observation_end``. Age counts whole 24-hour periods from
    signup, floored at 0, and is null without a parsed signup date.
    """
    joined = accounts.select("account_id", "signup_date", "churn_flag").join(
        first_churn, "account_id", "left"
    )
    snapshot = (
        F.when(
            F.col("churn_flag") & F.col("churn_date").isNotNull(),
            F.timestamp_add("DAY", F.lit(-ONE_DAY), F.col("churn_date")),
        )
        .otherwise(observation_end)
        .alias("snapshot_date")
    )
    with_snapshot = joined.select("account_id", "signup_date", snapshot)
    # The difference of two zone-free times is an interval that no session time zone shifts.
    days = F.extract(F.lit("DAY"), F.col("snapshot_date") - F.col("signup_date"))
    age = floor_at(days, 0)
    return with_snapshot.select(
        "account_id", "snapshot_date", age.cast("bigint").alias("account_age_days")
    )


def subscriptions_at_snapshot(subscriptions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Subscriptions that started before their account's cutoff, ended ones included."""
    joined = divided_join(subscriptions, snapshots.select("account_id", "snapshot_date"), "account_id", "subscription_id")
    visible = joined.where(
        F.col("start_date").isNotNull() & (F.col("start_date") < cutoff_of(F.col("snapshot_date")))
    )
    return visible.select(*subscriptions.columns, "snapshot_date")


def tickets_at_snapshot(tickets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Tickets visible at their account's cutoff, flagged as submitted and/or closed.

    The two views are independent: a ticket closed before the cutoff counts as closed even
    when its submission time does not parse, and an open ticket counts only as submitted.
    """
    joined = divided_join(tickets, snapshots.select("account_id", "snapshot_date"), "account_id", "ticket_id")
    cutoff = cutoff_of(F.col("snapshot_date"))
    flagged = joined.withColumns(
        {
            "is_submitted": F.coalesce(F.col("submitted_at") < cutoff, F.lit(False)),
            "is_closed": F.coalesce(F.col("closed_at") < cutoff, F.lit(False)),
        }
    )
    return flagged.where(F.col("is_submitted") | F.col("is_closed")).select(
        "ticket_id", "account_id", "submitted_at", "closed_at", "priority",
        "resolution_time_hours", "first_response_time_minutes", "satisfaction_score",
        "escalation_flag", "is_submitted", "is_closed",
    )


def usage_at_snapshot(usage: DataFrame, visible_subscriptions: DataFrame) -> DataFrame:
    """Usage events of visible subscriptions dated before their account's cutoff.

    Usage reaches an account only through a subscription visible at the cutoff; orphan
    events and events of subscriptions that started later are dropped. Events dated
    before the subscription's start are kept. Subscriptions are far fewer than events, so
    tasks look them up in a hash table and needn't sort their events.
    """
    owners = visible_subscriptions.select("subscription_id", "account_id", "snapshot_date").hint("shuffle_hash")
    joined = usage.join(owners, "subscription_id", "inner")
    visible = joined.where(
        F.col("usage_date").isNotNull() & (F.col("usage_date") < cutoff_of(F.col("snapshot_date")))
    )
    return visible.select(
        "usage_id", "subscription_id", "account_id", "usage_date", "feature_name",
        "usage_count", "usage_duration_secs", "error_count", "is_beta_feature",
    )


def excluded_activity(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Per account, activity left out because it falls at or after the account's cutoff.

    Counts subscriptions started, usage events dated and tickets submitted at or after
    the cutoff. The three late sets are unioned and counted in one aggregation.
    """
    cut = snapshots.select("account_id", cutoff_of(F.col("snapshot_date")).alias("cutoff"))
    late_subs = (
        subscriptions.join(cut, "account_id", "inner")
        .where(F.col("start_date") >= F.col("cutoff"))
        .select("account_id", F.lit("subscription").alias("kind"))
    )
    owner_cut = subscriptions.select("subscription_id", "account_id").join(cut, "account_id", "inner")
    late_usage = (
        usage.select("subscription_id", "usage_date")
        .join(owner_cut, "subscription_id", "inner")
        .where(F.col("usage_date") >= F.col("cutoff"))
        .select("account_id", F.lit("usage").alias("kind"))
    )
    late_tickets = (
        tickets.join(cut, "account_id", "inner")
        .where(F.col("submitted_at") >= F.col("cutoff"))
        .select("account_id", F.lit("ticket").alias("kind"))
    )
    counts = (
        late_subs.unionByName(late_usage)
        .unionByName(late_tickets)
        .groupBy("account_id")
        .agg(
            F.count_if(F.col("kind") == "subscription").alias("late_subscriptions"),
            F.count_if(F.col("kind") == "usage").alias("late_usage_events"),
            F.count_if(F.col("kind") == "ticket").alias("late_tickets"),
        )
    )
    return (
        accounts.select("account_id")
        .join(counts, "account_id", "left")
        .select(
            "account_id",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("late_subscriptions", "late_usage_events", "late_tickets")
            ],
        )
    )
