"""Profiling jobs: raw-table health, label balance, churn by segment, feature summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import profiling as prof
from churnwise.operators.features import materialise
from churnwise.plans.feature_jobs import account_features_frame
from churnwise.plans.feature_sql import FEATURES_PRELUDE_SQL, TYPED_ACCOUNTS_SQL
from churnwise.sources.tables import read_raw_table, read_raw_tables


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and missing cells of each raw input table."""
    return prof.table_overview(read_raw_tables(spark, tables_dir).as_dict())


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five raw accounts rows by account id."""
    return prof.table_preview(read_raw_table(spark, tables_dir, "accounts"))


def _labelled_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.parsed_label(read_raw_table(spark, tables_dir, "accounts"))


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of churned and retained accounts."""
    return prof.target_distribution(_labelled_accounts(spark, tables_dir))


def churn_rate_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and churn rate per industry, highest rate first."""
    return prof.churn_rate_by(_labelled_accounts(spark, tables_dir), "industry")


def churn_rate_by_plan_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and churn rate per plan tier, highest rate first."""
    return prof.churn_rate_by(_labelled_accounts(spark, tables_dir), "plan_tier")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the twelve numeric features with the largest standard deviation."""
    return prof.numeric_summary(materialise(account_features_frame(spark, tables_dir)))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As numeric_summary, with sketch-based quartiles for very large feature tables."""
    return prof.numeric_summary(materialise(account_features_frame(spark, tables_dir)), exact=False)


def churned_vs_retained_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature, churned and retained means, signed gap and ratio."""
    return prof.churned_vs_retained_means(account_features_frame(spark, tables_dir))


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of each numeric feature, for median imputation at scale."""
    return prof.feature_medians(account_features_frame(spark, tables_dir), exact=False)


def key_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, repeats and orphans of every key and reference column of the raw tables."""
    return prof.key_integrity_report(read_raw_tables(spark, tables_dir).as_dict())


def unparsed_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and unreadable texts of every raw date and flag column."""
    return prof.unparsed_value_report(read_raw_tables(spark, tables_dir).as_dict())


# DuckDB SQL over the raw tables registered as views.

_MISSING = {
    "accounts": ["account_id", "account_name", "industry", "country", "signup_date", "referral_source",
                 "plan_tier", "seats", "is_trial", "churn_flag"],
    "subscriptions": ["subscription_id", "account_id", "start_date", "end_date", "plan_tier", "seats",
                      "mrr_amount", "arr_amount", "is_trial", "upgrade_flag", "downgrade_flag", "churn_flag",
                      "billing_frequency", "auto_renew_flag"],
    "feature_usage": ["usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
                      "usage_duration_secs", "error_count", "is_beta_feature"],
    "support_tickets": ["ticket_id", "account_id", "submitted_at", "closed_at", "resolution_time_hours",
                        "priority", "first_response_time_minutes", "satisfaction_score", "escalation_flag"],
    "churn_events": ["churn_event_id", "account_id", "churn_date", "reason_code", "refund_amount_usd",
                     "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation", "feedback_text"],
}

TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows, CAST({len(cols)} AS BIGINT) AS columns, "
    f"CAST({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in cols)} AS BIGINT) AS missing_cells "
    f"FROM {t}"
    for t, cols in _MISSING.items()
)

TABLE_PREVIEW_SQL = "SELECT * FROM accounts ORDER BY account_id LIMIT 5"

TARGET_DISTRIBUTION_SQL = f"""
WITH a AS ({TYPED_ACCOUNTS_SQL}), c AS (SELECT churn_flag, count(*) AS n FROM a GROUP BY churn_flag)
SELECT churn_flag, n / (SELECT sum(n) FROM c) AS share, round_even(n / (SELECT sum(n) FROM c) * 100, 1) AS share_pct
FROM c
"""


def _churn_rate_sql(column: str) -> str:
    return f"""
WITH a AS ({TYPED_ACCOUNTS_SQL})
SELECT {column}, count(*) AS accounts, avg(CASE WHEN churn_flag THEN 1.0 ELSE 0.0 END) AS churn_rate,
       round_even(avg(CASE WHEN churn_flag THEN 1.0 ELSE 0.0 END) * 100, 1) AS churn_rate_pct
FROM a WHERE {column} IS NOT NULL GROUP BY {column}
ORDER BY churn_rate DESC, {column} ASC
"""


CHURN_RATE_BY_INDUSTRY_SQL = _churn_rate_sql("industry")
CHURN_RATE_BY_PLAN_TIER_SQL = _churn_rate_sql("plan_tier")

NUMERIC_FEATURES = (
    "seats", "account_age_days", "avg_mrr", "max_mrr", "avg_arr", "max_arr", "total_arr", "avg_seats",
    "max_seats", "subscription_count", "auto_renew_rate", "trial_rate", "monthly_billing_rate",
    "annual_billing_rate", "total_usage_count", "avg_usage_count", "total_usage_duration_secs",
    "avg_usage_duration_secs", "unique_features_used", "total_error_count", "avg_error_count",
    "beta_feature_rate", "usage_event_count", "ticket_count", "urgent_ticket_rate",
    "high_priority_ticket_rate", "medium_priority_ticket_rate", "low_priority_ticket_rate",
    "avg_resolution_hours", "max_resolution_hours", "avg_first_response_minutes",
    "avg_satisfaction_score", "min_satisfaction_score", "escalation_rate", "tickets_per_month",
    "usage_per_day", "error_rate", "account_activity_score", "errors_per_day", "tickets_per_usage",
    "tickets_per_feature", "duration_per_month", "arr_per_subscription",
)

NUMERIC_SUMMARY_SQL = FEATURES_PRELUDE_SQL + ", long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM account_features" for c in NUMERIC_FEATURES
) + """)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY feature
ORDER BY std DESC NULLS LAST, feature ASC LIMIT 12
"""

CHURNED_VS_RETAINED_MEANS_SQL = FEATURES_PRELUDE_SQL + ", long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, churn_flag, CAST({c} AS DOUBLE) AS v FROM account_features" for c in NUMERIC_FEATURES
) + """), m AS (
  SELECT feature, avg(v) FILTER (WHERE NOT churn_flag) AS retained_mean, avg(v) FILTER (WHERE churn_flag) AS churned_mean
  FROM long GROUP BY feature)
SELECT feature, retained_mean, churned_mean, churned_mean - retained_mean AS absolute_gap,
       CASE WHEN retained_mean <> 0 THEN churned_mean / retained_mean END AS churned_vs_retained_ratio
FROM m
"""

_INTEGRITY = [
    ("accounts", "account_id", None),
    ("subscriptions", "subscription_id", None),
    ("subscriptions", "account_id", ("accounts", "account_id")),
    ("feature_usage", "usage_id", None),
    ("feature_usage", "subscription_id", ("subscriptions", "subscription_id")),
    ("support_tickets", "ticket_id", None),
    ("support_tickets", "account_id", ("accounts", "account_id")),
    ("churn_events", "churn_event_id", None),
    ("churn_events", "account_id", ("accounts", "account_id")),
]


def _integrity_row(table: str, column: str, ref) -> str:
    orphan = (
        f"(SELECT count(*) FROM {table} x WHERE x.{column} IS NOT NULL AND CAST(x.{column} AS VARCHAR) NOT IN "
        f"(SELECT CAST({ref[1]} AS VARCHAR) FROM {ref[0]} WHERE {ref[1]} IS NOT NULL))"
        if ref
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"(SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM {table} WHERE {column} IS NULL) AS null_values, "
        f"(SELECT count(DISTINCT {column}) FROM {table}) AS distinct_values, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)) AS repeated_values, "
        f"{orphan} AS orphan_rows"
    )


KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_integrity_row(*row) for row in _INTEGRITY)

_DATE_RE = r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?'"
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_UNPARSED = [
    ("accounts", "signup_date", "date"), ("subscriptions", "start_date", "date"),
    ("subscriptions", "end_date", "date"), ("feature_usage", "usage_date", "date"),
    ("support_tickets", "submitted_at", "date"), ("support_tickets", "closed_at", "date"),
    ("churn_events", "churn_date", "date"), ("accounts", "is_trial", "flag"), ("accounts", "churn_flag", "flag"),
    ("subscriptions", "is_trial", "flag"), ("subscriptions", "upgrade_flag", "flag"),
    ("subscriptions", "downgrade_flag", "flag"), ("subscriptions", "churn_flag", "flag"),
    ("subscriptions", "auto_renew_flag", "flag"), ("feature_usage", "is_beta_feature", "flag"),
    ("support_tickets", "escalation_flag", "flag"),
]


def _unparsed_row(table: str, column: str, kind: str) -> str:
    if kind == "date":
        bad = (
            f"NOT coalesce(regexp_full_match({column}, {_DATE_RE}) AND TRY_CAST({column} AS TIMESTAMP) IS NOT NULL, false)"
        )
    else:
        bad = f"lower(trim({column}, {_WS})) NOT IN ('true', '1', 'yes', 'false', '0', 'no')"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_text, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {bad}) AS unparsed FROM {table}"
    )


UNPARSED_VALUE_REPORT_SQL = "\nUNION ALL\n".join(_unparsed_row(*row) for row in _UNPARSED)
