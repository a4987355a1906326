"""Declared schemas of the five raw exports and of the typed tables built from them.

Raw exports carry dates and flags as text, as a headed CSV file would; numbers are typed.
Readers bind columns by name, so column order in the files does not matter.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, T = StringType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "accounts": _struct(
        ("account_id", S), ("account_name", S), ("industry", S), ("country", S),
        ("signup_date", S), ("referral_source", S), ("plan_tier", S), ("seats", L),
        ("is_trial", S), ("churn_flag", S),
    ),
    "subscriptions": _struct(
        ("subscription_id", S), ("account_id", S), ("start_date", S), ("end_date", S),
        ("plan_tier", S), ("seats", L), ("mrr_amount", D), ("arr_amount", D),
        ("is_trial", S), ("upgrade_flag", S), ("downgrade_flag", S), ("churn_flag", S),
        ("billing_frequency", S), ("auto_renew_flag", S),
    ),
    "feature_usage": _struct(
        ("usage_id", L), ("subscription_id", S), ("usage_date", S), ("feature_name", S),
        ("usage_count", L), ("usage_duration_secs", L), ("error_count", L),
        ("is_beta_feature", S),
    ),
    "support_tickets": _struct(
        ("ticket_id", S), ("account_id", S), ("submitted_at", S), ("closed_at", S),
        ("resolution_time_hours", D), ("priority", S), ("first_response_time_minutes", D),
        ("satisfaction_score", D), ("escalation_flag", S),
    ),
    "churn_events": _struct(
        ("churn_event_id", L), ("account_id", S), ("churn_date", S), ("reason_code", S),
        ("refund_amount_usd", D), ("preceding_upgrade_flag", S),
        ("preceding_downgrade_flag", S), ("is_reactivation", S), ("feedback_text", S),
    ),
}

RAW_TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Text columns parsed as dates, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("signup_date",),
    "subscriptions": ("start_date", "end_date"),
    "feature_usage": ("usage_date",),
    "support_tickets": ("submitted_at", "closed_at"),
    "churn_events": ("churn_date",),
}

# Text columns parsed as flags, per table. Churn events keep their flags as text.
FLAG_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("is_trial", "churn_flag"),
    "subscriptions": ("is_trial", "upgrade_flag", "downgrade_flag", "churn_flag", "auto_renew_flag"),
    "feature_usage": ("is_beta_feature",),
    "support_tickets": ("escalation_flag",),
    "churn_events": (),
}


def typed_schema(table: str) -> StructType:
    """Schema of a raw table after its date and flag columns are parsed."""
    fields = []
    for field in RAW_SCHEMAS[table].fields:
        if field.name in DATE_COLUMNS[table]:
            fields.append(StructField(field.name, T, True))
        elif field.name in FLAG_COLUMNS[table]:
            fields.append(StructField(field.name, B, False))
        else:
            fields.append(field)
    return StructType(fields)


# The exported raw files and their checksum manifest.
SOURCE_FILES_SCHEMA = _struct(
    ("path", S), ("modification_time", TimestampType()), ("length", L), ("content", BinaryType())
)
CHECKSUM_MANIFEST_SCHEMA = _struct(("line", S))
