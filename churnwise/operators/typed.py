"""Typing of raw exports: date text to TIMESTAMP_NTZ, flag text to BOOLEAN.

Typing is a pure projection: one output row per input row, repeated rows kept, every
other column passed through untouched. Absent columns are skipped, so extra or missing
pass-through columns do not break the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.parsing import parse_date_text, parse_flag
from churnwise.schemas import DATE_COLUMNS, FLAG_COLUMNS
from churnwise.sources.tables import RawTables


def type_columns(df: DataFrame, date_columns=(), flag_columns=()) -> DataFrame:
    """Parse the named date and flag columns that exist in ``df``; keep column order."""
    present = set(df.columns)
    changes = {c: parse_date_text(F.col(c)) for c in date_columns if c in present}
    changes.update({c: parse_flag(F.col(c)) for c in flag_columns if c in present})
    return df.withColumns(changes) if changes else df


def type_table(df: DataFrame, table: str) -> DataFrame:
    """Type one raw export by its table name."""
    return type_columns(df, DATE_COLUMNS[table], FLAG_COLUMNS[table])


@dataclass(frozen=True)
class TypedTables:
    """The five exports with dates and flags parsed."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "feature_usage": self.feature_usage,
            "support_tickets": self.support_tickets,
            "churn_events": self.churn_events,
        }


def type_tables(raw: RawTables) -> TypedTables:
    """Type all five raw exports."""
    return TypedTables(**{name: type_table(df, name) for name, df in raw.as_dict().items()})
