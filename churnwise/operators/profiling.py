"""Profiles of the raw tables and of the feature table.

Each profile is one or a few aggregations whose partial results are combined map-side;
wide per-column statistics are computed in a single pass over the data and only then
unpivoted into long form, so the number of columns never multiplies the scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import round_half_even
from churnwise.functions.parsing import flag_text_is_readable, parse_date_text, parse_flag
from churnwise.operators.features import numeric_feature_columns
from churnwise.operators.quantiles import approx_quantiles, exact_quantiles, melt, quantile_column
from churnwise.schemas import DATE_COLUMNS, FLAG_COLUMNS

SUMMARY_PROBS = (0.25, 0.5, 0.75)


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and missing (null) cells of each table; blank text is not missing."""
    parts = []
    for name, df in tables.items():
        nulls = [F.count_if(F.col(c).isNull()) for c in df.columns]
        missing = nulls[0]
        for n in nulls[1:]:
            missing = missing + n
        parts.append(
            df.agg(F.count("*").alias("rows"), missing.cast("bigint").alias("missing_cells")).select(
                F.lit(name).alias("table"),
                "rows",
                F.lit(len(df.columns)).cast("bigint").alias("columns"),
                "missing_cells",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(df: DataFrame, key: str = "account_id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (binary order), as stored."""
    return df.orderBy(F.col(key).asc()).limit(n)


def target_distribution(accounts: DataFrame, label: str = "churn_flag") -> DataFrame:
    """Share and one-decimal percentage of each label value."""
    counts = accounts.groupBy(label).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # at most two rows reach this window
    share = F.col("n") / total
    return counts.select(label, share.alias("share")).select(
        label, "share", round_half_even(F.col("share") * 100, 1).alias("share_pct")
    )


def churn_rate_by(accounts: DataFrame, column: str, label: str = "churn_flag") -> DataFrame:
    """Accounts and churn rate per value of ``column`` (nulls form no group), highest first."""
    grouped = (
        accounts.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count("*").alias("accounts"),
            F.avg(F.when(F.col(label), F.lit(1.0)).otherwise(F.lit(0.0))).alias("churn_rate"),
        )
    )
    return grouped.select(
        column, "accounts", "churn_rate", round_half_even(F.col("churn_rate") * 100, 1).alias("churn_rate_pct")
    ).orderBy(F.desc("churn_rate"), F.asc(column))


def _column_stats(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std, min, max of every column in one pass, as long rows."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = features.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(entries))


def numeric_summary(features: DataFrame, top: int = 12, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the ``top`` columns by std.

    Quartiles interpolate linearly between sorted values; ``exact=False`` uses sketches.
    Columns are ranked by std descending, ties by name, null std last.
    """
    columns = numeric_feature_columns(features)
    stats = _column_stats(features, columns)
    long = melt(features, columns)
    qs = exact_quantiles(long, SUMMARY_PROBS) if exact else approx_quantiles(long, SUMMARY_PROBS)
    qs = qs.select(
        F.col("feature").alias("_f"),
        *[F.col(quantile_column(q)).alias(n) for q, n in zip(SUMMARY_PROBS, ("p25", "p50", "p75"))],
    )
    joined = stats.join(qs, stats["feature"] == qs["_f"], "left")
    ranked = joined.orderBy(F.col("std").desc_nulls_last(), F.asc("feature")).limit(top)
    return ranked.select("feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def churned_vs_retained_means(features: DataFrame, label: str = "churn_flag", columns=None) -> DataFrame:
    """Per numeric column: mean among retained and churned rows, signed gap and ratio."""
    columns = list(columns) if columns is not None else numeric_feature_columns(features)
    flag = F.col(label)
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(F.when(~flag, v)).alias(f"{c}__r"), F.avg(F.when(flag, v)).alias(f"{c}__c")]
    wide = features.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__r").alias("retained_mean"),
                F.col(f"{c}__c").alias("churned_mean"),
            )
            for c in columns
        ]
    )
    long = wide.select(F.inline(entries))
    r, ch = F.col("retained_mean"), F.col("churned_mean")
    return long.select(
        "feature",
        "retained_mean",
        "churned_mean",
        (ch - r).alias("absolute_gap"),
        F.when(r != 0, ch / r).alias("churned_vs_retained_ratio"),
    )


def feature_medians(features: DataFrame, columns=None, exact: bool = False) -> DataFrame:
    """Per numeric column with a value: non-null count and median."""
    columns = list(columns) if columns is not None else numeric_feature_columns(features)
    long = melt(features, columns)
    qs = exact_quantiles(long, [0.5]) if exact else approx_quantiles(long, [0.5])
    return qs.where(F.col("non_null") > 0).select(
        "feature", F.col("non_null").cast("bigint").alias("non_null"), F.col(quantile_column(0.5)).alias("median")
    )


# Key and reference columns checked by the integrity report: (table, column, referenced
# table and column or None for a key column).
INTEGRITY_COLUMNS = (
    ("accounts", "account_id", None),
    ("subscriptions", "subscription_id", None),
    ("subscriptions", "account_id", ("accounts", "account_id")),
    ("feature_usage", "usage_id", None),
    ("feature_usage", "subscription_id", ("subscriptions", "subscription_id")),
    ("support_tickets", "ticket_id", None),
    ("support_tickets", "account_id", ("accounts", "account_id")),
    ("churn_events", "churn_event_id", None),
    ("churn_events", "account_id", ("accounts", "account_id")),
)


def key_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per key or reference column: rows, nulls, distinct and repeated values, orphans.

    All checked columns are melted into one (table, column, value) frame and reduced to
    distinct values with row counts in a single aggregation. Each reference column's
    distinct values are then left-joined with the distinct values of the key they refer
    to (value to value, so a hot value is joined once, not once per row), and one grouped
    aggregation yields every count.
    """
    by_table: dict[str, list[str]] = {}
    for table, column, _ in INTEGRITY_COLUMNS:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, cols in by_table.items():
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
        )
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(entries)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    values = long.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("c"))

    ref_table, ref_column = F.lit(None).cast("string"), F.lit(None).cast("string")
    for table, column, ref in INTEGRITY_COLUMNS:
        if ref is not None:
            here = (F.col("table_name") == table) & (F.col("column_name") == column)
            ref_table = F.when(here, F.lit(ref[0])).otherwise(ref_table)
            ref_column = F.when(here, F.lit(ref[1])).otherwise(ref_column)
    referenced = {ref for _, _, ref in INTEGRITY_COLUMNS if ref is not None}
    is_referenced = None
    for t, c in referenced:
        cond = (F.col("table_name") == t) & (F.col("column_name") == c)
        is_referenced = cond if is_referenced is None else is_referenced | cond
    keys = values.where(is_referenced & F.col("value").isNotNull()).select(
        F.col("table_name").alias("_kt"), F.col("column_name").alias("_kc"), F.col("value").alias("_kv"),
        F.lit(True).alias("_known"),
    )
    annotated = values.withColumns({"_rt": ref_table, "_rc": ref_column})
    joined = annotated.join(
        keys,
        (annotated["_rt"] == keys["_kt"]) & (annotated["_rc"] == keys["_kc"]) & (annotated["value"] == keys["_kv"]),
        "left",
    )
    # A table without rows still has its line for each column.
    listed = values.sparkSession.createDataFrame(
        [(t, k, ref is not None) for t, k, ref in INTEGRITY_COLUMNS], "table_name string, column_name string, refers boolean")
    c, value = F.col("c"), F.col("value")
    orphan = F.when(value.isNotNull() & F.col("_known").isNull(), c).otherwise(F.lit(0))
    summary = joined.groupBy("table_name", "column_name").agg(
        F.sum(c).alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), c)), F.lit(0)).alias("null_values"),
        F.count(value).alias("distinct_values"),
        F.count_if(value.isNotNull() & (c > 1)).alias("repeated_values"),
        F.sum(orphan).alias("orphans"),
    )
    summary = listed.join(summary, ["table_name", "column_name"], "left").fillna(0)
    return summary.select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("repeated_values").cast("bigint").alias("repeated_values"),
        F.when(F.col("refers"), F.col("orphans")).cast("bigint").alias("orphan_rows"),
    )


def unparsed_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw date and flag column: rows, null texts and texts the typing rules cannot read."""
    parts = []
    for table, df in tables.items():
        checks = [(c, "date") for c in DATE_COLUMNS.get(table, ())] + [(c, "flag") for c in FLAG_COLUMNS.get(table, ())]
        checks = [(c, kind) for c, kind in checks if c in df.columns]
        if not checks:
            continue
        aggs = [F.count("*").alias("rows")]
        entries = []
        for c, kind in checks:
            text = F.col(c)
            readable = parse_date_text(text).isNotNull() if kind == "date" else flag_text_is_readable(text)
            aggs.append(F.count_if(text.isNull()).alias(f"{c}__null"))
            aggs.append(F.count_if(text.isNotNull() & ~F.coalesce(readable, F.lit(False))).alias(f"{c}__bad"))
            entries.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("rows").alias("rows"),
                    F.col(f"{c}__null").alias("null_text"),
                    F.col(f"{c}__bad").alias("unparsed"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parsed_label(accounts_raw: DataFrame, label: str = "churn_flag") -> DataFrame:
    """Raw accounts with the label flag parsed."""
    return accounts_raw.withColumn(label, parse_flag(F.col(label)))
