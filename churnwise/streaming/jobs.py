"""Streaming jobs: running per-key aggregates maintained as raw exports arrive.

Each job reads an export table as a file stream (new files are new micro-batches),
keeps a stateful aggregation per key in Spark's checkpointed state store and upserts
the changed keys of every micro-batch into a keyed Parquet table. There is no
watermark: late rows update their key whenever they arrive, and the state is bounded by
the number of keys, not by time. A stopped job resumes from its checkpoint and counts
every row exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.parsing import parse_date_text, parse_flag
from churnwise.schemas import RAW_SCHEMAS
from churnwise.session import local_path, new_work_dir
from churnwise.streaming.keyed_table import DEFAULT_COMPACT_EVERY, KeyedTableWriter, read_current


def table_stream(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw export table as a stream of micro-batches.

    ``<tables_dir>/<table>.parquet`` may be a folder of files (the usual landing zone) or
    a single file; a single file is picked out of its folder with a name filter.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


def run_keyed_aggregation(
    aggregated: DataFrame,
    keys: list[str],
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    compact_every: int = DEFAULT_COMPACT_EVERY,
):
    """Start the stateful aggregation with a keyed upsert sink; returns the query.

    ``available_now`` processes everything that has landed, in as many micro-batches as
    the source's per-trigger limits make, and stops; otherwise the query keeps running
    with a one-minute trigger.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(KeyedTableWriter(table_path, keys, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def subscription_usage_updates(usage: DataFrame) -> DataFrame:
    """Running totals per subscription (nulls skipped, repeated rows counted)."""
    day = parse_date_text(F.col("usage_date"))
    return (
        usage.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("events"),
            F.sum(F.coalesce(F.col("usage_count"), F.lit(0))).alias("total_usage_count"),
            F.sum(F.coalesce(F.col("usage_duration_secs"), F.lit(0))).alias("total_duration_secs"),
            F.sum(F.coalesce(F.col("error_count"), F.lit(0))).alias("total_error_count"),
            F.min(day).alias("first_usage_date"),
            F.max(day).alias("last_usage_date"),
        )
    )


def daily_feature_subscription_updates(usage: DataFrame) -> DataFrame:
    """Running totals per (day, feature, subscription); rolled up per (day, feature) on read.

    Distinct subscriptions per day and feature cannot be kept as a streaming aggregate,
    so the state is kept one level finer and the distinct count is a count of keys.
    """
    ts = parse_date_text(F.col("usage_date"))
    return (
        usage.where(ts.isNotNull() & F.col("feature_name").isNotNull())
        .withColumn("usage_day", ts.cast("date"))
        .groupBy("usage_day", "feature_name", "subscription_id")
        .agg(F.count("*").alias("events"), F.sum(F.coalesce(F.col("usage_count"), F.lit(0))).alias("total_usage_count"))
    )


def roll_up_daily_feature_usage(fine: DataFrame) -> DataFrame:
    """Per (usage_day, feature_name): events, usage total and distinct subscriptions."""
    return fine.groupBy("usage_day", "feature_name").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("total_usage_count").cast("bigint").alias("total_usage_count"),
        F.count("subscription_id").alias("subscriptions"),
    )


def ticket_backlog_updates(tickets: DataFrame) -> DataFrame:
    """Submitted, closed and open ticket counts per account."""
    submitted = parse_date_text(F.col("submitted_at"))
    return (
        tickets.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(submitted.isNotNull()).alias("submitted"),
            F.count_if(parse_date_text(F.col("closed_at")).isNotNull()).alias("closed"),
            F.count_if(F.col("closed_at").isNull()).alias("open"),
            F.max(submitted).alias("last_submitted_at"),
        )
    )


def first_churn_updates(events: DataFrame) -> DataFrame:
    """Earliest churn date, event count and reactivation count per account."""
    return (
        events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min(parse_date_text(F.col("churn_date"))).alias("first_churn_date"),
            F.count("*").alias("events"),
            F.count_if(parse_flag(F.col("is_reactivation"))).alias("reactivations"),
        )
    )


def _run(spark: SparkSession, tables_dir: str, table: str, build, keys: list[str], name: str):
    work = new_work_dir(spark, name)
    stream = table_stream(spark, tables_dir, table)
    query = run_keyed_aggregation(build(stream), keys, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    result = read_current(spark, f"{work}/table", keys)
    if result is None:
        empty = build(spark.createDataFrame([], RAW_SCHEMAS[table]))
        return empty
    return result


def streaming_subscription_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running usage totals per subscription, maintained as usage events stream in."""
    return _run(spark, tables_dir, "feature_usage", subscription_usage_updates, ["subscription_id"],
                "stream_subscription_usage")


def streaming_daily_feature_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per product feature from the streaming usage log, late events included."""
    fine = _run(spark, tables_dir, "feature_usage", daily_feature_subscription_updates,
                ["usage_day", "feature_name", "subscription_id"], "stream_daily_feature_usage")
    return roll_up_daily_feature_usage(fine)


def streaming_ticket_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, submitted, closed and open ticket counts as tickets stream in."""
    return _run(spark, tables_dir, "support_tickets", ticket_backlog_updates, ["account_id"], "stream_ticket_backlog")


def streaming_first_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, earliest churn date and event counts, upserted as churn events stream in."""
    return _run(spark, tables_dir, "churn_events", first_churn_updates, ["account_id"], "stream_first_churn")


_D = r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?'"


def _date_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {_D}) THEN TRY_CAST({c} AS TIMESTAMP) END)"


SUBSCRIPTION_USAGE_SQL = f"""
SELECT subscription_id, count(*) AS events, CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage_count,
       CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS total_duration_secs,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_error_count,
       min({_date_sql('usage_date')}) AS first_usage_date, max({_date_sql('usage_date')}) AS last_usage_date
FROM feature_usage WHERE subscription_id IS NOT NULL GROUP BY subscription_id
"""

DAILY_FEATURE_USAGE_SQL = f"""
SELECT CAST({_date_sql('usage_date')} AS DATE) AS usage_day, feature_name, count(*) AS events,
       CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage_count,
       count(DISTINCT subscription_id) AS subscriptions
FROM feature_usage WHERE {_date_sql('usage_date')} IS NOT NULL AND feature_name IS NOT NULL
GROUP BY 1, 2
"""

TICKET_BACKLOG_SQL = f"""
SELECT account_id, count(*) FILTER (WHERE {_date_sql('submitted_at')} IS NOT NULL) AS submitted,
       count(*) FILTER (WHERE {_date_sql('closed_at')} IS NOT NULL) AS closed,
       count(*) FILTER (WHERE closed_at IS NULL) AS open,
       max({_date_sql('submitted_at')}) AS last_submitted_at
FROM support_tickets WHERE account_id IS NOT NULL GROUP BY account_id
"""

FIRST_CHURN_SQL = f"""
SELECT account_id, min({_date_sql('churn_date')}) AS first_churn_date, count(*) AS events,
       count(*) FILTER (WHERE coalesce(lower(trim(is_reactivation, ' ' || chr(9) || chr(10) || chr(13) || chr(11)
         || chr(12))) IN ('true', '1', 'yes'), false)) AS reactivations
FROM churn_events WHERE account_id IS NOT NULL GROUP BY account_id
"""
