"""Validated load: raw exports without re-sent copies, and without rows that nothing can use.

An export is delivered more than once, and rows arrive for accounts that don't exist or without
a date that parses. Such rows would be counted twice, or silently fall out of every feature. The
load keeps one row per id, sets aside what no account or date can be given, with the values as
they came, and writes the rest typed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.parsing import parse_date_text
from churnwise.operators.typed import type_table
from churnwise.plans import feature_sql
from churnwise.schemas import DATE_COLUMNS, RAW_SCHEMAS
from churnwise.session import new_work_dir
from churnwise.sources.sinks import write_and_reload, write_table
from churnwise.sources.tables import RawTables, read_raw_tables

REPEATED, NO_ACCOUNT, NO_DATE, CLEAN = OUTCOMES = ("repeated", "no_account", "no_date", "clean")


def one_row_per_id(table: DataFrame) -> DataFrame:
    """One row per value of the first column, with ``copies``, the number of rows that had it.

    Of rows that differ, the greatest stays, so a filled value wins over a missing one. Rows
    without an id are no copies of each other. Copies are merged where they are read, so an id
    that was sent very often costs each task one row.
    """
    key, *others = table.columns
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    merged = table.withColumn("_alone", alone).groupBy(key, "_alone").agg(
        F.max(F.struct(*others)).alias("_row"), F.count("*").alias("copies"))
    return merged.select(key, *(F.col("_row").getField(name).alias(name) for name in others), "copies")


def _with_outcome(rows: DataFrame, name: str, has_account: Column) -> DataFrame:
    has_date = F.coalesce(*(parse_date_text(F.col(c)) for c in DATE_COLUMNS[name])).isNotNull()
    return rows.withColumn("outcome", F.when(~has_account, NO_ACCOUNT).when(~has_date, NO_DATE).otherwise(CLEAN))


def judge_rows(raw: RawTables) -> dict[str, DataFrame]:
    """Per table, one row per id with ``copies`` and its ``outcome``; accounts are always clean.

    Usage reaches its account through its subscription.
    """
    tables = {name: one_row_per_id(table) for name, table in raw.as_dict().items()}
    accounts = tables["accounts"].where("account_id IS NOT NULL").select("account_id", F.lit(True).alias("_known"))
    known = F.col("_known").isNotNull()
    owned = tables["subscriptions"].where("subscription_id IS NOT NULL").join(accounts, "account_id").select("subscription_id", "_known")
    # Subscriptions are far fewer than events, so tasks look them up and needn't sort whole events.
    owned = owned.hint("shuffle_hash")
    judged = {"accounts": tables["accounts"].withColumn("outcome", F.lit(CLEAN))}
    for name in ("subscriptions", "feature_usage", "support_tickets", "churn_events"):
        owners, key = (owned, "subscription_id") if name == "feature_usage" else (accounts, "account_id")
        rows = _with_outcome(tables[name].join(owners, key, "left"), name, known)
        judged[name] = rows.select(*RAW_SCHEMAS[name].names, "copies", "outcome")
    return judged


def load_validated(spark: SparkSession, raw: RawTables, output_dir: str) -> DataFrame:
    """Write clean rows typed to ``clean/<table>`` and the others to ``quarantine/<table>``.

    Quarantined rows keep their values and carry their table's name and outcome. Returns the
    number of rows per table and outcome, 0 included, also for empty tables.
    """
    counts = []
    for name, rows in judge_rows(raw).items():
        rows = write_and_reload(spark, rows, f"{output_dir}/judged/{name}")
        columns = RAW_SCHEMAS[name].names
        write_table(type_table(rows.where(F.col("outcome") == CLEAN).select(*columns), name), f"{output_dir}/clean/{name}")
        write_table(
            rows.where(F.col("outcome") != CLEAN).select(F.lit(name).alias("table_name"), "outcome", *columns),
            f"{output_dir}/quarantine/{name}")
        of = {REPEATED: F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))}
        of |= {outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES[1:]}
        per_outcome = F.array(*(F.struct(F.lit(o).alias("outcome"), of[o].cast("long").alias("rows")) for o in OUTCOMES))
        counts.append(rows.agg(per_outcome.alias("counts")).select(F.lit(name).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, counts)


def validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and validate the five raw tables; rows per table and outcome."""
    return load_validated(spark, read_raw_tables(spark, tables_dir), new_work_dir(spark, "validated-load"))


def _counts_sql(name: str) -> str:
    key, typed = RAW_SCHEMAS[name].names[0], getattr(feature_sql, f"TYPED_{name.upper()}_SQL")
    owner = {
        "accounts": "true",
        "feature_usage": "t.subscription_id IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL"
                         " AND account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))",
    }.get(name, "t.account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)")
    dated = "true" if name == "accounts" else f"coalesce({', '.join(DATE_COLUMNS[name])}) IS NOT NULL"
    return f"""
SELECT '{name}' AS table_name, o.outcome, count(j.outcome) AS rows
FROM (VALUES ('repeated'), ('no_account'), ('no_date'), ('clean')) o(outcome) LEFT JOIN (
  SELECT CASE WHEN {key} IS NOT NULL AND row_number() OVER (PARTITION BY {key}) > 1 THEN 'repeated'
              WHEN NOT coalesce({owner}, false) THEN 'no_account' WHEN NOT {dated} THEN 'no_date' ELSE 'clean' END AS outcome
  FROM ({typed}) t) j ON j.outcome = o.outcome GROUP BY o.outcome"""


#: Holds where all rows of an id are alike.
VALIDATED_LOAD_SQL = " UNION ALL ".join(_counts_sql(name) for name in RAW_SCHEMAS)
