"""The churn analysis report as one long table.

Sections: raw-table profiles, label balance, churn by industry and plan tier, the
numeric feature summary, model comparison, confusion matrices and churn drivers. Every
section is computed by the library's own jobs and stacked into (section, item, metric,
value) rows, which a notebook or dashboard can pivot or chart; the report is also
written as one headed CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import profiling as prof
from churnwise.plans import training as tr
from churnwise.plans.model_jobs import materialised_features, rank_top_features, summarise_drivers
from churnwise.session import new_work_dir
from churnwise.sources.sinks import read_report_csv, write_single_csv
from churnwise.sources.tables import read_raw_tables


def to_long(df: DataFrame, section: str, item_cols: list[str], metric_cols: list[str]) -> DataFrame:
    """(section, item, metric, value) rows from a result frame."""
    item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("(null)")) for c in item_cols])
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_cols]
    )
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(entries))


def churn_model_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, config: tr.TrainingConfig | None = None
) -> DataFrame:
    """Build the whole analysis report and write it under ``output_dir``."""
    out = output_dir or new_work_dir(spark, "churn_report")
    raw = read_raw_tables(spark, tables_dir)
    accounts = prof.parsed_label(raw.accounts)
    features = materialised_features(spark, tables_dir)
    run = tr.train_and_evaluate(spark, features, f"{out}/training", config)
    metrics = run.metrics(spark)
    top = rank_top_features(run.importances(spark).where(F.col("model") == tr.RANDOM_FOREST))
    parts = [
        to_long(prof.table_overview(raw.as_dict()), "table_overview", ["table"], ["rows", "columns", "missing_cells"]),
        to_long(prof.target_distribution(accounts), "target_distribution", ["churn_flag"], ["share", "share_pct"]),
        to_long(prof.churn_rate_by(accounts, "industry"), "churn_by_industry", ["industry"],
                ["accounts", "churn_rate", "churn_rate_pct"]),
        to_long(prof.churn_rate_by(accounts, "plan_tier"), "churn_by_plan_tier", ["plan_tier"],
                ["accounts", "churn_rate", "churn_rate_pct"]),
        to_long(prof.numeric_summary(features), "numeric_summary", ["feature"],
                ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        to_long(metrics, "model_comparison", ["model", "split"], list(tr.METRIC_FIELDS)),
        to_long(metrics, "confusion_matrix", ["model", "split"], ["tn", "fp", "fn", "tp"]),
        to_long(summarise_drivers(features, top), "churn_drivers", ["feature"],
                ["importance", "retained_mean", "churned_mean", "absolute_gap", "churned_vs_retained_ratio"]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    write_single_csv(report, f"{out}/report")
    return read_report_csv(spark, f"{out}/report", "section string, item string, metric string, value double")
