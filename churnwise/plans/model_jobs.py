"""Modelling jobs over a folder of raw export tables.

Split, preprocessing, model fitting and the whole training run, each as a function of
the SparkSession and the table folder. The feature table is built once per job and
materialised with a reliable checkpoint before the several fitting passes read it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.operators import models as ml
from churnwise.operators import preprocessing as pp
from churnwise.operators.profiling import churned_vs_retained_means
from churnwise.operators.splitting import assign_splits, split_overview as overview_of_splits, with_label
from churnwise.plans import training as tr
from churnwise.plans.feature_jobs import account_features_frame, typed_accounts
from churnwise.plans.profiling_jobs import NUMERIC_FEATURES as _NUM
from churnwise.plans.feature_sql import FEATURES_PRELUDE_SQL as _PRE
from churnwise.session import checkpoint_root, new_work_dir
from churnwise.sources.sinks import read_text_document

TOP_FEATURES = 15
PROFILED_TOP_FEATURES = 10


def materialised_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table, checkpointed to the shared folder for repeated reads."""
    checkpoint_root(spark)
    return account_features_frame(spark, tables_dir).checkpoint(eager=True)


def features_and_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs and integer label per account; key kept, name and flag dropped."""
    return pp.features_and_label(account_features_frame(spark, tables_dir))


def _account_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and churn flag of every account, which is all that splits and weights need."""
    return typed_accounts(spark, tables_dir).select("account_id", "churn_flag")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 60/20/20 split per churn class: account_id, label, split."""
    labelled = with_label(_account_flags(spark, tables_dir))
    return assign_splits(labelled).select("account_id", "label", "split")


def split_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and churn rate per split."""
    return overview_of_splits(stratified_split(spark, tables_dir))


def _fitted_on_all(spark: SparkSession, tables_dir: str, *kinds: str):
    """Feature rows, and preprocessing fitted on all of them for the named kinds of column."""
    rows = pp.features_and_label(materialised_features(spark, tables_dir))
    roles = pp.column_roles(rows)
    if kinds:
        roles = pp.Roles(**{kind: getattr(roles, kind) if kind in kinds else () for kind in ("numeric", "text", "boolean")})
    return rows, pp.fit_preprocessing(rows, roles)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features with nulls replaced by the fit set's exact median."""
    rows, prep = _fitted_on_all(spark, tables_dir, "numeric")
    return prep.impute_median(rows)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed numeric features centred and scaled by fit-set mean and population std."""
    rows, prep = _fitted_on_all(spark, tables_dir, "numeric")
    return prep.standard_scale(rows)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text features with nulls replaced by the fit set's most frequent value."""
    rows, prep = _fitted_on_all(spark, tables_dir, "text")
    return prep.impute_mode(rows)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator per text feature and fit-set category, in long form."""
    rows, prep = _fitted_on_all(spark, tables_dir, "text")
    return prep.one_hot(rows)


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design vector per account: scaled numerics, one-hot categories, booleans."""
    rows, prep = _fitted_on_all(spark, tables_dir)
    return prep.design(rows).withColumn("features", vector_to_array("features"))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account class weights balancing churned and retained accounts."""
    return pp.balanced_weights(pp.features_and_label(_account_flags(spark, tables_dir)))


def _scores_after_train(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scores of every account by the named baseline, fitted on the train split."""
    config = tr.TrainingConfig()
    candidate = next(c for c in config.baselines() if c.name == name)
    rows = tr.prepare_rows(account_features_frame(spark, tables_dir), config=config)
    inputs = tr.fit_inputs(rows, ("train",), config.exact_median, config.partitions)
    model = tr.fit_candidate(candidate, inputs)
    scores = ml.churn_scores(model, inputs.design, keep=("account_id", "split")).checkpoint()
    inputs.release()
    return scores


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced L2 logistic regression fitted on train; churn probability of every account."""
    return _scores_after_train(spark, tables_dir, tr.LOGISTIC_REGRESSION)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced 300-tree random forest fitted on train; churn probability of every account."""
    return _scores_after_train(spark, tables_dir, tr.RANDOM_FOREST)


def score_accounts(spark: SparkSession, tables_dir: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Churn probability and the prediction at ``threshold`` for every account."""
    scored = _scores_after_train(spark, tables_dir, tr.LOGISTIC_REGRESSION)
    return ml.predictions(scored, threshold).select("account_id", "score", "prediction")


def classifier_search(
    spark: SparkSession, tables_dir: str, candidates: Sequence[tr.Candidate] | None = None, output_dir: str | None = None
) -> DataFrame:
    """The best of several classifiers on validation, tested once and saved.

    By default the two baselines compete with gradient-boosted trees.
    """
    boosted = tr.Candidate("Gradient-Boosted Trees", GBTClassifier(maxIter=20, maxDepth=4, seed=tr.DEFAULT_SEED))
    features = account_features_frame(spark, tables_dir)
    return tr.search_classifiers(
        spark, features, output_dir or new_work_dir(spark, "classifier-search"),
        [*tr.TrainingConfig().baselines(), boosted] if candidates is None else candidates)


def run_training(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 config: tr.TrainingConfig | None = None) -> tr.TrainingRun:
    """The whole training job on the tables of a folder."""
    out = output_dir or new_work_dir(spark, "training")
    return tr.train_and_evaluate(spark, account_features_frame(spark, tables_dir), out, config)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test metrics of both models from one training run."""
    return run_training(spark, tables_dir).metrics(spark)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold and six metrics per model and split."""
    metrics = run_training(spark, tables_dir).metrics(spark)
    return metrics.select("model", "split", *tr.METRIC_FIELDS)


def test_only(comparison: DataFrame) -> DataFrame:
    """The test rows of a model comparison."""
    return comparison.where(F.col("split") == "test")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of every design feature in the refit forest, largest first."""
    return run_training(spark, tables_dir).importances(spark)


def rank_top_features(importances: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """The ``k`` most important features with ranks 1..k (ties by name)."""
    w = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).orderBy("model", "rank")


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most important features of the refit forest."""
    return rank_top_features(feature_importance(spark, tables_dir))


def summarise_drivers(features: DataFrame, top: DataFrame, profiled: int = PROFILED_TOP_FEATURES) -> DataFrame:
    """Churned and retained means of the top features, rounded to three decimals.

    Means are computed only for the first ``profiled`` ranks and only for names that are
    feature-table columns; one-hot names and later ranks keep null means.
    """
    top_rows = top.select("feature", "importance", "rank").collect()
    profiled_names = [r["feature"] for r in top_rows if r["rank"] <= profiled and r["feature"] in features.columns]
    means = churned_vs_retained_means(features, columns=profiled_names) if profiled_names else None
    base = top.select("feature", "importance", "rank")
    if means is not None:
        base = base.join(means, "feature", "left")
    else:
        base = base.select(
            "*",
            *[F.lit(None).cast("double").alias(c) for c in ("retained_mean", "churned_mean", "absolute_gap",
                                                            "churned_vs_retained_ratio")],
        )
    return base.orderBy("rank").select(
        "feature",
        *[F.bround(F.col(c), 3).alias(c) for c in ("importance", "retained_mean", "churned_mean", "absolute_gap",
                                                   "churned_vs_retained_ratio")],
    )


def driver_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the top forest features, churned vs retained means, signed gap and ratio."""
    features = materialised_features(spark, tables_dir)
    run = tr.train_and_evaluate(spark, features, new_work_dir(spark, "training"))
    top = rank_top_features(run.importances(spark).where(F.col("model") == tr.RANDOM_FOREST))
    return summarise_drivers(features, top)


def metrics_report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's metrics JSON document, written to the report folder and read back."""
    run = run_training(spark, tables_dir)
    text = read_text_document(spark, f"{run.output_dir.rstrip('/')}/reports/model_metrics")
    return spark.createDataFrame([(text,)], "report string")


def importance_report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's feature-importance CSV, written as one headed file and read back."""
    run = run_training(spark, tables_dir)
    return tr.read_importance_report(spark, run.output_dir)


def model_artifact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each refit model with its metadata, load it back and rescore the test rows.

    One row per model: where it was saved, its threshold, how many test rows were
    rescored and the largest score difference between the in-memory and reloaded model.
    """
    run = run_training(spark, tables_dir)
    out = []
    for r in run.results:
        model, meta, prep = tr.load_saved_model(spark, r.model_path)
        design = prep.design(run.rows, keep=("account_id", "label", "split")).where(F.col("split") == "test")
        reloaded = ml.churn_scores(model, design, keep=("account_id",))
        in_memory = r.preprocessor.design(run.rows, keep=("account_id", "label", "split")).where(
            F.col("split") == "test"
        )
        fresh = ml.churn_scores(r.model, in_memory, keep=("account_id",))
        cmp = reloaded.alias("a").join(fresh.alias("b"), "account_id").agg(
            F.count("*").alias("n"), F.max(F.abs(F.col("a.score") - F.col("b.score"))).alias("d")
        ).first()
        out.append((r.name, r.model_path, float(meta["threshold"]), int(cmp["n"]), float(cmp["d"] or 0.0)))
    return spark.createDataFrame(
        out, "model string, path string, threshold double, rescored_rows bigint, max_score_difference double"
    )


# DuckDB SQL over the raw tables registered as views. Fit set: all rows.


_TEXT = ("industry", "country", "referral_source", "plan_tier")
_BOOL = ("is_trial", "has_upgrade", "has_downgrade", "has_usage", "has_escalation")

FEATURES_AND_LABEL_SQL = _PRE + """
SELECT * EXCLUDE (account_name, churn_flag), CAST(CASE WHEN churn_flag THEN 1 ELSE 0 END AS INTEGER) AS label
FROM account_features
"""

SPLIT_OVERVIEW_SQL = _PRE + """
, c AS (SELECT CASE WHEN churn_flag THEN 1 ELSE 0 END AS label, count(*) AS n FROM account_features GROUP BY 1),
k AS (SELECT label, n, (6 * n + 5) // 10 AS tr, (8 * n + 5) // 10 - (6 * n + 5) // 10 AS va,
             n - (8 * n + 5) // 10 AS te FROM c),
s AS (SELECT 'train' AS split, label, tr AS m FROM k UNION ALL SELECT 'validation', label, va FROM k
      UNION ALL SELECT 'test', label, te FROM k)
SELECT split, CAST(sum(m) AS BIGINT) AS rows, sum(m * label) / sum(m) AS churn_rate,
       round_even(sum(m * label) / sum(m) * 100, 1) AS churn_rate_pct
FROM s GROUP BY split
"""

_MEDIANS = ", med AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _NUM) + " FROM account_features)"

IMPUTE_MEDIAN_SQL = _PRE + _MEDIANS + """
SELECT f.account_id, """ + ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.{c}) AS {c}" for c in _NUM) + """
FROM account_features f, med m
"""

STANDARD_SCALE_SQL = _PRE + _MEDIANS + """
, imp AS (SELECT f.account_id, """ + ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.{c}) AS {c}" for c in _NUM) + """
          FROM account_features f, med m),
st AS (SELECT """ + ", ".join(
    f"avg({c}) AS {c}__m, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS {c}__s" for c in _NUM
) + """ FROM imp)
SELECT i.account_id, """ + ", ".join(f"(i.{c} - st.{c}__m) / st.{c}__s AS {c}" for c in _NUM) + """
FROM imp i, st
"""

_MODES = ", modes AS (SELECT " + ", ".join(
    f"(SELECT {c} FROM account_features WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS {c}" for c in _TEXT
) + ")"

IMPUTE_MODE_SQL = _PRE + _MODES + """
SELECT f.account_id, """ + ", ".join(f"coalesce(f.{c}, m.{c}) AS {c}" for c in _TEXT) + """
FROM account_features f, modes m
"""

ONE_HOT_SQL = _PRE + _MODES + """
, imp AS (SELECT f.account_id, """ + ", ".join(f"coalesce(f.{c}, m.{c}) AS {c}" for c in _TEXT) + """
          FROM account_features f, modes m),
cats AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS source_column, {c} AS category FROM imp WHERE {c} IS NOT NULL" for c in _TEXT
) + """),
vals AS (""" + " UNION ALL ".join(f"SELECT account_id, '{c}' AS source_column, {c} AS v FROM imp" for c in _TEXT) + """)
SELECT v.account_id, c.source_column, c.category, c.source_column || '_' || c.category AS feature,
       CAST(CASE WHEN v.v = c.category THEN 1.0 ELSE 0.0 END AS DOUBLE) AS indicator
FROM vals v JOIN cats c ON v.source_column = c.source_column
"""

BALANCED_WEIGHTS_SQL = _PRE + """
, l AS (SELECT account_id, CAST(CASE WHEN churn_flag THEN 1 ELSE 0 END AS INTEGER) AS label FROM account_features),
c AS (SELECT label, count(*) AS n FROM l GROUP BY label)
SELECT l.account_id, l.label,
       (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * c.n) AS weight
FROM l JOIN c ON l.label = c.label
"""
