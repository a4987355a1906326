"""The training job: split, fit, tune, refit, evaluate, save and report.

For each model the preprocessing and classifier are fitted on the train split, the
decision threshold with the best F1 is chosen on validation, and validation metrics
describe that first fit. Preprocessing and classifier are then refitted on train plus
validation and evaluated on test with the same threshold (not retuned). The refit model
is saved with its threshold and both metric sets; the metrics document and the feature
importances are written as reports. Fits that don't need each other run at the same time.

Any classifier that gives probabilities can take part: ``TrainingConfig.candidates`` names
them, and ``search_classifiers`` picks the best of several on validation.

The split feature rows are materialised once with a reliable checkpoint in the shared
checkpoint folder: every later fit and scoring pass reads them instead of recomputing
the feature joins, and a lost executor only costs re-reading checkpoint files.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Model

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.operators import models as ml
from churnwise.operators import preprocessing as pp
from churnwise.operators.splitting import DEFAULT_SEED, assign_splits
from churnwise.session import checkpoint_root, run_together
from churnwise.sources.sinks import read_report_csv, read_text_document, write_single_csv, write_text_document

LOGISTIC_REGRESSION = "Logistic Regression"
RANDOM_FOREST = "Random Forest"
SELECTION_METRIC = "f1"
IMPORTANCE_SCHEMA = "model string, feature string, importance double"
METRIC_FIELDS = ("threshold", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")


@dataclass(frozen=True)
class Candidate:
    """A named classifier to train."""

    name: str
    classifier: ml.Classifier


@dataclass
class TrainingConfig:
    seed: int = DEFAULT_SEED
    validation_size: float = 0.2
    test_size: float = 0.2
    num_trees: int = 300
    max_depth: int = 8
    thresholds: tuple[float, ...] = ev.DEFAULT_THRESHOLDS
    #: Classifiers to train instead of the two baselines.
    candidates: Sequence[Candidate] | None = None
    exact_median: bool = True
    # Partitions of the design rows. Sampling follows them, so the same number gives the
    # same model on every cluster; raise it with the number of accounts.
    partitions: int = 16

    def baselines(self) -> list[Candidate]:
        """Balanced logistic regression and random forest."""
        forest = ml.random_forest(self.num_trees, self.max_depth, seed=self.seed)
        return [Candidate(LOGISTIC_REGRESSION, ml.logistic_regression()), Candidate(RANDOM_FOREST, forest)]


@dataclass
class ModelResult:
    name: str
    threshold: float
    validation: dict
    test: dict
    model_path: str
    model: Model
    preprocessor: pp.Preprocessor


@dataclass
class TrainingRun:
    rows: DataFrame
    config: TrainingConfig
    output_dir: str
    results: list[ModelResult] = field(default_factory=list)

    def metrics(self, spark: SparkSession) -> DataFrame:
        """One row per (model, split) with threshold, six metrics and confusion counts."""
        records = []
        for r in self.results:
            for split, m in (("validation", r.validation), ("test", r.test)):
                records.append(
                    (r.name, split, *[m[k] for k in METRIC_FIELDS], m["tn"], m["fp"], m["fn"], m["tp"])
                )
        schema = (
            "model string, split string, threshold double, accuracy double, precision double, recall double, "
            "f1 double, roc_auc double, average_precision double, tn bigint, fp bigint, fn bigint, tp bigint"
        )
        return spark.createDataFrame(records, schema)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Impurity importances of every model that has them, largest first."""
        found = spark.createDataFrame([], IMPORTANCE_SCHEMA)
        for r in self.results:
            own = ml.feature_importances(r.model, r.preprocessor.feature_table(spark))
            if own is not None:
                found = found.unionByName(own.select(F.lit(r.name).alias("model"), "feature", "importance"))
        return found.orderBy(F.desc("importance"), F.asc("feature"))

    def report(self) -> dict:
        return {
            "random_state": self.config.seed,
            "validation_size": self.config.validation_size,
            "test_size": self.config.test_size,
            "threshold_selection_metric": SELECTION_METRIC,
            "models": {
                r.name: {"threshold": r.threshold, "validation_metrics": r.validation, "test_metrics": r.test}
                for r in self.results
            },
        }


def prepare_rows(features: DataFrame, seed: int = DEFAULT_SEED, config: TrainingConfig | None = None) -> DataFrame:
    """Model inputs with label and split, materialised once in the checkpoint folder."""
    config = config or TrainingConfig(seed=seed)
    checkpoint_root(features.sparkSession)
    train_fraction = round(1.0 - config.validation_size - config.test_size, 10)
    rows = assign_splits(
        pp.features_and_label(features),
        seed=config.seed,
        train_fraction=train_fraction,
        validation_fraction=config.validation_size,
    )
    return rows.checkpoint(eager=True)


@dataclass
class FittedInputs:
    """Preprocessing fitted on some splits, and the design rows of every split."""

    preprocessor: pp.Preprocessor
    design: DataFrame
    fit_splits: tuple[str, ...]

    def release(self) -> None:
        self.design.unpersist()


def fit_inputs(rows: DataFrame, fit_splits: tuple[str, ...], exact_median: bool = True, partitions: int = TrainingConfig.partitions) -> FittedInputs:
    """Fit preprocessing and class weights on ``fit_splits``; design all rows with them.

    The design rows are persisted because every classifier fitted on these splits, and
    every scoring pass, reads them.
    """
    fit_rows = rows.where(F.col("split").isin(*fit_splits))
    prep = pp.fit_preprocessing(fit_rows, exact_median=exact_median)
    weights = pp.class_weights(fit_rows)
    design = (
        prep.design(rows, keep=("account_id", "label", "split"))
        .withColumn("weight", pp.weight_column(weights))
        .repartition(partitions, "account_id")
        .sortWithinPartitions("account_id")
        .persist()
    )
    return FittedInputs(prep, design, tuple(fit_splits))


def fit_candidate(candidate: Candidate, inputs: FittedInputs) -> Model:
    """Fit one classifier on the fit splits of ``inputs``."""
    return ml.fit_classifier(candidate.classifier, inputs.design.where(F.col("split").isin(*inputs.fit_splits)))


def metric_set(scored: DataFrame, threshold: float) -> dict:
    """Evaluation metrics of a scored split as a plain dictionary."""
    first = ev.evaluate(scored, threshold).first()
    if first is None:
        # An empty split: no counts, and metrics that have no value.
        row = {k: None for k in METRIC_FIELDS}
        row.update({k: 0 for k in ev.COUNT_COLUMNS})
    else:
        row = first.asDict()
    counts = scored.sparkSession.createDataFrame(
        [tuple(int(row[k]) for k in ev.COUNT_COLUMNS)], "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    report = {r["label"]: r.asDict() for r in ev.report_from_counts(counts).collect()}

    def cls(label: str) -> dict:
        e = report[label]
        return {"precision": e["precision"], "recall": e["recall"], "f1-score": e["f1_score"], "support": e["support"]}

    out = {k: row[k] for k in METRIC_FIELDS}
    out["threshold"] = float(threshold)
    out.update({k: int(row[k]) for k in ("tn", "fp", "fn", "tp")})
    out["confusion_matrix"] = [[out["tn"], out["fp"]], [out["fn"], out["tp"]]]
    out["classification_report"] = {
        "0": cls("0"),
        "1": cls("1"),
        "accuracy": report["accuracy"]["f1_score"],
        "macro avg": cls("macro avg"),
        "weighted avg": cls("weighted avg"),
    }
    return out


def slug(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def _scored(model: Model, inputs: FittedInputs, split: str) -> DataFrame:
    return ml.churn_scores(model, inputs.design.where(F.col("split") == split), keep=("account_id", "label")).persist()


def fit_and_tune(candidate: Candidate, inputs: FittedInputs, thresholds: Sequence[float]) -> tuple[float, dict]:
    """Fit on train; the threshold with the best F1 on validation, and the metrics there."""
    scored = _scored(fit_candidate(candidate, inputs), inputs, "validation")
    best = ev.best_threshold(ev.threshold_sweep(scored, thresholds)).first()
    # Without validation rows there is nothing to tune on; fall back to 0.5.
    threshold = float(best["threshold"]) if best is not None else ev.DEFAULT_THRESHOLD
    metrics = metric_set(scored, threshold)
    scored.unpersist()
    return threshold, metrics


def _test_and_save(candidate: Candidate, model: Model, inputs: FittedInputs, threshold: float, validation: dict, output_dir: str) -> ModelResult:
    scored = _scored(model, inputs, "test")
    test = metric_set(scored, threshold)
    scored.unpersist()
    path = f"{output_dir.rstrip('/')}/models/{slug(candidate.name)}"
    save_model(scored.sparkSession, model, candidate.name, inputs.preprocessor, threshold, path,
               {"validation_metrics": validation, "test_metrics": test})
    return ModelResult(candidate.name, threshold, validation, test, path, model, inputs.preprocessor)


def _inputs(rows: DataFrame, config: TrainingConfig, *splits: str) -> FittedInputs:
    return fit_inputs(rows, splits, config.exact_median, config.partitions)


def _checked(candidates: Sequence[Candidate]) -> list[Candidate]:
    """The candidates, which must have different names and model folders."""
    repeated = [name for name, count in Counter(slug(c.name) for c in candidates).items() if count > 1]
    if repeated or not candidates:
        raise ValueError(f"repeated names: {repeated}" if repeated else "no classifier to train")
    return list(candidates)


def train_and_evaluate(
    spark: SparkSession, features: DataFrame, output_dir: str, config: TrainingConfig | None = None
) -> TrainingRun:
    """Run the whole training job and write models and reports under ``output_dir``."""
    config = config or TrainingConfig()
    candidates = _checked(config.candidates if config.candidates is not None else config.baselines())
    rows = prepare_rows(features, config=config)
    run = TrainingRun(rows=rows, config=config, output_dir=output_dir)
    first, second = run_together(spark, [
        partial(_inputs, rows, config, "train"), partial(_inputs, rows, config, "train", "validation")])
    # A refit needs no threshold, so it runs beside the fit that is tuned.
    found = run_together(spark, [
        *(partial(fit_and_tune, c, first, config.thresholds) for c in candidates),
        *(partial(fit_candidate, c, second) for c in candidates)])
    tuned, refit = found[: len(candidates)], found[len(candidates) :]
    run.results = run_together(spark, [
        partial(_test_and_save, c, model, second, *choice, output_dir) for c, model, choice in zip(candidates, refit, tuned)])
    first.release()
    second.release()
    write_reports(spark, run)
    return run


SEARCH_METRICS = ("f1", "roc_auc", "average_precision")
SEARCH_SCHEMA = (
    "model string, threshold double, " + ", ".join(f"validation_{m} double" for m in SEARCH_METRICS)
    + ", selected boolean, " + ", ".join(f"test_{m} double" for m in SEARCH_METRICS))


def search_classifiers(
    spark: SparkSession, features: DataFrame, output_dir: str, candidates: Sequence[Candidate], config: TrainingConfig | None = None
) -> DataFrame:
    """Validation metrics of every candidate, and test metrics of the best one only.

    The candidate with the highest F1 on validation (a tie goes to the first name) is refit on
    train plus validation, measured on test at its threshold and saved under ``output_dir``.
    So the test rows serve one measurement and no choice.
    """
    config = config or TrainingConfig()
    candidates = sorted(_checked(candidates), key=lambda c: c.name)
    rows = prepare_rows(features, config=config)
    first = _inputs(rows, config, "train")
    tuned = run_together(spark, [partial(fit_and_tune, c, first, config.thresholds) for c in candidates])
    first.release()
    best = max(range(len(candidates)), key=lambda k: tuned[k][1][SELECTION_METRIC] or 0.0)
    second = _inputs(rows, config, "train", "validation")
    chosen = _test_and_save(candidates[best], fit_candidate(candidates[best], second), second, *tuned[best], output_dir)
    second.release()
    return spark.createDataFrame([
        (c.name, threshold, *(metrics[m] for m in SEARCH_METRICS), k == best,
         *(chosen.test[m] if k == best else None for m in SEARCH_METRICS))
        for k, (c, (threshold, metrics)) in enumerate(zip(candidates, tuned))], SEARCH_SCHEMA)


def write_reports(spark: SparkSession, run: TrainingRun) -> None:
    """The metrics JSON document and the feature-importance CSV of a run."""
    base = run.output_dir.rstrip("/")
    write_text_document(spark, json.dumps(run.report()), f"{base}/reports/model_metrics")
    write_single_csv(run.importances(spark), f"{base}/reports/feature_importance")


def read_importance_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """The feature-importance CSV of a run, read back with its declared schema."""
    return read_report_csv(spark, f"{output_dir.rstrip('/')}/reports/feature_importance", IMPORTANCE_SCHEMA)


def save_model(
    spark: SparkSession,
    model,
    name: str,
    preprocessor: pp.Preprocessor,
    threshold: float,
    model_path: str,
    extra: dict | None = None,
) -> None:
    """Save a fitted model with its preprocessing, threshold and metrics (JSON sidecar)."""
    ml.save_classifier(model, f"{model_path}/model")
    sidecar = {
        "model": name,
        "classifier": type(model).__name__,
        "threshold": float(threshold),
        "threshold_selection_metric": SELECTION_METRIC,
        "preprocessing": preprocessor.save(f"{model_path}/categories"),
        **(extra or {}),
    }
    write_text_document(spark, json.dumps(sidecar), f"{model_path}/metadata")


def score_with_saved_model(spark: SparkSession, model_path: str, features: DataFrame) -> DataFrame:
    """Score feature rows with a saved model: account_id, score and prediction.

    ``features`` are feature-table rows (as built by the feature jobs); the saved
    preprocessing is applied and the saved threshold decides the prediction
    (score >= threshold).
    """
    model, meta, prep = load_saved_model(spark, model_path)
    design = prep.design(pp.features_and_label(features) if "churn_flag" in features.columns else features)
    scored = ml.churn_scores(model, design, keep=("account_id",))
    return ml.predictions(scored, float(meta["threshold"]))


def load_saved_model(spark: SparkSession, model_path: str):
    """A saved model with its metadata: (model, metadata dict, Preprocessor)."""
    meta = json.loads(read_text_document(spark, f"{model_path}/metadata"))
    model = ml.load_classifier(spark, f"{model_path}/model")
    return model, meta, pp.Preprocessor.load(spark, f"{model_path}/categories", meta["preprocessing"])
