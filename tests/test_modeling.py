"""Split, preprocessing, quantiles and models on small hand-built frames."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.operators import preprocessing as pp
from churnwise.operators.quantiles import exact_quantiles, melt, quantile_column
from churnwise.operators.splitting import assign_splits, split_overview


def test_features_and_label_drops_metadata_and_casts_label(spark):
    df = spark.createDataFrame(
        [(1, "n1", "2024-01-01", "2024-02-01", True, 1.5, "x"), (2, "n2", None, None, False, None, "y")],
        "account_id bigint, account_name string, signup_date string, snapshot_date string, "
        "churn_flag boolean, feature_a double, feature_b string",
    )
    out = pp.features_and_label(df)
    assert out.columns == ["account_id", "feature_a", "feature_b", "label"]
    assert [r["label"] for r in out.orderBy("account_id").collect()] == [1, 0]
    roles = pp.column_roles(out)
    assert roles.numeric == ("feature_a",) and roles.text == ("feature_b",)


def test_split_sizes_are_exact_per_class(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(10)], "account_id bigint, label int")
    out = assign_splits(df)
    counts = {(r["split"], r["label"]): r["count"] for r in out.groupBy("split", "label").count().collect()}
    assert counts == {("train", 0): 3, ("train", 1): 3, ("validation", 0): 1, ("validation", 1): 1,
                      ("test", 0): 1, ("test", 1): 1}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 11, 100, 1001])
def test_split_counts_follow_rounding_rule(spark, n):
    df = spark.createDataFrame([(f"A-{i:05d}", 0) for i in range(n)], "account_id string, label int")
    counts = {r["split"]: r["count"] for r in assign_splits(df).groupBy("split").count().collect()}
    train, upto_val = (6 * n + 5) // 10, (8 * n + 5) // 10
    assert counts.get("train", 0) == train
    assert counts.get("validation", 0) == upto_val - train
    assert counts.get("test", 0) == n - upto_val


def test_split_ignores_partitioning_and_follows_the_seed(spark):
    df = spark.createDataFrame([(f"A-{i:05d}", i % 3 == 0) for i in range(600)], "account_id string, flag boolean")
    df = df.withColumn("label", F.col("flag").cast("int"))
    a = {r["account_id"]: r["split"] for r in assign_splits(df).collect()}
    b = {r["account_id"]: r["split"] for r in assign_splits(df.repartition(7)).collect()}
    c = {r["account_id"]: r["split"] for r in assign_splits(df, seed=7).collect()}
    assert a == b
    assert a != c
    overview = {r["split"]: r for r in split_overview(assign_splits(df)).collect()}
    assert overview["train"]["rows"] == 360


def test_preprocess_shapes_and_roles(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "a", "foo", True), (2, None, "b", "bar", False), (3, 3.0, "a", "foo", True)],
        "account_id bigint, num double, cat1 string, cat2 string, flag boolean",
    )
    prep = pp.fit_preprocessing(df)
    design = prep.design(df).orderBy("account_id").collect()
    assert len(design) == 3 and all(len(r["features"]) == 6 for r in design)
    names = [r["feature"] for r in prep.feature_table(spark).orderBy("position").collect()]
    assert names == ["num", "cat1_a", "cat1_b", "cat2_bar", "cat2_foo", "flag"]
    assert prep.medians["num"] == 2.0
    # Imputed values 1, 2, 3: mean 2, population std sqrt(2/3).
    assert design[0]["features"][0] == pytest.approx(-1 / np.sqrt(2 / 3))
    assert design[1]["features"][0] == pytest.approx(0.0)


def test_median_interpolates_mode_breaks_ties_and_unseen_category_is_all_zero(spark):
    fit = spark.createDataFrame(
        [(1, 1.0, "b"), (2, 2.0, "a"), (3, 3.0, None), (4, 4.0, "b"), (5, None, "a")],
        "account_id bigint, x double, c string",
    )
    prep = pp.fit_preprocessing(fit)
    assert prep.medians["x"] == 2.5
    assert prep.categories.modes["c"] == "a"
    other = spark.createDataFrame([(9, None, "zzz")], "account_id bigint, x double, c string")
    row = prep.one_hot(other).collect()
    assert sorted(r["feature"] for r in row) == ["c_a", "c_b"]
    assert all(r["indicator"] == 0.0 for r in row)
    assert prep.impute_median(other).first()["x"] == 2.5


def test_all_null_numeric_column_is_dropped(spark):
    fit = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0)], "account_id bigint, empty double, x double")
    prep = pp.fit_preprocessing(fit)
    assert prep.numeric == ["x"] and prep.dropped == ["empty"]


def test_balanced_weights_give_each_class_half(spark):
    df = spark.createDataFrame([(i, int(i < 3)) for i in range(10)], "account_id bigint, label int")
    totals = {r["label"]: r["w"] for r in pp.balanced_weights(df).groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert totals[0] == pytest.approx(5.0) and totals[1] == pytest.approx(5.0)


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_exact_quantiles_match_numpy_with_ties(spark, accuracy):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 20, 500).astype(float), rng.normal(size=300)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    row = exact_quantiles(melt(df, ["x"]), probs, accuracy=accuracy).first()
    for q in probs:
        assert row[quantile_column(q)] == pytest.approx(np.quantile(values, q), rel=1e-12, abs=1e-12)
    assert row["non_null"] == len(values)


def test_sketch_medians_are_actual_middle_values(spark):
    rows = [(i, float(i)) for i in range(1001)]
    df = spark.createDataFrame(rows, "account_id bigint, x double")
    exact = pp.fit_preprocessing(df)
    sketch = pp.fit_preprocessing(df, exact_median=False)
    assert exact.medians["x"] == 500.0
    assert abs(sketch.medians["x"] - 500.0) <= 0.01 * 1001


def test_csv_exports_feed_the_feature_table(spark, small_dir):
    import tempfile

    from churnwise.operators.features import build_account_features
    from churnwise.operators.typed import type_tables
    from churnwise.sources.csv import read_raw_tables_csv
    from churnwise.sources.tables import read_raw_tables

    root = tempfile.mkdtemp(prefix="csv-exports-")
    raw = read_raw_tables(spark, small_dir)
    for name, table in raw.as_dict().items():
        (table.write.option("header", "true").option("quoteAll", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{root}/{name}"))
    from_csv = build_account_features(type_tables(read_raw_tables_csv(spark, root)))
    from_parquet = build_account_features(type_tables(raw))
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_training_reports_round_trip_exactly(spark, small_dir):
    import json
    import tempfile

    from churnwise.plans import training as tr
    from churnwise.plans.feature_jobs import account_features_frame
    from churnwise.sources.sinks import read_text_document

    out = tempfile.mkdtemp(prefix="training-")
    run = tr.train_and_evaluate(spark, account_features_frame(spark, small_dir), out, tr.TrainingConfig(num_trees=10))
    report = json.loads(read_text_document(spark, f"{out}/reports/model_metrics"))
    assert report == json.loads(json.dumps(run.report()))
    written = sorted(tuple(r) for r in tr.read_importance_report(spark, out).collect())
    in_memory = sorted(tuple(r) for r in run.importances(spark).collect())
    assert written == in_memory and written
    metrics = {(r["model"], r["split"]): r for r in run.metrics(spark).collect()}
    for name in (tr.LOGISTIC_REGRESSION, tr.RANDOM_FOREST):
        val, test = metrics[(name, "validation")], metrics[(name, "test")]
        assert val["threshold"] == test["threshold"] == report["models"][name]["threshold"]
        assert report["models"][name]["test_metrics"]["confusion_matrix"] == [[test["tn"], test["fp"]],
                                                                              [test["fn"], test["tp"]]]


def test_metric_set_of_an_empty_split(spark):
    from churnwise.plans import training as tr

    empty = spark.createDataFrame([], "account_id string, label int, score double")
    m = tr.metric_set(empty, 0.5)
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (0, 0, 0, 0)
    assert m["roc_auc"] is None and m["confusion_matrix"] == [[0, 0], [0, 0]]


def test_any_classifier_trains_saves_and_competes(spark, small_dir, tmp_path):
    from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC

    from churnwise.plans import training as tr
    from churnwise.plans.feature_jobs import account_features_frame

    config = tr.TrainingConfig(num_trees=5)
    features = account_features_frame(spark, small_dir).checkpoint()
    tree = tr.Candidate("Tree", DecisionTreeClassifier(maxDepth=3))
    twin = tr.Candidate("A Twin", DecisionTreeClassifier(maxDepth=3))
    candidates = [*config.baselines(), tree, twin]
    found = tr.search_classifiers(spark, features, str(tmp_path / "one"), candidates, config)
    rows = {r["model"]: r for r in found.collect()}
    assert rows == {r["model"]: r for r in tr.search_classifiers(spark, features, str(tmp_path / "two"), candidates[::-1], config).collect()}
    best = min(rows.values(), key=lambda r: (-r["validation_f1"], r["model"]))
    assert [r["model"] for r in rows.values() if r["selected"]] == [best["model"]]
    assert all((r["test_f1"] is None) == (not r["selected"]) for r in rows.values())
    config.candidates = [tree]
    run = tr.train_and_evaluate(spark, features, str(tmp_path / "three"), config)
    assert run.results[0].validation["f1"] == rows["Tree"]["validation_f1"]
    scored = tr.score_with_saved_model(spark, run.results[0].model_path, features)
    assert scored.count() == features.count()
    for wrong in ([], [tree, tree], [tr.Candidate("SVC", LinearSVC())]):
        with pytest.raises(ValueError):
            tr.search_classifiers(spark, features, str(tmp_path / "four"), wrong, config)
