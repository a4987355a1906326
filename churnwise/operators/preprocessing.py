"""Model inputs: label, median imputation, scaling, mode imputation, one-hot, design vector.

Preprocessing follows the estimator / model pattern: :func:`fit_preprocessing` computes
the fitted statistics on the fit rows with distributed aggregations, and
:class:`Preprocessor` applies them. Medians, means, deviations and modes reach the driver and
become column projections; categories stay a table that rows are joined with, and design
vectors are sparse, so a column may have any number of categories.

Columns are routed by type: BIGINT/INT/DOUBLE are numeric, STRING is categorical and
BOOLEAN passes through as 0/1; the row key, the label and descriptive columns are not
features. A numeric column without any fit value is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.categories import Categories, fit_categories, read_category_table
from churnwise.operators.quantiles import approx_medians, exact_medians

KEY = "account_id"
LABEL = "label"
NOT_FEATURES = ("account_id", "account_name", "churn_flag", "label", "signup_date", "snapshot_date", "split", "weight")
NUMERIC_TYPES = ("long", "integer", "double", "short", "float")


def features_and_label(features: DataFrame, flag_col: str = "churn_flag") -> DataFrame:
    """Feature rows as model inputs: key kept, name, dates and flag dropped, integer label."""
    drop = [c for c in ("account_name", "signup_date", "snapshot_date", flag_col) if c in features.columns]
    label = F.when(F.col(flag_col), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(LABEL)
    return features.select(*[c for c in features.columns if c not in drop], label)


@dataclass(frozen=True)
class Roles:
    numeric: tuple[str, ...]
    text: tuple[str, ...]
    boolean: tuple[str, ...]


def column_roles(df: DataFrame, exclude: Sequence[str] = NOT_FEATURES) -> Roles:
    """Numeric, text and boolean feature columns of ``df`` in column order."""
    numeric, text, boolean = [], [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        kind = f.dataType.typeName()
        if kind in NUMERIC_TYPES:
            numeric.append(f.name)
        elif kind == "string":
            text.append(f.name)
        elif kind == "boolean":
            boolean.append(f.name)
    return Roles(tuple(numeric), tuple(text), tuple(boolean))


@dataclass
class Preprocessor:
    """Fitted preprocessing statistics and the steps that apply them."""

    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    text: list[str]
    categories: Categories
    boolean: list[str]
    dropped: list[str] = field(default_factory=list)

    # -- single steps -------------------------------------------------------------
    def imputed(self, c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c])))

    def scaled(self, c: str):
        return (self.imputed(c) - F.lit(float(self.means[c]))) / F.lit(float(self.scales[c]))

    def mode_filled(self, c: str):
        mode = self.categories.modes.get(c)
        return F.coalesce(F.col(c), F.lit(mode)) if mode is not None else F.col(c)

    def impute_median(self, df: DataFrame) -> DataFrame:
        return df.select(KEY, *[self.imputed(c).alias(c) for c in self.numeric])

    def standard_scale(self, df: DataFrame) -> DataFrame:
        return df.select(KEY, *[self.scaled(c).alias(c) for c in self.numeric])

    def impute_mode(self, df: DataFrame) -> DataFrame:
        return df.select(KEY, *[self.mode_filled(c).alias(c) for c in self.text])

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Long form: one row per row, text column and fitted category."""
        none = F.array().cast("array<struct<source_column:string,value:string>>")
        values = [F.array(F.struct(F.lit(c).alias("source_column"), self.mode_filled(c).alias("value"))) for c in self.text]
        long = df.select(KEY, F.inline(F.concat(none, *values))).join(self.categories.table, "source_column")
        return long.select(
            KEY, "source_column", "category", F.concat_ws("_", "source_column", "category").alias("feature"),
            F.when(F.col("value") == F.col("category"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("indicator"))

    # -- whole design -------------------------------------------------------------
    def _coded(self) -> list[str]:
        """Text columns that have categories."""
        return [c for c in self.text if self.categories.sizes[c]]

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """(position, feature) of every element of the design vector."""
        sizes = [self.categories.sizes[c] for c in self.text]
        after = len(self.numeric) + sum(sizes)
        single = [*enumerate(self.numeric), *enumerate(self.boolean, after)]
        names = spark.createDataFrame(single, "position long, feature string")
        first = F.lit(len(self.numeric))
        for c, size in zip(reversed(self.text), reversed(sizes)):
            after -= size
            first = F.when(F.col("source_column") == c, F.lit(after)).otherwise(first)
        return names.unionByName(self.categories.table.select(
            (F.col("position") + first).alias("position"), F.concat_ws("_", "source_column", "category").alias("feature")))

    def design(self, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """``keep`` columns plus the vector ``features``: scaled numerics, one indicator per
        category, and booleans as 0/1. A value that the fit rows lack has no indicator."""
        numbers = lambda columns: array_to_vector(F.array(*columns).cast("array<double>"))
        flags = [F.when(F.col(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in self.boolean]
        coded = self._coded()
        places, indicators = [f"_place_{k}" for k in range(len(coded))], [f"_indicators_{k}" for k in range(len(coded))]
        rows = df.select(
            *keep, numbers(self.scaled(c) for c in self.numeric).alias("_numbers"), numbers(flags).alias("_flags"),
            *[self.mode_filled(c).alias(f"_value_{k}") for k, c in enumerate(coded)])
        for k, c in enumerate(coded):
            rows = self.categories.places(c, F.col(f"_value_{k}"), rows, places[k])
        if coded:
            # The encoder learns the number of categories from the largest place.
            last = df.sparkSession.createDataFrame([[self.categories.sizes[c] - 1.0 for c in coded]], places)
            rows = OneHotEncoder(inputCols=places, outputCols=indicators, handleInvalid="keep").fit(last).transform(rows)
        joined = VectorAssembler(inputCols=["_numbers", *indicators, "_flags"], outputCol="_design").transform(rows)
        return joined.select(*keep, F.col("_design").alias("features", metadata={}))

    def save(self, path: str) -> dict:
        """Write the category table to ``path``; all other statistics as a dictionary."""
        self.categories.save(path)
        return {
            "numeric": self.numeric, "medians": self.medians, "means": self.means, "scales": self.scales,
            "text": self.text, "modes": self.categories.modes, "sizes": self.categories.sizes,
            "boolean": self.boolean, "dropped": self.dropped,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, saved: dict) -> Preprocessor:
        """What ``save`` wrote and returned."""
        saved = dict(saved)
        categories = Categories(read_category_table(spark, path), saved.pop("sizes"), saved.pop("modes"))
        return cls(categories=categories, **saved)


def fit_preprocessing(fit: DataFrame, roles: Roles | None = None, exact_median: bool = True) -> Preprocessor:
    """Fit median imputation, standard scaling, mode imputation and one-hot categories.

    ``exact_median=False`` takes medians from quantile sketches (rank error below 1/10,000
    of the rows), which avoids shuffling every distinct value of every numeric column
    when the fit set is very large.
    """
    roles = roles or column_roles(fit)
    medians = exact_medians(fit, roles.numeric) if exact_median else approx_medians(fit, roles.numeric)
    numeric = [c for c in roles.numeric if medians.get(c) is not None]
    dropped = [c for c in roles.numeric if medians.get(c) is None]
    means: dict[str, float] = {}
    scales: dict[str, float] = {}
    if numeric:
        aggs = []
        for c in numeric:
            v = F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c])))
            aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
        row = fit.agg(*aggs).first()
        for c in numeric:
            means[c] = row[f"{c}__m"]
            s = row[f"{c}__s"]
            scales[c] = 1.0 if s is None or s == 0 else s
    return Preprocessor(
        numeric=numeric,
        medians={c: medians[c] for c in numeric},
        means=means,
        scales=scales,
        text=list(roles.text),
        categories=fit_categories(fit, roles.text),
        boolean=list(roles.boolean),
        dropped=dropped,
    )


def class_weights(fit: DataFrame, label_col: str = LABEL) -> dict[int, float]:
    """Balanced weights n / (k * n_label) of the label classes present in the fit rows."""
    counts = {r[label_col]: r["count"] for r in fit.groupBy(label_col).count().collect()}
    n = sum(counts.values())
    k = len(counts)
    return {label: n / (k * cnt) for label, cnt in counts.items()}


def weight_column(weights: dict[int, float], label_col: str = LABEL):
    expr = None
    for label, w in sorted(weights.items()):
        cond = F.col(label_col) == F.lit(label)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr if expr is not None else F.lit(None).cast("double")


def balanced_weights(df: DataFrame, fit: DataFrame | None = None, label_col: str = LABEL) -> DataFrame:
    """Per-row class weights that give each present class the same total weight."""
    weights = class_weights(fit if fit is not None else df, label_col)
    return df.select(KEY, label_col, weight_column(weights, label_col).alias("weight"))
