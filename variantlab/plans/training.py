"""Training jobs on the first model table: split, fit, score, evaluate and explain.

The prepared table (features, label, weight and split) is written once per input folder
under the session's checkpoint folder, so every model trains and tests on the same rows
and downstream jobs read a short lineage. Fitted models are kept for the life of the
process, so scoring, importances and explanations reuse one fit.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.functions.columns import normalize_symbol, strip
from variantlab.ml import metrics as MT
from variantlab.ml import models as MD
from variantlab.ml import prepare as M
from variantlab.ml.boosting import BoostParams, train_boosted
from variantlab.operators import features as FE
from variantlab.plans.clinical import preprocess_variants
from variantlab.session import scratch_path
from variantlab.sources.files import write_report, write_stage
from variantlab.sources.tables import load_table

LABEL = "IsPathogenic"
ID = "VariationID"


@dataclass
class Prepared:
    """The stored rows; ``columns`` are the feature columns, ``features`` their names in reports."""

    path: str
    columns: list[str]
    features: list[str]
    counts: dict[int, int]
    weights: dict[int, float]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def train(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).filter(F.col("split") == "train")

    def test(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).filter(F.col("split") == "test")


_PREPARED: dict[tuple, Prepared] = {}
_MODELS: dict[tuple, object] = {}


def _key(spark: SparkSession, root: str, *extra) -> tuple:
    """Names a fit by its input files, so that a table with new files is fitted anew."""
    files = load_table(spark, root, "clinvar_variants").inputFiles()
    digest = hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()
    return (spark.sparkContext.applicationId, root, digest, *extra)


def level_columns(levels: list[tuple[str, str]]) -> list[str]:
    """Column names for one-hot levels that any two levels have apart."""
    return [f"level_{k}" for k in range(len(levels))]


def prepare_v1(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> Prepared:
    """Features v1 with nulls as 0, exact stratified split and balanced training weights."""
    key = _key(spark, root, test_size, seed)
    if key in _PREPARED:
        return _PREPARED[key]
    # stored first: the levels and the table both read them, and cleaning the variants is the larger work
    inputs = spark.read.parquet(write_stage(FE.model_inputs(preprocess_variants(spark, root)), scratch_path(spark, "model-inputs")))
    levels, counts = FE.fitted_levels_and_counts(inputs, FE.ONE_HOT_SOURCES, LABEL)
    names = level_columns(levels)
    columns, features = FE.NUMERIC_V1 + names, FE.NUMERIC_V1 + [f"{c}_{v}" for c, v in levels]
    split = M.stratified_split(inputs, LABEL, ID, test_size, seed, counts)
    path = write_stage(M.fill_zero(FE.one_hot(split, levels, names=names), columns), scratch_path(spark, "features-v1-split"))
    # The split is exact, so the training rows per class are the quotas themselves.
    train_counts = M.split_quotas(counts, test_size)
    prepared = Prepared(path, columns, features, train_counts, M.balanced_weights(train_counts))
    _PREPARED[key] = prepared
    return prepared


def _weighted_train(spark: SparkSession, prep: Prepared) -> DataFrame:
    return M.with_weights(prep.train(spark), LABEL, prep.weights)


# --- model fits (kept for the life of the process) ------------------------------------------


def fit_logistic(spark: SparkSession, root: str):
    prep = prepare_v1(spark, root)
    key = _key(spark, root, "logistic")
    if key not in _MODELS:
        train = _weighted_train(spark, prep)
        scaling = M.fitted_scaling(train, prep.columns)
        model = MD.train_logistic(M.standardize(train, scaling), prep.columns, LABEL, "weight",
                                  sum_weights=float(sum(prep.counts.values())))
        _MODELS[key] = (model, scaling)
    return _MODELS[key]


def fit_tree(spark: SparkSession, root: str):
    prep = prepare_v1(spark, root)
    key = _key(spark, root, "tree")
    if key not in _MODELS:
        _MODELS[key] = MD.train_tree(_weighted_train(spark, prep), prep.columns, LABEL, "weight")
    return _MODELS[key]


def fit_forest(spark: SparkSession, root: str):
    prep = prepare_v1(spark, root)
    key = _key(spark, root, "forest")
    if key not in _MODELS:
        _MODELS[key] = MD.train_forest(_weighted_train(spark, prep), prep.columns, LABEL, "weight")
    return _MODELS[key]


def fit_boosted(spark: SparkSession, root: str, params: BoostParams | None = None):
    prep = prepare_v1(spark, root)
    params = params or BoostParams()
    key = _key(spark, root, "boosted", repr(params))
    if key not in _MODELS:
        pos_w = M.positive_weight(prep.counts)
        train = M.with_weights(prep.train(spark), LABEL, {0: 1.0, 1: pos_w})
        _MODELS[key] = train_boosted(train, prep.columns, LABEL, "weight", params)
    return _MODELS[key]


# --- predictions ----------------------------------------------------------------------------


def predictions(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Test-row predictions of one of 'logistic', 'tree', 'forest', 'boosted'."""
    prep = prepare_v1(spark, root)
    test = prep.test(spark)
    if kind == "logistic":
        model, scaling = fit_logistic(spark, root)
        return MD.predict_spark_model(model, M.standardize(test, scaling), prep.columns, ID, LABEL)
    if kind == "tree":
        return MD.predict_spark_model(fit_tree(spark, root), test, prep.columns, ID, LABEL)
    if kind == "forest":
        return MD.predict_spark_model(fit_forest(spark, root), test, prep.columns, ID, LABEL)
    if kind == "boosted":
        return MD.predict_boosted(fit_boosted(spark, root), test, ID, LABEL)
    raise ValueError(f"unknown model kind {kind!r}")


def run_training(spark: SparkSession, root: str, kind: str, out: str) -> DataFrame:
    """Fit on training rows, write test predictions and a JSON metrics report under ``out``."""
    preds = predictions(spark, root, kind)
    stored = spark.read.parquet(write_stage(preds, f"{out}/predictions"))
    report = MT.binary_metrics(stored)
    if kind == "tree":
        tree = fit_tree(spark, root)
        report = report.withColumns({"tree_depth": F.lit(tree.depth).cast("int"),
                                     "leaf_count": F.lit(tree.numNodes // 2 + 1).cast("long")})
    if kind == "forest":
        report = report.withColumn("n_estimators", F.lit(fit_forest(spark, root).getNumTrees).cast("int"))
    write_report(report, f"{out}/metrics")
    return stored


def train_logistic_v1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted, standardised L2 logistic regression: test-row predictions."""
    return run_training(spark, root, "logistic", scratch_path(spark, "logistic-v1"))


def train_tree_v1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted depth-6 tree (at least 25 rows per leaf): test-row predictions."""
    return run_training(spark, root, "tree", scratch_path(spark, "tree-v1"))


def train_forest_v1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted 300-tree forest (depth 12, 10 rows per leaf, sqrt features): predictions."""
    return run_training(spark, root, "forest", scratch_path(spark, "forest-v1"))


def train_boosted_v1(spark: SparkSession, root: str) -> DataFrame:
    """500-round second-order boosted trees: test-row predictions."""
    return run_training(spark, root, "boosted", scratch_path(spark, "boosted-v1"))


def predict_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the boosted model."""
    return predictions(spark, root, "boosted")


# --- model reports --------------------------------------------------------------------------


def feature_importance_tree(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare_v1(spark, root)
    return MD.ranked_importance(spark, MD.spark_importances(fit_tree(spark, root), prep.features))


def feature_importance_forest(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare_v1(spark, root)
    return MD.ranked_importance(spark, MD.spark_importances(fit_forest(spark, root), prep.features))


def feature_importance_boosted(spark: SparkSession, root: str) -> DataFrame:
    gains = fit_boosted(spark, root).importance_gain().values()
    return MD.ranked_importance(spark, dict(zip(prepare_v1(spark, root).features, gains)))


def tree_structure(spark: SparkSession, root: str) -> DataFrame:
    prep = prepare_v1(spark, root)
    return MD.tree_structure(fit_tree(spark, root), prep.features, spark)


# --- quick classifier -------------------------------------------------------------------------


def quick_table(clean: DataFrame) -> DataFrame:
    """Gene, variant type, length, submitters, expert review and label; repeats removed."""
    built = FE.review_flags(clean).select(
        normalize_symbol(F.col("PrimaryGene")).alias("Gene"),
        strip(F.col("Type")).alias("VariantType"),
        F.coalesce(F.col("VariantLength").cast("double"), F.lit(0.0)).alias("VariantLength"),
        F.coalesce(F.col("NumberSubmitters").cast("double"), F.lit(0.0)).alias("NumberSubmitters"),
        F.col("HasExpertReview").cast("double").alias("HasExpertReview"),
        F.col(LABEL).cast("int").alias(LABEL),
    )
    distinct = built.distinct()
    return distinct.withColumn("_row_id", F.xxhash64(*distinct.columns))


def quick_classifier(spark: SparkSession, root: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Weighted logistic classifier on gene, type, length, submitters and expert review.

    Returns the per-class report on a stratified 70/30 hold-out; after removing repeated
    rows, the row's own content (hashed) is its identifier for the seeded split.
    """
    table = quick_table(preprocess_variants(spark, root))
    levels, all_counts = FE.fitted_levels_and_counts(table, ["Gene", "VariantType"], LABEL)
    numeric = ["VariantLength", "NumberSubmitters", "HasExpertReview"]
    encoded = FE.one_hot(table, levels, names=level_columns(levels))
    features = numeric + level_columns(levels)
    split = M.stratified_split(encoded, LABEL, "_row_id", test_size, seed, all_counts)
    stored = spark.read.parquet(write_stage(split, scratch_path(spark, "quick-classifier-split")))
    train, test = stored.filter(F.col("split") == "train"), stored.filter(F.col("split") == "test")
    counts = M.split_quotas(all_counts, test_size)
    scaling = M.fitted_scaling(train, features)
    weighted = M.with_weights(M.standardize(train, scaling), LABEL, M.balanced_weights(counts))
    model = MD.train_logistic(weighted, features, LABEL, "weight", float(sum(counts.values())))
    preds = MD.predict_spark_model(model, M.standardize(test, scaling), features, "_row_id", LABEL)
    return MT.classification_report(preds).filter(F.col("label") != "accuracy")


# --- explanation -----------------------------------------------------------------------------


def explanation_sample(spark: SparkSession, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``n`` test rows without replacement (top-k by seeded hash).

    The limit leaves one partition; the rows are dealt out again for the work on them.
    """
    test = prepare_v1(spark, root).test(spark)
    h = F.xxhash64(F.lit(seed), F.col(ID).cast("string"))
    return test.orderBy(h, ID).limit(n).repartition(spark.sparkContext.defaultParallelism, ID)


def explain_boosted_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-row, per-feature contributions (log-odds) of the boosted model on the sample.

    Columns: VariationID, feature, value, shap, base_value; for every row the base value
    plus its contributions equals the model's log-odds.
    """
    from variantlab.ml.explain import shap_values

    return shap_values(fit_boosted(spark, root), explanation_sample(spark, root), ID, prepare_v1(spark, root).features)


def shap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 features by mean absolute contribution, with their value and contribution points."""
    from variantlab.ml.explain import shap_summary as summarize

    # ranking and points both read the contributions, so these are worked out once and stored
    path = write_stage(explain_boosted_model(spark, root), scratch_path(spark, "contributions"))
    return summarize(spark.read.parquet(path), ID)
