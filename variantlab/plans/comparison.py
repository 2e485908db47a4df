"""Comparing the four classifiers by cross-validation, so that every variant is tested once."""

from __future__ import annotations

from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from variantlab.ml import metrics as MT
from variantlab.ml import models as MD
from variantlab.ml import prepare as M
from variantlab.ml.boosting import train_boosted
from variantlab.operators import features as FE
from variantlab.plans.clinical import preprocess_variants
from variantlab.plans.training import ID, LABEL, level_columns
from variantlab.session import default_stage, scratch_path
from variantlab.sources.files import write_stage

MODELS = ("boosted", "forest", "logistic", "tree")


def held_out_scores(kind: str, train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Predictions for ``test`` by a model of ``kind`` fitted on ``train``, with the settings of the training jobs."""
    counts = M.class_counts(train, LABEL)
    if kind == "boosted":
        weighted = M.with_weights(train, LABEL, {0: 1.0, 1: M.positive_weight(counts)})
        return MD.predict_boosted(train_boosted(weighted, columns, LABEL, "weight"), test, ID, LABEL)
    weighted = M.with_weights(train, LABEL, M.balanced_weights(counts))
    if kind == "logistic":
        scaling = M.fitted_scaling(weighted, columns)
        weighted, test = M.standardize(weighted, scaling), M.standardize(test, scaling)
        model = MD.train_logistic(weighted, columns, LABEL, "weight", float(sum(counts.values())))
    else:
        fit = {"tree": MD.train_tree, "forest": MD.train_forest}[kind]
        model = fit(weighted, columns, LABEL, "weight")
    return MD.predict_spark_model(model, test, columns, ID, LABEL)


def compare_models(spark: SparkSession, root: str, folds: int = 5, seed: int = 42, models: tuple[str, ...] = MODELS,
                   parallel: int = 4, out: str | None = None) -> DataFrame:
    """One row for each model: its confusion counts over all folds, and its ROC area by fold.

    All models share the folds; a class with fewer rows than folds is an error. Up to
    ``parallel`` fits run at a time. The held-out probabilities are written to the stage ``out``.
    """
    clean = preprocess_variants(spark, root)
    levels, counts = FE.fitted_levels_and_counts(clean, FE.ONE_HOT_SOURCES, LABEL)
    columns = FE.NUMERIC_V1 + level_columns(levels)
    table = M.fill_zero(FE.features_v1(clean, levels, level_columns(levels)), columns)
    rows = spark.read.parquet(write_stage(M.stratified_folds(table, LABEL, ID, folds, seed, counts), scratch_path(spark, "folds")))

    def scores(task: tuple[int, str]) -> DataFrame:
        fold, kind = task
        found = held_out_scores(kind, rows.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold), columns)
        return found.select(F.lit(kind).alias("model"), F.lit(fold).alias("fold"), "*")

    # by fold, so that a boosted fit, which waits for Spark's driver, leaves the executors to a fit of another kind
    tasks = list(product(range(folds), models))
    with ThreadPool(parallel) as pool:
        parts = pool.map(inheritable_thread_target(spark)(scores), tasks, chunksize=1)
        folder = write_stage(reduce(DataFrame.unionByName, parts), out or default_stage(spark, "held-out-scores", root))
        tested = spark.read.parquet(folder)

        def area(task: tuple[int, str]) -> tuple[str, float]:
            fold, kind = task
            return kind, MT.roc_auc(tested.filter((F.col("model") == kind) & (F.col("fold") == fold))).first()[0]

        areas = spark.createDataFrame(pool.map(inheritable_thread_target(spark)(area), tasks, chunksize=1), "model string, area double")
    return model_ranking(tested, areas)


def model_ranking(tested: DataFrame, areas: DataFrame) -> DataFrame:
    """Models ranked by mean ROC area; shares without a denominator are 0."""
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    is_one, said_one = F.col("Actual") == 1, F.col("Predicted") == 1
    counted = tested.groupBy("model").agg(
        F.count("*").alias("rows"), F.count_if(is_one).alias("pathogenic_rows"),
        F.count_if(is_one & said_one).alias("true_positives"), F.count_if(~is_one & said_one).alias("false_positives"),
        F.count_if(~is_one & ~said_one).alias("true_negatives"), F.count_if(is_one & ~said_one).alias("false_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    by_model = areas.groupBy("model").agg(
        F.avg("area").alias("roc_auc"), F.min("area").alias("roc_auc_min"), F.max("area").alias("roc_auc_max")
    )
    place = F.row_number().over(W.orderBy(F.desc("roc_auc"), "model"))  # one row a model
    return counted.join(by_model, "model").select(
        place.alias("rank"), "model", "rows", "pathogenic_rows", "true_positives", "false_positives", "true_negatives", "false_negatives",
        share(tp + F.col("true_negatives"), F.col("rows")).alias("accuracy"), share(tp, tp + fp).alias("precision"),
        share(tp, tp + fn).alias("recall"), share(2 * tp, 2 * tp + fp + fn).alias("f1"), "roc_auc", "roc_auc_min", "roc_auc_max",
    )
