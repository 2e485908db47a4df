"""Model training and scoring on Spark ML, plus model-state reports.

- Logistic regression: Spark's L-BFGS on standardised features. The L2 penalty of a
  summed, weighted loss with inverse strength C equals Spark's averaged loss with
  ``regParam = 1 / (C * sum of weights)`` and no internal standardisation.
- Single tree, and forest on rows that hardly repeat: regression trees on the 0/1 label with class weights. With a
  0/1 label the weighted variance is half the Gini impurity, so splits rank the same and
  each leaf predicts the weighted positive share, which is the class probability.
  (Spark's tree classifier merges sibling leaves of the same class, which would coarsen
  the probabilities.)
- Forest: ``variantlab.ml.forest``, the same trees grown on merged rows.
- Boosted trees: ``variantlab.ml.boosting``.

Reports read model state only: a tree's node table comes from the saved model's Parquet
data (bounded by the depth), importances from the fitted model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.ml.boosting import BoostedModel
from variantlab.ml.forest import train_merged_forest
from variantlab.session import scratch_path, ship_package

PREDICTION_SCHEMA = "VariationID bigint, Actual int, Predicted int, PathogenicProbability double"


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def train_logistic(train: DataFrame, features: Sequence[str], label: str, weight: str, sum_weights: float,
                   c: float = 1.0, max_iter: int = 2000, tol: float = 1e-6):
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, weightCol=weight, regParam=1.0 / (c * sum_weights),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    return lr.fit(assemble(train, features))


def train_tree(train: DataFrame, features: Sequence[str], label: str, weight: str, max_depth: int = 6,
               min_rows_per_leaf: int = 25, max_bins: int = 128, seed: int = 42):
    dt = DecisionTreeRegressor(
        featuresCol="features", labelCol=label, weightCol=weight, maxDepth=max_depth,
        minInstancesPerNode=min_rows_per_leaf, maxBins=max_bins, seed=seed,
    )
    return dt.fit(assemble(train, features))


def dealt_evenly(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """The rows in equal shares for all cores, like rows next to each other.

    A stored feature table is small for its work: read as it is, it occupies few cores. Like rows
    take the same way through a tree, so that its nodes stay in the processor's cache.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).sortWithinPartitions(*features, label)


def train_forest(train: DataFrame, features: Sequence[str], label: str, weight: str, trees: int = 300,
                 max_depth: int = 12, min_rows_per_leaf: int = 10, max_bins: int = 128, seed: int = 42,
                 max_merged: int = 500_000):
    """A bootstrapped forest, grown on merged rows; Spark's own where more than ``max_merged`` rows differ."""
    merged = train_merged_forest(train, features, label, weight, trees, max_depth, min_rows_per_leaf, max_bins, seed, max_merged)
    if merged is not None:
        return merged
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, weightCol=weight, numTrees=trees, maxDepth=max_depth,
        minInstancesPerNode=min_rows_per_leaf, featureSubsetStrategy="sqrt", bootstrap=True,
        subsamplingRate=1.0, maxBins=max_bins, seed=seed,
    )
    return rf.fit(assemble(dealt_evenly(train, features, label), features))


def _predictions(scored: DataFrame, prob: F.Column, id_col: str, label: str) -> DataFrame:
    p = F.least(F.greatest(prob.cast("double"), F.lit(0.0)), F.lit(1.0))
    return scored.select(
        F.col(id_col).cast("long").alias("VariationID"),
        F.col(label).cast("int").alias("Actual"),
        (p > 0.5).cast("int").alias("Predicted"),
        p.alias("PathogenicProbability"),
    )


def predict_spark_model(model, test: DataFrame, features: Sequence[str], id_col: str, label: str) -> DataFrame:
    """Actual, Predicted (probability > 0.5) and PathogenicProbability per test row."""
    scored = model.transform(assemble(test, features))
    if "probability" in scored.columns:
        prob = F.get(vector_to_array(F.col("probability")), 1)
    else:
        prob = F.col("prediction")
    return _predictions(scored, prob, id_col, label)


def predict_boosted(model: BoostedModel, test: DataFrame, id_col: str, label: str) -> DataFrame:
    """Score rows with a boosted model in Arrow batches (the model is broadcast)."""
    spark = test.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model)
    feats = list(model.features)

    def score(batches):
        m = bc.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            margin = m.margin_of_values(x)
            yield pd.DataFrame({"_id": pdf["_id"], "_y": pdf["_y"], "_p": 1.0 / (1.0 + np.exp(-margin))})

    src = test.select(F.col(id_col).alias("_id"), F.col(label).alias("_y"),
                      *[F.col(c).cast("double") for c in feats])
    scored = src.mapInPandas(score, "_id bigint, _y int, _p double")
    return _predictions(scored, F.col("_p"), "_id", "_y")


def ranked_importance(spark: SparkSession, values: dict[str, float], top: int = 15) -> DataFrame:
    """Top features by importance, ties by name; one row per feature (model state)."""
    items = sorted(values.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    rows = [(i + 1, k, float(v)) for i, (k, v) in enumerate(items)]
    return spark.createDataFrame(rows, "rank int, Feature string, Importance double")


def spark_importances(model, features: Sequence[str]) -> dict[str, float]:
    vec = model.featureImportances.toArray()
    return {f: float(vec[i]) for i, f in enumerate(features)}


def tree_nodes(model, spark: SparkSession) -> list[dict]:
    """The fitted tree's nodes from the saved model's data folder (bounded by depth)."""
    path = scratch_path(spark, "tree-model")
    model.write().save(path)
    rows = spark.read.parquet(f"{path}/data").collect()
    return [r.asDict(recursive=True) for r in rows]


def tree_structure(model, features: Sequence[str], spark: SparkSession, max_depth: int = 3) -> DataFrame:
    """Nodes down to ``max_depth`` in heap numbering with split, Gini, rows and class.

    Regression-tree impurity is the weighted label variance; Gini of a 0/1 label is
    twice that. The class is the weighted majority (positive share above one half).
    """
    nodes = {n["id"]: n for n in tree_nodes(model, spark)}

    def depth_of(i: int) -> int:
        n = nodes[i]
        if n["leftChild"] < 0:
            return 0
        return 1 + max(depth_of(n["leftChild"]), depth_of(n["rightChild"]))

    root = min(nodes)
    out = []
    stack = [(root, 0, 0)]
    while stack:
        nid, heap, depth = stack.pop()
        n = nodes[nid]
        leaf = n["leftChild"] < 0
        split = n.get("split") or {}
        thr = split.get("leftCategoriesOrThreshold") or [None]
        out.append((
            heap, depth,
            None if leaf else features[split["featureIndex"]],
            None if leaf else float(thr[0]),
            float(min(0.5, max(0.0, 2.0 * n["impurity"]))),
            int(n["rawCount"]),
            int(n["prediction"] > 0.5),
        ))
        if not leaf and depth < max_depth:
            stack.append((n["leftChild"], 2 * heap + 1, depth + 1))
            stack.append((n["rightChild"], 2 * heap + 2, depth + 1))
    leaves = sum(1 for n in nodes.values() if n["leftChild"] < 0)
    schema = T.StructType([
        T.StructField("node_id", T.LongType()), T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
        T.StructField("impurity", T.DoubleType()), T.StructField("rows", T.LongType()),
        T.StructField("class", T.IntegerType()),
    ])
    df = spark.createDataFrame(sorted(out), schema)
    return df.withColumns({
        "tree_depth": F.lit(depth_of(root)).cast("int"),
        "leaf_count": F.lit(leaves).cast("long"),
    })
