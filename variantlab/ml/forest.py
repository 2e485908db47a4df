"""A random forest of probability trees, grown on merged rows.

Features are cut into bins, and rows with the same bins, label and weight are merged by a Spark
aggregation. Indicators and small whole numbers have few combinations, so the merged table grows
far slower than the rows. Each Spark task then grows some of the trees on it. A bootstrap takes
every row as often as a Poisson(1) draw says; for ``n`` equal rows together that is one
Poisson(n) draw, so a tree learns from all rows just as if they had not been merged.

Trees depend on the rows and the seed alone, not on how Spark deals the rows out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.ml.boosting import merged_bins, quantile_cuts
from variantlab.session import ship_package

TREE_SCHEMA = "feature array<int>, cut array<int>, left array<int>, value array<double>, gain array<double>"


@dataclass
class ForestTree:
    """Nodes in the order of their making; a leaf's ``left`` is itself, other nodes have ``left`` and ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray  # rows with a value above it go right; infinite for a leaf
    left: np.ndarray
    value: np.ndarray  # weighted share of positive rows
    gain: np.ndarray  # what a split takes off the weighted impurity, 0 for a leaf


@dataclass
class Forest:
    """A fitted forest. Its members are named as those of Spark's forest model, so that either can be used."""

    n_features: int
    trees: list[ForestTree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each tree's gains by feature, brought to sum 1, then the same for their sum."""
        gains = [np.bincount(t.feature, weights=t.gain, minlength=self.n_features) for t in self.trees]
        total = np.sum([g / g.sum() for g in gains if g.sum() > 0] or [np.zeros(self.n_features)], axis=0)
        return Vectors.dense(total / (total.sum() or 1.0))

    def share_of_values(self, x: np.ndarray) -> np.ndarray:
        """The trees' mean share of positive rows for each row of ``x``."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for t in self.trees:
            node, before = np.zeros(len(x), dtype=np.int64), None
            while before is None or (node != before).any():
                before, node = node, t.left[node] + (x[rows, t.feature[node]] > t.threshold[node])
            total += t.value[node]
        return total / len(self.trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` for the vectors in ``features``."""
        spark = df.sparkSession
        ship_package(spark)
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            return pd.Series(shared.value.share_of_values(np.stack(features)) if len(features) else [], dtype=float)

        return df.withColumn("prediction", predict(vector_to_array("features")))


def train_merged_forest(df: DataFrame, features: Sequence[str], label: str, weight: str, trees: int, max_depth: int,
                        min_rows_per_leaf: int, max_bins: int, seed: int, max_merged: int) -> Forest | None:
    """Fit a forest on ``df`` with a root's share of features per split; None if over ``max_merged`` rows are left after merging."""
    spark = df.sparkSession
    cuts = quantile_cuts(df, list(features), max_bins)
    merged = merged_bins(df, features, cuts, label, weight).limit(max_merged + 1)
    table = merged.orderBy(*merged.columns).toArrow()
    if table.num_rows > max_merged:
        return None
    *columns, y, w, n = [c.to_numpy() for c in table.columns]
    ship_package(spark)
    shared = spark.sparkContext.broadcast((np.stack(columns, axis=1), y, w, n))

    def grow(batches):
        for batch in batches:
            grown = [grow_tree(*shared.value, max_depth, min_rows_per_leaf, max_bins, np.random.default_rng([seed, k])) for k in batch["id"]]
            yield pd.DataFrame(grown, columns=["feature", "cut", "left", "value", "gain"])

    tasks = min(trees, 4 * spark.sparkContext.defaultParallelism)
    found = spark.range(0, trees, 1, tasks).mapInPandas(grow, TREE_SCHEMA).toArrow().to_pylist()
    return Forest(len(features), [_with_thresholds({k: np.array(v) for k, v in tree.items()}, cuts) for tree in found])


def _with_thresholds(tree: dict[str, np.ndarray], cuts: list[np.ndarray]) -> ForestTree:
    at = tree.pop("cut")
    threshold = np.array([cuts[f][c] if c >= 0 else np.inf for f, c in zip(tree["feature"], at)])
    return ForestTree(threshold=threshold, **tree)


def grow_tree(bins: np.ndarray, y: np.ndarray, w: np.ndarray, n: np.ndarray, max_depth: int, min_rows: int, n_bins: int,
              rng: np.random.Generator) -> tuple[list, list, list, list, list]:
    """One tree on a bootstrap of the merged rows: feature, cut, left child, value and gain of each node."""
    taken = rng.poisson(n).astype(float)
    sums = np.stack([taken, taken * w, taken * w * y])
    n_features = bins.shape[1]
    tried = math.ceil(math.sqrt(n_features))
    feature, cut, left, value, gain = [0], [-1], [0], [0.0], [0.0]
    open_nodes = [(0, 0, np.flatnonzero(taken))]
    while open_nodes:
        node, depth, rows = open_nodes.pop()
        own = sums[:, rows]
        count, weight, positive = own.sum(axis=1)
        value[node] = positive / weight if weight > 0 else 0.0
        if depth == max_depth or count < 2 * min_rows or not 0.0 < value[node] < 1.0:
            continue
        chosen = rng.choice(n_features, tried, replace=False)
        best, f, b = _best_split(bins[rows[:, None], chosen], own, n_bins, min_rows)
        if best <= 1e-9 * weight:
            continue
        feature[node], cut[node], left[node], gain[node] = int(chosen[f]), int(b), len(left), float(best)
        right = bins[rows, chosen[f]] > b
        for child in (rows[~right], rows[right]):
            open_nodes.append((len(left), depth + 1, child))
            for column, empty in ((feature, 0), (cut, -1), (left, len(left)), (value, 0.0), (gain, 0.0)):
                column.append(empty)
    return feature, cut, left, value, gain


def _best_split(bins: np.ndarray, sums: np.ndarray, n_bins: int, min_rows: int) -> tuple[float, int, int]:
    """The gain, feature and last left bin of the split that lowers the weighted impurity most."""
    k = bins.shape[1]
    at = (bins + np.arange(k) * n_bins).ravel()
    by_bin = [np.bincount(at, weights=np.repeat(s, k), minlength=k * n_bins).reshape(k, n_bins) for s in sums]
    count, weight, positive = np.cumsum(by_bin, axis=2)
    rest_count, rest_weight, rest_positive = (s[:, -1:] - s for s in (count, weight, positive))
    valid = (count >= min_rows) & (rest_count >= min_rows)
    score = positive**2 / np.where(valid, weight, 1.0) + rest_positive**2 / np.where(valid, rest_weight, 1.0)
    gain = np.where(valid, score - positive[:, -1:] ** 2 / weight[:, -1:], 0.0)
    f, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    return gain[f, b], f, b
