"""Invariants of the split, metrics, trainers and explanations."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from variantlab.ml import metrics as MT
from variantlab.ml import models as MD
from variantlab.ml import prepare as M
from variantlab.ml.forest import Forest, grow_tree


def test_split_quotas_are_exact():
    assert M.split_quotas({0: 1060, 1: 366}, 0.2) == {0: 847, 1: 293}
    assert M.split_quotas({0: 5, 1: 5}, 0.3) == {0: 4, 1: 3}
    with pytest.raises(M.SplitError):
        M.split_quotas({0: 10, 1: 1}, 0.2)


def test_stratified_split_counts_and_determinism(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id bigint, y int")
    a = M.stratified_split(df, "y", "id", 0.2, 42)
    counts = {(r.y, r.split): r["count"] for r in a.groupBy("y", "split").count().collect()}
    quota = M.split_quotas({0: 667, 1: 333}, 0.2)
    assert counts[(0, "train")] == quota[0] and counts[(1, "train")] == quota[1]
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.2 * 1000)
    b = M.stratified_split(df.repartition(7), "y", "id", 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())


def _auc_brute(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_roc_auc_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(400), 2)  # rounding makes ties
    labels = (rng.random(400) < scores).astype(int)
    rows = [(i, int(y), int(s > 0.5), float(s)) for i, (s, y) in enumerate(zip(scores, labels))]
    df = spark.createDataFrame(rows, MD.PREDICTION_SCHEMA)
    got = MT.roc_auc(df).collect()[0].roc_auc
    assert math.isclose(got, _auc_brute(scores, labels), rel_tol=1e-12)
    one_class = spark.createDataFrame([(1, 1, 1, 0.3), (2, 1, 0, 0.2)], MD.PREDICTION_SCHEMA)
    assert MT.roc_auc(one_class).collect()[0].roc_auc is None


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(1, 1, 0, 0.1), (2, 0, 0, 0.2)], MD.PREDICTION_SCHEMA)
    m = MT.binary_metrics(df).collect()[0]
    assert (m.precision_pathogenic, m.recall_pathogenic, m.f1_pathogenic) == (0.0, 0.0, 0.0)
    cm = {(r.Actual, r.Predicted): r["count"] for r in MT.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    rep = {r.label: r for r in MT.classification_report(df).collect()}
    assert rep["accuracy"].precision is None and rep["accuracy"].f1 == 0.5 and rep["macro avg"].support == 2


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(7)
    n, d = 300, 3
    x = rng.normal(size=(n, d))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=n) > 0).astype(float)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    rows = [(float(a), float(b), float(c), float(t), float(u)) for (a, b, c), t, u in zip(x, y, w)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double, w double")
    model = MD.train_logistic(df, ["a", "b", "c"], "y", "w", sum_weights=float(w.sum()))
    # Newton's method on sum_i w_i logloss_i + 0.5 * |beta|^2 (intercept not penalised).
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + np.r_[beta[:d], 0.0]
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag([1.0] * d + [0.0])
        beta -= np.linalg.solve(hess, grad)
    got = np.r_[model.coefficients.toArray(), model.intercept]
    assert np.allclose(got, beta, atol=1e-4)


def _toy_frame(spark, n=600, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 10, size=(n, 3)).astype(float)
    y = ((x[:, 0] > 4) ^ (rng.random(n) < 0.15)).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id bigint, f0 double, f1 double, f2 double, y int")


def test_tree_structure_invariants(spark):
    df = M.with_weights(_toy_frame(spark), "y", {0: 1.0, 1: 1.0})
    model = MD.train_tree(df, ["f0", "f1", "f2"], "y", "weight", max_depth=4, min_rows_per_leaf=25)
    nodes = {r.node_id: r for r in MD.tree_structure(model, ["f0", "f1", "f2"], spark).collect()}
    assert nodes[0].rows == 600 and nodes[0].feature == "f0"
    for nid, r in nodes.items():
        assert 0.0 <= r.impurity <= 0.5 and r.tree_depth <= 4
        if r.feature is not None and 2 * nid + 1 in nodes:
            assert nodes[2 * nid + 1].rows + nodes[2 * nid + 2].rows == r.rows
        if r.feature is None:
            assert r.rows >= 25
    imp = MD.spark_importances(model, ["f0", "f1", "f2"])
    assert math.isclose(sum(imp.values()), 1.0) and max(imp, key=imp.get) == "f0"


def _brute_shap(model, x_row, n_features):
    """Shapley values of the path-dependent expectation by enumerating feature subsets."""
    def expectation(known):
        total = model.base_margin
        for t in model.trees:
            def walk(i):
                if t.feature[i] < 0:
                    return t.value[i]
                f = t.feature[i]
                left, right = 2 * i + 1, 2 * i + 2
                if f in known:
                    return walk(left if x_row[f] <= t.threshold[i] else right)
                return (t.cover[left] * walk(left) + t.cover[right] * walk(right)) / t.cover[i]
            total += walk(0)
        return total

    phi = np.zeros(n_features)
    players = range(n_features)
    for i in players:
        others = [j for j in players if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (expectation(set(s) | {i}) - expectation(set(s)))
    return phi, expectation(set())


def test_class_weights_require_positive_rows(spark):
    with pytest.raises(M.SplitError):
        M.positive_weight({0: 5})
    df = spark.createDataFrame([(0,), (0,)], "IsPathogenic int")
    with pytest.raises(Exception):
        M.class_weights(df, "IsPathogenic").collect()
    ok = spark.createDataFrame([(0,), (0,), (0,), (1,)], "IsPathogenic int")
    got = {r.label: (r.weight, r.positive_weight) for r in M.class_weights(ok, "IsPathogenic").collect()}
    assert got == {0: (4 / 6, 3.0), 1: (2.0, 3.0)}
    assert F is not None


def test_roc_auc_exact_for_crowded_scores(spark):
    rng = np.random.default_rng(5)
    scores = 0.5 + rng.integers(0, 3000, size=5000) * 1e-9  # many distinct, tightly packed scores
    labels = (rng.random(5000) < 0.4).astype(int)
    rows = [(i, int(y), 0, float(s)) for i, (s, y) in enumerate(zip(scores, labels))]
    df = spark.createDataFrame(rows, MD.PREDICTION_SCHEMA)
    pos = np.sort(scores[labels == 1])
    neg = np.sort(scores[labels == 0])
    below = np.searchsorted(neg, pos, side="left")
    ties = np.searchsorted(neg, pos, side="right") - below
    want = (below + 0.5 * ties).sum() / (len(pos) * len(neg))
    assert math.isclose(MT.roc_auc(df).collect()[0].roc_auc, want, rel_tol=1e-12)


def test_forest_rows_are_dealt_evenly_to_all_cores(spark):
    rows = spark.range(8000, numPartitions=1).select((F.col("id") % 7).alias("x"), (F.col("id") % 2).alias("y"))
    dealt = MD.dealt_evenly(rows, ["x"], "y").withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= 1
    assert sorted((r.x, r.y) for r in dealt.collect()) == sorted((r.x, r.y) for r in rows.collect())


def test_forest_learns_from_merged_rows_as_from_all(spark):
    # x decides how many rows are positive, "other" decides nothing
    rows = spark.range(20000).select((F.col("id") % 4).cast("double").alias("x"), (F.floor(F.col("id") / 4) % 3).cast("double").alias("other"),
                                     (F.floor(F.col("id") / 12) % 5 < F.col("id") % 4).cast("int").alias("y"), F.lit(1.0).alias("w"))
    merged = MD.train_forest(rows, ["x", "other"], "y", "w", trees=30)
    assert isinstance(merged, Forest) and merged.getNumTrees == 30
    plain = MD.train_forest(rows, ["x", "other"], "y", "w", trees=30, max_merged=5)
    assert not isinstance(plain, Forest)
    for model in (merged, plain):
        scored = model.transform(MD.assemble(rows.select("x", "other").distinct(), ["x", "other"])).collect()
        assert len(scored) == 12 and all(abs(r.prediction - r.x / 5) < 0.03 for r in scored)
        importance = MD.spark_importances(model, ["x", "other"])
        assert math.isclose(sum(importance.values()), 1) and importance["x"] > 0.95


def test_forest_leaves_hold_enough_rows_of_the_bootstrap():
    bins, y = np.arange(40)[:, None], np.arange(40) % 2.0
    tree = grow_tree(bins, y, np.ones(40), np.full(40, 3), 12, 10, 40, np.random.default_rng(1))
    taken = np.random.default_rng(1).poisson(np.full(40, 3))
    feature, cut, left, value, gain = tree
    rows_of = {0: np.arange(40)}
    for node in range(len(left)):
        rows = rows_of[node]
        assert taken[rows].sum() >= 10
        assert math.isclose(value[node], (taken * y)[rows].sum() / taken[rows].sum())
        if cut[node] >= 0:
            rows_of[left[node]], rows_of[left[node] + 1] = rows[rows <= cut[node]], rows[rows > cut[node]]
    assert len(left) > 3
