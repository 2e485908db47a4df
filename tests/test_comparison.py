"""Comparison of the classifiers, against metrics worked out from their stored probabilities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from variantlab.ml import prepare as M
from variantlab.plans import comparison
from variantlab.sources.files import read_current


def area(rows):
    ones = [r.PathogenicProbability for r in rows if r.Actual]
    zeros = [r.PathogenicProbability for r in rows if not r.Actual]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_every_variant_is_tested_once_and_metrics_follow(spark, sf0001, scratch_dir):
    found = comparison.compare_models(spark, sf0001, models=("tree", "logistic"), out=scratch_dir).collect()
    scores = read_current(spark, scratch_dir).collect()
    assert [r["rank"] for r in found] == [1, 2] and found[0].roc_auc >= found[1].roc_auc
    for row in found:
        own = [r for r in scores if r.model == row.model]
        assert len({r.VariationID for r in own}) == len(own) == row.rows
        tp = sum(r.Actual == 1 and r.PathogenicProbability > 0.5 for r in own)
        fp = sum(r.Actual == 0 and r.PathogenicProbability > 0.5 for r in own)
        positive = sum(r.Actual for r in own)
        assert (row.true_positives, row.false_positives, row.pathogenic_rows) == (tp, fp, positive)
        assert row.true_positives + row.false_negatives == positive
        assert row.true_negatives + row.false_positives == row.rows - positive
        assert row.f1 == pytest.approx(2 * tp / (tp + fp + positive) if tp + fp + positive else 0)
        areas = [area([r for r in own if r.fold == fold]) for fold in range(5)]
        assert (row.roc_auc, row.roc_auc_min, row.roc_auc_max) == pytest.approx((sum(areas) / 5, min(areas), max(areas)))


def test_folds_share_each_class_evenly(spark):
    rows = spark.range(97).select("id", (F.col("id") % 7 == 0).cast("int").alias("label"))
    counts = M.stratified_folds(rows, "label", "id").groupBy("label", "fold").count().collect()
    assert len(counts) == 10
    for label in (0, 1):
        sizes = [r["count"] for r in counts if r.label == label]
        assert max(sizes) - min(sizes) <= 1
    with pytest.raises(M.SplitError, match="class 1 has 4"):
        M.stratified_folds(rows.filter("id < 28"), "label", "id")
    with pytest.raises(M.SplitError, match="class 1 has 0"):
        M.stratified_folds(rows.filter("label = 0"), "label", "id")


def test_fits_of_different_kinds_run_side_by_side(spark, sf0001, scratch_dir, monkeypatch):
    fitted = []

    def constant(kind, train, test, columns):
        fitted.append(kind)
        return test.select("VariationID", F.col("IsPathogenic").alias("Actual"), F.lit(0).alias("Predicted"), F.lit(0.5).alias("PathogenicProbability"))

    monkeypatch.setattr(comparison, "held_out_scores", constant)
    found = comparison.compare_models(spark, sf0001, parallel=1, out=scratch_dir).collect()
    assert [r.roc_auc for r in found] == [0.5] * 4
    assert [set(fitted[k : k + 4]) for k in range(0, 20, 4)] == [set(comparison.MODELS)] * 5
