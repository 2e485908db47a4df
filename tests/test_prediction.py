"""Rankings by the boosted model, and models on genes they haven't seen against an exact solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from variantlab.ml.held_out import fit_without_each
from variantlab.operators import features as FE
from variantlab.plans import prediction, training
from variantlab.plans.clinical import preprocess_variants
from variantlab.plans.features import second_table_candidates


def exact(x, y, weight):
    """The penalised solution by steps under a fixed bound of the curvature, to 1e-10."""
    z = np.column_stack((np.ones(len(x)), x))
    penalty = np.diag([0.0, *np.ones(x.shape[1])])
    beta = np.zeros(z.shape[1])
    bound = (z * weight[:, None]).T @ z / 4 + penalty  # above the curvature everywhere, so every step descends
    bound[0, 0] += 1e-12
    for _ in range(200_000):
        p = 1 / (1 + np.exp(-z @ beta))
        step = np.linalg.solve(bound, z.T @ (weight * (y - p)) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-10:
            return beta
    raise AssertionError("no solution")


def test_validation_by_gene_equals_an_exact_solver(spark, sf0001):
    found = {r.VariationID: r for r in prediction.validate_by_gene(spark, sf0001).collect()}
    rows = FE.sanitize_features(second_table_candidates(spark, sf0001), keep=("VariationID", "PrimaryGene"))
    features = FE.present_candidates(rows)
    data = rows.toPandas()
    assert set(found) == set(data["VariationID"]) and len(found) == len(data)
    for gene in data["PrimaryGene"].unique():
        own, others = data[data["PrimaryGene"] == gene], data[data["PrimaryGene"] != gene]
        y = others["Target"].to_numpy()
        x = others[features].to_numpy(float)
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale[scale < 1e-12] = 1
        beta = exact((x - mean) / scale, y, len(y) / (2 * np.bincount(y, minlength=2))[y])
        p = 1 / (1 + np.exp(-(beta[0] + (own[features].to_numpy(float) - mean) / scale @ beta[1:])))
        for variation, wanted in zip(own["VariationID"], p):
            assert abs(found[variation].PathogenicProbability - wanted) < 1e-5


def test_groups_whose_others_lack_a_label_have_no_fit(spark):
    rows = [("a", 0, 1.0, 5.0), ("a", 1, 2.0, 5.0), ("b", 0, 3.0, 5.0), ("b", 0, 1.0, 5.0)]
    data = spark.createDataFrame(rows, "gene string, label int, x double, constant double")
    fits = fit_without_each(data, "gene", ["x", "constant"], "label")
    assert [fit.group for fit in fits] == ["b"] and fits[0].scale[1] == 1
    assert fit_without_each(data.limit(0), "gene", ["x"], "label") == []


def test_separable_rows_still_have_a_solution(spark):
    rows = [("a" if k % 2 else "b", int(k > 500), float(k > 500) * 1000 + k / 1000) for k in range(1000)]
    fits = fit_without_each(spark.createDataFrame(rows, "gene string, label int, x double"), "gene", ["x"], "label")
    assert len(fits) == 2 and all(fit.done and np.isfinite(fit.betas).all() for fit in fits)


def assert_ranked(rows):
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.PathogenicProbability, r.VariationID))
    assert all(0 <= r.PathogenicProbability <= 1 for r in rows)


@pytest.mark.parametrize("plan, job", [(training, training.prepare_v1)])
def test_variants_are_cleaned_once_for_a_model(spark, sf0001, monkeypatch, plan, job):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    cleaned = lambda *where: preprocess_variants(*where).filter(counted("VariationID"))
    cleaned(spark, sf0001).write.format("noop").mode("overwrite").save()
    once = read.value
    monkeypatch.setattr(plan, "preprocess_variants", cleaned)
    monkeypatch.setattr(training, "_PREPARED", {})
    job(spark, sf0001)
    assert once > 0 and read.value == 2 * once
