"""Jobs whose result is not a fixed SQL statement: estimates within their error bounds,
samples and splits with exact sizes, feature tables against their parts, and held-out
accuracy of the trained models."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from variantlab.ml import metrics as MT
from variantlab.ml import prepare as M
from variantlab.operators import features as FE
from variantlab.plans import annotation, clinical, features, profile, somatic, training


def test_approx_samples_within_five_percent(spark, sf001):
    got = {r.Hugo_Symbol: r.samples_estimate for r in somatic.approx_samples_per_gene(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT Hugo_Symbol, count(DISTINCT Tumor_Sample_Barcode) FROM tumour_mutations "
        "WHERE Hugo_Symbol IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for gene, n in exact.items():
        assert abs(got[gene] - n) <= 0.05 * n and got[gene] == int(got[gene])


def test_vaf_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.Hugo_Symbol: r for r in somatic.vaf_quantiles_per_gene(spark, sf001).collect()}
    rows = duck(sf001).execute(
        "SELECT Hugo_Symbol, list_sort(list(t_alt_count / t_depth)) FROM tumour_mutations "
        "WHERE Hugo_Symbol IS NOT NULL AND t_depth > 0 GROUP BY 1").fetchall()
    assert set(got) == {g for g, _ in rows}
    for gene, fractions in rows:
        n = len(fractions)
        r = got[gene]
        assert r.rows == n
        for q, value in ((0.5, r.vaf_median), (0.9, r.vaf_p90)):
            target = q * n
            tol = max(1.0, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(fractions) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-15)]
            assert ranks and min(abs(k - target) for k in ranks) <= tol + 1


def test_stratified_split_query_follows_quotas(spark, sf001):
    split = features.stratified_split(spark, sf001)
    counts = Counter((r.IsPathogenic, r.split) for r in split.collect())
    by_class = {c: counts[(c, "train")] + counts[(c, "test")] for c in (0, 1)}
    quota = M.split_quotas(by_class, 0.2)
    assert counts[(0, "train")] == quota[0] and counts[(1, "train")] == quota[1]
    again = Counter((r.VariationID, r.split) for r in features.stratified_split(spark, sf001).collect())
    assert again == Counter((r.VariationID, r.split) for r in split.collect())


def test_sample_test_rows_size_and_membership(spark, sf001):
    ids = [r.VariationID for r in features.sample_test_rows(spark, sf001).collect()]
    clean = {r.VariationID for r in clinical.preprocess_variants(spark, sf001).select("VariationID").collect()}
    assert len(ids) == len(set(ids)) == min(2000, len(clean)) and set(ids) <= clean
    small = features.sample_test_rows(spark, sf001, n=100)
    assert small.count() == 100
    assert sorted(r.VariationID for r in small.collect()) == sorted(
        r.VariationID for r in features.sample_test_rows(spark, sf001, n=100).collect())


def test_features_v1_matches_its_parts(spark, sf001):
    table = features.features_v1(spark, sf001)
    levels = [(r.source_column, r.level) for r in features.one_hot_levels(spark, sf001).orderBy("position").collect()]
    assert table.columns == FE.ALLELE_REVIEW_COLUMNS + [f"{c}_{v}" for c, v in levels]
    parts = features.allele_review_features(spark, sf001)
    assert sorted(tuple(r) for r in table.select(FE.ALLELE_REVIEW_COLUMNS).collect()) == \
        sorted(tuple(r) for r in parts.collect())
    for source in FE.ONE_HOT_SOURCES:
        cols = [f"{c}_{v}" for c, v in levels if c == source]
        assert table.filter(sum(F.col(f"`{c}`") for c in cols) > 1).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_v1_indicators_match_the_source_values(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = features.features_v1(spark, root)
    indicators = [c for c in table.columns if c not in FE.ALLELE_REVIEW_COLUMNS]
    got = {}
    for r in table.select("VariationID", *[F.col(f"`{c}`") for c in indicators]).collect():
        assert set(r[1:]) <= {0, 1}
        got[r[0]] = {c for c, v in zip(indicators, r[1:]) if v == 1}
    sources = clinical.preprocess_variants(spark, root).select("VariationID", *FE.ONE_HOT_SOURCES).collect()
    want = {r.VariationID: {f"{c}_{r[c]}" for c in FE.ONE_HOT_SOURCES if r[c] is not None} for r in sources}
    assert got == want


def test_features_v2_drops_exactly_the_constant_columns(spark, sf001):
    table = features.features_v2(spark, sf001)
    sanitized = features.sanitize_features(spark, sf001)
    feats = [c for c in sanitized.columns if c not in ("VariationID", "Target")]
    removed = {r.feature for r in FE.constant_features(sanitized, feats).collect() if r.removed}
    assert table.columns == ["VariationID", "AlleleID", "PrimaryGene"] + [c for c in feats if c not in removed] + ["Target"]
    assert table.count() == sanitized.count()
    meta = features.feature_metadata(spark, sf001).collect()[0]
    assert meta.final_rows == table.count() and meta.selected_feature_count == len(feats) - len(removed)
    assert sum(meta.target_distribution.values()) == meta.final_rows


def test_explore_report_agrees_with_profiles(spark, sf001):
    report = profile.explore_variants(spark, sf001)
    sections = Counter(r.section for r in report.collect())
    assert set(sections) == {"shape", "missing", "assembly", "gene_symbol", "clinical_significance", "type"}
    rows = {r.item: r["count"] for r in report.filter("section = 'shape'").collect()}
    assert rows["rows"] == clinical.ingest_variants(spark, sf001).count() and rows["columns"] == 20
    missing = {r.item: r["count"] for r in report.filter("section = 'missing'").collect()}
    assert missing == {r.column_name: r.nulls for r in profile.missing_counts(spark, sf001).collect()}


def test_annotated_table_joins_every_annotation(spark, sf001):
    enriched = annotation.annotate_variants(spark, sf001)
    civic = annotation.enrich_civic(spark, sf001)
    assert enriched.count() == civic.count()
    for col in ("hgnc_id", "IntOGenRoles", "ensembl_gene_id", "civic_id", "HasHGNCAnnotation", "hgnc_ensembl_gene_id"):
        assert col in enriched.columns
    a = sorted((r.VariationID, r.hgnc_id) for r in enriched.select("VariationID", "hgnc_id").distinct().collect())
    b = sorted((r.VariationID, r.hgnc_id) for r in annotation.enrich_hgnc(spark, sf001).collect())
    assert a == b


@pytest.mark.parametrize("job", ["train_logistic_v1", "train_tree_v1", "train_forest_v1"])
def test_models_beat_chance_on_held_out_rows(spark, sf001, job):
    preds = getattr(training, job)(spark, sf001)
    split = features.stratified_split(spark, sf001).filter("split = 'test'")
    assert sorted(r.VariationID for r in preds.collect()) == sorted(r.VariationID for r in split.collect())
    auc = MT.roc_auc(preds).collect()[0].roc_auc
    assert auc >= 0.6
    assert preds.filter((F.col("PathogenicProbability") < 0) | (F.col("PathogenicProbability") > 1)).count() == 0
    assert preds.filter(F.col("Predicted") != (F.col("PathogenicProbability") > 0.5).cast("int")).count() == 0


def test_tree_reports(spark, sf001):
    nodes = training.tree_structure(spark, sf001).collect()
    assert nodes[0].node_id == 0 and all(r.depth <= 3 for r in nodes) and nodes[0].tree_depth <= 6
    imp = training.feature_importance_tree(spark, sf001).collect()
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1)) and len(imp) <= 15
    assert all(0 <= r.Importance <= 1 for r in imp)


def test_contributions_add_up_to_the_log_odds_and_give_the_ranking(spark, sf0001):
    scores = {r.VariationID: r.PathogenicProbability for r in training.predict_scores(spark, sf0001).collect()}
    parts = training.explain_boosted_model(spark, sf0001).toPandas()
    assert set(parts["VariationID"]) == set(scores)
    margins = parts.groupby("VariationID")["shap"].sum() + parts.groupby("VariationID")["base_value"].first()
    for variation, margin in margins.items():
        assert math.isclose(1 / (1 + math.exp(-margin)), scores[variation], abs_tol=1e-6)
    strength = parts.assign(size=parts["shap"].abs()).groupby("feature")["size"].mean().sort_values(ascending=False)
    summary = training.shap_summary(spark, sf0001).select("rank", "feature", "mean_abs_shap").distinct().orderBy("rank").collect()
    assert len(summary) == min(15, len(strength))
    for row, wanted in zip(summary, strength):
        assert math.isclose(row.mean_abs_shap, wanted, abs_tol=1e-9) and math.isclose(strength[row.feature], wanted, abs_tol=1e-9)


def test_quick_classifier_supports_equal_the_quotas(spark, sf001):
    counts = M.class_counts(training.quick_table(clinical.preprocess_variants(spark, sf001)), training.LABEL)
    kept = M.split_quotas(counts, 0.3)
    rows = {r.label: r for r in training.quick_classifier(spark, sf001).collect()}
    assert rows["Not pathogenic"].support == counts[0] - kept[0] and rows["Pathogenic"].support == counts[1] - kept[1]
    assert sum(counts.values()) >= 400 and min(rows["macro avg"].f1, rows["weighted avg"].f1) >= 0.45
