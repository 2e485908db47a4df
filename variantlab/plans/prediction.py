"""Pathogenicity models put to use: ranking variants, scoring new releases, and testing unseen genes."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.ml import metrics as MT
from variantlab.ml import models as MD
from variantlab.ml import prepare as M
from variantlab.ml.boosting import BoostParams, model_from_table, model_table, train_boosted
from variantlab.ml.held_out import fit_without_each
from variantlab.operators import features as FE
from variantlab.operators.ordering import global_rank
from variantlab.plans.clinical import preprocess_variants
from variantlab.plans.features import second_table_candidates
from variantlab.plans.raw_files import release_variants
from variantlab.plans.training import LABEL, level_columns
from variantlab.session import default_stage, scratch_path
from variantlab.sources.files import read_current, write_report, write_stage
from variantlab.sources.tables import table_path

TARGET = "Target"


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_stage(df, scratch_path(df.sparkSession, purpose)))


def prioritize_variants(spark: SparkSession, root: str, params: BoostParams | None = None, out: str | None = None) -> DataFrame:
    """Variants without a clear verdict, ranked by the boosted model's pathogenicity.

    The model learns from the training share of the clearly labelled variants. Their held-out
    share is ranked too, with its label in Target, and shows how far to trust the ranking. The
    ranked table is written to the stage ``out`` and returned as stored.
    """
    # Stored first, in a file for each core: all later steps read these few columns, not the source table.
    clean = preprocess_variants(spark, root).withColumn(TARGET, FE.target_column(F.col("ClinicalSignificance")).cast("int"))
    inputs = FE.review_flags(FE.allele_lengths(clean)).select("VariationID", "TargetClass", TARGET, *FE.NUMERIC_V1, *FE.ONE_HOT_SOURCES)
    cores = spark.sparkContext.defaultParallelism
    rows = _stored(inputs.repartition(cores), "priority-rows")
    levels, counts = FE.fitted_levels_and_counts(rows, FE.ONE_HOT_SOURCES, TARGET)
    names = level_columns(levels)
    columns = FE.NUMERIC_V1 + names

    def encoded(part: DataFrame) -> DataFrame:
        return M.fill_zero(FE.one_hot(part, levels, drop=False, names=names), columns)

    labelled, unclear = rows.filter(F.col(TARGET).isNotNull()), rows.filter(F.col(TARGET).isNull())
    split = _stored(M.stratified_split(labelled, TARGET, "VariationID", 0.2, 42, counts), "priority-split")
    weight = M.positive_weight(M.split_quotas(counts, 0.2))
    train = M.with_weights(encoded(split.filter("split = 'train'")), TARGET, {0: 1.0, 1: weight})
    model = train_boosted(train, columns, TARGET, "weight", params or BoostParams())

    ranked_rows = split.filter("split = 'test'").drop("split").unionByName(unclear)
    scores = MD.predict_boosted(model, encoded(ranked_rows.repartition(cores)), "VariationID", TARGET)
    # Stored, because sorting reads its input twice.
    scores = _stored(scores.select("VariationID", "PathogenicProbability"), "priority-scores")
    scored = ranked_rows.select("VariationID", "PrimaryGene", "TargetClass", TARGET).join(scores, "VariationID")
    ranked = global_rank(scored, [F.desc("PathogenicProbability"), F.asc("VariationID")])
    folder = write_stage(ranked, out or default_stage(spark, "prioritized-variants", root))
    return spark.read.parquet(folder).select("rank", "VariationID", "PrimaryGene", "TargetClass", TARGET, "PathogenicProbability")


def store_model(spark: SparkSession, root: str, path: str, params: BoostParams | None = None) -> None:
    """Fit the boosted model on all clean variants and store it, with its feature names, as the stage ``path``."""
    clean = preprocess_variants(spark, root)
    levels, counts = FE.fitted_levels_and_counts(clean, FE.ONE_HOT_SOURCES, LABEL)
    columns = FE.NUMERIC_V1 + level_columns(levels)
    rows = M.fill_zero(FE.features_v1(clean, levels, level_columns(levels)), columns)
    train = _stored(M.with_weights(rows, LABEL, {0: 1.0, 1: M.positive_weight(counts)}), "all-variants")
    model = train_boosted(train, columns, LABEL, "weight", params or BoostParams())
    names = FE.NUMERIC_V1 + [f"{source}_{level}" for source, level in levels]
    write_stage(model_table(spark, replace(model, features=names)), path)


def score_variants(clean: DataFrame, path: str) -> DataFrame:
    """(VariationID, PathogenicProbability) of clean variants by the newest model stored at ``path``.

    The stored names say which indicators there are: a gene, type or chromosome that the model
    never saw sets none of them.
    """
    model = model_from_table(read_current(clean.sparkSession, path))
    levels = [tuple(name.split("_", 1)) for name in model.features[len(FE.NUMERIC_V1) :]]
    columns = FE.NUMERIC_V1 + level_columns(levels)
    rows = M.fill_zero(FE.features_v1(clean, levels, level_columns(levels)), columns)
    return MD.predict_boosted(replace(model, features=columns), rows, "VariationID", LABEL).select("VariationID", "PathogenicProbability")


def score_new_release(spark: SparkSession, root: str, params: BoostParams | None = None, model: str | None = None, out: str | None = None) -> DataFrame:
    """The variants of the newest raw release, ranked by a stored model's pathogenicity.

    The model is fitted on the clinical variant table, stored at ``model`` and loaded again to
    score. Release files that lack a column are an error. The ranked table is written to ``out``.
    """
    model = model or default_stage(spark, "release-model", root)
    store_model(spark, root, model, params)
    releases = release_variants(spark, root)
    newest = spark.read.parquet(table_path(root, "variant_release_lines")).agg(F.max("release")).first()[0]
    clean = _stored(releases.filter(F.col("release") == F.lit(newest)).drop("release"), "newest-release")
    scored = clean.select("VariationID", "PrimaryGene", "TargetClass").join(score_variants(clean, model), "VariationID")
    ranked = global_rank(scored, [F.desc("PathogenicProbability"), F.asc("VariationID")])
    folder = write_stage(ranked, out or default_stage(spark, "scored-release", root))
    return spark.read.parquet(folder).select("rank", "VariationID", "PrimaryGene", "TargetClass", "PathogenicProbability")


def validate_by_gene(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Each gene's variants scored by a logistic regression fitted on all other genes.

    A gene whose training rows lack a class has null probabilities. Metrics of every held-out
    gene go to the JSON stage ``report``. All genes are fitted together, one job for each step.
    """
    rows = FE.sanitize_features(second_table_candidates(spark, root), keep=("VariationID", "PrimaryGene"))
    rows = _stored(rows, "gene-validation-rows")
    features = FE.present_candidates(rows)
    fits = fit_without_each(rows, "PrimaryGene", features, TARGET)
    own = [F.when(F.col("PrimaryGene") == fit.group, fit.probability(features)) for fit in fits]
    result = rows.select("VariationID", "PrimaryGene", TARGET, F.coalesce(*own, F.lit(None).cast("double")).alias("PathogenicProbability"))
    p = F.col("PathogenicProbability")
    judged = result.select("VariationID", "PrimaryGene", F.col(TARGET).alias("Actual"), (p > 0.5).cast("int").alias("Predicted"), p)
    reports = [MT.binary_metrics(judged.filter(F.col("PrimaryGene") == fit.group)).select(F.lit(fit.group).alias("PrimaryGene"), "*") for fit in fits]
    if reports:
        write_report(reduce(DataFrame.unionByName, reports), report or default_stage(spark, "gene-validation-metrics", root))
    return result
