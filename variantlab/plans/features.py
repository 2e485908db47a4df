"""Feature-table jobs: both model tables, their parts, and training preparation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.ml import prepare as M
from variantlab.operators import annotate as A
from variantlab.operators import features as FE
from variantlab.operators.ordering import one_row
from variantlab.plans import annotation as annotation_sql
from variantlab.plans.annotation import clean_hgnc, driver_genes
from variantlab.functions.vocab import TARGET_NEGATIVE_LABELS, TARGET_POSITIVE_LABELS
from variantlab.plans import sql_parts as Q
from variantlab.plans.clinical import CLEAN_CTE, preprocess_variants
from variantlab.session import checkpoint_dir, scratch_path
from variantlab.sources.files import write_report, write_stage
from variantlab.sources.tables import table_path


def allele_review_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.allele_review_features(preprocess_variants(spark, root))


def review_score(spark: SparkSession, root: str) -> DataFrame:
    return FE.review_score(preprocess_variants(spark, root))


def binary_target(spark: SparkSession, root: str) -> DataFrame:
    return FE.binary_target(preprocess_variants(spark, root))


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    return FE.one_hot_levels(preprocess_variants(spark, root))


def features_v1(spark: SparkSession, root: str) -> DataFrame:
    """First model table: id, nine numeric features, label and indicator columns."""
    return FE.features_v1(preprocess_variants(spark, root))


def constant_features(spark: SparkSession, root: str) -> DataFrame:
    """Which first-table numeric features are constant (at most one distinct value)."""
    return FE.constant_features(allele_review_features(spark, root), FE.NUMERIC_V1)


def standardize_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population deviation and scale per first-table numeric feature (nulls as 0)."""
    feats = M.fill_zero(allele_review_features(spark, root), FE.NUMERIC_V1)
    return M.standardize_stats(feats, FE.NUMERIC_V1)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return M.class_weights(preprocess_variants(spark, root), "IsPathogenic")


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Train/test assignment of clean variants with exact per-class quotas (test 0.2, seed 42)."""
    clean = preprocess_variants(spark, root).select("VariationID", "IsPathogenic")
    return M.stratified_split(clean, "IsPathogenic", "VariationID", 0.2, 42).select(
        "VariationID", "IsPathogenic", "split"
    )


def write_split(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Persist the split so every model trains and tests on the same rows."""
    return spark.read.parquet(write_stage(split_rows(spark, root), out))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """The split, written once under the checkpoint folder and read back.

    Every consumer of the returned frame reads the same stored assignment, so models
    trained and tested from it see the same rows even if the inputs change later.
    """
    return write_split(spark, root, scratch_path(spark, "stratified-split"))


def sample_test_rows(spark: SparkSession, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``n`` clean variants without replacement (a top-k by hash)."""
    clean = preprocess_variants(spark, root).select("VariationID")
    h = F.xxhash64(F.lit(seed), F.col("VariationID").cast("string"))
    return clean.orderBy(h, "VariationID").limit(n)


def second_table_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Clearly labelled variants with every candidate feature of the second model table."""
    hgnc = clean_hgnc(spark, root)
    drivers = driver_genes(spark, root)
    return FE.v2_candidates(preprocess_variants(spark, root), hgnc, drivers, A.driver_features(drivers),
                            A.location_features(hgnc))


def sanitize_features(spark: SparkSession, root: str) -> DataFrame:
    """Second-table candidates as finite doubles (junk, null and infinities become 0)."""
    return FE.sanitize_features(second_table_candidates(spark, root))


def _features_v2_parts(spark: SparkSession, root: str):
    """The sanitised candidates (stored once) and the kept and removed feature names.

    The sanitised table is written with a reliable checkpoint before the constant-column
    pass, so the fitting pass and the output read the same stored rows instead of running
    the whole join pipeline twice.
    """
    checkpoint_dir(spark)
    sanitized = FE.sanitize_features(second_table_candidates(spark, root), keep=("VariationID", "AlleleID", "PrimaryGene"))
    sanitized = sanitized.checkpoint(eager=True)
    feats = FE.present_candidates(sanitized)
    flags = FE.constant_features(sanitized, feats).orderBy("position").collect()
    kept = [r["feature"] for r in flags if not r["removed"]]
    removed = [r["feature"] for r in flags if r["removed"]]
    return sanitized, kept, removed


def features_v2(spark: SparkSession, root: str) -> DataFrame:
    """Second model table: ids, non-constant sanitised features and the binary target."""
    sanitized, kept, _ = _features_v2_parts(spark, root)
    return FE.model_table(sanitized, kept)


def feature_metadata(spark: SparkSession, root: str, output_file: str | None = None) -> DataFrame:
    """One-row report on the second model table: sizes, target distribution, features."""
    sanitized, kept, removed = _features_v2_parts(spark, root)
    original = preprocess_variants(spark, root).agg(F.count(F.lit(1)).cast("long").alias("original_rows"))
    dist = sanitized.groupBy("Target").agg(F.count(F.lit(1)).cast("long").alias("n")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("Target").cast("string"), "n")))).alias(
            "target_distribution"),
        F.sum("n").cast("long").alias("final_rows"),
    )
    return one_row(original, dist).select(
        F.lit(table_path(root, "clinvar_variants")).alias("input_file"),
        F.lit(output_file).cast("string").alias("output_file"),
        "original_rows",
        F.coalesce(F.col("final_rows"), F.lit(0).cast("long")).alias("final_rows"),
        "target_distribution",
        F.lit(len(kept)).cast("int").alias("selected_feature_count"),
        F.array(*[F.lit(c) for c in kept]).cast("array<string>").alias("selected_features"),
        F.array(*[F.lit(c) for c in removed]).cast("array<string>").alias("removed_constant_features"),
    )


def write_features_v2(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the second model table and its JSON metadata under ``out``."""
    table = features_v2(spark, root)
    folder = write_stage(table, f"{out}/features_v2")
    write_report(feature_metadata(spark, root, folder), f"{out}/features_v2_metadata")
    return spark.read.parquet(folder)


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

_REVIEW = "lower(ReviewStatus)"
_ALLELE_REVIEW = f"""allele_review AS (
  SELECT VariationID, VariantLength, IsSNV, IsIndel,
    length(coalesce(ReferenceAllele, '')) AS ReferenceAlleleLength,
    length(coalesce(AlternateAllele, '')) AS AlternateAlleleLength,
    length(coalesce(AlternateAllele, '')) - length(coalesce(ReferenceAllele, '')) AS AlleleLengthDifference,
    NumberSubmitters,
    {Q.flag(f"contains({_REVIEW}, 'expert panel') OR contains({_REVIEW}, 'practice guideline')")} AS HasExpertReview,
    {Q.flag('NumberSubmitters >= 2')} AS HasMultipleSubmitters,
    IsPathogenic
  FROM clean
)"""

ALLELE_REVIEW_FEATURES_SQL = f"WITH {CLEAN_CTE}, {_ALLELE_REVIEW} SELECT * FROM allele_review"

_SCORE = f"""CASE WHEN contains({_REVIEW}, 'single submitter') THEN 1
  WHEN contains({_REVIEW}, 'multiple submitters') THEN 2
  WHEN contains({_REVIEW}, 'expert panel') THEN 3
  WHEN contains({_REVIEW}, 'practice guideline') THEN 4 ELSE 0 END"""
REVIEW_SCORE_SQL = f"WITH {CLEAN_CTE} SELECT VariationID, {_SCORE} AS ReviewEvidenceScore FROM clean"

_LABEL = "lower(" + Q.strip("coalesce(ClinicalSignificance, '')") + ")"
_TARGET_CTE = f"""targeted AS (
  SELECT * FROM (
    SELECT *, CASE WHEN {_LABEL} IN ({Q.quoted(TARGET_POSITIVE_LABELS)}) THEN 1
                   WHEN {_LABEL} IN ({Q.quoted(TARGET_NEGATIVE_LABELS)}) THEN 0 END AS Target
    FROM clean) WHERE Target IS NOT NULL
)"""
BINARY_TARGET_SQL = f"WITH {CLEAN_CTE}, {_TARGET_CTE} SELECT VariationID, AlleleID, PrimaryGene, Target FROM targeted"

ONE_HOT_LEVELS_SQL = f"""WITH {CLEAN_CTE},
levels AS (
  SELECT DISTINCT 0 AS src, 'PrimaryGene' AS source_column, CAST(PrimaryGene AS VARCHAR) AS level FROM clean
    WHERE PrimaryGene IS NOT NULL
  UNION ALL SELECT DISTINCT 1, 'Type', CAST(Type AS VARCHAR) FROM clean WHERE Type IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'Chromosome', CAST(Chromosome AS VARCHAR) FROM clean WHERE Chromosome IS NOT NULL
)
SELECT row_number() OVER (ORDER BY src, level) AS position, source_column, level,
  source_column || '_' || level AS feature_name
FROM levels"""

CONSTANT_FEATURES_SQL = f"""WITH {CLEAN_CTE}, {_ALLELE_REVIEW}
SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}', (SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <= 1 FROM allele_review))" for i, c in enumerate(FE.NUMERIC_V1))})
  AS t(position, feature, removed)"""

STANDARDIZE_STATS_SQL = f"""WITH {CLEAN_CTE}, {_ALLELE_REVIEW}
{" UNION ALL ".join(f"SELECT '{c}' AS feature, avg(coalesce({c}, 0)) AS mean, stddev_pop(coalesce({c}, 0)) AS std, CASE WHEN stddev_pop(coalesce({c}, 0)) = 0 THEN 1.0 ELSE stddev_pop(coalesce({c}, 0)) END AS scale FROM allele_review" for c in FE.NUMERIC_V1)}"""

CLASS_WEIGHTS_SQL = f"""WITH {CLEAN_CTE},
counts AS (SELECT IsPathogenic AS label, count(*) AS rows FROM clean GROUP BY IsPathogenic)
SELECT label, rows, (SELECT sum(rows) FROM counts) / (2.0 * rows) AS weight,
  (SELECT sum(rows) FILTER (WHERE label = 0) FROM counts) * 1.0
    / (SELECT sum(rows) FILTER (WHERE label = 1) FROM counts) AS positive_weight
FROM counts"""

_V2_FEATURES = [c for c in FE.V2_CANDIDATES if c not in ("PositionVCF", "Length")]


def _finite(x: str) -> str:
    d = f"try_cast({x} AS DOUBLE)"
    return f"(CASE WHEN {d} IS NULL OR isnan({d}) OR isinf({d}) THEN 0.0 ELSE {d} END)"


_LOC = Q.strip("h.location")
SANITIZED_CTE = f"""{CLEAN_CTE}, {_TARGET_CTE}, {annotation_sql.HGNC_CTE}, {annotation_sql.DRIVER_GENES_CTE},
driver_features AS ({annotation_sql.DRIVER_FEATURES_QUERY}),
candidates AS (
  SELECT t.VariationID, t.AlleleID, t.PrimaryGene, t.Start, t.Stop, t.NumberSubmitters,
    {_SCORE.replace("ReviewStatus", "t.ReviewStatus")} AS ReviewEvidenceScore,
    h.HasGeneGroup, h.HasAliasSymbol, h.HasPreviousSymbol,
    CASE WHEN h.symbol IS NOT NULL THEN {Q.flag(f"{_LOC} <> ''")} END AS HasChromosomeLocation,
    CASE WHEN h.symbol IS NOT NULL THEN {Q.flag(f"regexp_matches({_LOC}, '^[0-9]')")} END AS IsAutosomalGene,
    CASE WHEN h.symbol IS NOT NULL THEN {Q.flag(f"starts_with(upper({_LOC}), 'X')")} END AS IsXChromosomeGene,
    CASE WHEN h.symbol IS NOT NULL THEN {Q.flag(f"starts_with(upper({_LOC}), 'Y')")} END AS IsYChromosomeGene,
    d.IntOGenHasLoFRole, d.IntOGenHasActivatingRole, d.IntOGenHasAmbiguousRole,
    f.IntOGenEvidenceScore, f.LogIntOGenDriverRecords, f.LogIntOGenCancerTypeCount, f.LogIntOGenCohortCount,
    f.LogIntOGenTotalMutations, f.LogIntOGenMutatedSamples, f.IntOGenMutationBurdenRatio, f.IntOGenCancerBreadth,
    d.IntOGenMaxSampleFraction, t.Target
  FROM targeted t
  LEFT JOIN hgnc h ON {Q.normalize_symbol('t.PrimaryGene')} = h.symbol
  LEFT JOIN driver_genes d ON {Q.normalize_symbol('t.PrimaryGene')} = d.SYMBOL
  LEFT JOIN driver_features f ON {Q.normalize_symbol('t.PrimaryGene')} = f.SYMBOL
),
sanitized AS (
  SELECT VariationID, AlleleID, PrimaryGene, {", ".join(f"{_finite(c)} AS {c}" for c in _V2_FEATURES)}, Target
  FROM candidates
)"""

SANITIZE_FEATURES_SQL = f"""WITH {SANITIZED_CTE}
SELECT * EXCLUDE (AlleleID, PrimaryGene) FROM sanitized"""
