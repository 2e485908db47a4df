"""Feature operators for the two model tables.

The first table (``features_v1``) holds allele, review and type features of the clean
variants plus 0/1 indicators of primary gene, variant type and chromosome. The second
(``features_v2``) adds a binary target, a review-evidence score and gene-level driver
and location features, coerces every candidate to a finite number and drops constant
columns. Gene-level tables join by gene symbol against broadcast-sized dimensions, so
building either table does not shuffle the variants while those tables are small
enough for Spark's size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.functions.columns import (
    contains_any,
    finite_or,
    flag,
    normalize_label,
    normalize_symbol,
)
from variantlab.functions.vocab import (
    EXPERT_REVIEW_PHRASES,
    REVIEW_SCORES,
    TARGET_NEGATIVE_LABELS,
    TARGET_POSITIVE_LABELS,
)

ALLELE_REVIEW_COLUMNS = [
    "VariationID", "VariantLength", "IsSNV", "IsIndel", "ReferenceAlleleLength", "AlternateAlleleLength",
    "AlleleLengthDifference", "NumberSubmitters", "HasExpertReview", "HasMultipleSubmitters", "IsPathogenic",
]
NUMERIC_V1 = [c for c in ALLELE_REVIEW_COLUMNS if c not in ("VariationID", "IsPathogenic")]
ONE_HOT_SOURCES = ["PrimaryGene", "Type", "Chromosome"]

# Candidate features of the second model table, in output order.
V2_CANDIDATES = [
    "PositionVCF", "Start", "Stop", "Length", "NumberSubmitters", "ReviewEvidenceScore",
    "HasGeneGroup", "HasAliasSymbol", "HasPreviousSymbol",
    "HasChromosomeLocation", "IsAutosomalGene", "IsXChromosomeGene", "IsYChromosomeGene",
    "IntOGenHasLoFRole", "IntOGenHasActivatingRole", "IntOGenHasAmbiguousRole",
    "IntOGenEvidenceScore", "LogIntOGenDriverRecords", "LogIntOGenCancerTypeCount", "LogIntOGenCohortCount",
    "LogIntOGenTotalMutations", "LogIntOGenMutatedSamples", "IntOGenMutationBurdenRatio", "IntOGenCancerBreadth",
    "IntOGenMaxSampleFraction",
]


def allele_lengths(df: DataFrame) -> DataFrame:
    ref = F.length(F.coalesce(F.col("ReferenceAllele"), F.lit(""))).cast("long")
    alt = F.length(F.coalesce(F.col("AlternateAllele"), F.lit(""))).cast("long")
    return df.withColumns({
        "ReferenceAlleleLength": ref,
        "AlternateAlleleLength": alt,
        "AlleleLengthDifference": alt - ref,
    })


def review_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "HasExpertReview": flag(contains_any(F.col("ReviewStatus"), EXPERT_REVIEW_PHRASES)),
        "HasMultipleSubmitters": flag(F.col("NumberSubmitters") >= 2),
    })


def allele_review_features(clean: DataFrame) -> DataFrame:
    """Allele lengths, their difference, expert-review and multiple-submitter flags."""
    return review_flags(allele_lengths(clean)).select(ALLELE_REVIEW_COLUMNS)


def review_score_column(status: Column) -> Column:
    """Weakest stated review level: 1 single submitter ... 4 practice guideline, else 0."""
    text = F.lower(status)
    out = None
    for phrase, score in REVIEW_SCORES:
        out = F.when(text.contains(phrase), F.lit(score)) if out is None else out.when(
            text.contains(phrase), F.lit(score)
        )
    return F.coalesce(out.otherwise(F.lit(0)), F.lit(0)).cast("int")


def review_score(clean: DataFrame) -> DataFrame:
    return clean.select("VariationID", review_score_column(F.col("ReviewStatus")).alias("ReviewEvidenceScore"))


def target_column(significance: Column) -> Column:
    label = normalize_label(significance)
    return (
        F.when(label.isin(*TARGET_POSITIVE_LABELS), F.lit(1))
        .when(label.isin(*TARGET_NEGATIVE_LABELS), F.lit(0))
        .cast("int")
    )


def with_binary_target(clean: DataFrame) -> DataFrame:
    """Clear pathogenic rows get Target 1, clear benign 0; every other row is dropped."""
    return clean.withColumn("Target", target_column(F.col("ClinicalSignificance"))).filter(
        F.col("Target").isNotNull()
    )


def binary_target(clean: DataFrame) -> DataFrame:
    return with_binary_target(clean).select("VariationID", "AlleleID", "PrimaryGene", "Target")


# --- one-hot indicators ---------------------------------------------------------------------


def fitted_levels(df: DataFrame, columns: Sequence[str] = ONE_HOT_SOURCES) -> list[tuple[str, str]]:
    """The one-hot levels as (column, level) pairs, in column then code-point order.

    One aggregate pass collects each column's distinct non-null values (combined
    map-side); the result is fitted state bounded by the columns' cardinality (genes,
    variant types, chromosomes), not by the row count.
    """
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns]).first()
    return [(c, v) for c in columns for v in (row[c] or [])]


def fitted_levels_and_counts(df: DataFrame, columns: Sequence[str], label: str
                             ) -> tuple[list[tuple[str, str]], dict[int, int]]:
    """One-hot levels and rows per 0/1 label value from a single aggregate pass."""
    row = df.agg(
        *[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns],
        F.count_if(F.col(label) == 0).alias("_n0"),
        F.count_if(F.col(label) == 1).alias("_n1"),
    ).first()
    levels = [(c, v) for c in columns for v in (row[c] or [])]
    counts = {k: int(row[f"_n{k}"]) for k in (0, 1) if row[f"_n{k}"]}
    return levels, counts


def one_hot_levels(df: DataFrame, columns: Sequence[str] = ONE_HOT_SOURCES) -> DataFrame:
    """Indicator columns per source column: distinct non-null values in code-point order."""
    levels = fitted_levels(df, columns)
    rows = [(i + 1, c, v, f"{c}_{v}") for i, (c, v) in enumerate(levels)]
    return df.sparkSession.createDataFrame(rows, "position int, source_column string, level string, feature_name string")


def one_hot(df: DataFrame, levels: Sequence[tuple[str, str]], drop: bool = True,
            names: Sequence[str] | None = None) -> DataFrame:
    """Append one 0/1 column per level, named '<column>_<level>'; null is all zeros.

    Levels may differ only in case or hold dots, which such names do not tell apart; jobs that
    refer to the columns again give plain ``names`` instead.
    """
    names = [f"{c}_{v}" for c, v in levels] if names is None else names
    sources = {c for c, _ in levels} if drop else set()
    indicators = [flag(F.col(c).cast("string") == F.lit(v)).alias(name) for (c, v), name in zip(levels, names, strict=True)]
    return df.select(*[c for c in df.columns if c not in sources], *indicators)


def model_inputs(clean: DataFrame) -> DataFrame:
    """What the first model table is made of: id, numeric features, label and the indicators' source columns."""
    return review_flags(allele_lengths(clean)).select(*ALLELE_REVIEW_COLUMNS, *ONE_HOT_SOURCES)


def features_v1(clean: DataFrame, levels: Sequence[tuple[str, str]] | None = None,
                names: Sequence[str] | None = None) -> DataFrame:
    """First model table: id, nine numeric features, label, then the indicator columns."""
    levels = fitted_levels(clean) if levels is None else levels
    return one_hot(model_inputs(clean), levels, names=names)


# --- second model table ---------------------------------------------------------------------


def v2_candidates(clean: DataFrame, hgnc: DataFrame, drivers: DataFrame, driver_feats: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Clearly labelled variants with every gene-level input attached by gene symbol."""
    rows = with_binary_target(clean).withColumns({
        "ReviewEvidenceScore": review_score_column(F.col("ReviewStatus")),
        "_gene": normalize_symbol(F.col("PrimaryGene")),
    })
    gene_side = (
        hgnc.select(F.col("symbol").alias("_gene"), "HasGeneGroup", "HasAliasSymbol", "HasPreviousSymbol")
        .join(locations.withColumnRenamed("symbol", "_gene"), "_gene", "left")
    )
    driver_side = (
        drivers.select(F.col("SYMBOL").alias("_gene"), "IntOGenHasLoFRole", "IntOGenHasActivatingRole",
                       "IntOGenHasAmbiguousRole", "IntOGenMaxSampleFraction")
        .join(driver_feats.withColumnRenamed("SYMBOL", "_gene"), "_gene", "left")
    )
    out = rows.join(gene_side, "_gene", "left").join(driver_side, "_gene", "left")
    # Variants without a driver record get the driver features of an absent gene.
    absent = {
        "IntOGenHasLoFRole": 0.0, "IntOGenHasActivatingRole": 0.0, "IntOGenHasAmbiguousRole": 0.0,
        "IntOGenEvidenceScore": 0.0, "LogIntOGenDriverRecords": 0.0, "LogIntOGenCancerTypeCount": 0.0,
        "LogIntOGenCohortCount": 0.0, "LogIntOGenTotalMutations": 0.0, "LogIntOGenMutatedSamples": 0.0,
        "IntOGenMutationBurdenRatio": 0.0, "IntOGenCancerBreadth": 0.0,
    }
    return out.drop("_gene").fillna(absent)


def present_candidates(df: DataFrame, candidates: Sequence[str] = V2_CANDIDATES) -> list[str]:
    return [c for c in candidates if c in df.columns]


def sanitize_features(df: DataFrame, candidates: Sequence[str] = V2_CANDIDATES,
                      keep: Sequence[str] = ("VariationID",), target: str = "Target") -> DataFrame:
    """Each existing candidate as a double; null, NaN, infinities and junk become 0."""
    feats = present_candidates(df, candidates)
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    numeric = {c: finite_or(F.col(c).try_cast("double") if c in texts else F.col(c).cast("double")) for c in feats}
    return df.select(*keep, *[numeric[c].alias(c) for c in feats], F.col(target))


def constant_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature, in order: removed when it has at most one distinct value (null counts).

    One aggregate pass: a feature is kept when min != max, or when it has both null and
    non-null values; an empty table removes every feature.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi"),
                   F.count(c).alias("nn")).alias(f"_s{i}") for i, c in enumerate(features)],
    )
    parts = []
    for i, c in enumerate(features):
        s = F.col(f"_s{i}")
        kept = (s["lo"] != s["hi"]) | ((s["nn"] > 0) & (s["nn"] < F.col("_n")))
        parts.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                              (~F.coalesce(kept, F.lit(False))).alias("removed")))
    return stats.select(F.explode(F.array(*parts)).alias("_f")).select("_f.*")


def model_table(df: DataFrame, features: Sequence[str], target: str = "Target") -> DataFrame:
    """Whichever id columns exist, then the features, then the target."""
    ids = [c for c in ("VariationID", "AlleleID", "PrimaryGene") if c in df.columns]
    return df.select(*ids, *features, target)
