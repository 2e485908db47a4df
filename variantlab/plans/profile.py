"""Profiling jobs over the ingested and clean variant tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from variantlab.operators import profile as P
from variantlab.plans.clinical import CLEAN_CTE, INGESTED_CTE, clinvar, ingest_variants, preprocess_variants
from variantlab.sources.tables import CLINVAR_SCHEMA

PATHOGENIC_LABELS = {0: "Not pathogenic", 1: "Pathogenic"}


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.table_profile(ingest_variants(spark, root))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_counts(ingest_variants(spark, root))


def significance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw clinical significance text among panel variants, ranked by frequency."""
    return P.ranked_counts(ingest_variants(spark, root), "ClinicalSignificance")


def gene_symbol_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the 30 first gene-symbol texts in code-point order."""
    return P.smallest_values(ingest_variants(spark, root), "GeneSymbol", 30)


def variant_type_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent variant types, listed least frequent first."""
    return P.top_ascending(ingest_variants(spark, root), "Type", 10)


def assembly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per genome assembly over the whole table, nulls as a bucket."""
    return P.value_counts(clinvar(spark, root), "Assembly", dropna=False)


def target_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean variants per clinical class, per primary gene and per binary label."""
    clean = preprocess_variants(spark, root).select("TargetClass", "PrimaryGene", "IsPathogenic")
    parts = [
        P.value_counts(clean, "TargetClass").select(F.lit("TargetClass").alias("dimension"), "value", "count"),
        P.value_counts(clean, "PrimaryGene").select(F.lit("PrimaryGene").alias("dimension"), "value", "count"),
        P.labelled_counts(clean, "IsPathogenic", PATHOGENIC_LABELS).select(
            F.lit("IsPathogenic").alias("dimension"), "value", "count"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def explore_variants(spark: SparkSession, root: str) -> DataFrame:
    """One long report on the ingested variants: shape, missing values and frequency tables.

    Sections: ``shape`` (rows, columns, features), ``missing`` (nulls per column),
    ``assembly`` (all values, nulls kept), ``gene_symbol`` (30 first values in code-point
    order), ``clinical_significance`` (15 most frequent) and ``type`` (20 most frequent).
    Every section is an aggregate over the same ingested table, so Spark reuses the
    shuffle of the first-record step across sections (exchange reuse) instead of caching.
    """
    variants = ingest_variants(spark, root)
    n_cols = len(variants.columns)
    shape = variants.agg(F.count(F.lit(1)).alias("rows")).select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("rank"), F.lit("rows").alias("item"), F.col("rows").cast("long").alias("count")),
            F.struct(F.lit(2).alias("rank"), F.lit("columns").alias("item"), F.lit(n_cols).cast("long").alias("count")),
            F.struct(F.lit(3).alias("rank"), F.lit("features").alias("item"),
                     F.lit(n_cols - 2).cast("long").alias("count")),
        )).alias("_s")
    ).select(F.lit("shape").alias("section"), "_s.*")
    missing = P.missing_counts(variants).select(
        F.lit("missing").alias("section"), "rank", F.col("column_name").alias("item"), F.col("nulls").alias("count")
    )

    def section(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.col("rank").cast("int"),
                         F.col("value").alias("item"), "count")

    assembly = section("assembly", P.ranked_counts(variants, "Assembly", top=10, dropna=False))
    genes = P.smallest_values(variants, "GeneSymbol", 30)
    genes = section("gene_symbol", genes.select(
        F.row_number().over(Window.orderBy("value")).alias("rank"),
        "value", "count"))
    significance = section("clinical_significance", P.ranked_counts(variants, "ClinicalSignificance", top=15))
    types = section("type", P.ranked_counts(variants, "Type", top=20))
    report = shape.select("section", F.col("rank").cast("int"), "item", "count")
    for part in (missing, assembly, genes, significance, types):
        report = report.unionByName(part)
    return report


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

_INGEST_COLUMNS = CLINVAR_SCHEMA.fieldNames()

SIGNIFICANCE_COUNTS_SQL = f"""WITH {INGESTED_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, ClinicalSignificance) AS rank,
  ClinicalSignificance AS value, count(*) AS count
FROM ingested GROUP BY ClinicalSignificance"""

GENE_SYMBOL_COUNTS_SQL = f"""WITH {INGESTED_CTE}
SELECT GeneSymbol AS value, count(*) AS count FROM ingested WHERE GeneSymbol IS NOT NULL
GROUP BY GeneSymbol ORDER BY GeneSymbol LIMIT 30"""

VARIANT_TYPE_TOP_SQL = f"""WITH {INGESTED_CTE},
top AS (SELECT Type AS value, count(*) AS count FROM ingested WHERE Type IS NOT NULL
        GROUP BY Type ORDER BY count(*) DESC, Type LIMIT 10)
SELECT row_number() OVER (ORDER BY count, value DESC) AS rank, value, count FROM top"""

ASSEMBLY_COUNTS_SQL = "SELECT Assembly AS value, count(*) AS count FROM clinvar_variants GROUP BY Assembly"

TARGET_CLASS_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT 'TargetClass' AS dimension, TargetClass AS value, count(*) AS count FROM clean GROUP BY TargetClass
UNION ALL SELECT 'PrimaryGene', PrimaryGene, count(*) FROM clean GROUP BY PrimaryGene
UNION ALL SELECT 'IsPathogenic', CASE IsPathogenic WHEN 1 THEN 'Pathogenic' ELSE 'Not pathogenic' END, count(*)
  FROM clean GROUP BY IsPathogenic"""

MISSING_COUNTS_SQL = f"""WITH {INGESTED_CTE},
nulls AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM ingested"
                      for c in _INGEST_COLUMNS)}
)
SELECT row_number() OVER (ORDER BY nulls DESC, column_name) AS rank, column_name, nulls FROM nulls"""

TABLE_PROFILE_SQL = f"""WITH {INGESTED_CTE},
cols AS (
  SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')"
                                   for i, f in enumerate(CLINVAR_SCHEMA.fields))})
    AS t(position, column_name, data_type)
)
SELECT position, column_name, data_type, (SELECT count(*) FROM ingested) AS row_count,
  {len(_INGEST_COLUMNS)} AS column_count, {len(_INGEST_COLUMNS) - 2} AS feature_count
FROM cols"""


def _ranked_section_sql(section: str, column: str, top: int, keep_null: bool = False) -> str:
    """The ``top`` most frequent values of ``column``, ties by value (null last)."""
    where = "" if keep_null else f"WHERE {column} IS NOT NULL"
    return f"""SELECT '{section}' AS section, rank, value AS item, count FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, {column} ASC NULLS LAST) AS rank,
      CAST({column} AS VARCHAR) AS value, count(*) AS count
    FROM ingested {where} GROUP BY {column}
  ) WHERE rank <= {top}"""


EXPLORE_VARIANTS_SQL = f"""WITH {INGESTED_CTE},
nulls AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM ingested"
                      for c in _INGEST_COLUMNS)}
)
SELECT 'shape' AS section, 1 AS rank, 'rows' AS item, count(*) AS count FROM ingested
UNION ALL SELECT 'shape', 2, 'columns', {len(_INGEST_COLUMNS)}
UNION ALL SELECT 'shape', 3, 'features', {len(_INGEST_COLUMNS) - 2}
UNION ALL SELECT 'missing', row_number() OVER (ORDER BY nulls DESC, column_name), column_name, nulls FROM nulls
UNION ALL {_ranked_section_sql("assembly", "Assembly", 10, keep_null=True)}
UNION ALL SELECT 'gene_symbol', row_number() OVER (ORDER BY value), value, count FROM (
    SELECT GeneSymbol AS value, count(*) AS count FROM ingested WHERE GeneSymbol IS NOT NULL
    GROUP BY GeneSymbol ORDER BY GeneSymbol LIMIT 30
  )
UNION ALL {_ranked_section_sql("clinical_significance", "ClinicalSignificance", 15)}
UNION ALL {_ranked_section_sql("type", "Type", 20)}"""
