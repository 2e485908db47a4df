"""Clinical-variant jobs: ingest, preprocess and the clinical-side reports.

Every function takes a SparkSession and the folder holding the input tables and returns
a lazy DataFrame; the ``write_*`` jobs also persist their stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.functions.columns import strip
from variantlab.functions.vocab import BENIGN_LABELS, CONFLICTING_MARKER, PATHOGENIC_LABELS, UNCERTAIN_LABELS
from variantlab.operators import variants as V
from variantlab.plans import sql_parts as Q
from variantlab.operators.variants import keep_first
from variantlab.session import default_stage
from variantlab.sources.files import write_stage
from variantlab.sources.tables import load_table


def clinvar(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "clinvar_variants")


def ingest_variants(spark: SparkSession, root: str) -> DataFrame:
    """Panel, GRCh38 and classified variants, first record per VariationID."""
    return V.ingest_variants(clinvar(spark, root))


def preprocess_variants(spark: SparkSession, root: str) -> DataFrame:
    """Clean variants: primary panel gene, clinical class, length and type flags."""
    return V.preprocess_variants(ingest_variants(spark, root))


def gene_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Conditions reported for each panel gene's variants, with variant counts by clinical class."""
    named = F.filter(F.transform(F.split("PhenotypeList", r"\|"), strip), lambda c: c != "")
    reported = preprocess_variants(spark, root).select("PrimaryGene", "TargetClass", F.explode(F.array_distinct(named)).alias("condition"))
    classes = ("pathogenic", "benign", "uncertain", "conflicting")
    return reported.groupBy("PrimaryGene", "condition").agg(
        F.count("*").alias("variants"), *[F.count_if(F.col("TargetClass") == c).alias(c) for c in classes]
    )


def write_variants(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Ingest and write a new version of the variants table, replacing earlier output.

    Without ``out`` the stage lives under the checkpoint folder. Returns the stored table.
    """
    out = out or default_stage(spark, "variants", root)
    df = ingest_variants(spark, root)
    folder = write_stage(df, out, fmt)
    return spark.read.parquet(folder) if fmt == "parquet" else df


def write_clean_variants(spark: SparkSession, root: str, out: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Preprocess and write a new version of the clean variant table, replacing earlier output.

    Without ``out`` the stage lives under the checkpoint folder. Returns the stored table.
    """
    out = out or default_stage(spark, "clean_variants", root)
    df = preprocess_variants(spark, root)
    folder = write_stage(df, out, fmt)
    return spark.read.parquet(folder) if fmt == "parquet" else df


def gene_variant_burden(spark: SparkSession, root: str) -> DataFrame:
    """Clean variants per primary gene by clinical class, with the pathogenic share."""
    clean = preprocess_variants(spark, root)
    counts = clean.groupBy("PrimaryGene").agg(
        F.count(F.lit(1)).alias("variants"),
        *[
            F.count(F.when(F.col("TargetClass") == F.lit(c), F.lit(1))).alias(c)
            for c in ("pathogenic", "benign", "uncertain", "conflicting")
        ],
    )
    denom = F.col("pathogenic") + F.col("benign")
    return counts.select(
        "PrimaryGene",
        *[F.col(c).cast("long").alias(c) for c in ("variants", "pathogenic", "benign", "uncertain", "conflicting")],
        F.when(denom > 0, F.col("pathogenic") / denom).alias("pathogenic_share"),
    )


def cross_assembly_pairs(spark: SparkSession, root: str) -> DataFrame:
    """First GRCh37 and first GRCh38 record per variant and the coordinate shift between them.

    One aggregation per VariationID keeps, for each assembly, the row with the smallest
    row order (``min`` over a struct, combined map-side).
    """
    raw = clinvar(spark, root).filter(F.col("Assembly").isin("GRCh37", "GRCh38"))
    firsts = keep_first(raw.select("VariationID", "Assembly", "row_order", "Start", "Chromosome"),
                        ["VariationID", "Assembly"])
    per_variant = firsts.groupBy("VariationID").agg(
        F.max(F.when(F.col("Assembly") == "GRCh37", F.struct("Start", "Chromosome"))).alias("a37"),
        F.max(F.when(F.col("Assembly") == "GRCh38", F.struct("Start", "Chromosome"))).alias("a38"),
    )
    paired = per_variant.filter(F.col("a37").isNotNull() & F.col("a38").isNotNull())
    return paired.select(
        "VariationID",
        F.col("a37.Start").alias("start_37"),
        F.col("a38.Start").alias("start_38"),
        (F.col("a38.Start") - F.col("a37.Start")).alias("shift"),
        F.coalesce(F.col("a37.Chromosome") == F.col("a38.Chromosome"), F.lit(False)).alias("same_chromosome"),
    )


def record_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Clinical records revised later in the file: first versus last record per variant.

    For every (VariationID, Assembly) with more than one row in the whole table, the
    first and last rows in file order are compared: significance text, submitter count
    and evaluation date. Ingest keeps the first record, so this report shows what later
    revisions it sets aside. One aggregation per key (``min``/``max`` over structs led by
    the row order, combined map-side).
    """
    raw = clinvar(spark, root)
    snap = F.struct("row_order", "ClinicalSignificance", "NumberSubmitters", "LastEvaluated")
    per_key = raw.groupBy("VariationID", "Assembly").agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.min(snap).alias("_first"), F.max(snap).alias("_last"),
    ).filter(F.col("records") > 1)
    return per_key.select(
        "VariationID", "Assembly", "records",
        F.col("_first.row_order").alias("first_row_order"), F.col("_last.row_order").alias("last_row_order"),
        F.col("_first.ClinicalSignificance").alias("first_significance"),
        F.col("_last.ClinicalSignificance").alias("last_significance"),
        (~F.col("_first.ClinicalSignificance").eqNullSafe(F.col("_last.ClinicalSignificance"))).alias(
            "significance_changed"),
        (F.col("_last.NumberSubmitters") - F.col("_first.NumberSubmitters")).alias("submitters_delta"),
        F.col("_first.LastEvaluated").alias("first_evaluated"), F.col("_last.LastEvaluated").alias("last_evaluated"),
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

_SIG = f"lower({Q.strip('ClinicalSignificance')})"

# The ingested variants: panel, GRCh38 and classified rows, first row per variant.
INGESTED_CTE = f"""ingested AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY VariationID, Assembly ORDER BY row_order) AS _rn
    FROM clinvar_variants
    WHERE list_has_any(string_split(GeneSymbol, ';'), {Q.PANEL_LIST})
      AND Assembly = 'GRCh38'
      AND ClinicalSignificance IS NOT NULL
      AND {Q.strip('ClinicalSignificance')} <> '-'
  ) WHERE _rn = 1
)"""

# The clean variants: primary gene, clinical class, length and type flags.
CLEAN_CTE = f"""{INGESTED_CTE},
labelled AS (
  SELECT *,
    list_filter({Q.PANEL_LIST}, lambda g: list_contains(
      list_transform(string_split(GeneSymbol, ';'), lambda t: {Q.strip('t')}), g))[1] AS PrimaryGene,
    CASE WHEN {_SIG} IN ({Q.quoted(PATHOGENIC_LABELS)}) THEN 'pathogenic'
         WHEN {_SIG} IN ({Q.quoted(BENIGN_LABELS)}) THEN 'benign'
         WHEN {_SIG} IN ({Q.quoted(UNCERTAIN_LABELS)}) THEN 'uncertain'
         WHEN contains({_SIG}, '{CONFLICTING_MARKER}') THEN 'conflicting' END AS TargetClass
  FROM ingested
),
clean AS (
  SELECT *, Stop - Start + 1 AS VariantLength,
    {Q.flag("Type = 'single nucleotide variant'")} AS IsSNV,
    {Q.flag("Type IN ('Indel', 'Insertion', 'Deletion')")} AS IsIndel,
    {Q.flag("TargetClass = 'pathogenic'")} AS IsPathogenic
  FROM labelled WHERE PrimaryGene IS NOT NULL AND TargetClass IS NOT NULL
)"""

INGEST_VARIANTS_SQL = f"WITH {INGESTED_CTE} SELECT * FROM ingested"
PREPROCESS_VARIANTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

GENE_VARIANT_BURDEN_SQL = f"""WITH {CLEAN_CTE}
SELECT PrimaryGene, count(*) AS variants,
  count(*) FILTER (WHERE TargetClass = 'pathogenic') AS pathogenic,
  count(*) FILTER (WHERE TargetClass = 'benign') AS benign,
  count(*) FILTER (WHERE TargetClass = 'uncertain') AS uncertain,
  count(*) FILTER (WHERE TargetClass = 'conflicting') AS conflicting,
  CASE WHEN count(*) FILTER (WHERE TargetClass IN ('pathogenic', 'benign')) > 0 THEN
    count(*) FILTER (WHERE TargetClass = 'pathogenic') * 1.0
    / count(*) FILTER (WHERE TargetClass IN ('pathogenic', 'benign')) END AS pathogenic_share
FROM clean GROUP BY PrimaryGene"""

GENE_CONDITIONS_SQL = f"""WITH {CLEAN_CTE},
listed AS (
  SELECT PrimaryGene, VariationID, TargetClass, unnest(string_split(PhenotypeList, '|')) AS part FROM clean
),
named AS (
  SELECT DISTINCT PrimaryGene, {Q.strip('part')} AS condition, VariationID, TargetClass FROM listed
)
SELECT PrimaryGene, condition, count(*) AS variants,
  count(*) FILTER (WHERE TargetClass = 'pathogenic') AS pathogenic,
  count(*) FILTER (WHERE TargetClass = 'benign') AS benign,
  count(*) FILTER (WHERE TargetClass = 'uncertain') AS uncertain,
  count(*) FILTER (WHERE TargetClass = 'conflicting') AS conflicting
FROM named WHERE condition <> '' GROUP BY PrimaryGene, condition"""

CROSS_ASSEMBLY_PAIRS_SQL = """WITH firsts AS (
  SELECT VariationID, Assembly, Start, Chromosome FROM (
    SELECT *, row_number() OVER (PARTITION BY VariationID, Assembly ORDER BY row_order) AS _rn
    FROM clinvar_variants WHERE Assembly IN ('GRCh37', 'GRCh38')) WHERE _rn = 1
)
SELECT a.VariationID, a.Start AS start_37, b.Start AS start_38, b.Start - a.Start AS shift,
  coalesce(a.Chromosome = b.Chromosome, false) AS same_chromosome
FROM firsts a JOIN firsts b ON a.VariationID = b.VariationID AND a.Assembly = 'GRCh37' AND b.Assembly = 'GRCh38'"""

RECORD_REVISIONS_SQL = """SELECT VariationID, Assembly, count(*) AS records,
  min(row_order) AS first_row_order, max(row_order) AS last_row_order,
  arg_min_null(ClinicalSignificance, row_order) AS first_significance,
  arg_max_null(ClinicalSignificance, row_order) AS last_significance,
  arg_min_null(ClinicalSignificance, row_order) IS DISTINCT FROM arg_max_null(ClinicalSignificance, row_order)
    AS significance_changed,
  arg_max_null(NumberSubmitters, row_order) - arg_min_null(NumberSubmitters, row_order) AS submitters_delta,
  arg_min_null(LastEvaluated, row_order) AS first_evaluated, arg_max_null(LastEvaluated, row_order) AS last_evaluated
FROM clinvar_variants GROUP BY VariationID, Assembly HAVING count(*) > 1"""
