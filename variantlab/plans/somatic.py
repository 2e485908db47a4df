"""Tumour-mutation jobs: panel calls, recurrence, the clinical match and tumour profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.functions.vocab import PANEL, TUMOUR_PROJECT
from variantlab.operators import somatic as S
from variantlab.operators.variants import CLEAN_COLUMNS
from variantlab.plans import sql_parts as Q
from variantlab.plans.clinical import CLEAN_CTE, preprocess_variants
from variantlab.plans.sql_parts import GDC_HITS_CTE
from variantlab.session import default_stage
from variantlab.sources.buckets import read_buckets, write_buckets
from variantlab.sources.files import read_current, stored_report, write_report, write_stage
from variantlab.sources.responses import file_listing
from variantlab.sources.tables import load_table


def mutations(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "tumour_mutations")


def somatic_calls(spark: SparkSession, root: str) -> DataFrame:
    """Panel-gene tumour calls with a normalised locus."""
    return S.somatic_calls(mutations(spark, root))


def somatic_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples, rows, classifications and types per exact tumour locus."""
    return S.somatic_recurrence(somatic_calls(spark, root))


def somatic_integration(spark: SparkSession, root: str) -> DataFrame:
    """Clean clinical variants matched to recurrent tumour loci (gene, locus, alleles)."""
    return S.match_somatic(preprocess_variants(spark, root), somatic_recurrence(spark, root))


def rank_somatic_matches(spark: SparkSession, root: str) -> DataFrame:
    """Tumour-matched clinical variants ranked by tumour samples, then submitters."""
    return S.rank_somatic_matches(somatic_integration(spark, root))


def store_match_sides(spark: SparkSession, root: str, out: str, buckets: int | None = None) -> None:
    """Store the clean variants and the tumour recurrence under ``out``, in buckets by locus.

    Matches are then found without another count of the mutations or shuffle of either side.
    There are as many buckets as shuffle partitions, unless ``buckets`` says otherwise.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    variants = write_buckets(S.clinical_loci(preprocess_variants(spark, root)), f"{out}/variants", S.CLINICAL_KEYS, buckets)
    recurrence = write_buckets(somatic_recurrence(spark, root), f"{out}/recurrence", S.LOCUS_KEYS, buckets)
    # written last: readers find either both new sides or both old ones
    write_report(spark.createDataFrame([(variants, recurrence, buckets)], "variants string, recurrence string, buckets int"), f"{out}/layout")


def stored_matches(spark: SparkSession, out: str) -> DataFrame:
    """The tumour matches between the newest sides that ``store_match_sides`` left under ``out``."""
    layout = read_current(spark, f"{out}/layout", "json").first()
    variants = read_buckets(spark, layout["variants"], S.CLINICAL_KEYS, layout["buckets"])
    return S.match_loci(variants, read_buckets(spark, layout["recurrence"], S.LOCUS_KEYS, layout["buckets"]))


def match_stored_loci(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store both sides of the tumour match in buckets, and match them where they lie."""
    out = out or default_stage(spark, "match-sides", root)
    store_match_sides(spark, root, out)
    return stored_matches(spark, out)


def somatic_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of the tumour integration."""
    return S.somatic_summary(somatic_calls(spark, root), somatic_integration(spark, root))


def write_somatic_calls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a new version of the filtered calls table; returns the stored calls."""
    out = out or default_stage(spark, "somatic_calls", root)
    return spark.read.parquet(write_stage(somatic_calls(spark, root), out))


def write_somatic_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the one-row integration summary as JSON; returns the stored report."""
    out = out or default_stage(spark, "somatic_summary", root)
    return stored_report(somatic_summary(spark, root), out)


def write_somatic_integration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the calls, the matches table and the JSON summary under ``out``; returns matches.

    Without ``out`` the stages live under the checkpoint folder.

    The calls are written first and re-read, so the summary and the matches share one
    scan of the mutation table instead of two.
    """
    out = out or default_stage(spark, "somatic_integration", root)
    calls = spark.read.parquet(write_stage(somatic_calls(spark, root), f"{out}/somatic_calls"))
    matches = S.match_somatic(preprocess_variants(spark, root), S.somatic_recurrence(calls))
    stored = spark.read.parquet(write_stage(matches, f"{out}/somatic_matches"))
    write_report(S.somatic_summary(calls, stored), f"{out}/somatic_summary")
    return stored


def quarantine_bad_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Panel-gene mutation rows that locus normalisation would drop, with the reason."""
    return S.quarantine_mutations(mutations(spark, root))


def write_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rejected rows to a quarantine table, replacing earlier output."""
    out = out or default_stage(spark, "quarantine", root)
    return spark.read.parquet(write_stage(quarantine_bad_mutations(spark, root), out))


def distinct_mutation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Mutation lines with exact repeats removed."""
    return S.distinct_mutation_rows(mutations(spark, root))


def sample_mutation_burden(spark: SparkSession, root: str) -> DataFrame:
    """Per tumour sample: rows, distinct genes and panel-gene rows."""
    return S.sample_mutation_burden(mutations(spark, root))


def somatic_hotspots_top(spark: SparkSession, root: str) -> DataFrame:
    """Per panel gene, the ten loci seen in the most tumour samples."""
    return S.somatic_hotspots(somatic_recurrence(spark, root), 10)


def panel_gene_comutation(spark: SparkSession, root: str) -> DataFrame:
    """Tumour samples carrying calls in both genes, per unordered panel-gene pair."""
    return S.panel_gene_comutation(somatic_calls(spark, root))


def approx_samples_per_gene(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tumour samples per gene (mergeable HyperLogLog sketch)."""
    return S.approx_samples_per_gene(mutations(spark, root))


def vaf_quantiles_per_gene(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of tumour allele fraction per gene."""
    return S.vaf_quantiles_per_gene(mutations(spark, root))


def maf_file_mutation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and samples per source mutation file, with the file's listed name, size and format."""
    listing = file_listing(load_table(spark, root, "gdc_file_pages"))
    return S.file_mutation_counts(mutations(spark, root), listing)


def panel_gene_evidence(spark: SparkSession, root: str) -> DataFrame:
    """One row per panel gene: clinical counts, tumour counts, matched variants, driver status."""
    from variantlab.plans.annotation import driver_genes

    genes = spark.createDataFrame([(g,) for g in PANEL], "gene string")
    clean = preprocess_variants(spark, root)
    clinical = clean.groupBy(F.col("PrimaryGene").alias("gene")).agg(
        F.count(F.lit(1)).alias("clinical_variants"),
        F.count(F.when(F.col("TargetClass") == "pathogenic", 1)).alias("pathogenic"),
    )
    calls = somatic_calls(spark, root)
    per_sample = calls.groupBy("Hugo_Symbol", "Tumor_Sample_Barcode").agg(F.count(F.lit(1)).alias("_rows"))
    tumour = per_sample.groupBy(F.col("Hugo_Symbol").alias("gene")).agg(
        F.sum("_rows").alias("tumour_rows"), F.count("Tumor_Sample_Barcode").alias("tumour_samples")
    )
    matched = S.match_somatic(clean, S.somatic_recurrence(calls)).groupBy(F.col("PrimaryGene").alias("gene")).agg(
        F.count_distinct("VariationID").alias("matched_variants")
    )
    drivers = driver_genes(spark, root).select(F.col("SYMBOL").alias("gene"), F.lit(1).alias("is_driver"))
    out = genes
    # Every right side has at most one row per gene and at most one row per panel gene
    # survives, so these joins are bounded by the panel size.
    for side in (clinical, tumour, matched, drivers):
        out = out.join(side, "gene", "left")
    return out.select(
        "gene",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("clinical_variants", "pathogenic", "tumour_rows", "tumour_samples", "matched_variants")],
        F.coalesce(F.col("is_driver"), F.lit(0)).cast("int").alias("is_driver"),
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

_START = Q.truncated(Q.number("Start_Position"))

# Panel-gene tumour calls with a normalised locus.
CALLS_CTE = f"""calls AS (
  SELECT * FROM (
    SELECT Hugo_Symbol, replace(Chromosome, 'chr', '') AS Chromosome, {_START} AS Start_Position,
      End_Position, Reference_Allele, Tumor_Seq_Allele2, Variant_Classification, Variant_Type,
      Tumor_Sample_Barcode
    FROM tumour_mutations WHERE list_contains({Q.PANEL_LIST}, Hugo_Symbol)
  ) WHERE Hugo_Symbol IS NOT NULL AND Chromosome IS NOT NULL AND Start_Position IS NOT NULL
    AND Reference_Allele IS NOT NULL AND Tumor_Seq_Allele2 IS NOT NULL
)"""

RECURRENCE_CTE = f"""{CALLS_CTE},
recurrence AS (
  SELECT Hugo_Symbol, Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele2,
    count(DISTINCT Tumor_Sample_Barcode) AS TCGA_SampleCount,
    count(*) AS TCGA_MutationCount,
    array_to_string(list_sort(list_distinct(list(coalesce(Variant_Classification, 'nan')))), ';')
      AS TCGA_VariantClassifications,
    array_to_string(list_sort(list_distinct(list(coalesce(Variant_Type, 'nan')))), ';') AS TCGA_VariantTypes
  FROM calls GROUP BY ALL
)"""

SOMATIC_CALLS_SQL = f"WITH {CALLS_CTE} SELECT * FROM calls"
SOMATIC_RECURRENCE_SQL = f"WITH {RECURRENCE_CTE} SELECT * FROM recurrence"

_CLEAN_COLS = ", ".join(
    "l.Chromosome" if c == "Chromosome" else f"l.{c}" for c in CLEAN_COLUMNS
)
INTEGRATION_CTE = f"""{CLEAN_CTE},
{RECURRENCE_CTE},
loci AS (
  SELECT * REPLACE (replace(Chromosome, 'chr', '') AS Chromosome) FROM clean
),
matches AS (
  SELECT {_CLEAN_COLS}, r.Hugo_Symbol, r.Start_Position, r.Reference_Allele, r.Tumor_Seq_Allele2,
    r.TCGA_SampleCount, r.TCGA_MutationCount, r.TCGA_VariantClassifications, r.TCGA_VariantTypes
  FROM loci l JOIN recurrence r
    ON l.PrimaryGene = r.Hugo_Symbol AND l.Chromosome = r.Chromosome AND l.Start = r.Start_Position
   AND l.ReferenceAllele = r.Reference_Allele AND l.AlternateAllele = r.Tumor_Seq_Allele2
)"""

SOMATIC_INTEGRATION_SQL = f"WITH {INTEGRATION_CTE} SELECT * FROM matches"

RANK_SOMATIC_MATCHES_SQL = f"""WITH {INTEGRATION_CTE}
SELECT row_number() OVER (ORDER BY TCGA_SampleCount DESC, NumberSubmitters DESC NULLS LAST, VariationID)
    AS rank, VariationID, PrimaryGene, TCGA_SampleCount, TCGA_MutationCount, NumberSubmitters
FROM matches"""

SOMATIC_SUMMARY_SQL = f"""WITH {INTEGRATION_CTE}
SELECT '{TUMOUR_PROJECT}' AS tcga_project, list_sort({Q.PANEL_LIST}) AS selected_cancer_genes,
  (SELECT count(*) FROM calls) AS tcga_filtered_mutation_rows,
  (SELECT count(DISTINCT Tumor_Sample_Barcode) FROM calls) AS tcga_unique_samples,
  (SELECT count(*) FROM matches) AS clinvar_tcga_exact_matches,
  (SELECT count(DISTINCT VariationID) FROM matches) AS matched_unique_variants,
  (SELECT coalesce(list_sort(list(DISTINCT PrimaryGene)), []) FROM matches) AS matched_genes"""

QUARANTINE_BAD_MUTATIONS_SQL = f"""SELECT * FROM (
  SELECT Hugo_Symbol, Chromosome, Start_Position, Reference_Allele, Tumor_Seq_Allele2, Tumor_Sample_Barcode,
    CASE WHEN Chromosome IS NULL THEN 'missing_chromosome'
         WHEN {_START} IS NULL THEN 'bad_start'
         WHEN Reference_Allele IS NULL OR Tumor_Seq_Allele2 IS NULL THEN 'missing_allele' END AS reason
  FROM tumour_mutations WHERE list_contains({Q.PANEL_LIST}, Hugo_Symbol)
) WHERE reason IS NOT NULL"""

DISTINCT_MUTATION_ROWS_SQL = "SELECT DISTINCT * FROM tumour_mutations"

SAMPLE_MUTATION_BURDEN_SQL = f"""SELECT Tumor_Sample_Barcode, count(*) AS mutation_rows,
  count(DISTINCT Hugo_Symbol) AS distinct_genes,
  count(*) FILTER (WHERE list_contains({Q.PANEL_LIST}, Hugo_Symbol)) AS panel_rows
FROM tumour_mutations WHERE Tumor_Sample_Barcode IS NOT NULL GROUP BY Tumor_Sample_Barcode"""

SOMATIC_HOTSPOTS_TOP_SQL = f"""WITH {RECURRENCE_CTE}
SELECT * FROM (
  SELECT row_number() OVER (PARTITION BY Hugo_Symbol ORDER BY TCGA_SampleCount DESC, TCGA_MutationCount DESC,
    Start_Position, Chromosome, Reference_Allele, Tumor_Seq_Allele2) AS rank, *
  FROM recurrence) WHERE rank <= 10"""

PANEL_GENE_COMUTATION_SQL = f"""WITH {CALLS_CTE},
genes AS (SELECT DISTINCT Tumor_Sample_Barcode AS s, Hugo_Symbol AS g FROM calls WHERE Tumor_Sample_Barcode IS NOT NULL)
SELECT a.g AS gene_a, b.g AS gene_b, count(*) AS samples
FROM genes a JOIN genes b ON a.s = b.s AND a.g < b.g GROUP BY ALL"""

PANEL_GENE_EVIDENCE_SQL = f"""WITH {INTEGRATION_CTE},
cleaned_drivers AS (
  SELECT {Q.normalize_symbol('SYMBOL')} AS SYMBOL FROM intogen_drivers
  WHERE coalesce(lower({Q.strip('IS_DRIVER')}) = 'true', false)
)
SELECT g.gene,
  (SELECT count(*) FROM clean WHERE PrimaryGene = g.gene) AS clinical_variants,
  (SELECT count(*) FROM clean WHERE PrimaryGene = g.gene AND TargetClass = 'pathogenic') AS pathogenic,
  (SELECT count(*) FROM calls WHERE Hugo_Symbol = g.gene) AS tumour_rows,
  (SELECT count(DISTINCT Tumor_Sample_Barcode) FROM calls WHERE Hugo_Symbol = g.gene) AS tumour_samples,
  (SELECT count(DISTINCT VariationID) FROM matches WHERE PrimaryGene = g.gene) AS matched_variants,
  CASE WHEN EXISTS (SELECT 1 FROM cleaned_drivers WHERE SYMBOL = g.gene AND SYMBOL <> '') THEN 1 ELSE 0 END AS is_driver
FROM (SELECT unnest({Q.PANEL_LIST}) AS gene) g"""

MAF_FILE_MUTATION_COUNTS_SQL = f"""WITH {GDC_HITS_CTE},
listing AS (
  SELECT file_id, file_name, file_size, data_format FROM (
    SELECT json_extract_string(hit, '$.file_id') AS file_id, json_extract_string(hit, '$.file_name') AS file_name,
      try_cast(json_extract(hit, '$.file_size') AS BIGINT) AS file_size,
      json_extract_string(hit, '$.data_format') AS data_format,
      row_number() OVER (PARTITION BY json_extract_string(hit, '$.file_id') ORDER BY page, pos) AS _rn
    FROM hits) WHERE _rn = 1
),
per_file AS (
  SELECT file_id, count(*) AS mutation_rows, count(DISTINCT Tumor_Sample_Barcode) AS samples
  FROM tumour_mutations GROUP BY file_id
)
SELECT p.file_id, p.mutation_rows, p.samples, l.file_name, l.file_size, l.data_format
FROM per_file p LEFT JOIN listing l ON p.file_id IS NOT DISTINCT FROM l.file_id"""
