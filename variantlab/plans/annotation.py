"""Annotation jobs: gene tables, per-variant enrichment, guards and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from variantlab.functions.columns import normalize_symbol
from variantlab.functions.vocab import PREFERRED_WORKFLOW, TUMOUR_PROJECT
from variantlab.operators import annotate as A
from variantlab.operators.ordering import one_row
from variantlab.plans import sql_parts as Q
from variantlab.plans.clinical import CLEAN_CTE, preprocess_variants
from variantlab.plans.sql_parts import GDC_HITS_CTE
from variantlab.session import checkpoint_dir, default_stage
from variantlab.sources import responses as R
from variantlab.sources.files import stored_report, write_stage
from variantlab.sources.tables import load_table

# --- gene tables ----------------------------------------------------------------------------


def clean_hgnc(spark: SparkSession, root: str) -> DataFrame:
    """One approved nomenclature record per normalised symbol, with flags."""
    return A.clean_hgnc(load_table(spark, root, "hgnc_genes"))


def clean_intogen(spark: SparkSession, root: str) -> DataFrame:
    """Normalised driver cohort records of confirmed drivers."""
    return A.clean_intogen(load_table(spark, root, "intogen_drivers"))


def driver_genes(spark: SparkSession, root: str) -> DataFrame:
    """Driver records aggregated to one row per gene."""
    return A.driver_genes(clean_intogen(spark, root))


def driver_features(spark: SparkSession, root: str) -> DataFrame:
    """Evidence score, log counts and smoothed ratios per driver gene."""
    return A.driver_features(driver_genes(spark, root))


def location_features(spark: SparkSession, root: str) -> DataFrame:
    """Location flags per approved gene."""
    return A.location_features(clean_hgnc(spark, root))


def ensembl_records(spark: SparkSession, root: str) -> DataFrame:
    """Gene coordinates from stored lookups, one row per requested symbol."""
    return R.ensembl_records(load_table(spark, root, "ensembl_responses"))


def civic_records(spark: SparkSession, root: str) -> DataFrame:
    """Gene descriptions from stored answers; empty or failed answers skipped."""
    return R.civic_records(load_table(spark, root, "civic_responses"))


def ensembl_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stripped gene-symbol texts mapped to their first gene's coordinates."""
    return A.ensembl_lookup(preprocess_variants(spark, root), ensembl_records(spark, root))


def gdc_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Open masked somatic MAF files of the breast cancer project; none is an error."""
    manifest = R.file_manifest(load_table(spark, root, "gdc_file_pages"))
    R.require_rows(manifest, "the file search returned no qualifying mutation file")
    return manifest.select(*R.MANIFEST_COLUMNS)


def preferred_maf_file(spark: SparkSession, root: str) -> DataFrame:
    """The one mutation file to fetch: largest ensemble-masked file, else largest overall."""
    manifest = R.file_manifest(load_table(spark, root, "gdc_file_pages"))
    R.require_rows(manifest, "the file search returned no qualifying mutation file")
    return R.preferred_file(manifest)


def write_file_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the manifest as JSON; returns the stored manifest."""
    out = out or default_stage(spark, "file_manifest", root)
    return stored_report(gdc_file_manifest(spark, root), out)


# --- per-variant enrichment -------------------------------------------------------------------


def enrich_hgnc(spark: SparkSession, root: str) -> DataFrame:
    return A.enrich_hgnc(preprocess_variants(spark, root), A.of_panel(clean_hgnc(spark, root), "symbol"))


def enrich_intogen(spark: SparkSession, root: str) -> DataFrame:
    return A.enrich_intogen(preprocess_variants(spark, root), A.of_panel(driver_genes(spark, root), "SYMBOL"))


def enrich_ensembl(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates through the unstripped GeneSymbol, next to the nomenclature gene id."""
    clean = preprocess_variants(spark, root)
    hgnc = A.of_panel(clean_hgnc(spark, root), "symbol").select(F.col("symbol").alias("_s"), "ensembl_gene_id")
    left = clean.select("VariationID", "GeneSymbol", normalize_symbol(F.col("PrimaryGene")).alias("_g"))
    with_hgnc = left.join(hgnc, left["_g"] == hgnc["_s"], "left").drop("_g", "_s")
    return A.ensembl_annotation(with_hgnc, ensembl_records(spark, root)).select(
        "VariationID", "GeneSymbol", "hgnc_ensembl_gene_id", "ensembl_primary_gene", *A.ENSEMBL_COLUMNS
    )


def enrich_civic(spark: SparkSession, root: str) -> DataFrame:
    return A.enrich_civic(preprocess_variants(spark, root), civic_records(spark, root))


def duplicate_annotation_keys(spark: SparkSession, root: str) -> DataFrame:
    """Join keys that repeat in the cleaned gene tables; any row means the joins must fail."""
    return A.duplicate_annotation_keys(clean_hgnc(spark, root), driver_genes(spark, root),
                                       ensembl_lookup(spark, root))


def annotate_variants(spark: SparkSession, root: str) -> DataFrame:
    """Clean variants with nomenclature, driver, coordinate and description annotations.

    The clean variants are stored once (reliable checkpoint) because both the
    many-to-one guard, which runs first as its own action, and the joins read them; then
    four joins against small, deduplicated gene tables build one wide row per variant
    (per description record).
    """
    checkpoint_dir(spark)
    clean = preprocess_variants(spark, root).checkpoint(eager=True)
    hgnc = clean_hgnc(spark, root)
    drivers = driver_genes(spark, root)
    records = ensembl_records(spark, root)
    A.assert_unique_keys(A.duplicate_annotation_keys(hgnc, drivers, records.withColumnRenamed("symbol", "GeneSymbol")))
    enriched = A.hgnc_annotation(clean, A.of_panel(hgnc, "symbol"))
    enriched = A.intogen_annotation(enriched, A.of_panel(drivers, "SYMBOL"))
    enriched = A.ensembl_annotation(enriched, records)
    return A.civic_annotation(enriched, civic_records(spark, root))


def write_annotated_variants(spark: SparkSession, root: str, out: str) -> DataFrame:
    return spark.read.parquet(write_stage(annotate_variants(spark, root), out))


# --- reports ------------------------------------------------------------------------------------


def hgnc_coverage(spark: SparkSession, root: str) -> DataFrame:
    genes = clean_hgnc(spark, root).agg(F.count(F.lit(1)).alias("approved_genes"))
    rows = enrich_hgnc(spark, root).agg(
        F.count(F.lit(1)).alias("variant_rows"),
        F.count(F.when(F.col("HasHGNCAnnotation") == 1, 1)).alias("annotated_rows"),
    )
    return one_row(genes, rows).select(
        F.col("approved_genes").cast("long"), F.col("variant_rows").cast("long"),
        F.col("annotated_rows").cast("long"),
        A.rate(F.col("annotated_rows"), F.col("variant_rows")).alias("annotation_rate"),
    )


def intogen_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = load_table(spark, root, "intogen_drivers").agg(F.count(F.lit(1)).alias("raw_rows"))
    cleaned = clean_intogen(spark, root)
    drivers = cleaned.agg(F.count(F.lit(1)).alias("driver_rows"))
    genes = A.driver_genes(cleaned).agg(F.count(F.lit(1)).alias("driver_gene_rows"))
    variants = A.enrich_intogen(preprocess_variants(spark, root), A.of_panel(A.driver_genes(cleaned), "SYMBOL")).agg(
        F.count(F.lit(1)).alias("variant_rows"),
        F.count(F.when(F.col("IsIntOGenDriver") == 1, 1)).alias("driver_variant_rows"),
        F.count_distinct(F.when(F.col("IsIntOGenDriver") == 1, F.col("PrimaryGene"))).alias("matched_genes"),
    )
    return one_row(raw, drivers, genes, variants).select(
        *[F.col(c).cast("long") for c in ("raw_rows", "driver_rows", "driver_gene_rows", "variant_rows",
                                          "driver_variant_rows")],
        A.rate(F.col("driver_variant_rows"), F.col("variant_rows")).alias("driver_variant_fraction"),
        F.col("matched_genes").cast("long"),
    )


def ensembl_coverage(spark: SparkSession, root: str) -> DataFrame:
    stats = enrich_ensembl(spark, root).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count("ensembl_gene_id").alias("matched_rows")
    )
    return stats.select(
        F.col("total_rows").cast("long"), F.col("matched_rows").cast("long"),
        (F.col("total_rows") - F.col("matched_rows")).cast("long").alias("unmatched_rows"),
        A.rate(F.col("matched_rows"), F.col("total_rows"), 100.0).alias("match_rate_percent"),
    )


def civic_coverage(spark: SparkSession, root: str) -> DataFrame:
    clean = preprocess_variants(spark, root)
    records = civic_records(spark, root)
    requested = clean.agg(F.count_distinct("PrimaryGene").alias("genes_requested"))
    answered = A.civic_for_genes(clean, records).agg(F.count(F.lit(1)).alias("genes_answered"))
    rows = A.enrich_civic(clean, records).agg(
        F.count(F.lit(1)).alias("rows_after_join"), F.count("civic_id").alias("rows_with_civic")
    )
    return one_row(requested, answered, rows).select(
        *[F.col(c).cast("long") for c in ("genes_requested", "genes_answered", "rows_after_join", "rows_with_civic")]
    )


def gene_driver_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per primary gene with its driver status and breadth, drivers first.

    Primary genes come from the gene panel, so the ranked table holds at most one row per
    panel gene and the final window is small by construction.
    """
    cols = ["PrimaryGene", "IsIntOGenDriver", "IntOGenRoles", "IntOGenCancerTypeCount", "IntOGenCohortCount",
            "IntOGenTotalMutations", "IntOGenMinQValue"]
    per_gene = enrich_intogen(spark, root).groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("variant_rows"))
    order = Window.orderBy(F.col("IsIntOGenDriver").desc(), F.col("IntOGenCancerTypeCount").desc(),
                           F.col("PrimaryGene").asc())
    return per_gene.select(F.row_number().over(order).cast("int").alias("rank"), *cols, "variant_rows")


def driver_role_counts(spark: SparkSession, root: str) -> DataFrame:
    """Driver genes per combined role text, the 15 most frequent."""
    from variantlab.operators.profile import ranked_counts

    return ranked_counts(driver_genes(spark, root), "IntOGenRoles", top=15, dropna=True)


def locus_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approved genes per locus group (top 10) and locus type (top 15), nulls as a bucket."""
    from variantlab.operators.profile import ranked_counts

    genes = clean_hgnc(spark, root)
    parts = []
    for column, top in (("locus_group", 10), ("locus_type", 15)):
        counts = ranked_counts(genes, column, top=top, dropna=False)
        parts.append(counts.select(F.lit(column).alias("dimension"), "rank", "value", "count"))
    return parts[0].unionByName(parts[1])


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

# One approved nomenclature record per normalised symbol, with flags.
HGNC_CTE = f"""hgnc AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT * REPLACE ({Q.normalize_symbol('symbol')} AS symbol),
      {Q.flag("contains(lower(locus_group), 'protein-coding')")} AS IsProteinCoding,
      {Q.flag('gene_group IS NOT NULL')} AS HasGeneGroup,
      {Q.flag('alias_symbol IS NOT NULL')} AS HasAliasSymbol,
      {Q.flag('prev_symbol IS NOT NULL')} AS HasPreviousSymbol,
      row_number() OVER (PARTITION BY {Q.normalize_symbol('symbol')} ORDER BY row_order) AS _rn
    FROM hgnc_genes
    WHERE {Q.normalize_symbol('symbol')} <> '' AND status = 'Approved'
  ) WHERE _rn = 1
)"""

# Normalised cohort records of confirmed drivers.
DRIVERS_CTE = f"""drivers AS (
  SELECT {Q.normalize_symbol('SYMBOL')} AS SYMBOL, TRANSCRIPT, COHORT,
    {Q.normalize_symbol('CANCER_TYPE')} AS CANCER_TYPE,
    {Q.strip("coalesce(METHODS, '')")} AS METHODS,
    {Q.strip("coalesce(ROLE, 'Unknown')")} AS ROLE,
    coalesce(lower({Q.strip('IS_DRIVER')}) = 'true', false) AS IS_DRIVER,
    {Q.number('MUTATIONS')} AS MUTATIONS, {Q.number('SAMPLES')} AS SAMPLES,
    {Q.number('PCT_SAMPLES_COHORT')} AS PCT_SAMPLES_COHORT,
    {Q.number('QVALUE_COMBINATION')} AS QVALUE_COMBINATION, {Q.number('TOTAL_SAMPLES')} AS TOTAL_SAMPLES
  FROM intogen_drivers
  WHERE {Q.normalize_symbol('SYMBOL')} <> '' AND coalesce(lower({Q.strip('IS_DRIVER')}) = 'true', false)
)"""


def _pipe_sql(c: str) -> str:
    v = Q.strip(c)
    return f"coalesce(array_to_string(list_sort(list(DISTINCT {v}) FILTER (WHERE {v} <> '')), '|'), '')"


DRIVER_GENES_CTE = f"""{DRIVERS_CTE},
driver_genes AS (
  SELECT *, 1 AS IsIntOGenDriver,
    {Q.flag("list_contains(string_split(IntOGenRoles, '|'), 'LoF')")} AS IntOGenHasLoFRole,
    {Q.flag("list_contains(string_split(IntOGenRoles, '|'), 'Act')")} AS IntOGenHasActivatingRole,
    {Q.flag("list_contains(string_split(IntOGenRoles, '|'), 'ambiguous')")} AS IntOGenHasAmbiguousRole
  FROM (
    SELECT SYMBOL,
      {_pipe_sql('CANCER_TYPE')} AS IntOGenCancerTypes, {_pipe_sql('COHORT')} AS IntOGenCohorts,
      {_pipe_sql('METHODS')} AS IntOGenMethods, {_pipe_sql('ROLE')} AS IntOGenRoles,
      {_pipe_sql('TRANSCRIPT')} AS IntOGenTranscripts,
      count(*) AS IntOGenDriverRecords, count(DISTINCT CANCER_TYPE) AS IntOGenCancerTypeCount,
      count(DISTINCT COHORT) AS IntOGenCohortCount,
      coalesce(sum(MUTATIONS), 0.0) AS IntOGenTotalMutations,
      coalesce(sum(SAMPLES), 0.0) AS IntOGenTotalMutatedSamples,
      max(PCT_SAMPLES_COHORT) AS IntOGenMaxSampleFraction, min(QVALUE_COMBINATION) AS IntOGenMinQValue,
      max(TOTAL_SAMPLES) AS IntOGenMaxCohortSize
    FROM drivers GROUP BY SYMBOL)
)"""

ENSEMBL_RECORDS_CTE = """ensembl_records AS (
  SELECT symbol,
    CASE WHEN status = 200 THEN json_extract_string(try_cast(body AS JSON), '$.id') END AS ensembl_gene_id,
    CASE WHEN status = 200 THEN json_extract_string(try_cast(body AS JSON), '$.seq_region_name') END
      AS ensembl_chromosome,
    CASE WHEN status = 200 THEN try_cast(json_extract(try_cast(body AS JSON), '$.start') AS BIGINT) END
      AS ensembl_start,
    CASE WHEN status = 200 THEN try_cast(json_extract(try_cast(body AS JSON), '$.end') AS BIGINT) END
      AS ensembl_end,
    CASE WHEN status = 200 THEN try_cast(json_extract(try_cast(body AS JSON), '$.strand') AS INTEGER) END
      AS ensembl_strand,
    CASE WHEN status = 200 THEN json_extract_string(try_cast(body AS JSON), '$.biotype') END AS ensembl_biotype,
    CASE WHEN status = 200 THEN json_extract_string(try_cast(body AS JSON), '$.assembly_name') END
      AS ensembl_assembly
  FROM ensembl_responses
)"""

CIVIC_RECORDS_CTE = """civic_records AS (
  SELECT symbol,
    try_cast(json_extract(j, '$.data.genes.nodes[0].id') AS BIGINT) AS civic_id,
    json_extract_string(j, '$.data.genes.nodes[0].name') AS civic_gene,
    try_cast(json_extract(j, '$.data.genes.nodes[0].entrezId') AS BIGINT) AS civic_entrez_id,
    json_extract_string(j, '$.data.genes.nodes[0].description') AS civic_description
  FROM (SELECT symbol, try_cast(body AS JSON) AS j FROM civic_responses)
  WHERE coalesce(json_array_length(j, '$.errors'), 0) = 0
    AND coalesce(json_array_length(j, '$.data.genes.nodes'), 0) > 0
)"""


def _first_listed(x: str) -> str:
    toks = f"list_filter(list_transform(string_split({x}, ';'), lambda t: {Q.strip('t')}), lambda t: t <> '')"
    return f"coalesce({toks}[1], '')"


LOOKUP_CTE = f"""{ENSEMBL_RECORDS_CTE},
lookup AS (
  SELECT s.GeneSymbol, s.ensembl_primary_gene, r.* EXCLUDE (symbol)
  FROM (
    SELECT GeneSymbol, {_first_listed('GeneSymbol')} AS ensembl_primary_gene
    FROM (SELECT DISTINCT {Q.strip('GeneSymbol')} AS GeneSymbol FROM clean)
    WHERE GeneSymbol IS NOT NULL AND GeneSymbol <> ''
  ) s LEFT JOIN ensembl_records r ON s.ensembl_primary_gene = r.symbol
)"""

CLEAN_HGNC_SQL = f"WITH {HGNC_CTE} SELECT * FROM hgnc"
CLEAN_INTOGEN_SQL = f"WITH {DRIVERS_CTE} SELECT * FROM drivers"
DRIVER_GENES_SQL = f"WITH {DRIVER_GENES_CTE} SELECT * FROM driver_genes"
ENSEMBL_RECORDS_SQL = f"WITH {ENSEMBL_RECORDS_CTE} SELECT * FROM ensembl_records"
CIVIC_RECORDS_SQL = f"WITH {CIVIC_RECORDS_CTE} SELECT * FROM civic_records"
ENSEMBL_LOOKUP_SQL = f"WITH {CLEAN_CTE}, {LOOKUP_CTE} SELECT * FROM lookup"

LOCATION_FEATURES_SQL = f"""WITH {HGNC_CTE}
SELECT symbol,
  {Q.flag(f"{Q.strip('location')} <> ''")} AS HasChromosomeLocation,
  {Q.flag(f"regexp_matches({Q.strip('location')}, '^[0-9]')")} AS IsAutosomalGene,
  {Q.flag(f"starts_with(upper({Q.strip('location')}), 'X')")} AS IsXChromosomeGene,
  {Q.flag(f"starts_with(upper({Q.strip('location')}), 'Y')")} AS IsYChromosomeGene
FROM hgnc"""

DRIVER_FEATURES_QUERY = """SELECT SYMBOL,
  0.0 - log10(least(greatest(coalesce(IntOGenMinQValue, 1.0), 1e-300), 1.0)) AS IntOGenEvidenceScore,
  ln(1 + IntOGenDriverRecords) AS LogIntOGenDriverRecords,
  ln(1 + IntOGenCancerTypeCount) AS LogIntOGenCancerTypeCount,
  ln(1 + IntOGenCohortCount) AS LogIntOGenCohortCount,
  CASE WHEN IntOGenTotalMutations > -1 THEN ln(1 + IntOGenTotalMutations) ELSE 0.0 END AS LogIntOGenTotalMutations,
  CASE WHEN IntOGenTotalMutatedSamples > -1 THEN ln(1 + IntOGenTotalMutatedSamples) ELSE 0.0 END
    AS LogIntOGenMutatedSamples,
  IntOGenTotalMutations / (IntOGenTotalMutatedSamples + 1) AS IntOGenMutationBurdenRatio,
  IntOGenCancerTypeCount / (IntOGenCohortCount + 1) AS IntOGenCancerBreadth
FROM driver_genes"""
DRIVER_FEATURES_SQL = f"WITH {DRIVER_GENES_CTE}\n{DRIVER_FEATURES_QUERY}"

ENRICH_HGNC_SQL = f"""WITH {CLEAN_CTE}, {HGNC_CTE}
SELECT c.VariationID, {Q.normalize_symbol('c.PrimaryGene')} AS PrimaryGene, h.hgnc_id, h.name AS hgnc_name,
  h.locus_group, h.location, h.entrez_id, h.IsProteinCoding, h.HasGeneGroup, h.HasAliasSymbol,
  h.HasPreviousSymbol, {Q.flag('h.hgnc_id IS NOT NULL')} AS HasHGNCAnnotation
FROM clean c LEFT JOIN hgnc h ON {Q.normalize_symbol('c.PrimaryGene')} = h.symbol"""

_COUNTS = ["IsIntOGenDriver", "IntOGenDriverRecords", "IntOGenCancerTypeCount", "IntOGenCohortCount",
           "IntOGenTotalMutations", "IntOGenTotalMutatedSamples", "IntOGenMaxCohortSize",
           "IntOGenHasLoFRole", "IntOGenHasActivatingRole", "IntOGenHasAmbiguousRole"]
_TEXTS = ["IntOGenCancerTypes", "IntOGenCohorts", "IntOGenMethods", "IntOGenRoles", "IntOGenTranscripts"]
ENRICH_INTOGEN_CTE = f"""{CLEAN_CTE}, {DRIVER_GENES_CTE},
enriched_intogen AS (
  SELECT c.VariationID, {Q.normalize_symbol('c.PrimaryGene')} AS PrimaryGene,
    {", ".join(f"coalesce(CAST(trunc(d.{x}) AS BIGINT), 0) AS {x}" for x in _COUNTS)},
    {", ".join(f"coalesce(d.{x}, 'Not annotated') AS {x}" for x in _TEXTS)},
    d.IntOGenMinQValue, d.IntOGenMaxSampleFraction
  FROM clean c LEFT JOIN driver_genes d ON {Q.normalize_symbol('c.PrimaryGene')} = d.SYMBOL
)"""
ENRICH_INTOGEN_SQL = f"WITH {ENRICH_INTOGEN_CTE} SELECT * FROM enriched_intogen"

ENRICH_ENSEMBL_CTE = f"""{CLEAN_CTE}, {HGNC_CTE}, {LOOKUP_CTE},
enriched_ensembl AS (
  SELECT c.VariationID, c.GeneSymbol, h.ensembl_gene_id AS hgnc_ensembl_gene_id, l.ensembl_primary_gene,
    l.ensembl_gene_id, l.ensembl_chromosome, l.ensembl_start, l.ensembl_end, l.ensembl_strand,
    l.ensembl_biotype, l.ensembl_assembly
  FROM clean c
  LEFT JOIN hgnc h ON {Q.normalize_symbol('c.PrimaryGene')} = h.symbol
  LEFT JOIN lookup l ON c.GeneSymbol = l.GeneSymbol
)"""
ENRICH_ENSEMBL_SQL = f"WITH {ENRICH_ENSEMBL_CTE} SELECT * FROM enriched_ensembl"

ENRICH_CIVIC_CTE = f"""{CLEAN_CTE}, {CIVIC_RECORDS_CTE},
asked AS (
  SELECT * FROM civic_records WHERE symbol IN (SELECT PrimaryGene FROM clean WHERE PrimaryGene IS NOT NULL)
),
enriched_civic AS (
  SELECT c.VariationID, c.PrimaryGene, a.civic_id, a.civic_gene, a.civic_entrez_id, a.civic_description
  FROM clean c LEFT JOIN asked a ON c.PrimaryGene = a.civic_gene
)"""
ENRICH_CIVIC_SQL = f"WITH {ENRICH_CIVIC_CTE} SELECT * FROM enriched_civic"

# Driver-gene columns in the order the enriched table carries them.
_DRIVER_GENE_COLUMNS = [
    "IntOGenCancerTypes", "IntOGenCohorts", "IntOGenMethods", "IntOGenRoles", "IntOGenTranscripts",
    "IntOGenDriverRecords", "IntOGenCancerTypeCount", "IntOGenCohortCount", "IntOGenTotalMutations",
    "IntOGenTotalMutatedSamples", "IntOGenMaxSampleFraction", "IntOGenMinQValue", "IntOGenMaxCohortSize",
    "IsIntOGenDriver", "IntOGenHasLoFRole", "IntOGenHasActivatingRole", "IntOGenHasAmbiguousRole",
]


def _filled_driver_column(x: str) -> str:
    if x in _COUNTS:
        return f"coalesce(CAST(trunc(d.{x}) AS BIGINT), 0) AS {x}"
    if x in _TEXTS:
        return f"coalesce(d.{x}, 'Not annotated') AS {x}"
    return f"d.{x}"


# All four annotations on the clean variants: the normalised PrimaryGene keys the
# nomenclature, driver and description joins; the unstripped GeneSymbol keys the lookup.
ANNOTATE_VARIANTS_SQL = f"""WITH {CLEAN_CTE}, {HGNC_CTE}, {DRIVER_GENES_CTE}, {LOOKUP_CTE}, {CIVIC_RECORDS_CTE},
base AS (SELECT * REPLACE ({Q.normalize_symbol('PrimaryGene')} AS PrimaryGene) FROM clean),
asked AS (
  SELECT * FROM civic_records WHERE symbol IN (SELECT PrimaryGene FROM base WHERE PrimaryGene IS NOT NULL)
)
SELECT b.*,
  h.hgnc_id, h.name AS hgnc_name, h.locus_group, h.locus_type, h.location, h.alias_symbol, h.prev_symbol,
  h.gene_group, h.entrez_id, h.ensembl_gene_id AS hgnc_ensembl_gene_id, h.IsProteinCoding, h.HasGeneGroup,
  h.HasAliasSymbol, h.HasPreviousSymbol, {Q.flag('h.hgnc_id IS NOT NULL')} AS HasHGNCAnnotation,
  {", ".join(_filled_driver_column(x) for x in _DRIVER_GENE_COLUMNS)},
  l.ensembl_primary_gene, l.ensembl_gene_id, l.ensembl_chromosome, l.ensembl_start, l.ensembl_end,
  l.ensembl_strand, l.ensembl_biotype, l.ensembl_assembly,
  a.civic_id, a.civic_gene, a.civic_entrez_id, a.civic_description
FROM base b
LEFT JOIN hgnc h ON b.PrimaryGene = h.symbol
LEFT JOIN driver_genes d ON b.PrimaryGene = d.SYMBOL
LEFT JOIN lookup l ON b.GeneSymbol = l.GeneSymbol
LEFT JOIN asked a ON b.PrimaryGene = a.civic_gene"""

DUPLICATE_ANNOTATION_KEYS_SQL = f"""WITH {CLEAN_CTE}, {HGNC_CTE}, {DRIVER_GENES_CTE}, {LOOKUP_CTE}
SELECT 'hgnc' AS side, symbol AS key_value, count(*) AS rows FROM hgnc GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'intogen', SYMBOL, count(*) FROM driver_genes GROUP BY SYMBOL HAVING count(*) > 1
UNION ALL
SELECT 'ensembl', GeneSymbol, count(*) FROM lookup GROUP BY GeneSymbol HAVING count(*) > 1"""

HGNC_COVERAGE_SQL = f"""WITH {CLEAN_CTE}, {HGNC_CTE}
SELECT (SELECT count(*) FROM hgnc) AS approved_genes, count(*) AS variant_rows,
  count(h.hgnc_id) AS annotated_rows,
  CASE WHEN count(*) > 0 THEN count(h.hgnc_id) * 1.0 / count(*) ELSE 0.0 END AS annotation_rate
FROM clean c LEFT JOIN hgnc h ON {Q.normalize_symbol('c.PrimaryGene')} = h.symbol"""

INTOGEN_COVERAGE_SQL = f"""WITH {ENRICH_INTOGEN_CTE}
SELECT (SELECT count(*) FROM intogen_drivers) AS raw_rows, (SELECT count(*) FROM drivers) AS driver_rows,
  (SELECT count(*) FROM driver_genes) AS driver_gene_rows, count(*) AS variant_rows,
  count(*) FILTER (WHERE IsIntOGenDriver = 1) AS driver_variant_rows,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE IsIntOGenDriver = 1) * 1.0 / count(*) ELSE 0.0 END
    AS driver_variant_fraction,
  count(DISTINCT PrimaryGene) FILTER (WHERE IsIntOGenDriver = 1) AS matched_genes
FROM enriched_intogen"""

ENSEMBL_COVERAGE_SQL = f"""WITH {ENRICH_ENSEMBL_CTE}
SELECT count(*) AS total_rows, count(ensembl_gene_id) AS matched_rows,
  count(*) - count(ensembl_gene_id) AS unmatched_rows,
  CASE WHEN count(*) > 0 THEN 100.0 * count(ensembl_gene_id) / count(*) ELSE 0.0 END AS match_rate_percent
FROM enriched_ensembl"""

CIVIC_COVERAGE_SQL = f"""WITH {ENRICH_CIVIC_CTE}
SELECT (SELECT count(DISTINCT PrimaryGene) FROM clean) AS genes_requested,
  (SELECT count(*) FROM asked) AS genes_answered,
  count(*) AS rows_after_join, count(civic_id) AS rows_with_civic
FROM enriched_civic"""

GENE_DRIVER_SUMMARY_SQL = f"""WITH {ENRICH_INTOGEN_CTE}
SELECT row_number() OVER (ORDER BY IsIntOGenDriver DESC, IntOGenCancerTypeCount DESC, PrimaryGene) AS rank, *
FROM (
  SELECT PrimaryGene, IsIntOGenDriver, IntOGenRoles, IntOGenCancerTypeCount, IntOGenCohortCount,
    IntOGenTotalMutations, IntOGenMinQValue, count(*) AS variant_rows
  FROM enriched_intogen GROUP BY ALL)"""

DRIVER_ROLE_COUNTS_SQL = f"""WITH {DRIVER_GENES_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, IntOGenRoles) AS rank, IntOGenRoles AS value,
    count(*) AS count
  FROM driver_genes GROUP BY IntOGenRoles) WHERE rank <= 15"""

LOCUS_GROUP_COUNTS_SQL = f"""WITH {HGNC_CTE}
SELECT * FROM (
  SELECT 'locus_group' AS dimension,
    row_number() OVER (ORDER BY count(*) DESC, locus_group NULLS LAST) AS rank, locus_group AS value,
    count(*) AS count
  FROM hgnc GROUP BY locus_group) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'locus_type' AS dimension, row_number() OVER (ORDER BY count(*) DESC, locus_type NULLS LAST) AS rank,
    locus_type AS value, count(*) AS count
  FROM hgnc GROUP BY locus_type) WHERE rank <= 15"""

GDC_FILE_MANIFEST_SQL = f"""WITH {GDC_HITS_CTE}
SELECT json_extract_string(hit, '$.file_id') AS file_id, json_extract_string(hit, '$.file_name') AS file_name,
  try_cast(json_extract(hit, '$.file_size') AS BIGINT) AS file_size, json_extract_string(hit, '$.md5sum') AS md5sum,
  coalesce(json_extract_string(hit, '$.analysis.workflow_type'), 'Unknown') AS workflow_type
FROM hits
WHERE json_extract_string(hit, '$.access') = 'open'
  AND json_extract_string(hit, '$.data_category') = 'Simple Nucleotide Variation'
  AND json_extract_string(hit, '$.data_type') = 'Masked Somatic Mutation'
  AND json_extract_string(hit, '$.data_format') = 'MAF'
  AND list_contains(json_extract_string(hit, '$.cases[*].project.project_id'), '{TUMOUR_PROJECT}')"""

PREFERRED_MAF_FILE_SQL = f"""WITH {GDC_HITS_CTE},
manifest AS (
  SELECT page, pos, json_extract_string(hit, '$.file_id') AS file_id,
    json_extract_string(hit, '$.file_name') AS file_name,
    try_cast(json_extract(hit, '$.file_size') AS BIGINT) AS file_size, json_extract_string(hit, '$.md5sum') AS md5sum,
    coalesce(json_extract_string(hit, '$.analysis.workflow_type'), 'Unknown') AS workflow_type
  FROM hits
  WHERE json_extract_string(hit, '$.access') = 'open'
    AND json_extract_string(hit, '$.data_category') = 'Simple Nucleotide Variation'
    AND json_extract_string(hit, '$.data_type') = 'Masked Somatic Mutation'
    AND json_extract_string(hit, '$.data_format') = 'MAF'
    AND list_contains(json_extract_string(hit, '$.cases[*].project.project_id'), '{TUMOUR_PROJECT}')
)
SELECT file_id, file_name, file_size, md5sum, workflow_type FROM manifest
ORDER BY (workflow_type = '{PREFERRED_WORKFLOW}') DESC, coalesce(file_size, 0) DESC, page, pos LIMIT 1"""
