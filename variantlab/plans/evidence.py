"""Looking at single variants, samples and positions: what is known about each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.operators import somatic as S
from variantlab.operators.features import review_score_column
from variantlab.operators.ordering import preview, top_k
from variantlab.plans import sql_parts as Q
from variantlab.plans.annotation import ENSEMBL_RECORDS_CTE, enrich_intogen, ensembl_records
from variantlab.plans.clinical import CLEAN_CTE, INGESTED_CTE, preprocess_variants, write_variants
from variantlab.plans.somatic import INTEGRATION_CTE, mutations, somatic_recurrence

PREVIEW_COLUMNS = ["GeneSymbol", "Name", "ClinicalSignificance", "ReviewStatus", "Chromosome", "Start"]
#: Width of the stretches of a chromosome by which positions meet genes; few genes span more than one.
STRETCH = 1_000_000


def preview_variants(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` ingested variants in file order, from the stored variants table."""
    first = preview(write_variants(spark, root), [*PREVIEW_COLUMNS, "row_order"], n, [F.col("row_order")])
    return top_k(first, [F.col("row_order")], n, "position").select("position", *PREVIEW_COLUMNS)


def residue_evidence(spark: SparkSession, root: str) -> DataFrame:
    """For each variant without a clear verdict: classified variants at its protein position, and tumour samples.

    The position is the number in a protein change such as '(p.Arg41Gly)' of the variant's name.
    """
    clean = preprocess_variants(spark, root)
    change = F.substr(F.col("Name"), F.locate("(p.", F.col("Name")) + 3)
    residue = F.when(F.contains("Name", F.lit("(p.")), F.regexp_extract(change, "^[A-Za-z]+([0-9]+)", 1).try_cast("long"))
    placed = clean.withColumn("residue", residue)
    of_class = lambda name: F.count_if(F.col("TargetClass") == name)
    here = placed.filter(F.col("residue").isNotNull() & F.col("TargetClass").isin("pathogenic", "benign")).groupBy("PrimaryGene", "residue").agg(
        of_class("pathogenic").alias("pathogenic_here"), of_class("benign").alias("benign_here")
    )
    matched = S.match_somatic(clean, somatic_recurrence(spark, root)).select("VariationID", F.col("TCGA_SampleCount").alias("tumour_samples"))
    unclear = placed.filter(F.col("TargetClass").isin("uncertain", "conflicting")).select("VariationID", "PrimaryGene", "TargetClass", "residue")
    found = unclear.join(here, ["PrimaryGene", "residue"], "left").join(matched, "VariationID", "left")
    counts = ("pathogenic_here", "benign_here", "tumour_samples")
    return found.select("VariationID", "PrimaryGene", "TargetClass", "residue", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


def tumour_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """The known clinical variants that each tumour sample carries.

    Calls are gathered by sample and locus before they meet the variants, so a hotspot's many
    rows are few by then.
    """
    clean = preprocess_variants(spark, root)
    drivers = enrich_intogen(spark, root).select("VariationID", "IsIntOGenDriver")
    variants = S.clinical_loci(clean).join(drivers, "VariationID").select(
        "VariationID", "PrimaryGene", "TargetClass", review_score_column(F.col("ReviewStatus")).alias("ReviewEvidenceScore"), "IsIntOGenDriver",
        *(F.col(c).alias(locus) for c, locus in zip(S.CLINICAL_KEYS, S.LOCUS_KEYS)),
    )
    calls = S.somatic_calls(mutations(spark, root), more=["t_alt_count", "t_depth"]).filter("Tumor_Sample_Barcode is not null")
    fraction = F.when(F.col("t_depth") > 0, F.col("t_alt_count") / F.col("t_depth"))
    carried = calls.groupBy("Tumor_Sample_Barcode", *S.LOCUS_KEYS).agg(F.count("*").alias("calls"), F.max(fraction).alias("max_allele_fraction"))
    return carried.join(variants, S.LOCUS_KEYS).select(
        "Tumor_Sample_Barcode", "VariationID", "PrimaryGene", "TargetClass", "ReviewEvidenceScore", "IsIntOGenDriver", "calls", "max_allele_fraction"
    )


def locate_tumour_calls(spark: SparkSession, root: str) -> DataFrame:
    """The genes in which each tumour mutation lies by its coordinates.

    Calls are counted by gene text and position first. Positions and genes then meet by
    stretches of a chromosome, so neither side is compared with all of the other.
    """
    place = [S.without_chr(F.col("Chromosome")).alias("Chromosome"), S.normalised_start(F.col("Start_Position")).alias("Start_Position")]
    calls = mutations(spark, root).select("Hugo_Symbol", *place).dropna(subset=["Chromosome", "Start_Position"])
    keys = ["Hugo_Symbol", "Chromosome", "Start_Position"]
    counted = calls.groupBy(*keys).agg(F.count("*").alias("mutation_rows")).withColumn("stretch", F.floor(F.col("Start_Position") / STRETCH))
    stretches = F.sequence(F.floor(F.col("ensembl_start") / STRETCH), F.floor(F.col("ensembl_end") / STRETCH))
    known = ensembl_records(spark, root).filter("ensembl_chromosome is not null and ensembl_start <= ensembl_end")
    genes = known.select("symbol", "ensembl_chromosome", "ensembl_start", "ensembl_end", F.explode(stretches).alias("gene_stretch"))
    inside = (
        (F.col("Chromosome") == F.col("ensembl_chromosome")) & (F.col("stretch") == F.col("gene_stretch"))
        & F.col("Start_Position").between(F.col("ensembl_start"), F.col("ensembl_end"))
    )
    found = counted.join(genes, inside, "left").groupBy(*keys, "mutation_rows").agg(F.sort_array(F.collect_set("symbol")).alias("names"))
    return found.select(
        *keys, "mutation_rows", F.array_join("names", "|").alias("genes"),
        F.coalesce(F.array_contains("names", F.col("Hugo_Symbol")), F.lit(False)).alias("symbol_agrees"),
    )


PREVIEW_VARIANTS_SQL = f"""WITH {INGESTED_CTE}
SELECT CAST(row_number() OVER (ORDER BY row_order) AS INTEGER) AS position, {', '.join(PREVIEW_COLUMNS)}
FROM ingested ORDER BY row_order LIMIT 5"""

RESIDUE_EVIDENCE_SQL = f"""WITH {INTEGRATION_CTE},
placed AS (
  SELECT *, try_cast(nullif(regexp_extract(substr(Name, nullif(instr(Name, '(p.'), 0) + 3), '^[A-Za-z]+([0-9]+)', 1), '') AS BIGINT) AS residue
  FROM clean
)
SELECT VariationID, PrimaryGene, TargetClass, residue,
  (SELECT count(*) FROM placed o WHERE o.PrimaryGene = p.PrimaryGene AND o.residue = p.residue AND o.TargetClass = 'pathogenic') AS pathogenic_here,
  (SELECT count(*) FROM placed o WHERE o.PrimaryGene = p.PrimaryGene AND o.residue = p.residue AND o.TargetClass = 'benign') AS benign_here,
  coalesce((SELECT max(TCGA_SampleCount) FROM matches m WHERE m.VariationID = p.VariationID), 0) AS tumour_samples
FROM placed p WHERE TargetClass IN ('uncertain', 'conflicting')"""

_START = Q.truncated(Q.number("Start_Position"))

TUMOUR_SAMPLE_REPORT_SQL = f"""WITH {CLEAN_CTE},
drivers AS (
  SELECT DISTINCT {Q.normalize_symbol('SYMBOL')} AS symbol FROM intogen_drivers WHERE coalesce(lower({Q.strip('IS_DRIVER')}) = 'true', false)
)
SELECT m.Tumor_Sample_Barcode, c.VariationID, c.PrimaryGene, c.TargetClass,
  CASE WHEN contains(lower(c.ReviewStatus), 'single submitter') THEN 1 WHEN contains(lower(c.ReviewStatus), 'multiple submitters') THEN 2
    WHEN contains(lower(c.ReviewStatus), 'expert panel') THEN 3 WHEN contains(lower(c.ReviewStatus), 'practice guideline') THEN 4 ELSE 0 END
    AS ReviewEvidenceScore,
  CAST(c.PrimaryGene IN (SELECT symbol FROM drivers) AS BIGINT) AS IsIntOGenDriver,
  count(*) AS calls, max(CASE WHEN t_depth > 0 THEN t_alt_count / t_depth END) AS max_allele_fraction
FROM tumour_mutations m JOIN clean c
  ON c.PrimaryGene = m.Hugo_Symbol AND replace(c.Chromosome, 'chr', '') = replace(m.Chromosome, 'chr', '') AND c.Start = {_START}
 AND c.ReferenceAllele = m.Reference_Allele AND c.AlternateAllele = m.Tumor_Seq_Allele2
WHERE m.Tumor_Sample_Barcode IS NOT NULL GROUP BY ALL"""

LOCATE_TUMOUR_CALLS_SQL = f"""WITH {ENSEMBL_RECORDS_CTE},
calls AS (
  SELECT Hugo_Symbol, replace(Chromosome, 'chr', '') AS Chromosome, {_START} AS Start_Position, count(*) AS mutation_rows
  FROM tumour_mutations GROUP BY ALL
),
found AS (
  SELECT c.*, list_sort(list(DISTINCT symbol) FILTER (WHERE symbol IS NOT NULL)) AS names
  FROM calls c LEFT JOIN ensembl_records ON Chromosome = ensembl_chromosome AND Start_Position BETWEEN ensembl_start AND ensembl_end
  WHERE Chromosome IS NOT NULL AND Start_Position IS NOT NULL GROUP BY ALL
)
SELECT Hugo_Symbol, Chromosome, Start_Position, mutation_rows, coalesce(array_to_string(names, '|'), '') AS genes,
  coalesce(list_contains(names, Hugo_Symbol), false) AS symbol_agrees FROM found"""
