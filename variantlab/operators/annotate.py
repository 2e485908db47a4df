"""Gene-annotation operators: nomenclature, driver genes, coordinates and descriptions.

Gene tables are keyed by gene symbol, so their size is bounded by the number of genes,
not by the variant data. They are reduced (cleaned, aggregated, deduplicated) first and
joined many-to-one onto the variants. The joins carry no broadcast hint: Spark's planner
broadcasts a side only when its size estimate is below
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks that with the
sizes measured at run time, so a gene table is broadcast while it is small and the join
falls back to a shuffled sort-merge join if it ever is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.functions.columns import (
    flag,
    join_sorted,
    normalize_symbol,
    strip,
    to_number,
    tokens,
)
from variantlab.functions.vocab import DRIVER_ROLES, NOT_ANNOTATED, PANEL
from variantlab.operators.variants import keep_first

# --- nomenclature -----------------------------------------------------------------------

HGNC_FLAGS = ["IsProteinCoding", "HasGeneGroup", "HasAliasSymbol", "HasPreviousSymbol"]


def clean_hgnc(hgnc: DataFrame) -> DataFrame:
    """One approved record per normalised symbol (first in file order), with flags."""
    normalised = hgnc.withColumn("symbol", normalize_symbol(F.col("symbol"))).filter(
        (F.col("symbol") != F.lit("")) & (F.col("status") == F.lit("Approved"))
    )
    flagged = normalised.withColumns({
        "IsProteinCoding": flag(F.lower(F.col("locus_group")).contains("protein-coding")),
        "HasGeneGroup": flag(F.col("gene_group").isNotNull()),
        "HasAliasSymbol": flag(F.col("alias_symbol").isNotNull()),
        "HasPreviousSymbol": flag(F.col("prev_symbol").isNotNull()),
    })
    return keep_first(flagged, ["symbol"], "row_order")


def hgnc_annotation(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Left join of variants (normalised PrimaryGene) to cleaned nomenclature records."""
    right = genes.select(
        F.col("symbol").alias("_hgnc_symbol"), "hgnc_id", F.col("name").alias("hgnc_name"),
        "locus_group", "locus_type", "location", "alias_symbol", "prev_symbol", "gene_group",
        "entrez_id", "ensembl_gene_id", *HGNC_FLAGS,
    )
    left = variants.withColumn("PrimaryGene", normalize_symbol(F.col("PrimaryGene")))
    joined = left.join(right, left["PrimaryGene"] == right["_hgnc_symbol"], "left")
    return joined.drop("_hgnc_symbol").withColumn("HasHGNCAnnotation", flag(F.col("hgnc_id").isNotNull()))


def enrich_hgnc(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Per variant: normalised PrimaryGene and the matched nomenclature record's fields."""
    return hgnc_annotation(variants, genes).select(
        "VariationID", "PrimaryGene", "hgnc_id", "hgnc_name", "locus_group", "location",
        "entrez_id", *HGNC_FLAGS, "HasHGNCAnnotation",
    )


def location_features(genes: DataFrame) -> DataFrame:
    """Cytogenetic location flags per approved gene: present, autosomal, X, Y."""
    loc = strip(F.col("location"))
    return genes.select(
        "symbol",
        flag(loc != F.lit("")).alias("HasChromosomeLocation"),
        flag(loc.rlike("^[0-9]")).alias("IsAutosomalGene"),
        flag(F.upper(loc).startswith("X")).alias("IsXChromosomeGene"),
        flag(F.upper(loc).startswith("Y")).alias("IsYChromosomeGene"),
    )


# --- driver genes -----------------------------------------------------------------------

DRIVER_NUMERIC = ["MUTATIONS", "SAMPLES", "PCT_SAMPLES_COHORT", "QVALUE_COMBINATION", "TOTAL_SAMPLES"]


def clean_intogen(drivers: DataFrame) -> DataFrame:
    """Normalised cohort records of confirmed drivers with a symbol."""
    out = drivers.select(
        normalize_symbol(F.col("SYMBOL")).alias("SYMBOL"),
        "TRANSCRIPT",
        "COHORT",
        normalize_symbol(F.col("CANCER_TYPE")).alias("CANCER_TYPE"),
        strip(F.coalesce(F.col("METHODS"), F.lit(""))).alias("METHODS"),
        strip(F.coalesce(F.col("ROLE"), F.lit("Unknown"))).alias("ROLE"),
        F.coalesce(F.lower(strip(F.col("IS_DRIVER"))) == F.lit("true"), F.lit(False)).alias("IS_DRIVER"),
        *[to_number(F.col(c)).alias(c) for c in DRIVER_NUMERIC],
    )
    return out.filter((F.col("SYMBOL") != F.lit("")) & F.col("IS_DRIVER"))


def _pipe_list(c: str) -> Column:
    value = strip(F.col(c))
    return join_sorted(F.collect_set(F.when(value != F.lit(""), value)), "|")


def driver_genes(cleaned: DataFrame) -> DataFrame:
    """One row per driver gene: combined lists, counts, sums, extremes and role flags."""
    agg = cleaned.groupBy("SYMBOL").agg(
        _pipe_list("CANCER_TYPE").alias("IntOGenCancerTypes"),
        _pipe_list("COHORT").alias("IntOGenCohorts"),
        _pipe_list("METHODS").alias("IntOGenMethods"),
        _pipe_list("ROLE").alias("IntOGenRoles"),
        _pipe_list("TRANSCRIPT").alias("IntOGenTranscripts"),
        F.count(F.lit(1)).cast("long").alias("IntOGenDriverRecords"),
        F.count_distinct(F.col("CANCER_TYPE")).cast("long").alias("IntOGenCancerTypeCount"),
        F.count_distinct(F.col("COHORT")).cast("long").alias("IntOGenCohortCount"),
        F.coalesce(F.sum("MUTATIONS"), F.lit(0.0)).alias("IntOGenTotalMutations"),
        F.coalesce(F.sum("SAMPLES"), F.lit(0.0)).alias("IntOGenTotalMutatedSamples"),
        F.max("PCT_SAMPLES_COHORT").alias("IntOGenMaxSampleFraction"),
        F.min("QVALUE_COMBINATION").alias("IntOGenMinQValue"),
        F.max("TOTAL_SAMPLES").alias("IntOGenMaxCohortSize"),
    )
    roles = F.split(F.col("IntOGenRoles"), r"\|")
    return agg.withColumns({
        "IsIntOGenDriver": F.lit(1).cast("int"),
        **{name: flag(F.array_contains(roles, token)) for name, token in DRIVER_ROLES},
    })


DRIVER_COUNT_COLUMNS = [
    "IsIntOGenDriver", "IntOGenDriverRecords", "IntOGenCancerTypeCount", "IntOGenCohortCount",
    "IntOGenTotalMutations", "IntOGenTotalMutatedSamples", "IntOGenMaxCohortSize",
    "IntOGenHasLoFRole", "IntOGenHasActivatingRole", "IntOGenHasAmbiguousRole",
]
DRIVER_TEXT_COLUMNS = ["IntOGenCancerTypes", "IntOGenCohorts", "IntOGenMethods", "IntOGenRoles", "IntOGenTranscripts"]


def intogen_annotation(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Left join of variants (normalised PrimaryGene) to driver genes, with fills."""
    right = genes.withColumnRenamed("SYMBOL", "_driver_symbol")
    left = variants.withColumn("PrimaryGene", normalize_symbol(F.col("PrimaryGene")))
    joined = left.join(right, left["PrimaryGene"] == right["_driver_symbol"], "left")
    filled = {c: F.coalesce(F.col(c).try_cast("long"), F.lit(0).cast("long")) for c in DRIVER_COUNT_COLUMNS}
    filled.update({c: F.coalesce(F.col(c), F.lit(NOT_ANNOTATED)) for c in DRIVER_TEXT_COLUMNS})
    return joined.drop("_driver_symbol").withColumns(filled)


def enrich_intogen(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Per variant: driver evidence, zeros and 'Not annotated' for non-driver genes."""
    return intogen_annotation(variants, genes).select(
        "VariationID", "PrimaryGene", *DRIVER_COUNT_COLUMNS, *DRIVER_TEXT_COLUMNS,
        "IntOGenMinQValue", "IntOGenMaxSampleFraction",
    )


def driver_features(genes: DataFrame) -> DataFrame:
    """Bounded driver-evidence features per gene (log counts, evidence score, ratios)."""
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    q = F.coalesce(F.col("IntOGenMinQValue").cast("double"), F.lit(1.0))
    clipped = F.least(F.greatest(q, F.lit(1e-300)), F.lit(1.0))

    def log1p0(c: Column) -> Column:
        return F.coalesce(F.log1p(c), F.lit(0.0))

    return genes.select(
        "SYMBOL",
        (F.lit(0.0) - F.log10(clipped)).alias("IntOGenEvidenceScore"),
        log1p0(zero("IntOGenDriverRecords")).alias("LogIntOGenDriverRecords"),
        log1p0(zero("IntOGenCancerTypeCount")).alias("LogIntOGenCancerTypeCount"),
        log1p0(zero("IntOGenCohortCount")).alias("LogIntOGenCohortCount"),
        log1p0(zero("IntOGenTotalMutations")).alias("LogIntOGenTotalMutations"),
        log1p0(zero("IntOGenTotalMutatedSamples")).alias("LogIntOGenMutatedSamples"),
        (zero("IntOGenTotalMutations") / (zero("IntOGenTotalMutatedSamples") + F.lit(1.0))).alias(
            "IntOGenMutationBurdenRatio"
        ),
        (zero("IntOGenCancerTypeCount") / (zero("IntOGenCohortCount") + F.lit(1.0))).alias("IntOGenCancerBreadth"),
    )


# --- coordinates and descriptions ---------------------------------------------------------

ENSEMBL_COLUMNS = [
    "ensembl_gene_id", "ensembl_chromosome", "ensembl_start", "ensembl_end", "ensembl_strand",
    "ensembl_biotype", "ensembl_assembly",
]


def distinct_genes(df: DataFrame, column: str) -> DataFrame:
    """Distinct stripped values of a text column that are neither null nor empty."""
    value = strip(F.col(column))
    return df.select(value.alias(column)).filter(F.col(column).isNotNull() & (F.col(column) != "")).distinct()


def first_listed_gene(c: Column) -> Column:
    """First non-empty stripped ';' token, else the empty string."""
    return F.coalesce(F.get(F.filter(tokens(c), lambda t: t != F.lit("")), 0), F.lit(""))


def ensembl_lookup(variants: DataFrame, records: DataFrame) -> DataFrame:
    """One row per distinct stripped GeneSymbol with its first listed gene's coordinates."""
    symbols = distinct_genes(variants, "GeneSymbol").withColumn(
        "ensembl_primary_gene", first_listed_gene(F.col("GeneSymbol"))
    )
    right = records.select(F.col("symbol").alias("_ens_symbol"), *ENSEMBL_COLUMNS)
    joined = symbols.join(right, symbols["ensembl_primary_gene"] == right["_ens_symbol"], "left")
    return joined.select("GeneSymbol", "ensembl_primary_gene", *ENSEMBL_COLUMNS)


def ensembl_annotation(variants: DataFrame, records: DataFrame) -> DataFrame:
    """Coordinates of each variant's first listed gene; clashing left columns get an 'hgnc_' prefix.

    A GeneSymbol with white space around it, or without text, matches nothing.
    """
    added = ["ensembl_primary_gene", *ENSEMBL_COLUMNS]
    symbol = F.col("GeneSymbol")
    listed = F.when((symbol == strip(symbol)) & (symbol != ""), first_listed_gene(symbol))
    left = variants.withColumnsRenamed({c: f"hgnc_{c}" for c in added if c in variants.columns})
    left = left.withColumn("ensembl_primary_gene", listed)
    right = records.select(F.col("symbol").alias("_ens_symbol"), *ENSEMBL_COLUMNS)
    return left.join(right, left["ensembl_primary_gene"] == right["_ens_symbol"], "left").drop("_ens_symbol")


def of_panel(genes: DataFrame, column: str) -> DataFrame:
    """The records of panel genes, the only ones that clean variants can match: one row a gene."""
    return genes.filter(F.col(column).isin(*PANEL))


def civic_for_genes(variants: DataFrame, records: DataFrame) -> DataFrame:
    """Description records requested for the variants' distinct primary genes."""
    genes = variants.select(F.col("PrimaryGene").alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()
    return records.join(genes, "symbol", "left_semi")


def civic_annotation(variants: DataFrame, records: DataFrame) -> DataFrame:
    """Left join on PrimaryGene = returned gene name; repeated names multiply rows."""
    right = civic_for_genes(variants, records).drop("symbol")
    return variants.join(right, variants["PrimaryGene"] == right["civic_gene"], "left")


def enrich_civic(variants: DataFrame, records: DataFrame) -> DataFrame:
    return civic_annotation(variants, records).select(
        "VariationID", "PrimaryGene", "civic_id", "civic_gene", "civic_entrez_id", "civic_description"
    )


# --- guards and coverage --------------------------------------------------------------------


def duplicate_keys(dim: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once, with their row counts."""
    return dim.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def duplicate_annotation_keys(hgnc: DataFrame, drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Repeated join keys of the three many-to-one annotation tables, tagged by side."""
    sides = [("hgnc", hgnc, "symbol"), ("intogen", drivers, "SYMBOL"), ("ensembl", lookup, "GeneSymbol")]
    frames = [
        duplicate_keys(df.select(F.col(key).alias("key_value")), ["key_value"]).select(
            F.lit(side).alias("side"), "key_value", F.col("rows").cast("long")
        )
        for side, df, key in sides
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class DuplicateKeyError(ValueError):
    """Raised when a many-to-one annotation join would multiply variant rows."""


def assert_unique_keys(duplicates: DataFrame) -> None:
    """Run the guard as its own action; any row fails the annotation job."""
    found = duplicates.limit(5).collect()
    if found:
        listed = ", ".join(f"{r['side']}:{r['key_value']} x{r['rows']}" for r in found)
        raise DuplicateKeyError(f"annotation keys repeat: {listed}")


def rate(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """numerator / denominator * scale, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator * F.lit(scale), denominator), F.lit(0.0)).cast("double")
