"""Tumour mutation operators: panel calls, per-locus recurrence and the exact match to
clinical variants, plus tumour-side profiles (sample load, hotspots, co-mutation).

Skew: one gene (TP53) and a few hotspot loci hold a large share of calls, and one sample
holds a few percent. Every aggregation here is written so Spark combines it map-side
before the shuffle (counts, sums, small sets), and distinct counts are done as two
explicit aggregation levels so no task ever sees all rows of a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from variantlab.functions.columns import flag, join_sorted, to_number, truncate_to_long
from variantlab.functions.vocab import PANEL, TUMOUR_PROJECT
from variantlab.operators.ordering import global_rank, one_row
from variantlab.operators.variants import CLEAN_COLUMNS
from variantlab.session import scratch_path
from variantlab.sources.tables import require_columns

LOCUS_KEYS = ["Hugo_Symbol", "Chromosome", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele2"]
CALL_COLUMNS = [
    "Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
    "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode",
]
RECURRENCE_COLUMNS = LOCUS_KEYS + [
    "TCGA_SampleCount", "TCGA_MutationCount", "TCGA_VariantClassifications", "TCGA_VariantTypes",
]
LINES_PER_TASK = 250_000  # held at once to find repeated lines
HASHES_SENT = 1_000_000  # at most, to every executor: 67 MB in memory
CLINICAL_KEYS = ["PrimaryGene", "Chromosome", "Start", "ReferenceAllele", "AlternateAllele"]


def without_chr(c):
    """Remove every lower-case 'chr' from a chromosome text."""
    return F.replace(c, F.lit("chr"), F.lit(""))


def normalised_start(position: Column) -> Column:
    """A start position given as text, such as '123.0', as a whole number; null if it is none."""
    return truncate_to_long(to_number(position))


def somatic_calls(mutations: DataFrame, panel: Sequence[str] = PANEL, more: Sequence[str] = ()) -> DataFrame:
    """Panel-gene calls with a normalised locus, and the columns ``more``.

    Rows with a null locus key are dropped.
    """
    require_columns(mutations, CALL_COLUMNS, "tumour mutation table")
    calls = mutations.filter(F.col("Hugo_Symbol").isin(*panel)).select(
        "Hugo_Symbol",
        without_chr(F.col("Chromosome")).alias("Chromosome"),
        normalised_start(F.col("Start_Position")).alias("Start_Position"),
        "End_Position", "Reference_Allele", "Tumor_Seq_Allele2",
        "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode", *more,
    )
    return calls.dropna(subset=LOCUS_KEYS)


SAMPLE_LOCUS_KEYS = LOCUS_KEYS + ["Tumor_Sample_Barcode"]


def sample_locus_counts(calls: DataFrame) -> DataFrame:
    """Per locus and sample: rows, and the sets of classifications and types seen.

    The sets hold values of two small vocabularies (a null is the text 'nan'), so every
    row of this table is small whatever the number of calls behind it.
    """
    return calls.groupBy(*SAMPLE_LOCUS_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.collect_set(F.coalesce(F.col("Variant_Classification"), F.lit("nan"))).alias("_classes"),
        F.collect_set(F.coalesce(F.col("Variant_Type"), F.lit("nan"))).alias("_types"),
    )


def locus_recurrence(per_sample: DataFrame) -> DataFrame:
    """Roll per-(locus, sample) rows up to one row per locus.

    Each sample row is spread into one row per set member (position 0 carries the sample
    and its row count), so the locus-level sets are built from single values: a hotspot
    seen in millions of samples keeps buffers no larger than the text it outputs, never
    one entry per sample.
    """
    tagged = F.concat(
        F.transform("_classes", lambda v: F.struct(F.lit(0).alias("kind"), v.alias("value"))),
        F.transform("_types", lambda v: F.struct(F.lit(1).alias("kind"), v.alias("value"))),
    )
    items = per_sample.select(*SAMPLE_LOCUS_KEYS, "_rows", F.posexplode(tagged).alias("_pos", "_item"))
    head = F.col("_pos") == 0
    return items.groupBy(*LOCUS_KEYS).agg(
        F.count_if(head & F.col("Tumor_Sample_Barcode").isNotNull()).alias("TCGA_SampleCount"),
        F.sum(F.when(head, F.col("_rows"))).cast("long").alias("TCGA_MutationCount"),
        join_sorted(F.collect_set(F.when(F.col("_item.kind") == 0, F.col("_item.value"))), ";").alias(
            "TCGA_VariantClassifications"
        ),
        join_sorted(F.collect_set(F.when(F.col("_item.kind") == 1, F.col("_item.value"))), ";").alias(
            "TCGA_VariantTypes"
        ),
    )


def somatic_recurrence(calls: DataFrame) -> DataFrame:
    """Per exact locus and allele: distinct samples, rows, classifications and types.

    Spark combines rows by locus and sample before it counts the samples of a locus.
    """
    texts = lambda c: join_sorted(F.collect_set(F.coalesce(F.col(c), F.lit("nan"))), ";")
    return calls.groupBy(*LOCUS_KEYS).agg(
        F.count_distinct("Tumor_Sample_Barcode").alias("TCGA_SampleCount"),
        F.count(F.lit(1)).alias("TCGA_MutationCount"),
        texts("Variant_Classification").alias("TCGA_VariantClassifications"),
        texts("Variant_Type").alias("TCGA_VariantTypes"),
    )


def clinical_loci(clean: DataFrame) -> DataFrame:
    """Clean variants with 'chr' removed from Chromosome and a complete locus key."""
    return clean.withColumn("Chromosome", without_chr(F.col("Chromosome"))).dropna(subset=CLINICAL_KEYS)


def match_somatic(clean: DataFrame, recurrence: DataFrame) -> DataFrame:
    """Inner join of clean variants to recurrent tumour loci on gene, locus and alleles.

    Both sides may be large, so no broadcast is forced; AQE picks the strategy from
    runtime sizes and splits skewed partitions.
    """
    return match_loci(clinical_loci(clean), recurrence)


def match_loci(left: DataFrame, recurrence: DataFrame) -> DataFrame:
    """``match_somatic`` for variants that went through ``clinical_loci`` already."""
    right = recurrence.withColumnRenamed("Chromosome", "_chrom")
    cond = (
        (left["PrimaryGene"] == right["Hugo_Symbol"])
        & (left["Chromosome"] == right["_chrom"])
        & (left["Start"] == right["Start_Position"])
        & (left["ReferenceAllele"] == right["Reference_Allele"])
        & (left["AlternateAllele"] == right["Tumor_Seq_Allele2"])
    )
    out_cols = CLEAN_COLUMNS + [
        "Hugo_Symbol", "Start_Position", "Reference_Allele", "Tumor_Seq_Allele2",
        "TCGA_SampleCount", "TCGA_MutationCount", "TCGA_VariantClassifications", "TCGA_VariantTypes",
    ]
    return left.join(right, cond, "inner").select(out_cols)


def rank_somatic_matches(matches: DataFrame) -> DataFrame:
    """Rank matches by sample count, then submitters (nulls last), then VariationID."""
    narrow = matches.select(
        "VariationID", "PrimaryGene", "TCGA_SampleCount", "TCGA_MutationCount", "NumberSubmitters"
    )
    order = [
        F.col("TCGA_SampleCount").desc(),
        F.col("NumberSubmitters").desc_nulls_last(),
        F.col("VariationID").asc(),
    ]
    return global_rank(narrow, order, "rank").select(
        "rank", "VariationID", "PrimaryGene", "TCGA_SampleCount", "TCGA_MutationCount", "NumberSubmitters"
    )


def somatic_summary(calls: DataFrame, matches: DataFrame, panel: Sequence[str] = PANEL,
                    project: str = TUMOUR_PROJECT) -> DataFrame:
    """One-row report of the tumour integration; no match gives zeros and an empty list."""
    call_stats = calls.agg(
        F.count(F.lit(1)).alias("tcga_filtered_mutation_rows"),
        F.count_distinct(F.col("Tumor_Sample_Barcode")).alias("tcga_unique_samples"),
    )
    match_stats = matches.agg(
        F.count(F.lit(1)).alias("clinvar_tcga_exact_matches"),
        F.count_distinct(F.col("VariationID")).alias("matched_unique_variants"),
        F.array_sort(F.collect_set("PrimaryGene")).alias("matched_genes"),
    )
    return one_row(call_stats, match_stats).select(
        F.lit(project).alias("tcga_project"),
        F.array(*[F.lit(g) for g in sorted(panel)]).alias("selected_cancer_genes"),
        F.col("tcga_filtered_mutation_rows").cast("long"),
        F.col("tcga_unique_samples").cast("long"),
        F.col("clinvar_tcga_exact_matches").cast("long"),
        F.col("matched_unique_variants").cast("long"),
        "matched_genes",
    )


def quarantine_mutations(mutations: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Panel-gene rows that locus normalisation drops, with the first reason that applies."""
    start = to_number(F.col("Start_Position"))
    reason = (
        F.when(F.col("Chromosome").isNull(), F.lit("missing_chromosome"))
        .when(start.isNull() | truncate_to_long(start).isNull(), F.lit("bad_start"))
        .when(F.col("Reference_Allele").isNull() | F.col("Tumor_Seq_Allele2").isNull(), F.lit("missing_allele"))
    )
    return (
        mutations.filter(F.col("Hugo_Symbol").isin(*panel))
        .select(
            "Hugo_Symbol", "Chromosome", "Start_Position", "Reference_Allele",
            "Tumor_Seq_Allele2", "Tumor_Sample_Barcode", reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def distinct_mutation_rows(mutations: DataFrame) -> DataFrame:
    """Remove lines equal to another line in every column.

    Few lines repeat, so tasks first exchange only a hash of each line. Lines whose hash is
    theirs alone stay where they are read; the others are exchanged whole and compared in every
    column. Where more than ``HASHES_SENT`` hashes come again, all lines are compared that way.
    """
    spark = mutations.sparkSession

    def compared(lines: DataFrame, rows: int) -> DataFrame:
        return lines.repartition(_tasks(spark, rows), *mutations.columns).distinct()

    rows = mutations.count()
    hashed = mutations.withColumn("_hash", F.xxhash64(*mutations.columns))
    counted = hashed.select("_hash").repartition(_tasks(spark, rows), "_hash").groupBy("_hash").agg(F.count("*").alias("_lines"))
    path = scratch_path(spark, "shared-hashes")
    counted.filter("_lines > 1").write.parquet(path)
    shared = spark.read.parquet(path)
    size = shared.agg(F.count("*").alias("hashes"), F.sum("_lines").alias("lines")).first()
    if size["hashes"] > HASHES_SENT:
        return compared(mutations, rows)
    shared = F.broadcast(shared.select("_hash"))
    alone, others = (hashed.join(shared, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return alone.unionByName(compared(others, size["lines"] or 0))


def _tasks(spark: SparkSession, rows: int) -> int:
    """Enough tasks for ``rows`` lines that none holds more of them when the table grows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / LINES_PER_TASK))


def sample_mutation_burden(mutations: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Per sample: rows, distinct genes and panel-gene rows.

    Distinct genes are counted in two levels (sample and gene, then sample), so a sample
    holding a few percent of all rows is combined map-side rather than sent whole.
    """
    per_gene = (
        mutations.filter(F.col("Tumor_Sample_Barcode").isNotNull())
        .groupBy("Tumor_Sample_Barcode", "Hugo_Symbol")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(flag(F.col("Hugo_Symbol").isin(*panel))).alias("_panel"),
        )
    )
    return per_gene.groupBy("Tumor_Sample_Barcode").agg(
        F.sum("_rows").cast("long").alias("mutation_rows"),
        F.count("Hugo_Symbol").cast("long").alias("distinct_genes"),
        F.sum("_panel").cast("long").alias("panel_rows"),
    )


def somatic_hotspots(recurrence: DataFrame, top: int = 10) -> DataFrame:
    """Per gene, the ``top`` loci seen in the most distinct samples (a top-k report).

    Spark plans the rank filter as a window group limit, so each task keeps only ``top``
    rows per gene before the final ranking.
    """
    order = Window.partitionBy("Hugo_Symbol").orderBy(
        F.col("TCGA_SampleCount").desc(), F.col("TCGA_MutationCount").desc(),
        F.col("Start_Position").asc(), F.col("Chromosome").asc(),
        F.col("Reference_Allele").asc(), F.col("Tumor_Seq_Allele2").asc(),
    )
    ranked = recurrence.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(F.col("rank").cast("int"), *RECURRENCE_COLUMNS)


def panel_gene_comutation(calls: DataFrame) -> DataFrame:
    """Samples in which two panel genes are both mutated, per unordered gene pair.

    Calls are first reduced to distinct (sample, gene) pairs, so a sample contributes at
    most one row per panel gene; the self-join then pairs at most ten genes per sample.
    """
    genes = (
        calls.filter(F.col("Tumor_Sample_Barcode").isNotNull())
        .select("Tumor_Sample_Barcode", "Hugo_Symbol")
        .distinct()
    )
    a = genes.select(F.col("Tumor_Sample_Barcode").alias("s"), F.col("Hugo_Symbol").alias("gene_a"))
    b = genes.select(F.col("Tumor_Sample_Barcode").alias("s2"), F.col("Hugo_Symbol").alias("gene_b"))
    pairs = a.join(b, (a["s"] == b["s2"]) & (a["gene_a"] < b["gene_b"]), "inner")
    return pairs.groupBy("gene_a", "gene_b").agg(F.count(F.lit(1)).cast("long").alias("samples"))


def approx_samples_per_gene(mutations: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct samples per gene from a mergeable HyperLogLog sketch.

    ``hll_sketch_agg`` builds one sketch per gene map-side and merges them in the shuffle,
    so a hot gene never gathers its rows; small sets are kept as exact coupon lists, and
    with ``lg_config_k = 16`` the relative standard error of large counts is about 0.4%.
    """
    sketch = F.hll_sketch_agg(F.col("Tumor_Sample_Barcode"), lg_config_k)
    return (
        mutations.filter(F.col("Hugo_Symbol").isNotNull())
        .groupBy("Hugo_Symbol")
        .agg(F.round(F.hll_sketch_estimate(sketch)).cast("double").alias("samples_estimate"))
    )


def vaf_quantiles_per_gene(mutations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of tumour allele fraction per gene (quantile sketch).

    ``percentile_approx`` keeps a bounded-size sketch per group and merges sketches
    map-side, so a hot gene never gathers its rows in one place.
    """
    vaf = (F.col("t_alt_count").cast("double") / F.col("t_depth").cast("double")).alias("vaf")
    rows = mutations.filter(F.col("Hugo_Symbol").isNotNull() & (F.col("t_depth") > 0)).select("Hugo_Symbol", vaf)
    return rows.groupBy("Hugo_Symbol").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx("vaf", 0.5, accuracy).alias("vaf_median"),
        F.percentile_approx("vaf", 0.9, accuracy).alias("vaf_p90"),
    )


def file_mutation_counts(mutations: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows and distinct samples per source file, with the file's listed name, size and format.

    ``listing`` holds one row per file_id (see ``sources.responses.file_listing``). The
    per-file counts are two-level aggregates; the listing is small but unbounded in
    principle, so the join is left to AQE rather than forced to broadcast.
    """
    per_sample = mutations.groupBy("file_id", "Tumor_Sample_Barcode").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_sample.groupBy("file_id").agg(
        F.sum("_rows").cast("long").alias("mutation_rows"),
        F.count("Tumor_Sample_Barcode").cast("long").alias("samples"),
    )
    listing = listing.select(F.col("file_id").alias("_fid"), "file_name", "file_size", "data_format")
    joined = per_file.join(listing, per_file["file_id"].eqNullSafe(listing["_fid"]), "left")
    return joined.select("file_id", "mutation_rows", "samples", "file_name", "file_size", "data_format")
