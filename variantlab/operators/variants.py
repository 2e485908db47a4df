"""Clinical variant operators: panel selection, first-record deduplication and labelling.

All operators take and return DataFrames. Row-level steps are single projections or
filters; the only shuffle is the first-row-per-key aggregation, which is written as a
``min`` over a struct led by the row order so Spark combines it map-side (a key that holds
a third of the rows is reduced inside each map task before the shuffle).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.functions.columns import WHITESPACE_CLASS, flag, raw_tokens, strip
from variantlab.functions.vocab import (
    BENIGN_LABELS,
    CONFLICTING_MARKER,
    INDEL_TYPES,
    PANEL,
    PATHOGENIC_LABELS,
    SNV_TYPE,
    UNCERTAIN_LABELS,
)
from variantlab.sources.tables import CLINVAR_SCHEMA, require_columns

VARIANT_COLUMNS: list[str] = CLINVAR_SCHEMA.fieldNames()
CLEAN_EXTRA_COLUMNS = ["PrimaryGene", "TargetClass", "VariantLength", "IsSNV", "IsIndel", "IsPathogenic"]
CLEAN_COLUMNS: list[str] = VARIANT_COLUMNS + CLEAN_EXTRA_COLUMNS


def panel_array(panel: Sequence[str] = PANEL) -> Column:
    return F.array(*[F.lit(g) for g in panel])


def in_panel(gene_symbol: Column, panel: Sequence[str] = PANEL) -> Column:
    """Some ';' token of the text, unstripped and case-sensitive, is a panel gene."""
    return F.arrays_overlap(raw_tokens(gene_symbol), panel_array(panel))


def filter_gene_panel(df: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Keep rows whose GeneSymbol lists a panel gene exactly; null symbols fail."""
    return df.filter(F.coalesce(in_panel(F.col("GeneSymbol"), panel), F.lit(False)))


def filter_classified(df: DataFrame, assembly: str = "GRCh38") -> DataFrame:
    """Keep rows of one assembly whose clinical significance is present and not '-'."""
    sig = F.col("ClinicalSignificance")
    return df.filter(
        (F.col("Assembly") == F.lit(assembly)) & sig.isNotNull() & (strip(sig) != F.lit("-"))
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_order") -> DataFrame:
    """First row per key in ``order``; null keys compare equal.

    Each column is taken by ``min_by`` on ``order``: an aggregate with a partial (map-side)
    phase, so hot keys are collapsed before the shuffle, and columns that the caller does
    not use are never read. ``order`` must be unique within a key, but for copies of a row.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    firsts = [F.min_by(F.col(c), F.col(order)).alias(c) for c in rest]
    return df.groupBy(*keys).agg(F.min(order).alias(order), *firsts).select(*df.columns)


class EmptyInputError(ValueError):
    """Raised when no batch of the input holds a qualifying row."""


def union_batches(frames: Sequence[DataFrame], order: str = "row_order") -> DataFrame:
    """UNION ALL of filtered batches in arrival order; no rows at all is an error.

    The batch number leads the row order: ``order`` becomes ``batch * 2**40 + order``
    (orders within a batch stay below 2**40), so first-record selection over the union
    prefers earlier batches. The emptiness check is one small job.
    """
    if not frames:
        raise EmptyInputError("no batches given")
    out = None
    for i, frame in enumerate(frames):
        tagged = frame.withColumn("_batch", F.lit(i).cast("long"))
        out = tagged if out is None else out.unionByName(tagged)
    if out.isEmpty():
        raise EmptyInputError("no batch holds a qualifying row")
    return out.withColumn(order, F.col("_batch") * F.lit(1 << 40) + F.col(order)).drop("_batch")


def ingest_variants(raw: DataFrame, panel: Sequence[str] = PANEL, assembly: str = "GRCh38",
                    within: Sequence[str] = ()) -> DataFrame:
    """Panel, assembly and classification filters, then the first row per variant.

    ``within`` names further columns, such as a release; each of their values is ingested alone.
    """
    require_columns(raw, VARIANT_COLUMNS, "clinical variant table")
    selected = filter_classified(filter_gene_panel(raw.select(*within, *VARIANT_COLUMNS), panel), assembly)
    return keep_first(selected, [*within, "VariationID", "Assembly"])


def has_token(symbols: Column, gene: str) -> Column:
    """The ';' list holds ``gene`` as a whole token once surrounding whitespace is ignored.

    A cheap substring test guards the regular expression, so long copy-number gene lists
    are scanned once per panel gene instead of being split and stripped token by token.
    """
    ws = WHITESPACE_CLASS
    pattern = f"(^|;){ws}*{re.escape(gene)}{ws}*(;|$)"
    return symbols.contains(gene) & symbols.rlike(pattern)


def primary_gene(symbols: Column, panel: Sequence[str] = PANEL) -> Column:
    """First panel gene, in panel order, among the stripped ';' tokens; else null."""
    return F.coalesce(*[F.when(has_token(symbols, g), F.lit(g)) for g in panel])


def significance_class(significance: Column) -> Column:
    """Four-way clinical class of a significance text, or null."""
    label = F.lower(strip(significance))
    return (
        F.when(label.isin(*PATHOGENIC_LABELS), F.lit("pathogenic"))
        .when(label.isin(*BENIGN_LABELS), F.lit("benign"))
        .when(label.isin(*UNCERTAIN_LABELS), F.lit("uncertain"))
        .when(label.contains(CONFLICTING_MARKER), F.lit("conflicting"))
    )


def label_variants(df: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Add PrimaryGene, TargetClass, VariantLength and type flags; drop unclassifiable rows."""
    labelled = df.withColumns(
        {
            "PrimaryGene": primary_gene(F.col("GeneSymbol"), panel),
            "TargetClass": significance_class(F.col("ClinicalSignificance")),
        }
    ).filter(F.col("PrimaryGene").isNotNull() & F.col("TargetClass").isNotNull())
    return labelled.withColumns(
        {
            "VariantLength": (F.col("Stop") - F.col("Start") + F.lit(1)).cast("long"),
            "IsSNV": flag(F.col("Type") == F.lit(SNV_TYPE)),
            "IsIndel": flag(F.col("Type").isin(*INDEL_TYPES)),
            "IsPathogenic": flag(F.col("TargetClass") == F.lit("pathogenic")),
        }
    )


def preprocess_variants(variants: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """The clean variant table from ingested variants (one row per VariationID)."""
    return label_variants(variants, panel).select(CLEAN_COLUMNS)
