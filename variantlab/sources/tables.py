"""Declared schemas of the input tables and their loaders.

Inputs are landed as Parquet (one file or folder per table under a root folder). Each
loader reads the file's own schema from its footer, fails listing every missing column,
then selects the declared columns by name and casts them to the declared types. Casting
by name, never by position, keeps a reordered source from silently shifting columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLINVAR_SCHEMA = _schema(
    ("AlleleID", L), ("Type", S), ("Name", S), ("GeneID", L), ("GeneSymbol", S),
    ("ClinicalSignificance", S), ("ClinSigSimple", L), ("LastEvaluated", S),
    ("ReviewStatus", S), ("NumberSubmitters", L), ("PhenotypeList", S), ("Origin", S),
    ("Assembly", S), ("Chromosome", S), ("Start", L), ("Stop", L),
    ("ReferenceAllele", S), ("AlternateAllele", S), ("VariationID", L), ("row_order", L),
)

MUTATION_SCHEMA = _schema(
    ("Hugo_Symbol", S), ("Entrez_Gene_Id", L), ("NCBI_Build", S), ("Chromosome", S),
    ("Start_Position", S), ("End_Position", L), ("Strand", S), ("Variant_Classification", S),
    ("Variant_Type", S), ("Reference_Allele", S), ("Tumor_Seq_Allele1", S),
    ("Tumor_Seq_Allele2", S), ("Tumor_Sample_Barcode", S), ("Matched_Norm_Sample_Barcode", S),
    ("HGVSp_Short", S), ("t_depth", L), ("t_alt_count", L), ("file_id", S),
)

HGNC_SCHEMA = _schema(
    ("hgnc_id", S), ("symbol", S), ("name", S), ("locus_group", S), ("locus_type", S),
    ("status", S), ("location", S), ("alias_symbol", S), ("prev_symbol", S),
    ("gene_group", S), ("entrez_id", L), ("ensembl_gene_id", S), ("row_order", L),
)

INTOGEN_SCHEMA = _schema(
    ("SYMBOL", S), ("TRANSCRIPT", S), ("COHORT", S), ("CANCER_TYPE", S), ("METHODS", S),
    ("ROLE", S), ("IS_DRIVER", S), ("MUTATIONS", S), ("SAMPLES", S),
    ("PCT_SAMPLES_COHORT", S), ("QVALUE_COMBINATION", S), ("TOTAL_SAMPLES", S),
)

RESPONSE_SCHEMA = _schema(("symbol", S), ("status", I), ("body", S))
PAGE_SCHEMA = _schema(("page", L), ("status", I), ("body", S))

SCHEMAS: dict[str, T.StructType] = {
    "clinvar_variants": CLINVAR_SCHEMA,
    "tumour_mutations": MUTATION_SCHEMA,
    "hgnc_genes": HGNC_SCHEMA,
    "intogen_drivers": INTOGEN_SCHEMA,
    "ensembl_responses": RESPONSE_SCHEMA,
    "civic_responses": RESPONSE_SCHEMA,
    "gdc_file_pages": PAGE_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Fail listing every missing column; otherwise pass the frame through (no job runs)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Check the declared columns exist, then select and cast them by name."""
    require_columns(df, schema.fieldNames(), what)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` and conform it to its declared schema.

    The files are listed anew each time, so files added to a table are seen by the next job.
    """
    return read_declared(spark, table_path(root, name), SCHEMAS[name], name)


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, what)
