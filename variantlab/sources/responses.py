"""Stored web-service responses turned into tables.

Per-gene lookups (gene coordinates, gene descriptions) and file-search result pages are
landed as rows of ``(key, status, body)``; the JSON bodies are parsed with declared
schemas by ``from_json``, so a missing key gives null instead of an error and no Python
runs per row. Joining these tables replaces one blocking request per gene.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.functions.vocab import MAF_FILE_FILTER, PREFERRED_WORKFLOW, TUMOUR_PROJECT
from variantlab.operators.variants import keep_first

ENSEMBL_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("seq_region_name", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("strand", T.IntegerType()),
    T.StructField("biotype", T.StringType()),
    T.StructField("assembly_name", T.StringType()),
])
ENSEMBL_FIELDS = [
    ("id", "ensembl_gene_id"), ("seq_region_name", "ensembl_chromosome"), ("start", "ensembl_start"),
    ("end", "ensembl_end"), ("strand", "ensembl_strand"), ("biotype", "ensembl_biotype"),
    ("assembly_name", "ensembl_assembly"),
]

CIVIC_NODE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("entrezId", T.LongType()),
    T.StructField("description", T.StringType()),
])
CIVIC_BODY = T.StructType([
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("data", T.StructType([
        T.StructField("genes", T.StructType([T.StructField("nodes", T.ArrayType(CIVIC_NODE))])),
    ])),
])

GDC_HIT = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("md5sum", T.StringType()),
    T.StructField("access", T.StringType()),
    T.StructField("data_category", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("data_format", T.StringType()),
    T.StructField("analysis", T.StructType([T.StructField("workflow_type", T.StringType())])),
    T.StructField("cases", T.ArrayType(T.StructType([
        T.StructField("project", T.StructType([T.StructField("project_id", T.StringType())])),
    ]))),
])
GDC_BODY = T.StructType([
    T.StructField("data", T.StructType([T.StructField("hits", T.ArrayType(GDC_HIT))])),
])
MANIFEST_COLUMNS = ["file_id", "file_name", "file_size", "md5sum", "workflow_type"]


def ensembl_records(responses: DataFrame) -> DataFrame:
    """One coordinate row per stored lookup; a failed or empty answer gives nulls."""
    parsed = F.when(F.col("status") == 200, F.from_json(F.col("body"), ENSEMBL_BODY))
    body = responses.select("symbol", parsed.alias("_b"))
    return body.select("symbol", *[F.col(f"_b.{src}").alias(dst) for src, dst in ENSEMBL_FIELDS])


def civic_records(responses: DataFrame) -> DataFrame:
    """Gene-description rows from stored answers: the first node of each good answer.

    Any HTTP status other than 200 fails the job; answers with errors or no nodes are
    skipped.
    """
    checked = responses.filter(
        F.assert_true(F.col("status") == 200, F.lit("a gene-description request failed")).isNull()
    )
    parsed = checked.select("symbol", F.from_json(F.col("body"), CIVIC_BODY).alias("_b"))
    nodes = F.col("_b.data.genes.nodes")
    errors = F.col("_b.errors")
    good = parsed.filter(
        ~F.coalesce(F.size(errors) > 0, F.lit(False)) & F.coalesce(F.size(nodes) > 0, F.lit(False))
    )
    first = F.get(nodes, 0)
    return good.select(
        "symbol",
        first["id"].alias("civic_id"),
        first["name"].alias("civic_gene"),
        first["entrezId"].alias("civic_entrez_id"),
        first["description"].alias("civic_description"),
    )


def file_hits(pages: DataFrame) -> DataFrame:
    """Every file record of every status-200 result page, with its page and position."""
    parsed = pages.filter(F.col("status") == 200).select(
        "page", F.from_json(F.col("body"), GDC_BODY).alias("_b")
    )
    exploded = parsed.select("page", F.posexplode(F.col("_b.data.hits")).alias("pos", "hit"))
    return exploded.select("page", "pos", "hit.*")


def file_manifest(pages: DataFrame, project: str = TUMOUR_PROJECT) -> DataFrame:
    """Open masked somatic mutation MAF files of one project, with their workflow.

    A missing workflow shows as 'Unknown'. Keeps ``page`` and ``pos`` for tie-breaking.
    """
    hits = file_hits(pages)
    cond = F.exists(F.col("cases"), lambda c: c["project"]["project_id"] == F.lit(project))
    for key, value in MAF_FILE_FILTER:
        cond = cond & (F.col(key) == F.lit(value))
    return hits.filter(F.coalesce(cond, F.lit(False))).select(
        "page", "pos", "file_id", "file_name", "file_size", "md5sum",
        F.coalesce(F.col("analysis.workflow_type"), F.lit("Unknown")).alias("workflow_type"),
    )


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Fail when the frame is empty (runs one small job)."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def preferred_file(manifest: DataFrame, workflow: str = PREFERRED_WORKFLOW) -> DataFrame:
    """The largest file of the preferred workflow, else the largest of all; first hit wins ties."""
    ranked = manifest.orderBy(
        (F.col("workflow_type") == F.lit(workflow)).desc(),
        F.coalesce(F.col("file_size"), F.lit(0)).desc(),
        F.col("page").asc(),
        F.col("pos").asc(),
    )
    return ranked.limit(1).select(*MANIFEST_COLUMNS)


def file_listing(pages: DataFrame) -> DataFrame:
    """One row per listed file_id (its first hit), with name, size and format, no filter."""
    hits = file_hits(pages).select(
        F.struct("page", "pos").alias("_at"), "file_id", "file_name", "file_size", "data_format"
    )
    return keep_first(hits, ["file_id"], "_at").drop("_at")
