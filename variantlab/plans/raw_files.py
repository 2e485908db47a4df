"""Jobs over tables of raw file lines: mutation calls by column name, and release comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.operators import variants as V
from variantlab.session import default_stage
from variantlab.sources.files import MAF_REQUIRED, null_tokens, read_records, require_in_files, typed, write_report, write_stage
from variantlab.sources.lines import content_lines, file_headers, named_fields
from variantlab.sources.tables import CLINVAR_SCHEMA, SCHEMAS, table_path


def read_mutation_files(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """The calls of all raw mutation files: line_id, file_no and the nine required fields as text.

    Files that lack a required column give no calls; they are listed, with the columns they
    lack, in a JSON report at ``report`` (by default a stage under the checkpoint folder).
    """
    lines = content_lines(spark.read.parquet(table_path(root, "mutation_file_lines")).select("file_no", "line_id", "line"), "#")
    headers = file_headers(lines, MAF_REQUIRED)
    rejected = headers.filter(F.size("missing") > 0).select("file_no", "missing")
    write_report(rejected, report or default_stage(spark, "rejected-mutation-files", root))
    calls = named_fields(lines, headers.filter(F.size("missing") == 0), MAF_REQUIRED)
    return calls.select("line_id", "file_no", *[null_tokens(F.col(c)).alias(c) for c in MAF_REQUIRED])


#: Raw sources by table name, with the names that their headers use for a column.
RAW_SOURCES = {
    "clinvar_variants": {"AlleleID": "#AlleleID"},
    "hgnc_genes": {},
    "intogen_drivers": {"PCT_SAMPLES_COHORT": "%_SAMPLES_COHORT"},
}


def column_report(table: DataFrame) -> DataFrame:
    """For each column but row_order: its type, rows, missing values and different values.

    Equal values are counted before they are gathered, so frequent ones cost little. Until the
    end, a column is known by its position, so that values don't carry its name and type.
    """
    fields = [f for f in table.schema.fields if f.name != "row_order"]
    values = table.select(F.posexplode(F.array(*[F.col(f.name).cast("string") for f in fields])).alias("at", "value"))
    counted = values.groupBy("at", "value").agg(F.count("*").alias("n"))
    columns = counted.groupBy("at").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    )
    of_column = lambda texts: F.get(F.array(*[F.lit(t) for t in texts]), "at")
    return columns.select(
        of_column([f.name for f in fields]).alias("column_name"), of_column([f.dataType.simpleString() for f in fields]).alias("data_type"),
        "rows", "missing", "distinct_values",
    )


def load_raw_sources(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the raw text dumps under ``folder`` into typed tables, and report what each column holds.

    Each of ``RAW_SOURCES`` is a folder of tab-separated files with escaped fields. The tables
    are written as stages under ``out``, by default under the checkpoint folder.
    """
    reports = []
    for name, aliases in RAW_SOURCES.items():
        records = read_records(spark, f"{folder.rstrip('/')}/{name}", SCHEMAS[name], f"{name} file", aliases, escaped=True)
        stage = f"{out.rstrip('/')}/{name}" if out else default_stage(spark, f"raw-{name}", folder)
        reports.append(column_report(spark.read.parquet(write_stage(records, stage))).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, reports)


def release_variants(spark: SparkSession, root: str) -> DataFrame:
    """The clean variants of every raw release, each release cleaned alone."""
    fields = [f for f in CLINVAR_SCHEMA.fields if f.name != "row_order"]
    names = [f.name for f in fields]
    lines = spark.read.parquet(table_path(root, "variant_release_lines")).select("file_no", "line_id", "release", "line")
    headers = file_headers(lines, names, {"AlleleID": "#AlleleID"})
    require_in_files(headers, "variant release file")
    records = named_fields(lines, headers, names).select(
        "release", *[typed(f.name, f.dataType) for f in fields], F.col("line_id").alias("row_order")
    )
    return V.label_variants(V.ingest_variants(records, within=["release"]))


def compare_releases(spark: SparkSession, root: str) -> DataFrame:
    """Variants added, removed or reclassified from each release to the next one present.

    Every variant is put on both sides it takes part in (new in its own release, old in the
    next), so one grouping compares all pairs of releases.
    """
    lines = spark.read.parquet(table_path(root, "variant_release_lines"))
    numbers = sorted(r["release"] for r in lines.select("release").distinct().collect())  # one number a release
    pairs = spark.createDataFrame(
        [(release, old, new, is_new) for old, new in zip(numbers, numbers[1:]) for release, is_new in ((old, False), (new, True))],
        "release bigint, from_release bigint, to_release bigint, is_new boolean",
    )
    sides = release_variants(spark, root).select("release", "VariationID", "TargetClass").join(F.broadcast(pairs), "release")
    compared = sides.groupBy("from_release", "to_release", "VariationID").agg(
        F.max(F.when(~F.col("is_new"), F.col("TargetClass"))).alias("old_class"),
        F.max(F.when(F.col("is_new"), F.col("TargetClass"))).alias("new_class"),
    )
    change = F.when(F.col("old_class").isNull(), "added").when(F.col("new_class").isNull(), "removed").otherwise("reclassified")
    return compared.filter(~F.col("old_class").eqNullSafe(F.col("new_class"))).select(
        "from_release", "to_release", "VariationID", change.alias("change"), "old_class", "new_class"
    )
