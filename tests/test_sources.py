"""Text readers and writers: exact round trips through files that the tests write."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from variantlab.session import default_stage
from variantlab.sources import files
from variantlab.sources.files import (
    current_version, read_clinvar, read_current, read_hgnc, read_intogen, read_maf, write_stage,
)
from variantlab.sources.lines import file_headers
from variantlab.sources.tables import (
    CLINVAR_SCHEMA,
    HGNC_SCHEMA,
    MissingColumnsError,
    load_table,
    require_columns,
)


def _without_tabs(df):
    """A field of a raw tab-separated file cannot hold a tab."""
    return df.select(*[F.translate(f.name, "\t", " ").alias(f.name) if f.dataType.typeName() == "string" else f.name for f in df.schema])


def _tsv(df, path):
    df.coalesce(1).write.mode("overwrite").option("sep", "\t").option("header", "true") \
        .option("nullValue", "").option("quote", "\u0000").option("comment", "\u0001") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def test_clinvar_dump_round_trip(spark, sf0001, scratch_dir):
    table = _without_tabs(load_table(spark, sf0001, "clinvar_variants"))
    dump = table.orderBy("row_order").drop("row_order").withColumnRenamed("AlleleID", "#AlleleID")
    _tsv(dump, f"{scratch_dir}/clinvar")
    back = read_clinvar(spark, f"{scratch_dir}/clinvar")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in CLINVAR_SCHEMA]
    want = sorted(tuple(r) for r in table.orderBy("row_order").drop("row_order").collect())
    got = sorted(tuple(r) for r in back.drop("row_order").collect())
    assert got == want
    # File order survives as row_order.
    firsts = [r.AlleleID for r in back.orderBy("row_order").limit(5).collect()]
    assert firsts == [r.AlleleID for r in table.orderBy("row_order").limit(5).collect()]


def test_missing_tokens_become_null(spark, scratch_dir):
    path = f"{scratch_dir}/maf.tsv"
    header = ["Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
              "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode"]
    # Made-up mutation lines for the test, with comment lines and missing-value tokens.
    lines = ["#version 2.4", "\t".join(header),
             "\t".join(["TP53", "chr17", "100", "100", "C", "T", "NA", "SNP", "S1"]),
             "\t".join(["TP53", "chr17", "n/a", "101.0", "C", "-", "Silent", "SNP", ""])]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_maf(spark, path).orderBy("End_Position").collect()
    assert rows[0].Variant_Classification is None and rows[1].Start_Position is None
    assert rows[1].Tumor_Seq_Allele2 == "-" and rows[1].Tumor_Sample_Barcode is None and rows[1].End_Position == 101


def test_required_columns_are_listed(spark):
    df = spark.createDataFrame([(1,)], "a int")
    try:
        require_columns(df, ["a", "b", "c"], "input")
    except MissingColumnsError as e:
        assert "b, c" in str(e)
    else:
        raise AssertionError("missing columns must fail")


def test_hgnc_and_driver_files(spark, sf0001, scratch_dir):
    hgnc = load_table(spark, sf0001, "hgnc_genes")
    _tsv(hgnc.orderBy("row_order").drop("row_order"), f"{scratch_dir}/hgnc")
    back = read_hgnc(spark, f"{scratch_dir}/hgnc")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in HGNC_SCHEMA]
    assert back.count() == hgnc.count()
    drivers = load_table(spark, sf0001, "intogen_drivers").withColumnRenamed("PCT_SAMPLES_COHORT", "%_SAMPLES_COHORT")
    _tsv(drivers, f"{scratch_dir}/release/a/nested")
    import glob
    import os

    part = glob.glob(f"{scratch_dir}/release/a/nested/part-*.csv")[0]
    os.link(part, f"{scratch_dir}/release/a/nested/Compendium_Cancer_Genes.tsv")
    found = read_intogen(spark, f"{scratch_dir}/release")
    assert found.count() == drivers.count()


def test_stage_csv_round_trip_keeps_quotes_and_spaces(spark, scratch_dir):
    # Made-up free text with quotes, commas and padding.
    df = spark.createDataFrame([(1, ' padded "quoted", text '), (2, None)], "id int, note string")
    write_stage(df, f"{scratch_dir}/stage", "csv")
    back = read_current(spark, f"{scratch_dir}/stage", "csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert F is not None


def test_stage_rewrite_adds_a_version_and_keeps_the_old_one(spark, scratch_dir):
    stage = f"{scratch_dir}/versions"
    first = write_stage(spark.range(3), stage)
    second = write_stage(spark.range(5), stage)
    assert first != second and current_version(spark, stage) == second
    assert read_current(spark, stage).count() == 5
    assert spark.read.parquet(first).count() == 3
    with pytest.raises(AnalysisException):  # a plain read finds no version rather than both
        spark.read.parquet(stage)
    with pytest.raises(FileNotFoundError):
        current_version(spark, f"{scratch_dir}/nothing")
    assert default_stage(spark, "x", "/a") != default_stage(spark, "x", "/b")


def test_row_order_follows_files_then_lines(spark, sf001, scratch_dir):
    table = _without_tabs(load_table(spark, sf001, "clinvar_variants"))
    dump = table.repartitionByRange(3, "row_order").sortWithinPartitions("row_order").drop("row_order") \
        .withColumnRenamed("AlleleID", "#AlleleID")
    dump.write.mode("overwrite").option("sep", "\t").option("header", "true").option("nullValue", "") \
        .option("quote", "\u0000").option("comment", "\u0001").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").option("maxRecordsPerFile", 2000).csv(f"{scratch_dir}/dump")
    back = read_clinvar(spark, f"{scratch_dir}/dump")
    got = [(r.row_order, r.AlleleID, r.Assembly) for r in back.orderBy("row_order").collect()]
    want = [(r.AlleleID, r.Assembly) for r in table.orderBy("row_order").collect()]
    assert [g[0] for g in got] == list(range(len(want)))
    assert [g[1:] for g in got] == want


def test_headers_are_found_in_one_pass_over_the_files(spark, scratch_dir, monkeypatch):
    names = [f.name for f in HGNC_SCHEMA.fields if f.name != "row_order"]
    # made-up gene records: empty lines fill the first input splits, and one file has no record
    for file, order, blank, records in (("a", names, 200, ["A1", "A2"]), ("b", names[::-1], 0, ["B1"]), ("c", names, 3, []), ("d", names, 0, ["D1", "", "D2"])):
        lines = [""] * blank + ["\t".join(order)] + ["\t".join(r if c == "symbol" else "x" for c in order) if r else "" for r in records]
        with open(f"{scratch_dir}/{file}.tsv", "w") as out:
            out.write("\n".join(lines) + "\n")
    plans = []
    monkeypatch.setattr(files, "file_headers", lambda lines, *more: plans.append(lines._jdf.queryExecution().executedPlan().toString()) or file_headers(lines, *more))
    small_splits = spark.newSession()
    small_splits.conf.set("spark.sql.files.maxPartitionBytes", "100")
    got = files.read_records(small_splits, f"{scratch_dir}/*.tsv", HGNC_SCHEMA, "gene file").orderBy("row_order").collect()
    assert [(r.row_order, r.symbol, r.hgnc_id) for r in got] == [(200, "A1", "x"), (201, "A2", "x"), (202, "B1", "x"), (206, "D1", "x"), (208, "D2", "x")]
    assert [plan.count("FileScan text") for plan in plans] == [1]


def test_maf_compression_is_decided_by_content(spark, scratch_dir):
    import gzip
    import os

    header = ["Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
              "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode"]
    # Made-up mutation lines for the test.
    text = "\n".join(["#version 2.4", "\t".join(header),
                      "\t".join(["TP53", "chr17", "100", "100", "C", "T", "Silent", "SNP", "S1"]),
                      "\t".join(["ATM", "chr11", "200", "200", "G", "A", "Missense_Mutation", "SNP", "S2"])]) + "\n"
    folder = os.path.join(scratch_dir, "maf")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "a.maf.gz"), "wt") as fh:  # named and compressed
        fh.write(text)
    with gzip.open(os.path.join(folder, "b.maf"), "wt") as fh:  # compressed, misnamed
        fh.write(text)
    with open(os.path.join(folder, "c.maf.gz"), "w") as fh:  # plain, misnamed
        fh.write(text)
    with open(os.path.join(folder, "d.maf"), "w") as fh:  # plain, named
        fh.write(text)
    rows = read_maf(spark, folder).collect()
    assert len(rows) == 8
    assert sorted({(r.Hugo_Symbol, r.End_Position) for r in rows}) == [("ATM", 200), ("TP53", 100)]


def test_files_are_read_by_column_name(spark, sf0001, scratch_dir):
    names = ["Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
             "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode"]
    # Made-up mutation lines for the test.
    call = dict(zip(names, ["TP53", "chr17", "100", "100", "C", "T", "Silent", "SNP", "S1"]))
    for k, order in enumerate([names, names[::-1], ["Further", *names[3:], *names[:3]]]):
        with open(f"{scratch_dir}/{k}.maf", "w") as fh:
            fh.write("\n".join(["#version", "", "\t".join(order), "\t".join(call.get(c, "x") for c in order), "#end"]) + "\n")
    rows = read_maf(spark, f"{scratch_dir}/*.maf").select(names).collect()
    assert [[str(v) for v in r] for r in rows] == [list(call.values())] * 3
    with open(f"{scratch_dir}/short.maf", "w") as fh:
        fh.write("\t".join(names[1:]) + "\n")
    with pytest.raises(MissingColumnsError, match="short.maf lacks: Hugo_Symbol"):
        read_maf(spark, f"{scratch_dir}/*.maf")

    table = _without_tabs(load_table(spark, sf0001, "clinvar_variants")).drop("row_order")
    for k, order in enumerate([table.columns, table.columns[::-1]]):
        half = table.filter(F.pmod("VariationID", F.lit(2)) == k).select(order)
        _tsv(half.withColumnRenamed("AlleleID", "#AlleleID"), f"{scratch_dir}/dump/{k}")
    back = read_clinvar(spark, [f"{scratch_dir}/dump/0", f"{scratch_dir}/dump/1"]).drop("row_order")
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_misnamed_gzip_file_is_unpacked_in_pieces(spark, scratch_dir):
    import gzip
    import os
    import random

    names = ["Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
             "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode"]
    rng, path = random.Random(4), f"{scratch_dir}/large.maf"
    rows = [["TP53", "chr17", str(k), str(k), "A", "T", "Silent", "SNP", f"sample-{rng.getrandbits(60)}"] for k in range(60_000)]
    text = "\n".join("\t".join(row) for row in [names, *rows]).encode()
    with open(path, "wb") as out:  # packed in two parts, as appended files are
        out.write(gzip.compress(text[:999_999]) + gzip.compress(text[999_999:]))
    assert os.path.getsize(path) > 500_000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = read_maf(spark, path).orderBy("End_Position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [[r[c] if c != "End_Position" else str(r[c]) for c in names] for r in found] == rows
