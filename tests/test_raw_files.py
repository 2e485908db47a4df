"""Mutation calls and release comparison from tables of raw lines."""

from __future__ import annotations

import os

import pytest

from variantlab.plans import raw_files
from variantlab.plans.raw_files import compare_releases, read_mutation_files
from variantlab.sources.files import MAF_REQUIRED, read_current
from variantlab.sources.tables import CLINVAR_SCHEMA, SCHEMAS, MissingColumnsError


def test_mutation_lines_by_column_name(spark, scratch_dir):
    # Made-up mutation files: the second has another column order, the third lacks a column.
    values = ["TP53", "chr17", "100", "100", "C", "-", "N/A", "SNP", "S1"]
    files = [
        (1, ["#version", "\t".join(MAF_REQUIRED), "\t".join(values), "", "\t".join(values[:5]), "#end"]),
        (2, ["\t".join(["More", *MAF_REQUIRED[::-1]]), "\t".join(["x", *values[::-1]])]),
        (3, ["\t".join(MAF_REQUIRED[1:]), "\t".join(values[1:])]),
        (4, ["#only a comment"]),
    ]
    rows = [(n * 100 + k, n, line) for n, lines in files for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_no long, line string").repartition(3).write.parquet(f"{scratch_dir}/mutation_file_lines.parquet")
    got = sorted(tuple(r) for r in read_mutation_files(spark, scratch_dir, f"{scratch_dir}/report").collect())
    want = [None if v == "N/A" else v for v in values]
    assert got == [(102, 1, *want), (104, 1, *want[:5], None, None, None, None), (201, 2, *want)]
    report = read_current(spark, f"{scratch_dir}/report", "json").collect()
    assert [(r.file_no, r.missing) for r in report] == [(3, ["Hugo_Symbol"])]


def _release(number: int, first_line: int, classes: dict[int, str], columns: list[str]) -> list[tuple]:
    """Made-up dump lines: one GRCh38 record of TP53 for each variant and significance."""
    lines = ["\t".join("#AlleleID" if c == "AlleleID" else c for c in columns)]
    for variant, significance in classes.items():
        record = {"AlleleID": "1", "VariationID": str(variant), "GeneSymbol": "TP53", "Assembly": "GRCh38",
                  "ClinicalSignificance": significance, "Start": "5", "Stop": "5"}
        lines.append("\t".join(record.get(c, "") for c in columns))
    return [(first_line + k, number * 10, number, line) for k, line in enumerate(lines)]


def test_compare_releases(spark, scratch_dir):
    columns = [f.name for f in CLINVAR_SCHEMA.fields if f.name != "row_order"]
    rows = [
        *_release(1, 100, {1: "Benign", 2: "Pathogenic", 3: "Benign"}, columns),
        *_release(2, 200, {1: "Likely benign", 2: "Benign", 4: "Pathogenic"}, columns[::-1]),
        *_release(5, 300, {1: "Benign", 2: "Benign", 3: "Benign", 4: "Pathogenic"}, [columns[0], "New", *columns[1:]]),
    ]
    kind = "line_id long, file_no long, release long, line string"
    spark.createDataFrame(rows, kind).repartition(3).write.parquet(f"{scratch_dir}/a/variant_release_lines.parquet")
    assert sorted(tuple(r) for r in compare_releases(spark, f"{scratch_dir}/a").collect()) == [
        (1, 2, 2, "reclassified", "pathogenic", "benign"),
        (1, 2, 3, "removed", "benign", None),
        (1, 2, 4, "added", None, "pathogenic"),
        (2, 5, 3, "added", None, "benign"),
    ]
    spark.createDataFrame(_release(1, 1, {}, columns[1:]), kind).write.parquet(f"{scratch_dir}/b/variant_release_lines.parquet")
    with pytest.raises(MissingColumnsError, match="AlleleID"):
        compare_releases(spark, f"{scratch_dir}/b")


def test_raw_dumps_load_into_typed_tables(spark, scratch_dir):
    values = ["tab\tline\nend", 'quote " and \\ back\\tslash', "  padded  ", "NA", "", "cr\r"]
    escape = lambda v: v.replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")
    for table, aliases in raw_files.RAW_SOURCES.items():
        names = [f.name for f in SCHEMAS[table].fields if f.name != "row_order"]
        os.makedirs(f"{scratch_dir}/{table}")
        for part in range(2):  # the second file has its columns the other way round
            order = names[:: 1 - 2 * part]
            rows = [[("7" if SCHEMAS[table][c].dataType.simpleString() == "bigint" else escape(v)) for c in order] for v in values]
            with open(f"{scratch_dir}/{table}/{part}.tsv", "w", newline="") as out:
                out.write("\n".join("\t".join(r) for r in [[aliases.get(c, c) for c in order], *rows]) + "\n")
    found = raw_files.load_raw_sources(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert {(r.source, r.column_name): (r.data_type, r.rows, r.missing, r.distinct_values) for r in found} == {
        (t, f.name): ("bigint", 12, 0, 1) if f.dataType.simpleString() == "bigint" else ("string", 12, 4, 4)
        for t in raw_files.RAW_SOURCES for f in SCHEMAS[t].fields if f.name != "row_order"
    }
    genes = read_current(spark, f"{scratch_dir}/out/hgnc_genes").orderBy("row_order").collect()
    assert [r.row_order for r in genes] == list(range(12))
    assert [r.name for r in genes] == [v if v not in ("NA", "") else None for v in values] * 2
    with open(f"{scratch_dir}/hgnc_genes/2.tsv", "w") as out:
        out.write("symbol\tname\n")
    with pytest.raises(MissingColumnsError, match="2.tsv lacks: hgnc_id, locus_group"):
        raw_files.load_raw_sources(spark, scratch_dir)


def test_column_report_sends_values_without_names(spark):
    table = spark.createDataFrame([(1, "a", 0), (1, None, 1), (None, "a", 2), (2, "", 3)], "n long, text string, row_order long")
    report = raw_files.column_report(table)
    assert sorted(tuple(r) for r in report.collect()) == [("n", "bigint", 4, 1, 2), ("text", "string", 4, 1, 2)]
    exchanged = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanged and not any("column_name" in line or "data_type" in line for line in exchanged)
    assert raw_files.column_report(table.limit(0)).collect() == []
