"""Edge cases of the row-level operators on small rows built here (odd rows included)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.functions.columns import normalize_symbol, strip, to_number, truncate_to_long
from variantlab.operators import annotate as A
from variantlab.operators import features as FE
from variantlab.operators import somatic as S
from variantlab.operators import variants as V
from variantlab.sources.responses import civic_records, ensembl_records, file_manifest, preferred_file
from variantlab.sources.tables import CLINVAR_SCHEMA, MUTATION_SCHEMA


def variants(spark, rows):
    """Rows given as dicts over the clinical variant columns; the rest are null."""
    names = CLINVAR_SCHEMA.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, CLINVAR_SCHEMA)


def base(i, **kw):
    row = {"AlleleID": i, "Type": "single nucleotide variant", "GeneSymbol": "BRCA1",
           "ClinicalSignificance": "Pathogenic", "Assembly": "GRCh38", "Chromosome": "17",
           "Start": 100, "Stop": 100, "ReferenceAllele": "A", "AlternateAllele": "G",
           "VariationID": i, "row_order": i}
    row.update(kw)
    return row


def test_strip_removes_unicode_whitespace(spark):
    df = spark.createDataFrame([(" a\t",), (" b　",), (None,), ("\n",)], "x string")
    got = [r[0] for r in df.select(strip(F.col("x"))).collect()]
    assert got == ["a", "b", None, ""]


def test_to_number_is_lenient(spark):
    df = spark.createDataFrame([(" 12.0 ",), ("12.7",), ("abc",), ("1d",), ("",), (None,), ("nan",), ("-3e2",)],
                               "x string")
    got = [r[0] for r in df.select(truncate_to_long(to_number(F.col("x")))).collect()]
    assert got == [12, 12, None, None, None, None, None, -300]


def test_panel_filter_is_exact_and_untrimmed(spark):
    rows = [base(1, GeneSymbol="DCTN5;PALB2"), base(2, GeneSymbol="DCTN5; PALB2"), base(3, GeneSymbol="BRCA1P1"),
            base(4, GeneSymbol="brca1"), base(5, GeneSymbol=None)]
    kept = [r.VariationID for r in V.filter_gene_panel(variants(spark, rows)).collect()]
    assert kept == [1]


def test_classified_filter(spark):
    rows = [base(1, ClinicalSignificance="-"), base(2, ClinicalSignificance=" - \t"),
            base(3, ClinicalSignificance=None), base(4, Assembly="GRCh37"), base(5)]
    kept = [r.VariationID for r in V.filter_classified(variants(spark, rows)).collect()]
    assert kept == [5]


def test_ingest_keeps_first_record_per_variant(spark):
    rows = [base(1, VariationID=7, row_order=30, ClinicalSignificance="Benign"),
            base(2, VariationID=7, row_order=10),
            base(3, VariationID=7, row_order=20, GeneSymbol="EGFR"),  # not in panel: ignored
            base(4, VariationID=8, row_order=5),
            base(5, VariationID=8, row_order=5)]  # an exact copy of a row order
    out = {r.VariationID: r.row_order for r in V.ingest_variants(variants(spark, rows)).collect()}
    assert out == {7: 10, 8: 5}


def test_primary_gene_follows_panel_order(spark):
    rows = [base(1, GeneSymbol="ATM;BRCA1"), base(2, GeneSymbol="DCTN5; PALB2"), base(3, GeneSymbol="EGFR")]
    df = variants(spark, rows).select("VariationID", V.primary_gene(F.col("GeneSymbol")).alias("g"))
    assert {r.VariationID: r.g for r in df.collect()} == {1: "BRCA1", 2: "PALB2", 3: None}


def test_significance_classes(spark):
    texts = ["Likely pathogenic, low penetrance", "Uncertain significance", " BENIGN ",
             "Conflicting classifications of pathogenicity", "Conflicting interpretations of pathogenicity",
             "Pathogenic, low penetrance", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(V.significance_class(F.col("s"))).collect()]
    assert got == ["pathogenic", "uncertain", "benign", "conflicting", None, None, None]


def test_variant_flags(spark):
    rows = [base(1, Type="Duplication"), base(2, Type=None), base(3, Type="Deletion", Start=10, Stop=14),
            base(4, Start=None)]
    out = {r.VariationID: (r.IsSNV, r.IsIndel, r.VariantLength)
           for r in V.label_variants(variants(spark, rows)).collect()}
    assert out[1][:2] == (0, 0) and out[2][:2] == (0, 0)
    assert out[3] == (0, 1, 5) and out[4][2] is None


def test_allele_and_review_features(spark):
    rows = [base(1, ReferenceAllele=None, AlternateAllele="na", ReviewStatus="reviewed by Expert Panel",
                 NumberSubmitters=None),
            base(2, ReviewStatus="practice guideline", NumberSubmitters=2)]
    clean = V.preprocess_variants(variants(spark, rows))
    out = {r.VariationID: r for r in FE.allele_review_features(clean).collect()}
    assert (out[1].ReferenceAlleleLength, out[1].AlternateAlleleLength, out[1].AlleleLengthDifference) == (0, 2, 2)
    assert out[1].HasExpertReview == 1 and out[1].HasMultipleSubmitters == 0 and out[1].NumberSubmitters is None
    assert out[2].HasMultipleSubmitters == 1


def test_review_score_weakest_wins(spark):
    df = spark.createDataFrame([("expert panel, single submitter",), ("practice guideline",),
                                ("criteria provided, multiple submitters",), (None,), ("no assertion",)], "s string")
    got = [r[0] for r in df.select(FE.review_score_column(F.col("s"))).collect()]
    assert got == [1, 4, 2, 0, 0]


def test_binary_target_drops_unclear_labels(spark):
    rows = [base(1, ClinicalSignificance="Likely pathogenic, low penetrance"),
            base(2, ClinicalSignificance="Uncertain significance"), base(3, ClinicalSignificance="Benign/Likely benign"),
            base(4)]
    clean = V.preprocess_variants(variants(spark, rows))
    got = {r.VariationID: r.Target for r in FE.binary_target(clean).collect()}
    assert got == {3: 0, 4: 1}


def mutations(spark, rows):
    names = MUTATION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MUTATION_SCHEMA)


def call(**kw):
    row = {"Hugo_Symbol": "TP53", "Chromosome": "chr17", "Start_Position": "100", "End_Position": 100,
           "Reference_Allele": "C", "Tumor_Seq_Allele2": "T", "Variant_Classification": "Silent",
           "Variant_Type": "SNP", "Tumor_Sample_Barcode": "S1"}
    row.update(kw)
    return row


def test_recurrence_counts_samples_rows_and_null_classes(spark):
    rows = [call(), call(), call(Tumor_Sample_Barcode=None, Variant_Classification=None),
            call(Start_Position="100.0"), call(Start_Position="abc"), call(Chromosome="17")]
    rec = S.somatic_recurrence(S.somatic_calls(mutations(spark, rows))).collect()
    assert len(rec) == 1
    r = rec[0]
    assert (r.Chromosome, r.Start_Position) == ("17", 100)
    assert (r.TCGA_SampleCount, r.TCGA_MutationCount, r.TCGA_VariantClassifications) == (1, 5, "Silent;nan")


def test_recurrence_of_a_hot_locus_matches_brute_force(spark):
    classes = ["Missense_Mutation", "Silent", None, "Nonsense_Mutation"]
    types = ["SNP", "DNP", None]
    rows = [call(Tumor_Sample_Barcode=f"S{i % 300}", Variant_Classification=classes[i % 4],
                 Variant_Type=types[i % 3]) for i in range(1200)]
    rows += [call(Tumor_Sample_Barcode=None), call(Tumor_Sample_Barcode=None), call(Start_Position="101")]
    rows += rows[:50]
    rec = {r.Start_Position: r for r in S.somatic_recurrence(S.somatic_calls(mutations(spark, rows))).collect()}
    for start, r in rec.items():
        here = [x for x in rows if int(x["Start_Position"]) == start]
        samples = {x["Tumor_Sample_Barcode"] for x in here if x["Tumor_Sample_Barcode"] is not None}
        assert r.TCGA_SampleCount == len(samples)
        assert r.TCGA_MutationCount == len(here)
        assert r.TCGA_VariantClassifications == ";".join(sorted({x["Variant_Classification"] or "nan" for x in here}))
        assert r.TCGA_VariantTypes == ";".join(sorted({x["Variant_Type"] or "nan" for x in here}))
    assert sorted(rec) == [100, 101]


def test_quarantine_reasons(spark):
    rows = [call(Chromosome=None), call(Start_Position="unknown"), call(Tumor_Seq_Allele2=None),
            call(Start_Position=None, Reference_Allele=None), call(), call(Hugo_Symbol="EGFR", Chromosome=None)]
    got = sorted(r.reason for r in S.quarantine_mutations(mutations(spark, rows)).collect())
    assert got == ["bad_start", "bad_start", "missing_allele", "missing_chromosome"]


def test_comutation_counts_distinct_samples(spark):
    rows = [call(), call(Hugo_Symbol="ATM"), call(Hugo_Symbol="ATM"), call(Tumor_Sample_Barcode="S2"),
            call(Tumor_Sample_Barcode="S2", Hugo_Symbol="BRCA1"), call(Tumor_Sample_Barcode=None, Hugo_Symbol="ATM")]
    got = {(r.gene_a, r.gene_b): r.samples for r in S.panel_gene_comutation(S.somatic_calls(mutations(spark, rows))).collect()}
    assert got == {("ATM", "TP53"): 1, ("BRCA1", "TP53"): 1}


def test_clean_hgnc_keeps_first_approved(spark):
    schema = "hgnc_id string, symbol string, name string, locus_group string, locus_type string, status string, " \
             "location string, alias_symbol string, prev_symbol string, gene_group string, entrez_id bigint, " \
             "ensembl_gene_id string, row_order bigint"
    rows = [("H1", "ATM", "w", None, None, "Entry Withdrawn", None, None, None, None, 1, "E1", 1),
            ("H2", " atm ", "a", "protein-coding gene", None, "Approved", None, "X", None, None, 2, "E2", 2),
            ("H3", "ATM", "b", None, None, "Approved", None, None, None, None, 3, "E3", 3)]
    out = A.clean_hgnc(spark.createDataFrame(rows, schema)).collect()
    assert [(r.hgnc_id, r.symbol, r.IsProteinCoding, r.HasAliasSymbol) for r in out] == [("H2", "ATM", 1, 1)]


def driver_rows(spark, rows):
    schema = "SYMBOL string, TRANSCRIPT string, COHORT string, CANCER_TYPE string, METHODS string, ROLE string, " \
             "IS_DRIVER string, MUTATIONS string, SAMPLES string, PCT_SAMPLES_COHORT string, " \
             "QVALUE_COMBINATION string, TOTAL_SAMPLES string"
    return spark.createDataFrame(rows, schema)


def test_driver_genes_aggregates(spark):
    rows = [("TP53", "T1", "C1", "BRCA", "m1", "LoF", " TRUE ", "NA", None, "0.5", "0", "100"),
            ("tp53 ", "T1", None, None, "m1", "lof", "true", "", None, None, None, None),
            ("TP53", "T2", "C2", "x", None, None, "1", "5", "1", "0.1", "0.1", "50"),
            (None, "T3", "C3", "y", None, None, "True", "1", "1", None, None, None)]
    cleaned = A.clean_intogen(driver_rows(spark, rows))
    assert cleaned.count() == 2
    g = A.driver_genes(cleaned).collect()[0]
    assert g.SYMBOL == "TP53" and g.IntOGenCancerTypes == "BRCA" and g.IntOGenCancerTypeCount == 2
    assert g.IntOGenCohortCount == 1 and g.IntOGenTotalMutations == 0.0 and g.IntOGenMinQValue == 0.0
    assert g.IntOGenRoles == "LoF|lof" and (g.IntOGenHasLoFRole, g.IntOGenHasActivatingRole) == (1, 0)


def test_driver_features_bounds(spark):
    schema = "SYMBOL string, IntOGenMinQValue double, IntOGenDriverRecords bigint, IntOGenCancerTypeCount bigint, " \
             "IntOGenCohortCount bigint, IntOGenTotalMutations double, IntOGenTotalMutatedSamples double"
    rows = [("A", None, 1, 1, 1, 0.0, 0.0), ("B", 0.0, 1, 1, 1, 0.0, 0.0), ("C", 0.01, 1, 1, 1, 0.0, 0.0),
            ("D", 5.0, 1, 1, 1, 0.0, 0.0)]
    got = {r.SYMBOL: r.IntOGenEvidenceScore for r in A.driver_features(spark.createDataFrame(rows, schema)).collect()}
    assert got["A"] == 0.0 and math.isclose(got["B"], 300.0) and math.isclose(got["C"], 2.0) and got["D"] == 0.0
    assert math.copysign(1.0, got["A"]) == 1.0


def test_enrich_intogen_fills_misses(spark):
    clean = V.preprocess_variants(variants(spark, [base(1, GeneSymbol="AKT1")]))
    genes = A.driver_genes(A.clean_intogen(driver_rows(spark, [
        ("TP53", "T1", "C1", "BRCA", "m", "LoF", "True", "1", "1", "0.1", "0.1", "10")])))
    r = A.enrich_intogen(clean, genes).collect()[0]
    assert r.IntOGenDriverRecords == 0 and r.IntOGenRoles == "Not annotated" and r.IntOGenMinQValue is None


def test_first_listed_gene(spark):
    df = spark.createDataFrame([("DCTN5;PALB2",), ("; ATM",), (";",)], "g string")
    got = [r[0] for r in df.select(A.first_listed_gene(F.col("g"))).collect()]
    assert got == ["DCTN5", "ATM", ""]


def test_ensembl_annotation_prefixes_clashing_columns(spark):
    left = spark.createDataFrame([(1, "ATM", "ENSG_H")], "VariationID bigint, GeneSymbol string, ensembl_gene_id string")
    records = spark.createDataFrame([("ATM", "ENSG_E", *[None] * (len(A.ENSEMBL_COLUMNS) - 1))], ", ".join(f"{c} string" for c in ["symbol", *A.ENSEMBL_COLUMNS]))
    r = A.ensembl_annotation(left, records).collect()[0]
    assert r.hgnc_ensembl_gene_id == "ENSG_H" and r.ensembl_gene_id == "ENSG_E"
    padded = left.withColumn("GeneSymbol", F.lit(" ATM"))  # white space: no match
    assert A.ensembl_annotation(padded, records).collect()[0].ensembl_gene_id is None


def test_duplicate_keys_guard(spark):
    dim = spark.createDataFrame([("A",), ("A",), ("B",)], "symbol string")
    empty = spark.createDataFrame([], "SYMBOL string")
    look = spark.createDataFrame([], "GeneSymbol string")
    out = A.duplicate_annotation_keys(dim, empty, look).collect()
    assert [(r.side, r.key_value, r.rows) for r in out] == [("hgnc", "A", 2)]
    try:
        A.assert_unique_keys(A.duplicate_annotation_keys(dim, empty, look))
    except A.DuplicateKeyError:
        pass
    else:
        raise AssertionError("repeated keys must fail the join")


def test_location_flags(spark):
    df = spark.createDataFrame([("A", "17q21.31"), ("B", "Xp22 and Yp11"), ("C", "mitochondria"), ("D", None),
                                ("E", " yq11 ")], "symbol string, location string")
    got = {r.symbol: (r.HasChromosomeLocation, r.IsAutosomalGene, r.IsXChromosomeGene, r.IsYChromosomeGene)
           for r in A.location_features(df).collect()}
    assert got == {"A": (1, 1, 0, 0), "B": (1, 0, 1, 0), "C": (1, 0, 0, 0), "D": (0, 0, 0, 0), "E": (1, 0, 0, 1)}


def test_sanitize_turns_junk_into_zero(spark):
    df = spark.createDataFrame([(1, "inf", 1), (2, "-inf", 0), (3, "abc", 1), (4, None, 0), (5, "2.5", 1)],
                               "VariationID bigint, Start string, Target int")
    got = {r.VariationID: r.Start for r in FE.sanitize_features(df, ["Start"]).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: 2.5}


def test_constant_features(spark):
    df = spark.createDataFrame([(None, None, 1, 2), (None, 1, 1, 3)], "a int, b int, c int, d int")
    got = {r.feature: r.removed for r in FE.constant_features(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": True, "b": False, "c": True, "d": False}
    empty = spark.createDataFrame([], "a int")
    assert FE.constant_features(empty, ["a"]).collect()[0].removed is True


def test_normalize_symbol(spark):
    df = spark.createDataFrame([(" brca1 ",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_symbol(F.col("s"))).collect()] == ["BRCA1", ""]


def test_stored_responses(spark):
    ens = spark.createDataFrame([
        ("A", 200, '{"id": "E1", "seq_region_name": "1", "start": 5, "end": 9, "strand": -1, "assembly_name": "x"}'),
        ("B", 500, ""), ("C", 429, '{"error": "slow down"}')], "symbol string, status int, body string")
    got = {r.symbol: (r.ensembl_gene_id, r.ensembl_start, r.ensembl_biotype) for r in ensembl_records(ens).collect()}
    assert got == {"A": ("E1", 5, None), "B": (None, None, None), "C": (None, None, None)}
    civ = spark.createDataFrame([
        ("A", 200, '{"data": {"genes": {"nodes": [{"id": 1, "name": "A", "entrezId": 2, "description": "d"}]}}}'),
        ("B", 200, '{"data": {"genes": {"nodes": []}}}'), ("C", 200, '{"errors": [{"message": "x"}], "data": null}')],
        "symbol string, status int, body string")
    assert [(r.symbol, r.civic_id) for r in civic_records(civ).collect()] == [("A", 1)]


def test_failed_description_request_fails(spark):
    civ = spark.createDataFrame([("A", 500, "")], "symbol string, status int, body string")
    try:
        civic_records(civ).collect()
    except Exception as e:
        assert "gene-description request failed" in str(e)
    else:
        raise AssertionError("a non-200 answer must fail the job")


def test_manifest_and_preferred_file(spark):
    def hit(fid, size, workflow=None, access="open", project="TCGA-BRCA"):
        h = {"file_id": fid, "file_name": fid + ".maf", "access": access, "data_category": "Simple Nucleotide Variation",
             "data_type": "Masked Somatic Mutation", "data_format": "MAF",
             "cases": [{"project": {"project_id": project}}]}
        if size is not None:
            h["file_size"] = size
        if workflow:
            h["analysis"] = {"workflow_type": workflow}
        return h

    import json

    pages = spark.createDataFrame([
        (1, 200, json.dumps({"data": {"hits": [hit("a", 10), hit("b", 99, access="controlled"), hit("c", None,
                                                                                                "Aliquot Ensemble Somatic Variant Merging and Masking")]}})),
        (2, 200, json.dumps({"data": {"hits": [hit("d", 5, "Aliquot Ensemble Somatic Variant Merging and Masking"),
                                               hit("e", 50, project="TCGA-OV")]}})),
        (3, 500, "")], T.StructType([T.StructField("page", T.LongType()), T.StructField("status", T.IntegerType()),
                                     T.StructField("body", T.StringType())]))
    manifest = file_manifest(pages)
    got = {r.file_id: r.workflow_type for r in manifest.collect()}
    assert got == {"a": "Unknown", "c": "Aliquot Ensemble Somatic Variant Merging and Masking",
                   "d": "Aliquot Ensemble Somatic Variant Merging and Masking"}
    assert preferred_file(manifest).collect()[0].file_id == "d"


def test_union_batches_prefers_earlier_batches(spark):
    later = variants(spark, [base(1, VariationID=9, row_order=1, ClinicalSignificance="Benign")])
    earlier = variants(spark, [base(2, VariationID=9, row_order=50)])
    out = V.keep_first(V.union_batches([earlier, later]), ["VariationID", "Assembly"]).collect()
    assert [r.AlleleID for r in out] == [2]
    empty = variants(spark, [])
    try:
        V.union_batches([empty, empty])
    except V.EmptyInputError:
        pass
    else:
        raise AssertionError("no rows at all must fail")


def test_one_hot_levels_that_names_do_not_tell_apart(spark):
    from variantlab.operators import features as FE

    df = spark.createDataFrame([(1, "Deletion"), (2, "deletion"), (3, "a.b"), (4, None)], "id int, Type string")
    levels = FE.fitted_levels(df, ["Type"])
    assert FE.one_hot(df, levels).columns == ["id", "Type_Deletion", "Type_a.b", "Type_deletion"]
    coded = FE.one_hot(df, levels, names=["x0", "x1", "x2"]).orderBy("id").select("x0", "x1", "x2")
    assert [tuple(r) for r in coded.collect()] == [(1, 0, 0), (0, 0, 1), (0, 1, 0), (0, 0, 0)]


def test_repeated_lines_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(S, "LINES_PER_TASK", 100)
    gene = F.when(F.col("id") % 3 > 0, F.concat(F.lit("G"), F.col("id") % 1500))
    lines = spark.range(3000).select((F.col("id") % 1500).alias("End_Position"), gene.alias("Hugo_Symbol"))
    found = S.distinct_mutation_rows(lines)
    assert sorted(map(str, found.collect())) == sorted(set(map(str, lines.collect())))
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 200


def test_only_lines_that_may_repeat_are_exchanged_whole(spark, monkeypatch):
    # a hash leaves out nulls, so the first two lines share theirs without being equal
    rows = [("A", None), (None, "A"), ("A", None), (None, None), (None, None), ("", "a"), ("", "A"), ("b", "c")]
    lines = spark.createDataFrame(rows, "Hugo_Symbol string, HGVSp_Short string")
    for sent in (2, 1):  # two hashes come again
        monkeypatch.setattr(S, "HASHES_SENT", sent)
        found = S.distinct_mutation_rows(lines)
        assert sorted(map(str, found.collect())) == sorted(set(map(str, lines.collect())))
        assert ("LeftAnti" in found._jdf.queryExecution().executedPlan().toString()) == (sent == 2)
    assert S.distinct_mutation_rows(lines.limit(0)).collect() == []
