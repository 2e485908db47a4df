"""Plan checks: pushdown and pruning reach the scan, no Python in the data jobs, and the
results do not depend on how the input is partitioned."""

from __future__ import annotations

import pathlib

import pytest

from variantlab.operators import somatic as S
from variantlab.operators import variants as V
from variantlab.plans import annotation, clinical, features, somatic
from variantlab.sources.buckets import _table_name
from variantlab.sources.files import read_current
from variantlab.sources.tables import load_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_pushes_filters_to_the_scan(spark, sf0001):
    plan = plan_of(clinical.ingest_variants(spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for f in ("IsNotNull(Assembly)", "EqualTo(Assembly,GRCh38)", "IsNotNull(ClinicalSignificance)"):
        assert f in pushed
    # First-record selection is an aggregate with a map-side partial phase, not a window.
    assert "partial_min" in plan and "Window" not in plan


def test_somatic_calls_read_only_needed_columns(spark, sf0001):
    plan = plan_of(somatic.somatic_recurrence(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("t_depth", "HGVSp_Short", "Matched_Norm_Sample_Barcode", "file_id", "Entrez_Gene_Id"):
        assert unused not in scan
    assert "PushedFilters: [In(Hugo_Symbol" in scan


@pytest.mark.parametrize("job", [
    clinical.preprocess_variants, somatic.somatic_integration, annotation.annotate_variants,
    features.sanitize_features, somatic.sample_mutation_burden, somatic.panel_gene_comutation,
])
def test_data_jobs_run_no_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_gene_tables_are_broadcast(spark, sf0001):
    plan = plan_of(annotation.annotate_variants(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 3


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = load_table(spark, sf001, "clinvar_variants")
    calls = load_table(spark, sf001, "tumour_mutations")
    one = sorted(V.ingest_variants(raw.coalesce(1)).collect())
    seven = sorted(V.ingest_variants(raw.repartition(7)).collect())
    assert one == seven
    a = sorted(S.somatic_recurrence(S.somatic_calls(calls.coalesce(1))).collect())
    b = sorted(S.somatic_recurrence(S.somatic_calls(calls.repartition(7))).collect())
    assert a == b


def test_hotspots_keep_top_rows_before_the_shuffle(spark, sf0001):
    plan = plan_of(somatic.somatic_hotspots_top(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_recurrence_combines_before_each_shuffle(spark, sf0001):
    plan = plan_of(somatic.somatic_recurrence(spark, sf0001))
    assert plan.count("partial_count") >= 2
    assert "collect_list" not in plan


def test_streaming_recurrence_state_has_no_sample_sets(spark):
    from variantlab.sources.tables import MUTATION_SCHEMA
    from variantlab.streaming.recurrence import pair_state

    state = pair_state(spark.createDataFrame([], MUTATION_SCHEMA))
    assert "Tumor_Sample_Barcode" in state.columns
    assert [f.name for f in state.schema.fields if f.dataType.typeName() == "array"] == ["_classes", "_types"]


def test_library_writers_never_overwrite_or_delete():
    root = pathlib.Path(__file__).resolve().parent.parent / "variantlab"
    banned = ('mode("overwrite")', ".overwrite()", "rmtree", "os.remove", "unlink(", ".delete(")
    found = [(p.name, b) for p in root.rglob("*.py") for b in banned if b in p.read_text()]
    assert found == []


def test_stored_sides_match_without_a_shuffle(spark, sf0001, scratch_dir):
    somatic.store_match_sides(spark, sf0001, scratch_dir, buckets=5)
    layout = read_current(spark, f"{scratch_dir}/layout", "json").first()
    other = spark.newSession()
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for known in (True, False):  # the second time as in a session whose catalog lacks the tables
        matches = somatic.stored_matches(other, scratch_dir)
        plan = plan_of(matches)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        ranked = S.rank_somatic_matches(matches).collect()
        assert sorted(ranked) == sorted(somatic.rank_somatic_matches(spark, sf0001).collect())
        if known:
            for folder in (layout.variants, layout.recurrence):
                spark.sql(f"DROP TABLE {_table_name(folder)}")  # external: the files stay
