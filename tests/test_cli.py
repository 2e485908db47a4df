"""The command line lists the jobs and runs one into an output folder."""

from __future__ import annotations

from variantlab.__main__ import jobs, main
from variantlab.sources.files import read_current


def test_lists_jobs():
    found = jobs()
    for name in ("ingest_variants", "somatic_integration", "annotate_variants", "train_tree_v1", "record_revisions"):
        assert name in found
    assert "write_variants" not in found and "predictions" not in found


def test_runs_a_job(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/summary"
    assert main(["run", "somatic_summary", sf0001, out, "--format", "json"]) == 0
    rows = read_current(spark, out, "json").collect()
    assert len(rows) == 1 and rows[0].tcga_project == "TCGA-BRCA"
    assert main(["run", "no_such_job", sf0001, out]) == 2
