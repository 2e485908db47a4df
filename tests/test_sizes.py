"""Results must not depend on table size settings, caches or unused columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from variantlab.ml import prepare
from variantlab.operators.variants import ingest_variants
from variantlab.plans import clinical
from variantlab.sources.responses import civic_records
from variantlab.sources.tables import load_table


def test_split_is_the_same_for_any_bucket_count(spark, monkeypatch):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    split = lambda: {r.id for r in prepare.stratified_split(rows, "label", "id").filter("split = 'test'").collect()}
    whole = split()
    monkeypatch.setattr(prepare, "ROWS_PER_BUCKET", 20)
    assert split() == whole and len(whole) == 200


def test_added_files_are_seen(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/civic_responses.parquet"
    rows = spark.read.parquet(f"{sf0001}/civic_responses.parquet").limit(5)
    rows.write.parquet(path)
    before = load_table(spark, scratch_dir, "civic_responses").count()
    rows.write.mode("append").parquet(path)
    assert load_table(spark, scratch_dir, "civic_responses").count() == 2 * before


def test_first_records_read_only_the_columns_in_use(spark, sf0001):
    plan = ingest_variants(clinical.clinvar(spark, sf0001)).groupBy("Type").count()._jdf.queryExecution().executedPlan().toString()
    assert "PhenotypeList" not in plan and "row_order" in plan


def test_any_error_form_skips_the_answer(spark):
    # made-up answers of a lookup service
    node = '"data": {"genes": {"nodes": [{"id": 1, "name": "ATM", "entrezId": 2, "description": "d"}]}}'
    bodies = [f'{{"errors": ["boom"], {node}}}', f'{{"errors": [{{"message": "boom"}}], {node}}}', f'{{"errors": [], {node}}}']
    pages = spark.createDataFrame([(f"G{k}", 200, b) for k, b in enumerate(bodies)], "symbol string, status int, body string")
    assert civic_records(pages).count() == 1
