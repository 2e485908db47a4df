"""Streaming and incremental jobs equal their batch results, across restarts and reruns."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from variantlab.operators import somatic as S
from variantlab.operators import variants as V
from variantlab.sources.tables import load_table
from variantlab.streaming import ingest, recurrence, refresh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_resumes_without_loss(spark, sf0001, scratch_dir):
    raw = load_table(spark, sf0001, "clinvar_variants")
    landing, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Later records arrive first: the slice with the highest row orders lands before the rest.
    cut = raw.agg(F.percentile_approx("row_order", 0.5)).first()[0]
    raw.filter(F.col("row_order") > cut).write.mode("append").parquet(landing)
    ingest.start_variant_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = ingest.ingested_variants(spark, table).count()
    raw.filter(F.col("row_order") <= cut).write.mode("append").parquet(landing)
    ingest.start_variant_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    ingest.start_variant_ingest(spark, landing, table, ckpt).awaitTermination()
    got = ingest.ingested_variants(spark, table)
    assert first > 0
    assert _rows(got) == _rows(V.ingest_variants(raw))


def batches_of(table):
    return len(list(Path(table).glob("batch-*")))


def test_many_small_files_arrive_in_one_batch_and_large_ones_in_several(spark, sf0001, scratch_dir, monkeypatch):
    raw = load_table(spark, sf0001, "clinvar_variants")
    landing = f"{scratch_dir}/in"
    raw.repartition(6).write.parquet(landing)
    ingest.start_variant_ingest(spark, landing, f"{scratch_dir}/small", f"{scratch_dir}/ckpt-1").awaitTermination()
    assert batches_of(f"{scratch_dir}/small") == 1
    largest = max(f.stat().st_size for f in Path(landing).glob("*.parquet"))
    monkeypatch.setattr(ingest, "BATCH_BYTES", 2 * largest)
    ingest.start_variant_ingest(spark, landing, f"{scratch_dir}/large", f"{scratch_dir}/ckpt-2").awaitTermination()
    assert 1 < batches_of(f"{scratch_dir}/large") < 6
    assert _rows(ingest.ingested_variants(spark, f"{scratch_dir}/large")) == _rows(V.ingest_variants(raw))


def test_stream_recurrence_matches_batch(spark, sf0001, scratch_dir):
    raw = load_table(spark, sf0001, "tumour_mutations")
    landing, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    key = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    for part in range(3):
        raw.filter(key == part).write.mode("append").parquet(landing)
        recurrence.start_recurrence(spark, landing, table, ckpt).awaitTermination()
    got = recurrence.current_recurrence(spark, table)
    assert _rows(got) == _rows(S.somatic_recurrence(S.somatic_calls(raw)))


def test_refresh_is_incremental_and_idempotent(spark, sf0001, scratch_dir):
    raw = load_table(spark, sf0001, "clinvar_variants")
    cuts = raw.agg(F.percentile_approx("row_order", [0.3, 0.7])).first()[0]
    batches = [
        ("b1", raw.filter(F.col("row_order") <= cuts[0])),
        ("b2", raw.filter((F.col("row_order") > cuts[0]) & (F.col("row_order") <= cuts[1]))),
        ("b3", raw.filter(F.col("row_order") > cuts[1])),
    ]
    target = f"{scratch_dir}/target"
    assert refresh.refresh_batch(spark, batches[0][1], "b1", target)
    after_one = _rows(refresh.clean_table(spark, target))
    assert after_one == _rows(V.preprocess_variants(V.ingest_variants(batches[0][1])))
    for batch_id, rows in batches[1:]:
        assert refresh.refresh_batch(spark, rows, batch_id, target)
    assert not refresh.refresh_batch(spark, batches[1][1], "b2", target)
    assert _rows(refresh.clean_table(spark, target)) == _rows(V.preprocess_variants(V.ingest_variants(raw)))


def test_refresh_ignores_an_unfinished_attempt(spark, sf0001, scratch_dir):
    raw = load_table(spark, sf0001, "clinvar_variants")
    target = f"{scratch_dir}/target"
    cut = raw.agg(F.percentile_approx("row_order", 0.5)).first()[0]
    early, late = raw.filter(F.col("row_order") <= cut), raw.filter(F.col("row_order") > cut)
    assert refresh.refresh_batch(spark, early, "b1", target)
    # An attempt at b2 that stopped before reaching the ledger: its rows are on disk only.
    partial = V.preprocess_variants(V.ingest_variants(late)).limit(5)
    tags = {"batch": F.lit("b2"), "attempt": F.lit("stopped")}
    partial.withColumns(tags).write.parquet(f"{target}/clean/b2-stopped")
    assert _rows(refresh.clean_table(spark, target)) == _rows(V.preprocess_variants(V.ingest_variants(early)))
    assert refresh.refresh_batch(spark, late, "b2", target)
    assert _rows(refresh.clean_table(spark, target)) == _rows(V.preprocess_variants(V.ingest_variants(raw)))


def test_small_batch_reads_only_its_buckets(spark, sf0001, scratch_dir):
    raw = load_table(spark, sf0001, "clinvar_variants")
    target = f"{scratch_dir}/target"
    last = raw.filter("Assembly = 'GRCh38' and array_contains(split(GeneSymbol, ';'), 'TP53')").agg(F.max("row_order")).first()[0]
    assert refresh.refresh_batch(spark, raw.filter(F.col("row_order") < last), "b1", target, buckets=16)
    one = raw.filter(F.col("row_order") == last)
    bucket = one.select(refresh.bucket_of(F.col("VariationID"), 16)).first()[0]
    known = refresh.known_variants(spark, target, [bucket])
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*bucket#\d+ = {bucket}\)", plan), plan
    everything = refresh.known_variants(spark, target, list(range(16)))
    assert 0 < known.count() < everything.count() / 4
    assert refresh.refresh_batch(spark, raw.filter(F.col("row_order") >= last), "b2", target)
    assert not refresh.refresh_batch(spark, one, "b2", target)
    assert _rows(refresh.clean_table(spark, target)) == _rows(V.preprocess_variants(V.ingest_variants(raw)))


def test_replayed_upsert_batch_changes_nothing(spark, scratch_dir):
    from variantlab.streaming.upsert import read_latest, write_batch

    table = f"{scratch_dir}/log"
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0, table)
    changed = spark.createDataFrame([(2, "c"), (3, None)], "k long, v string")
    write_batch(changed, 1, table)
    once = _rows(read_latest(spark, table, ["k"]))
    write_batch(changed, 1, table)
    assert once == [(1, "a"), (2, "c"), (3, None)]
    assert _rows(read_latest(spark, table, ["k"])) == once


def test_compaction_keeps_the_view_and_merges_later_batches(spark, scratch_dir):
    from variantlab.streaming.upsert import compact, read_latest, write_batch

    table, kind = f"{scratch_dir}/log", "k long, v string"
    view = lambda: _rows(read_latest(spark, table, ["k"]))
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], kind), 0, table)
    write_batch(spark.createDataFrame([(2, "c")], kind), 1, table)
    for _ in range(2):
        compact(spark, table, ["k"])
        assert view() == [(1, "a"), (2, "c")]
    write_batch(spark.createDataFrame([(2, "c")], kind), 1, table)  # delivered again
    # a compaction that stopped before its end
    spark.createDataFrame([(9, "x", 7)], f"{kind}, _batch long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/compacted-000000000007-stopped")
    assert view() == [(1, "a"), (2, "c")]
    write_batch(spark.createDataFrame([(1, "d"), (3, None)], kind), 2, table)
    assert view() == [(1, "d"), (2, "c"), (3, None)]
