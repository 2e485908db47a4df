"""The corpus pipeline as a whole, and the order of its output."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from variantlab.llm import mixing, pieces
from variantlab.llm.columns import stored


def test_encoded_documents_are_in_mixed_order(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(corpus_pipeline, "piece_model", lambda: b"")
    monkeypatch.setattr(pieces, "encode", lambda docs, model: docs)
    monkeypatch.setattr(mixing.mix_sources, "__defaults__", (0.9, 4.0, 2_000, 17))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(k, f"word{k} " * (1 + k % 37), "small" if k % 9 == 0 else "big") for k in range(900)]
        docs = stored(spark.createDataFrame(rows, "doc_id long, text string, source string"), "order-docs")
        mixed = mixing.mix_sources(docs).orderBy("mix_block", "mix_slot").collect()
        assert mixed[-1].mix_block > 3
        kept = stored(corpus_pipeline.mix_sources(spark, docs, ""), "order-mixed")
        assert kept.columns == docs.columns
        corpus_pipeline.encode(spark, kept, "").write.parquet(f"{scratch_dir}/encoded")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(Path(scratch_dir, "encoded").glob("part-*.parquet"))
    assert len(files) > 1
    assert [d for f in files for d in pq.read_table(f)["doc_id"].to_pylist()] == [r.doc_id for r in mixed]


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def written(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@needs_tokenizers
def test_all_stages_work_on_what_the_one_before_kept(spark, scratch_dir):
    rng = random.Random(8)
    good, bad = [f"river{k}" for k in range(80)], [f"CLICK{k}" for k in range(80)]
    text = lambda words: " ".join(rng.choices(words, k=40))
    docs = [(k, text(bad if k % 4 == 0 else good), "en", "web" if k % 3 else "books", 1) for k in range(400)]
    labels = [(k, int(k % 4 != 0), 0) for k in range(400)]
    original = docs[1][1]
    docs += [
        (1001, original, "en", "web", 1),  # an exact copy
        (1002, original + " river1", "en", None, 1),  # a near copy without a source
        (1003, f"{text(good)}\n{docs[2][1]}", None, "books", 1),  # its last line repeats document 2
        (1004, None, None, None, None), (1005, "", "en", "web", 0), (1006, " \n ", "en", "web", 3),
        docs[5], (None, text(good), "en", "web", 1),
    ]
    encoded = corpus_pipeline.run(spark, written(spark, scratch_dir, docs, labels)).collect()
    found = {row.doc_id for row in encoded}
    assert {k for k in range(400) if k % 4} <= found  # clean documents stay
    assert not {k for k in range(400) if k % 4 == 0} & found  # rejected ones go
    assert not {1001, 1002} & found and 1003 in found and None in found


@needs_tokenizers
def test_empty_tables_give_no_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, written(spark, scratch_dir, [], [])).collect() == []
