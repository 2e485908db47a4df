"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from variantlab.llm import jobs, pieces

TEXTS = [
    None, "", " ", "  two  spaces ", "Thing.\nEshaou. Anhahewh\tis edble\r\n\n", "aaaaaaaaaaaaaaaaaaaaaaaa" * 5,
    "naïve café Éçmentelle größer señasción", "emoji \U0001f600 and 漢字仮名 \x00", "if (x) {\r\n    return;\r\n}", "=" * 70, "x" * 3000 + " " * 100,
]


@pytest.fixture(scope="module")
def content():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.piece_model()


def test_ids_equal_the_library_and_decode_to_the_text(spark, content, sf001):
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumnRenamed("n", "Piece_Ids").selectExpr("Piece_Ids as n", "text")
    rows = pieces.decode(pieces.encode(docs, content), content).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded_text == row.text


def test_empty_table(spark, content):
    assert pieces.encode(spark.createDataFrame([], "text string, piece_ids string"), content).count() == 0
