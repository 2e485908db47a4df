"""A corpus pipeline: from raw documents to encoded training text.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept and the folder of tables, and returns a DataFrame; all but the last return
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from variantlab.llm import lines, mixing, near_duplicates, pieces, quality_model
from variantlab.llm.columns import in_stored_order, stored
from variantlab.llm.jobs import piece_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality_model.fit(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    kept = quality_model.score(docs, weights).filter("score >= 0.3")
    return kept.select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out lines that repeat an earlier line."""
    return lines.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_each(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources and put all in mixed order, so that every block has the target weights."""
    return mixing.mix_sources(docs).orderBy("mix_block", "mix_slot").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn the texts into piece ids, in the order in which the documents are stored."""
    return pieces.encode(in_stored_order(docs), piece_model()).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
