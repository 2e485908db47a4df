"""The operators applied to a folder of tables, with production parameters.

Every job has the signature ``job(spark, root) -> DataFrame`` and covers its whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.llm import alignment, language, lines, mixing, near_duplicates, passages, personal_data, pieces, quality_model, quality_rules, top_k


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and the weak-supervision verdict of every document."""
    return quality_rules.judge_quality(_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The training order: each document's passes, blocks and slots in the tempered mix."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_slot")


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus."""
    return lines.drop_repeated_lines(_table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(_fold(4) != 2))
    held_out = (_fold(4) == 2).alias("held_out")
    return language.identify(docs.select("doc_id", held_out, "text"), model).drop("text")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; fold 0 of 5 is held out from learning."""
    docs = _table(spark, root, "documents")
    weights = quality_model.fit(docs, _table(spark, root, "labels").filter(_fold(5) != 0))
    scored = quality_model.score(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), weights).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in the tokenizer folder, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text again."""
    model = piece_model()
    encoded = pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode(encoded, model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded_text").eqNullSafe(F.col("text")).alias("round_trip"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece vocabulary divide each document, and how usual their links are."""
    letters = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    aligned = alignment.align(_table(spark, root, "documents").select("doc_id", "text"), letters, piece_model())
    groups = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("token_groups", 256))
    return aligned.withColumn("groups_sha256", groups).drop("token_groups")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each document's personal data: counts by kind and the spans, those of revealing terms included."""
    found = personal_data.sanitise(_table(spark, root, "documents").select("doc_id", "text"))
    of_kind = lambda *kinds: F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(written(of_kind(*personal_data.KINDS)), 256).alias("base_sha256"), written(F.col("personal_data")).alias("spans"),
    )


def search_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all other vectors."""
    return top_k.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), size=3, percent=90)


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    cut = passages.drop_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
