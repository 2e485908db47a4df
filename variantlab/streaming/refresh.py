"""Incremental refresh of the clean variant table from batches of raw rows.

Each batch's rows come after all earlier ones in file order, so a variant already in the
table keeps its row: a batch only inserts variants not seen before. Two insert-only
tables are kept under the target folder: the first qualifying record per variant
(``first_rows``) and its clean, labelled form (``clean``). ``first_rows`` is stored in
buckets by a hash of VariationID, and a batch reads only the buckets of its own variants.

Every attempt at a batch writes into new folders of its own, and a ledger of finished
attempts decides what readers see: only rows of attempts in the ledger count. A rerun of
a finished batch is a no-op; a batch interrupted before it reached the ledger is redone
as a new attempt, and the unfinished attempt's files are left in place but never read.
Nothing is overwritten or deleted. A variant whose first qualifying record cannot be
labelled stays in ``first_rows`` and so is never replaced by a later record.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from variantlab.operators.variants import (
    VARIANT_COLUMNS,
    filter_classified,
    filter_gene_panel,
    keep_first,
    preprocess_variants,
)
from variantlab.sources.tables import CLINVAR_SCHEMA

KEYS = ["VariationID", "Assembly"]
#: Buckets of a new target. A target keeps the number with which it began.
BUCKETS = 64
#: The folders in which first_rows lies.
ATTEMPT = StructType([StructField("attempt", StringType()), StructField("bucket", IntegerType())])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; resolving a text source lists the path and reads no data."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _ledger(spark: SparkSession, target: str) -> DataFrame | None:
    """Finished attempts, one row per batch: (batch, attempt, buckets)."""
    path = f"{target}/_batches"
    if not _exists(spark, path):
        return None
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def known_variants(spark: SparkSession, target: str, buckets: list[int]) -> DataFrame | None:
    """The keys that finished attempts left in some buckets; the files of others aren't opened."""
    ledger, path = _ledger(spark, target), f"{target}/first_rows"
    if ledger is None or not _exists(spark, path):
        return None
    rows = spark.read.schema(StructType([*CLINVAR_SCHEMA.fields, *ATTEMPT.fields])).parquet(path)
    return rows.filter(F.col("bucket").isin(buckets)).join(ledger, "attempt", "left_semi").select(KEYS)


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: str, target: str, buckets: int = BUCKETS) -> bool:
    """Merge one batch of raw rows; returns False when the batch was already applied."""
    ledger = _ledger(spark, target)
    if ledger is not None:
        if not ledger.filter(F.col("batch") == batch_id).isEmpty():
            return False
        buckets = ledger.select("buckets").first()[0]
    folder = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    firsts = keep_first(filter_classified(filter_gene_panel(batch.select(VARIANT_COLUMNS))), KEYS)
    arrived = f"{target}/arrived/{folder}"
    firsts.withColumn("bucket", bucket_of(F.col("VariationID"), buckets)).write.parquet(arrived)
    new = spark.read.parquet(arrived)
    touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())  # one number each, no rows
    known = known_variants(spark, target, touched)
    if known is not None:
        new = new.join(known, KEYS, "left_anti")
    own = f"{target}/first_rows/attempt={folder}"
    new.repartition("bucket").write.partitionBy("bucket").parquet(own)
    stored = spark.read.schema(StructType([*CLINVAR_SCHEMA.fields, *ATTEMPT.fields[1:]])).parquet(own)
    clean = preprocess_variants(stored).withColumns({"batch": F.lit(batch_id), "attempt": F.lit(folder)})
    clean.write.parquet(f"{target}/clean/{folder}")
    finished = spark.createDataFrame([(batch_id, folder, buckets)], "batch string, attempt string, buckets int")
    finished.write.parquet(f"{target}/_batches/{folder}")
    return True


def clean_table(spark: SparkSession, target: str) -> DataFrame:
    """The current clean variant table (rows of finished attempts only)."""
    ledger = _ledger(spark, target)
    if ledger is None:
        raise FileNotFoundError(f"no finished batch under {target}")
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{target}/clean")
    return rows.join(ledger, ["batch", "attempt"], "left_semi").drop("batch", "attempt")
