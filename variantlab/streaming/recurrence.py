"""Streaming per-locus tumour recurrence over arriving mutation files.

State is kept per locus and sample: the row count and the small sets of
classifications and types seen so far. Keying by sample keeps every state row small,
even for a hotspot locus found in most samples, and each micro-batch updates only the
pairs it touches. Changed pairs are upserted into the output table, and readers roll
the current pairs up to loci with the same aggregation as the batch recurrence job, so
the result equals it whatever the batch boundaries. Offsets and state live in the
checkpoint folder, so a restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from variantlab.operators.somatic import (
    RECURRENCE_COLUMNS, SAMPLE_LOCUS_KEYS, locus_recurrence, sample_locus_counts, somatic_calls,
)
from variantlab.sources.tables import MUTATION_SCHEMA
from variantlab.streaming.ingest import read_arrivals, use_rocksdb_state
from variantlab.streaming.upsert import read_latest, write_batch


def pair_state(stream: DataFrame) -> DataFrame:
    """Running per-(locus, sample) counts and sets over the arriving calls."""
    return sample_locus_counts(somatic_calls(stream))


def start_recurrence(spark: SparkSession, source: str, table: str, checkpoint: str,
                     file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the recurrence stream from ``source`` into ``table``."""
    use_rocksdb_state(spark)
    state = pair_state(read_arrivals(spark, MUTATION_SCHEMA, source, file_glob, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    writer = state.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_recurrence(spark: SparkSession, table: str) -> DataFrame:
    return locus_recurrence(read_latest(spark, table, SAMPLE_LOCUS_KEYS)).select(RECURRENCE_COLUMNS)
