"""Streaming ingest of clinical variant files into a table upserted on VariationID.

Files arriving in a folder are read as a stream with the declared schema, filtered to
the panel, assembly and classified rows, and reduced to the first record per variant
by a streaming aggregation whose state holds one row per (VariationID, Assembly). Each
micro-batch upserts the changed variants into the output table. Progress (offsets and
state) lives in the checkpoint folder, so a stopped query resumes without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from variantlab.operators.variants import VARIANT_COLUMNS, filter_classified, filter_gene_panel
from variantlab.sources.tables import CLINVAR_SCHEMA
from variantlab.streaming.upsert import compact, read_latest, write_batch

KEYS = ["VariationID", "Assembly"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Input of one micro-batch, unless a number of files is given.
BATCH_BYTES = 1 << 30


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def read_arrivals(spark: SparkSession, schema: StructType, source: str, file_glob: str, max_files: int | None) -> DataFrame:
    """The files arriving in ``source`` as a stream.

    Every micro-batch updates all partitions of the state, which takes seconds even for a few rows.
    So a batch takes files up to ``BATCH_BYTES`` together, however many there are, or ``max_files`` of them.
    """
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(BATCH_BYTES))
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option(*limit).parquet(source)


def first_records(stream: DataFrame) -> DataFrame:
    """Streaming first-record-per-variant aggregation (state: one row per key)."""
    selected = filter_classified(filter_gene_panel(stream.select(VARIANT_COLUMNS)))
    rest = [c for c in VARIANT_COLUMNS if c not in KEYS and c != "row_order"]
    return selected.groupBy(*KEYS).agg(
        F.min(F.struct(F.col("row_order"), *[F.col(c) for c in rest])).alias("_first")
    )


def start_variant_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the ingest stream from ``source`` into ``table``."""
    use_rocksdb_state(spark)
    firsts = first_records(read_arrivals(spark, CLINVAR_SCHEMA, source, file_glob, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*KEYS, "_first.*").select(VARIANT_COLUMNS), batch_id, table)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_variants(spark: SparkSession, table: str) -> DataFrame:
    """The current ingest table: one row per variant, the earliest qualifying record."""
    return read_latest(spark, table, ["VariationID"]).select(VARIANT_COLUMNS)


def compact_variants(spark: SparkSession, table: str) -> None:
    """Compact the ingest table's log; readers see the same variants before and after."""
    compact(spark, table, ["VariationID"])
