"""An upsert table kept as an append-only log of micro-batch folders.

Each micro-batch writes its changed rows, tagged with the batch id, to a new folder of
its own under ``<table>``; nothing is ever overwritten or deleted. Readers take, per key,
the row of the highest batch id: ``max(struct(_batch, ...))`` per key, combined
map-side. A replayed micro-batch (after a failure between the write and the stream's
commit) writes the same rows again in another folder; both copies carry the same batch
id and values, so the reader's per-key maximum is unchanged and the replay is
idempotent.

Compaction writes the current rows, each with its batch id, into a ``compacted-<last batch>``
folder of the same table. Readers start from the newest finished one and add only later
batches. Spark marks a finished folder, so one that a stop left half written is not read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.sources.files import finished_folders

BATCH_COLUMN = "_batch"


def write_batch(df: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch's changed rows, tagged with its id, into a new folder."""
    folder = f"{table.rstrip('/')}/batch-{int(batch_id):012d}-{uuid.uuid4().hex[:12]}"
    df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long")).write.mode("errorifexists").parquet(folder)


def _log(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The rows that still count, and the last finished batch."""
    found = [(m[1], int(m[2]), folder) for folder in finished_folders(spark, table) if (m := re.search(r"/(compacted|batch)-(\d+)-\w+$", folder))]
    if not found:
        raise FileNotFoundError(f"no finished batch under {table}")
    done, base = max(((last, folder) for kind, last, folder in found if kind == "compacted"), default=(-1, None))
    later = [folder for kind, batch, folder in found if kind == "batch" and batch > done]
    return spark.read.parquet(*[base] if base else [], *later), max(last for _, last, _ in found)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    rest = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in rest])).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [BATCH_COLUMN, *rest]])


def read_latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current row per key: the one written by the latest batch."""
    return _latest(_log(spark, table)[0], keys).drop(BATCH_COLUMN)


def compact(spark: SparkSession, table: str, keys: Sequence[str]) -> None:
    """Gather the log's current rows in one folder, so that readers skip the batches behind them.

    The stream may go on meanwhile: batches that finish later are merged with the compacted
    rows. A compacted batch that is delivered again is ignored. No file is removed.
    """
    log, last = _log(spark, table)
    _latest(log, keys).write.parquet(f"{table.rstrip('/')}/compacted-{last:012d}-{uuid.uuid4().hex[:12]}")
