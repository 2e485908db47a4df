"""Tables stored in buckets by key, which later joins on that key read without a shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from variantlab.sources.files import new_version_folder


def _table_name(folder: str) -> str:
    return f"buckets_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> str:
    """Write a new version of the stage ``path`` with one file for each bucket; returns its folder.

    Spark keeps the layout in the catalog, as an external table named after the folder.
    """
    folder = new_version_folder(path)
    writer = df.repartition(buckets, *keys).write.format("parquet").option("path", folder)
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(_table_name(folder))
    return folder


def read_buckets(spark: SparkSession, folder: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """The table that ``write_buckets`` wrote to ``folder``, also from another session."""
    name = _table_name(folder)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema.fields)
        by = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
        )
    return spark.table(name)
