"""Raw lines of tab-separated files, read by column name.

Files of one table often differ in column order and in further columns. Here every file's
own header says where its columns are: headers are one small row a file, joined to the
file's lines. ``lines`` has the columns file_no, line_id (any type that sorts in line order)
and line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.session import scratch_path


def content_lines(lines: DataFrame, comment: str | None = None) -> DataFrame:
    """The lines that are neither empty nor comments."""
    kept = lines.filter(F.col("line") != "")
    return kept.filter(~F.col("line").startswith(comment)) if comment else kept


def file_headers(lines: DataFrame, columns: Sequence[str], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """(file_no, header_id, header, places, missing) of every file; its first line is the header.

    ``places`` holds each column's position from 1, or 0 where the file lacks it; ``missing``
    lists the lacking ones. ``aliases`` maps a column to another name that a header may use.
    The result is written once, so that its size is known to the joins that use it.
    """
    first = lines.groupBy("file_no").agg(F.min("line_id").alias("header_id"), F.min_by("line", "line_id").alias("header"))
    names = F.split("header", "\t")
    place = lambda c: F.greatest(*[F.array_position(names, n) for n in (c, (aliases or {}).get(c, c))])
    placed = first.withColumn("places", F.array(*[place(c) for c in columns]))
    wanted = F.array(*[F.lit(c) for c in columns])
    missing = F.filter(wanted, lambda c, i: F.get("places", i) == 0)
    path = scratch_path(lines.sparkSession, "file-headers")
    placed.withColumn("missing", missing).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def named_fields(lines: DataFrame, headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The lines after each header, with one text column for every name in ``columns``.

    ``columns`` are those that ``headers`` was made with. A field that the file or the line
    lacks is null. Files without a row in ``headers`` give no rows.
    """
    rows = lines.join(headers.select("file_no", "header_id", "places"), "file_no").filter("line_id > header_id")
    fields = rows.withColumn("fields", F.split("line", "\t"))
    kept = [c for c in lines.columns if c != "line"]
    return fields.select(*kept, *[F.get("fields", F.get("places", F.lit(i)) - 1).alias(c) for i, c in enumerate(columns)])
