"""Column expressions and small storage helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.session import scratch_path

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def end_to_end(values: pa.LargeBinaryArray) -> bytes:
    """The bytes of all values of an Arrow array, without a Python object for each."""
    if not len(values):
        return b""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return data.slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage with files that survive lost executors, and gives the planner
    the table's real size when it chooses join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_stored_order(df: DataFrame) -> DataFrame:
    """The rows of a Parquet table in the order in which a sorted result was written.

    Spark deals files to tasks by size, which loses that order. Other data stays as it is.
    """
    if not df.inputFiles():
        return df
    path = F.col("_metadata.file_path")  # part numbers of more digits come later
    return df.orderBy(F.length(path), path, F.col("_metadata.row_index"))
