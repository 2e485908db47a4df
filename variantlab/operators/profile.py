"""Profiling operators: shape, missing values and frequency tables.

Frequency tables are ``groupBy(value).count()`` (combined map-side), followed either by
a top-k (per-task top-k, then a merge of k rows per task) or, when every value is kept,
by the distributed ``global_rank``. Missing counts are one aggregate pass over all
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.operators.ordering import global_rank, with_scalars


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Rows per distinct value of ``column`` (exact text); nulls dropped or kept as a bucket."""
    src = df.select(F.col(column).alias("value"))
    if dropna:
        src = src.filter(F.col("value").isNotNull())
    return src.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("count"))


def _by_count(nulls_last: bool = True) -> list[Column]:
    value = F.col("value").asc_nulls_last() if nulls_last else F.col("value").asc()
    return [F.col("count").desc(), value]


def ranked_counts(df: DataFrame, column: str, top: int | None = None, dropna: bool = True) -> DataFrame:
    """Frequency table ranked by count descending, ties by value ascending (null last).

    With ``top`` only the first ``top`` values are kept (a top-k report).
    """
    counts = value_counts(df, column, dropna).withColumn("value", F.col("value").cast("string"))
    if top is None:
        return global_rank(counts, _by_count(), "rank").select(
            F.col("rank").cast("int").alias("rank"), "value", "count"
        )
    head = counts.orderBy(*_by_count()).limit(top)
    return head.select(F.row_number().over(Window.orderBy(*_by_count())).cast("int").alias("rank"), "value", "count")


def smallest_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Counts of the ``n`` smallest non-null values in code-point order."""
    return value_counts(df, column).withColumn("value", F.col("value").cast("string")).orderBy("value").limit(n)


def top_ascending(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values, then listed from least to most frequent."""
    head = value_counts(df, column).withColumn("value", F.col("value").cast("string"))
    head = head.orderBy(F.col("count").desc(), F.col("value").asc()).limit(k)
    order = Window.orderBy(F.col("count").asc(), F.col("value").desc())
    return head.select(F.row_number().over(order).cast("int").alias("rank"), "value", "count")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, and the table's row, column and feature counts."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    n_cols = len(fields)
    rows = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return with_scalars(meta, rows).select(
        "position", "column_name", "data_type", "row_count",
        F.lit(n_cols).cast("int").alias("column_count"),
        F.lit(n_cols - 2).cast("int").alias("feature_count"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Nulls per column (empty text is not null), ranked most first, ties by name."""
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in df.columns])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls")) for c in df.columns
    ])).alias("_m")
    long = wide.select(stack).select("_m.*")
    # One row per column of the schema, so this window is bounded by the schema width.
    order = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return long.select(F.row_number().over(order).cast("int").alias("rank"), "column_name", "nulls")


def labelled_counts(df: DataFrame, column: str, labels: dict[int, str]) -> DataFrame:
    """Counts of an integer code column with display labels."""
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    counts = value_counts(df, column)
    return counts.select(F.element_at(mapping, F.col("value").cast("int")).alias("value"), "count")
