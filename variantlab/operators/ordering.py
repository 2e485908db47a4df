"""Ordering operators: global ranks, top-k and previews.

A window ordered over the whole table runs in one task. ``global_rank`` instead sorts
with Spark's range-partitioned sort, stores the sorted partitions (a reliable
checkpoint, so recomputation after a lost executor cannot reshuffle ties across
partitions), counts rows per partition and adds each partition's running offset. Only
one small row per partition reaches the join that applies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Attach a 1-based ``name`` column following ``order`` (which must break all ties)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    with_ids = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = with_ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = with_ids.join(F.broadcast(offsets), "_pid", "left").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(1)).cast("long")
    )
    return ranked.drop("_pid", "_mid", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a top-k report).

    Spark plans ``orderBy().limit(k)`` as a per-task top-k followed by a merge of k rows
    per task, so the full table is never sorted in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, columns: Sequence[str], n: int, order: Sequence[Column],
            non_null: bool = False) -> DataFrame:
    """First ``n`` rows of chosen columns in ``order``, optionally non-null rows only."""
    narrow = df.select(*columns)
    if non_null:
        narrow = narrow.dropna()
    return narrow.orderBy(*order).limit(n)


def one_row(*parts: DataFrame) -> DataFrame:
    """Single-row aggregates placed side by side as scalar subqueries (no join).

    Each part must return exactly one row; its columns keep their names.
    """
    spark = parts[0].sparkSession
    packed = [p.select(F.struct(*[F.col(f"`{c}`") for c in p.columns]).alias("_r")).scalar().alias(f"_p{i}")
              for i, p in enumerate(parts)]
    row = spark.range(1).select(*packed)
    return row.select(*[F.col(f"_p{i}").getField(c).alias(c) for i, p in enumerate(parts) for c in p.columns])


def with_scalars(df: DataFrame, part: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row of ``df`` (scalar subquery)."""
    packed = part.select(F.struct(*[F.col(f"`{c}`") for c in part.columns]).alias("_r")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in part.columns])


def _scanned(df: DataFrame) -> DataFrame:
    """The rows of a file scan with their input split (file and block offset) and an id in line order."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_m"),
    )


def _rows_before() -> Column:
    """The rows in all splits before this one, from one row per split with its row count ``_n``."""
    earlier = Window.orderBy("_f", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(earlier), F.lit(0))


def file_line_order(df: DataFrame, name: str = "row_order") -> DataFrame:
    """Number the rows of a file scan 0, 1, 2, ... in file-path order, then line order.

    No sort of the rows is needed: every input split (file and block offset) is read by
    one task in line order, so a row's position inside its split is its
    ``monotonically_increasing_id`` minus the split's smallest id. One small aggregate
    gives each split's row count, and a window over the splits (one row per split, about
    input size / split size rows) turns the counts into starting offsets, which are
    broadcast back. Must be applied directly to a file scan, before any shuffle.
    """
    scanned = _scanned(df)
    splits = scanned.groupBy("_f", "_blk").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_n"))
    offsets = splits.select("_f", "_blk", "_m0", _rows_before().alias("_off"))
    numbered = scanned.join(F.broadcast(offsets), ["_f", "_blk"], "inner")
    return numbered.withColumn(name, (F.col("_off") + F.col("_m") - F.col("_m0")).cast("long")).drop(
        "_f", "_blk", "_m", "_m0", "_off")


def first_in_splits(df: DataFrame, value: Column, name: str = "row_order") -> DataFrame:
    """(file, ``name``, value) of the first row in each input split whose ``value`` is not null.

    ``name`` is the number that ``file_line_order`` gives the row. The values are picked while
    the splits are counted, so the files are read once. Needs a file scan, as there.
    """
    first = F.min(F.when(value.isNotNull(), F.struct("_m", value.alias("value"))))
    splits = _scanned(df).groupBy("_f", "_blk").agg(F.min("_m").alias("_m0"), F.count(F.lit(1)).alias("_n"), first.alias("_first"))
    number = (_rows_before() + F.col("_first._m") - F.col("_m0")).cast("long")
    return splits.select(F.col("_f").alias("file"), number.alias(name), "_first.value").filter(F.col(name).isNotNull())
