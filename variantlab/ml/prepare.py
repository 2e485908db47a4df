"""Training preparation: exact stratified split, class weights and standardisation.

The split is exact per class (the quota arithmetic of a stratified hold-out) and
reproducible from a seed: each row gets a seeded 64-bit hash of its id, rows are
ordered by that hash within their class, and the first quota rows train. Ranking within
a class would put a whole class in one task, so the hash's leading bits also pick a
bucket: rows are ranked inside (class, bucket) windows and shifted by the running row
count of earlier buckets, which is a small table of at most two rows per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.operators.ordering import with_scalars

ROWS_PER_BUCKET = 200_000
MAX_BUCKET_BITS = 20


class SplitError(ValueError):
    """Raised when a class is too small to split or a required class is missing."""


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (a two-row aggregate for a binary label)."""
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Training rows per class: floor shares, leftover places to the largest remainders.

    Ties between equal remainders go to the smaller label.
    """
    n = sum(counts.values())
    for lab, c in counts.items():
        if c < 2:
            raise SplitError(f"class {lab} has {c} row(s); at least 2 are needed to split")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    exact = {lab: c * n_train / n for lab, c in counts.items()}
    quota = {lab: math.floor(v) for lab, v in exact.items()}
    left = n_train - sum(quota.values())
    for lab in sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))[:left]:
        quota[lab] += 1
    return quota


def with_place_in_class(df: DataFrame, label: str, id_col: str, seed: int, counts: dict[int, int]) -> DataFrame:
    """Adds ``_place``: each row's position, from 1, in a seeded order of its class by id."""
    bits = min(MAX_BUCKET_BITS, max(0, math.ceil(math.log2(max(1, sum(counts.values()) / ROWS_PER_BUCKET)))))
    h = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    keyed = df.withColumns({
        "_h": h,
        "_b": F.shiftrightunsigned(h, 64 - bits) if bits > 0 else F.lit(0).cast("long"),
    })
    # unsigned order, as the buckets have it, so that their number does not change the split
    in_bucket = F.row_number().over(Window.partitionBy(label, "_b").orderBy(F.col("_h") < 0, "_h", id_col))
    ranked = keyed.withColumn("_r", in_bucket)
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        label, "_b",
        F.coalesce(F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    # The offsets table has at most two rows per bucket, bounded by 2**MAX_BUCKET_BITS.
    joined = ranked.join(F.broadcast(offsets), [label, "_b"], "left")
    return joined.withColumn("_place", F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def stratified_split(df: DataFrame, label: str, id_col: str, test_size: float = 0.2, seed: int = 42,
                     counts: dict[int, int] | None = None) -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact per-class quotas, seeded by id."""
    counts = class_counts(df, label) if counts is None else counts
    quota = split_quotas(counts, test_size)
    quota_col = F.create_map(*[x for k, v in quota.items() for x in (F.lit(k), F.lit(v))])
    placed = with_place_in_class(df, label, id_col, seed, counts)
    split = F.when(F.col("_place") <= F.element_at(quota_col, F.col(label).cast("int")), F.lit("train")).otherwise(F.lit("test"))
    return placed.withColumn("split", split).drop("_place")


def stratified_folds(df: DataFrame, label: str, id_col: str, folds: int = 5, seed: int = 42,
                     counts: dict[int, int] | None = None) -> DataFrame:
    """Adds ``fold`` (0 to ``folds`` - 1), seeded by id; a class's rows per fold differ by one at most."""
    counts = class_counts(df, label) if counts is None else counts
    for lab in (0, 1):
        if counts.get(lab, 0) < folds:
            raise SplitError(f"class {lab} has {counts.get(lab, 0)} row(s); at least {folds} are needed for {folds} folds")
    placed = with_place_in_class(df, label, id_col, seed, counts)
    return placed.withColumn("fold", F.pmod("_place", F.lit(folds)).cast("int")).drop("_place")


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """Row weight per class: n / (classes * rows of the class)."""
    n = sum(counts.values())
    return {lab: n / (len(counts) * c) for lab, c in counts.items()}


def positive_weight(counts: dict[int, int]) -> float:
    """Negatives divided by positives; no positive row is an error."""
    pos = counts.get(1, 0)
    if pos == 0:
        raise SplitError("no positive rows: the positive-class weight is undefined")
    return counts.get(0, 0) / pos


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per observed label: rows, balanced weight and the positive-class weight."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    totals = counts.agg(
        F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"),
        F.sum(F.when(F.col("label") == 1, F.col("rows"))).alias("_pos"),
        F.sum(F.when(F.col("label") == 0, F.col("rows"))).alias("_neg"),
    )
    pos_w = F.when(F.col("_pos") > 0, F.coalesce(F.col("_neg"), F.lit(0)) / F.col("_pos")).otherwise(
        F.raise_error(F.lit("no positive rows: the positive-class weight is undefined"))
    )
    return with_scalars(counts, totals).select(
        "label", "rows",
        (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
        pos_w.cast("double").alias("positive_weight"),
    )


def with_weights(df: DataFrame, label: str, weights: dict[int, float], name: str = "weight") -> DataFrame:
    m = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    return df.withColumn(name, F.element_at(m, F.col(label).cast("int")))


def standardize_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: mean, population std and the scale (std, or 1 when std is 0)."""
    stats = df.agg(*[
        F.struct(F.avg(F.col(c).cast("double")).alias("mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias("std")).alias(f"_s{i}")
        for i, c in enumerate(features)
    ])
    parts = [F.struct(F.lit(c).alias("feature"), F.col(f"_s{i}.mean").alias("mean"), F.col(f"_s{i}.std").alias("std"))
             for i, c in enumerate(features)]
    long = stats.select(F.explode(F.array(*parts)).alias("_f")).select("_f.*")
    return long.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def fitted_scaling(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training means and scales per feature (fitted state: one row per feature)."""
    return {r["feature"]: (r["mean"] or 0.0, r["scale"] or 1.0)
            for r in standardize_stats(train, features).collect()}


def standardize(df: DataFrame, scaling: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / scale with fitted training statistics."""
    return df.withColumns({
        c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in scaling.items()
    })


def fill_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
