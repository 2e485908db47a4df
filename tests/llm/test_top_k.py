"""Top-k search against a full comparison."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from variantlab.llm.top_k import top_k


def brute_force(rows, k):
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in good:
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_full_comparison_with_ties_and_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 500)]  # one very common vector
    rows += [(500, None), (505, []), (510, [1.0, None] * 3), (515, [float("nan")] * 6), (520, [float("inf")] * 6), (525, [1.0, 2.0]), (530, [3.0, 1.0]), (None, [1.0] * 6), (535, [1e12] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(df, F.col("vec_id") % 5 == 0, k=4, shard_rows=90, block_rows=40).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 4)
    assert top_k(df.limit(0), F.lit(True)).count() == 0
