"""Mixing sources to target weights by temperature, realised as blocks with a token budget.

Source s with token share p_s gets weight p_s^a / sum(p^a). An exponent of 1 keeps the
natural mix and 0 makes all sources equal. The exponent is bisected: the largest one whose
weights reach the target entropy, or, where that would repeat some source too often, the
smallest one within the repetition limit. The budget is the least number of tokens that
uses every document of every source once, so flattening repeats small sources instead of
dropping documents of large ones.

Each pass over a source is a fresh permutation of its documents. Their running token sums
place them evenly in the mix, so every block of the output has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from variantlab.llm.columns import stored, words

#: Hash ranges into which a source's permutation is cut for its running token sums.
SLICES = 1024
#: Rows of the table of places that are sent to every task (some 40 MB); a larger one is joined.
SHARED_PLACES = 1_000_000


def temper(tokens: dict, exponent: float) -> dict:
    """Weights proportional to the token shares raised to ``exponent``."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: x / sum(raised.values()) for s, x in raised.items()}


def entropy(weights: dict) -> float:
    """Entropy as a share of that of equal weights; 1 for a single source."""
    if len(weights) < 2:
        return 1.0
    return -sum(w * math.log(w) for w in weights.values() if w > 0) / math.log(len(weights))


def passes(tokens: dict, weights: dict) -> dict:
    """Passes over each source when the least repeated source is used exactly once."""
    need = {s: weights[s] / n for s, n in tokens.items()}
    least = min(need.values())
    return {s: x / least for s, x in need.items()}


def choose_exponent(tokens: dict, target_entropy: float, max_passes: float, steps: int = 60) -> float:
    """Bisect the exponent in [0, 1] for the entropy target, then for the repetition limit."""

    def bisect(enough) -> float:
        low, high = 0.0, 1.0
        for _ in range(steps):
            mid = (low + high) / 2
            low, high = (mid, high) if enough(mid) else (low, mid)
        return low

    flat = 1.0 if entropy(temper(tokens, 1.0)) >= target_entropy else bisect(lambda a: entropy(temper(tokens, a)) >= target_entropy)
    repeats = lambda a: max(passes(tokens, temper(tokens, a)).values())
    if repeats(flat) <= max_passes:
        return flat
    return 1.0 - bisect(lambda b: repeats(1.0 - b) <= max_passes)


def _fraction(*cols: Column) -> Column:
    """A hash of the columns as a number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.9,
    max_passes: float = 4.0,
    block_tokens: int = 10_000_000,
    seed: int = 17,
) -> DataFrame:
    """The documents in mixed order: their columns plus mix_pass, mix_block and mix_slot.

    Reading the blocks in order, and the rows of a block by slot, gives the mix. Every row
    appears in pass 0; rows of sources that the mix favours appear again in later passes. A
    null source is a source of its own, null texts carry no tokens, repeated rows count as
    separate documents, and columns that have the names of the added ones are replaced.

    A permutation orders a source by a hash. Token sums of its ``SLICES`` equal hash ranges
    are added up to place each range in the mix, and inside a range documents are spaced by
    their hash. Inside a block another hash gives the order, so sources are mixed there too.
    A budget is met within a thousandth of the source, no task holds a whole source, and
    texts are only shuffled where there are so many sources that the table of places is large.
    One token sum for each source reaches the driver.
    """
    spark = docs.sparkSession
    added = ("mix_pass", "mix_block", "mix_slot")
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    sizes = stored(
        docs.select("source", key.alias("key"), F.size(words(F.col("text"))).cast("bigint").alias("tokens")), "mixing-sizes"
    )
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("tokens").alias("n")).collect() if r["n"]}
    rounds, n_blocks = {}, 1
    if totals:
        rounds = passes(totals, temper(totals, choose_exponent(totals, target_entropy, max_passes)))
        n_blocks = max(1, math.ceil(sum(totals[s] * rounds[s] for s in totals) / block_tokens))
    source_type = docs.schema["source"].dataType.simpleString()
    plan = spark.createDataFrame(  # one row for each source, of which the driver has the sums already
        [(s, float(r), int(totals[s])) for s, r in rounds.items()], f"for_source {source_type}, rounds double, total bigint"
    )

    def permuted(rows: DataFrame) -> DataFrame:
        last = F.greatest(F.ceil(F.coalesce("rounds", F.lit(1.0)) - 1e-9).cast("int") - 1, F.lit(0))
        return (
            rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("for_source")), "left")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("turn", _fraction(F.lit(seed), F.col("mix_pass"), F.col("key")))
            .withColumn("slice", F.floor(F.col("turn") * SLICES).cast("int"))
        )

    sums = permuted(sizes).groupBy("for_source", "total", "rounds", "mix_pass", "slice").agg(F.sum("tokens").alias("inside"))
    running = F.sum("inside").over(W.partitionBy("for_source", "mix_pass").orderBy("slice"))
    places = sums.filter("total is not null").select(
        F.col("for_source").alias("place_source"), F.col("mix_pass").alias("place_pass"), F.col("slice").alias("place_slice"),
        ((F.col("mix_pass") + (running - F.col("inside")) / F.col("total")) / F.col("rounds")).alias("begin"),
        (F.col("inside") / F.col("total") / F.col("rounds")).alias("width"),
    )
    few = SLICES * sum(math.ceil(r) for r in rounds.values()) <= SHARED_PLACES
    rows = permuted(docs.select(F.struct("*").alias("doc"), "source", key.alias("key"))).join(
        F.broadcast(places) if few else places,
        F.col("source").eqNullSafe(F.col("place_source"))
        & (F.col("mix_pass") == F.col("place_pass"))
        & (F.col("slice") == F.col("place_slice")),
        "left",
    )
    inside = F.col("turn") * SLICES - F.col("slice")
    at = F.coalesce(F.col("begin") + F.col("width") * inside, F.col("turn"))
    return rows.filter((F.col("mix_pass") == 0) | (at < 1.0)).select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in added],
        "mix_pass",
        F.least(F.floor(at * n_blocks), F.lit(n_blocks - 1)).alias("mix_block"),
        _fraction(F.lit(seed), F.lit("slot"), F.col("mix_pass"), F.col("key")).alias("mix_slot"),
    )
