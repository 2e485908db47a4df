"""Quality filtering by weak supervision: rules vote, a latent-class model weighs them.

Every rule looks at one property of a text and votes for good or bad quality or abstains.
No rule decides alone. Expectation-maximisation over the vote patterns of all documents
estimates how often each rule gives each vote on good and on bad texts; a document is kept
when its posterior probability of good quality is at least one half.

All work on texts is done with built-in column functions. The driver sees only the counts
of distinct vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.columns import BLANKS, let, stored, words

WINDOW = 5
GOOD, BAD, ABSTAIN = 1, -1, 0


def _window_hashes(found: Column) -> Column:
    """One hash for each run of ``WINDOW`` consecutive words."""
    window = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    return let(
        F.transform(found, lambda w: F.xxhash64(w)),
        lambda h: F.slice(window(h), F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0))),
    )


def _covered_words(hashes: Column) -> Column:
    """Words inside windows that occur at least twice, from the sorted window hashes."""

    def covered(order: Column) -> Column:
        same = lambda x, i: F.coalesce(x["key"] == F.get(order, i)["key"], F.lit(False))
        repeated = F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(
            F.sort_array(F.transform(repeated, lambda x: x["at"])),
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, width: total + width,
            ),
        )

    order = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("key"), i.alias("at"))))
    return let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(order(h), covered))
    ).cast("bigint")


def measure(docs: DataFrame) -> DataFrame:
    """Per document: the counts that the rules and the base filter look at.

    A null text counts as empty. Columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("bigint")
    filled_lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    found = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"))
    return found.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"),
        let(filled_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _covered_words(_window_hashes(F.col("words"))).alias("n_repeat_words"),
        F.size(F.split(text, "\n")).alias("n_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Ll}+", ""))).alias("n_small"),
        count("!?").alias("n_shouts"),
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """Votes over the measured counts; thresholds leave a band in which a rule abstains."""
    found, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": _vote(F.col("n_symbols") * 10 > found, F.col("n_symbols") * 100 <= found),
        "small_letters": _vote(F.col("n_small") * 10 < chars * 6, F.col("n_small") * 100 >= chars * 75),
        "shouting": _vote(F.col("n_shouts") * 5 > found, F.col("n_shouts") * 50 <= found),
        "word_length": _vote((chars < found * 3) | (chars > found * 12), F.lit(False)),
        "repeated_lines": _vote(F.col("n_dup_lines") * 5 > F.col("n_lines"), F.col("n_dup_lines") == 0),
        "repeated_windows": _vote(F.col("n_repeat_words") * 10 > found, F.col("n_repeat_words") * 50 <= found),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict]]:
    """Expectation-maximisation over (votes, count) patterns.

    Returns the share of good texts and, per rule, ``{vote: log P(vote|good) / P(vote|bad)}``.
    It starts from rules that are right more often than not, and smooths each estimate with
    pseudo-counts of that start worth one percent of the documents.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return 0.5, []
    n_rules = len(patterns[0][0])
    start = {True: {GOOD: 0.80, ABSTAIN: 0.19, BAD: 0.01}, False: {GOOD: 0.35, ABSTAIN: 0.30, BAD: 0.35}}
    chance = {good: [dict(start[good]) for _ in range(n_rules)] for good in start}
    share = 0.8
    for _ in range(rounds):
        seen = {good: [{v: p * 0.01 * total for v, p in start[good].items()} for _ in range(n_rules)] for good in start}
        good_total = 0.0
        for votes, n in patterns:
            odds = math.log(share / (1 - share)) + sum(
                math.log(chance[True][k][v] / chance[False][k][v]) for k, v in enumerate(votes)
            )
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good_total += p * n
            for k, v in enumerate(votes):
                seen[True][k][v] += p * n
                seen[False][k][v] += (1 - p) * n
        share = min(0.999, max(0.001, good_total / total))
        chance = {good: [{v: x / sum(s.values()) for v, x in s.items()} for s in seen[good]] for good in seen}
    return share, [{v: math.log(chance[True][k][v] / chance[False][k][v]) for v in start[True]} for k in range(n_rules)]


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, threshold: float = 0.5) -> DataFrame:
    """Measured counts, base filter, posterior quality and verdict of every document.

    Texts under ``min_words`` words (null and empty ones too) or with more than
    ``max_repeat_percent`` of their words in repeated windows fail the base filter and are
    not kept. Repeated rows each get a row. An empty table gives an empty result.
    """
    votes = rules()
    measured = stored(measure(docs), "quality-measures").withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent),
    )
    counted = measured.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    share, weights = fit_votes([(tuple(r[k] for k in votes), r["count"]) for r in counted])
    odds = F.lit(math.log(share / (1 - share)))
    for (_, vote), weight in zip(votes.items(), weights, strict=False):
        odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"),
        "quality",
    )
