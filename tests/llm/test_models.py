"""Quality rules, source mixing and the two text classifiers on small built tables."""

from __future__ import annotations

import random
import re
from collections import Counter

from variantlab.llm import language, mixing, quality_model, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, quality int"


def made_up(n=240):
    """Made-up texts: two languages by letters, every fourth text junk."""
    rng, rows = random.Random(1), []
    for k in range(n):
        letters = "abcdeo" if k % 2 else "uvwxyz"
        words = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(rng.randint(15, 60))]
        if k % 4 == 3:
            words = [w + "###" for w in words]
        rows.append((k, " ".join(words) + "\n" + " ".join(words[: k % 9]), "xx" if k % 2 else "yy", "big" if k % 3 else "small", int(k % 4 != 3)))
    return rows + [(n, None, None, None, None), (n + 1, "", "xx", "big", 1), (n + 1, "", "xx", "big", 1)]


def test_rule_counts_and_verdicts(spark):
    rows = made_up()
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc, text, _, _, quality in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert (found[doc].n_words, found[doc].word_chars, found[doc].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert found[doc].kept == (bool(quality) and not found[doc].base_failed) or not text


def test_mix_keeps_every_row_and_meets_the_target(spark):
    docs = spark.createDataFrame(made_up(), SCHEMA)
    mixed = mixing.mix_sources(docs, target_entropy=0.99).collect()
    assert Counter(r.doc_id for r in mixed if r.mix_pass == 0) == Counter(r.doc_id for r in docs.collect())
    tokens = {"big": 900, "small": 100}
    assert mixing.entropy(mixing.temper(tokens, mixing.choose_exponent(tokens, 0.8, 100))) >= 0.8 - 1e-9
    weights = mixing.temper(tokens, mixing.choose_exponent(tokens, 1.0, 3.0))
    assert max(mixing.passes(tokens, weights).values()) <= 3 + 1e-9
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_sources_are_mixed_within_blocks_of_the_target_weights(spark):
    rows = [(k, " ".join(["word"] * (5 + k % 40)), "small" if k % 10 == 0 else "big") for k in range(8_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), 0.8, block_tokens=25_000).collect()
    tokens, blocks = Counter(), {}
    for _, text, source in rows:
        tokens[source] += len(text.split())
    target = mixing.temper(tokens, mixing.choose_exponent(tokens, 0.8, 4.0))["small"]
    for r in sorted(mixed, key=lambda r: (r.mix_block, r.mix_slot)):
        blocks.setdefault(r.mix_block, []).append((r.source, len(r.text.split())))
    assert len(blocks) > 5
    for block in blocks.values():
        share = sum(n for source, n in block if source == "small") / sum(n for _, n in block)
        assert abs(share - target) < 0.05
        part = sum(source == "small" for source, _ in block) / len(block)
        changes = sum(a[0] != b[0] for a, b in zip(block, block[1:]))
        assert changes > 0.7 * 2 * part * (1 - part) * len(block)  # as many as in a random order, but for chance


def test_classifiers_on_held_out_texts(spark):
    docs = spark.createDataFrame(made_up(), SCHEMA)
    learn, held_out = docs.filter("doc_id < 160"), docs.filter("doc_id >= 160")
    named = language.identify(held_out, language.fit(learn)).collect()
    assert all(r.lang_pred == (r.lang if r.text else "und") and 0 <= r.score <= 1 for r in named)
    scored = quality_model.score(held_out, quality_model.fit(docs, learn.select("doc_id", "quality"))).collect()
    assert min(r.score for r in scored if r.text and r.quality) > max(r.score for r in scored if r.text and not r.quality)


def test_language_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, LANG_PRED int, score string"
    rows = [(k, "abba baab " * (1 + k % 3) if k % 2 else "cddc dccd", "ab" if k % 2 else "cd", k, "x") for k in range(60)]
    rows += [rows[0], (100, None, "ab", 0, None), (101, "", None, 0, None), (102, "12 .", "cd", 0, None), (103, "abab " * 30_000, None, 0, None)]
    docs = spark.createDataFrame(rows, schema)
    found = language.identify(docs, language.fit(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    named = sorted((r.doc_id, r.lang_pred) for r in found.collect())
    assert named == sorted([(r[0], r[2]) for r in rows[:61]] + [(100, "und"), (101, "und"), (102, "und"), (103, "ab")])
    unknown = language.identify(docs, language.fit(docs.limit(0))).collect()
    assert len(unknown) == len(rows) and {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
