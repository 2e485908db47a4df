"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from variantlab.llm import near_duplicates as nd


def brute_force(rows, size, percent):
    sets, parent = {}, {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets[doc] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
        parent[doc] = doc

    def root(d):
        return d if parent[d] == d else root(parent[d])

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(d, len(sets[d]), root(d)) for d in ids}


@pytest.mark.parametrize(("size", "percent", "cell"), [(3, 90, 512), (5, 80, 7)])
def test_components_equal_full_comparison(spark, monkeypatch, size, percent, cell):
    monkeypatch.setattr(nd, "CELL", cell)
    rng = random.Random(size)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t", "One", "one", "two words", "TWO\nwords", "É one", "é one"]
    for length in (12, 40, 90, 250, 700):
        base = rng.choices(words, k=length)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(10 * k + 3, t) for k, t in enumerate(texts)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {tuple(r) for r in found} == brute_force(rows, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_small_sets_at_the_threshold_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for a in range(1, 21):
        for b in range(a, 21):
            # as few shared shingles as reach the similarity; equal sets need no key
            shared = -(-percent * (a + b) // (100 + percent))
            if shared > a or shared == b:
                continue
            for _ in range(100):
                drawn = rng.integers(0, 1 << 63, a + b - shared).astype(np.uint64)
                keys = [nd.block_keys(found, percent / 100) for found in (drawn[:a], drawn[a - shared :])]
                assert np.intersect1d(*keys).size, (a, b)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_unrelated_sets_never_meet(percent):
    rng = np.random.default_rng(percent)
    for size in (3, 10, 16, 30, 38, 40, 42, 60, 100):
        sets = rng.integers(0, 1 << 63, (1000, size)).astype(np.uint64)
        keys = np.concatenate([np.unique(nd.block_keys(found, percent / 100)) for found in sets])
        assert len(np.unique(keys)) == len(keys), size


@pytest.mark.parametrize("size", [60, 1500])
def test_no_choice_of_replaced_shingles_removes_all_keys(size):
    rng = np.random.default_rng(size)
    found = rng.integers(0, 1 << 63, size).astype(np.uint64)
    wanted = left = nd.block_keys(found, 0.9)
    changes = size // 19  # as many as leave a similarity of 0.9
    for k in range(size):  # each change removes a key that is still there
        changed = found.copy()
        changed[k] = rng.integers(0, 1 << 63)
        still = np.intersect1d(nd.block_keys(changed, 0.9), left)
        if changes and len(still) < len(left):
            found, left, changes = changed, still, changes - 1
    assert np.intersect1d(nd.block_keys(found, 0.9), wanted).size


def test_links_a_short_text_to_itself_plus_a_word(spark):
    rows = [(2 * k + more, " ".join(f"w{k}x{j}" for j in range(8 + more))) for k in range(20) for more in (0, 1)]
    kept = nd.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"), size=5, percent=80)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


def test_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(f"word{k}" for k in range(30))
    rows = [(5, text, "a"), (2, text, "b"), (9, "something else", "c"), (None, text, "d"), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = nd.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7, 9]
    assert nd.keep_one_each(docs.limit(0)).count() == 0
