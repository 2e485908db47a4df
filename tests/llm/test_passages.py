"""Removal of repeated passages against a direct comparison of all windows."""

from __future__ import annotations

import random

from variantlab.llm.passages import drop_repeated_passages


def brute_force(rows, length):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").split()
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k : k + length]), doc)
    out = set()
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < doc:
                gone.update(range(k, k + length))
        out.add((doc, None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


def test_removes_exactly_the_repeated_windows(spark):
    rng = random.Random(2)
    own = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(n)]
    shared = [own(n) for n in (30, 50, 51, 75, 140)] + [["la"] * 120]
    rows = [(900, None), (901, ""), (902, " \n"), (903, " ".join(shared[3])), (904, " ".join(shared[3][1:]))]
    for doc in range(60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            cut = rng.randrange(0, 20)
            words += own(rng.randrange(0, 60)) + passage[cut:] + passage[: rng.randrange(0, 60)]
        rows.append((rng.randrange(10_000) * 100 + doc, " ".join(words)))
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, N_Words int")
    found = drop_repeated_passages(docs)
    assert found.columns == ["text", "doc_id", "n_words", "n_removed"]
    assert {(r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()} == brute_force(rows, 50)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
