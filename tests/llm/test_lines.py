"""Line deduplication against a brute-force comparison of all lines."""

from __future__ import annotations

import random

import pytest

from variantlab.llm import lines


def within_one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(rows, min_chars):
    places = [(d, k, line) for d, text in rows for k, line in enumerate((text or "").split("\n")) if len(line) >= min_chars]
    places.sort()
    return {(d, k) for i, (d, k, line) in enumerate(places) if any(within_one_edit(line, other) for _, _, other in places[:i])}


@pytest.mark.parametrize("region", [2, 256])
def test_finds_exactly_the_lines_within_one_edit(spark, monkeypatch, region):
    monkeypatch.setattr(lines, "REGION", region)
    rng = random.Random(region)
    pool = ["".join(rng.choice("abé ") for _ in range(rng.randint(4, 12))) for _ in range(12)]

    def edited(line):
        k = rng.randrange(len(line) + 1)
        return rng.choice([line, line[:k] + rng.choice("abc") + line[k:], line[:k] + line[k + 1 :], line[:k] + "b" + line[k + 1 :]])

    rows = [(k, "\n".join(edited(edited(rng.choice(pool))) for _ in range(rng.randint(0, 4)))) for k in range(40)] + [(90, None), (91, ""), (92, "\n\n")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=4).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 4)
    assert len(found) == len(set(found))


def test_documents_keep_columns_and_lose_repeats(spark):
    line = "a passage that many of the documents share"
    rows = [(1, f"{line}\nfirst", "x", 5), (2, f"own words\n{line}!", "y", 6), (3, line, "z", 7), (4, None, None, None), (5, "", "z", 8), (None, line, "n", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, place int")
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, f"{line}\nfirst", "x", 5), (2, "own words", "y", 6), (4, None, None, None), (5, "", "z", 8), (None, line, "n", 9)], key=str
    )


def test_long_lines_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=3000))
    rows = [(1, text), (2, text[:1400] + "#" + text[1401:]), (3, text[:2999]), (4, text[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in lines.repeated_lines(docs).collect()} == {2, 3}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0
