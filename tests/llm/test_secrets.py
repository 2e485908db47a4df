"""The secret scan: candidates with their context, and a forest learned from labelled findings."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from variantlab.llm import secrets

KIND = "doc_id long, source string, text string, finding string"


def _digest(k: int) -> str:
    return hashlib.sha1(str(k).encode()).hexdigest()


def test_candidates_and_neighbours(spark):
    # Made-up texts; the long words are no real credentials.
    rows = [
        (1, "a", f"set the api token = '{_digest(1)}' and go on from here", None),
        (2, None, None, None), (3, "a", "", None), (4, "a", "short words only", None),
        (5, "a", _digest(5), None), (5, "a", _digest(5), None),
    ]
    got = sorted(tuple(r) for r in secrets.candidates(spark.createDataFrame(rows, KIND)).select("doc_id", "word_no", "finding", "before", "after").collect())
    assert got == [(1, 5, _digest(1), "api token =", "and go on"), (5, 0, _digest(5), "", ""), (5, 0, _digest(5), "", "")]


def test_every_run_of_a_word_is_a_candidate(spark):
    # Made-up texts; the long words are no real credentials.
    a, b, c = _digest(1), _digest(2), _digest(3)
    rows = [
        (1, "a", f'{{"token":"{a}","commit":"{b}","aws_secret_access_key":"{c}"}}', None),
        (2, "a", f"see https://x.org/?api_key={a}&sig={b}== now", None),
        (3, "a", f"1,{a},2,{b}", None),
        (4, "a", f"client_secret_value={a};pwd={b}", None),
        (5, "a", "password=short12345", None),
    ]
    found = secrets.candidates(spark.createDataFrame(rows, KIND)).orderBy("doc_id", "word_no", "part_no").collect()
    got = [(r.doc_id, r.finding, r.before) for r in found]
    assert [g[:2] for g in got] == [
        (1, a), (1, b), (1, "aws_secret_access_key"), (1, c), (2, a), (2, b + "=="), (3, a), (3, b),
        (4, "client_secret_value="), (4, a), (4, b), (5, "password=short12345"),
    ]
    ends = ['token":', 'commit":', None, 'aws_secret_access_key":', "api_key=", "sig=", None, None, None, "client_secret_value=", "pwd=", None]
    assert all(end is None or before.endswith(end) for (_, _, before), end in zip(got, ends, strict=True)), got


def test_forest_tells_secrets_from_checksums(spark):
    # Made-up findings: the same kind of text is a secret after "token =", and harmless after "commit".
    rows = [(k, "notes", f"token = {_digest(k)} end" if k % 2 else f"see commit {_digest(k)} end", None) for k in range(400)]
    docs = spark.createDataFrame(rows, KIND)
    found = secrets.candidates(docs)
    model = secrets.fit(found.filter("doc_id < 300").withColumn("is_secret", (F.col("doc_id") % 2).cast("int")), secrets.common_words(docs))
    scanned = secrets.scan(docs.filter("doc_id >= 300"), model, secrets.common_words(docs)).collect()
    assert len(scanned) == 100 and all(r.is_secret == (r.doc_id % 2 == 1) for r in scanned)
    assert {r.finding_sha256 for r in scanned if r.doc_id == 301} == {hashlib.sha256(_digest(301).encode()).hexdigest()}
