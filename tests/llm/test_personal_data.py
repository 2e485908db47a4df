"""Personal data in texts, against plain regular expressions, and terms that give it away.

All addresses, numbers and names are made up for the test.
"""

from __future__ import annotations

import random
import re

from variantlab.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or "") if kind != "email" or "@" in (text or "") else ():  # long runs are slow here
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", "+", "1", "12", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8.9",
             "256.1.1.1", "+1 (555) 010-9999", "+49 30 1234567", "(", "é", "\U0001f600", "\n", "_", "me@mail.example.com_you@mail.example.com", "000.00.0.0255"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(800))]
    texts += ["7" * 40_000, "a" * 200_000, "1-" * 30_000, "+1" + "(" * 50_000, "a@b.c " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").selectExpr("n", "text", "1 as Personal_Data").repartition(4)
    rows = personal_data.sanitise(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind != "term"] == expected(row.text), row.text
        if not row.personal_data:
            assert row.sanitised_text == row.text


def test_terms_that_reveal_an_entity_are_removed(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5000)] + ["write", "to", "at"] * 400
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(60) for _ in range(400)]
    texts += [f"{prose(40)} write to Quillfeather at q1@mail.example.com {prose(40)}" for _ in range(6)]
    texts += [f"{prose(50)} QUILLFEATHER was here, {prose(9)}"]
    copy = prose(90)
    texts += [f"{copy} Brandlebury b2@mail.example.com {word} {copy}" for word in words[:8]]  # near copies prove nothing
    rows = personal_data.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        terms = [row.text[s.start : s.end].lower() for s in row.personal_data if s.kind == "term"]
        assert set(terms) == ({"quillfeather"} if "uillfeather" in row.text.lower() else set()), row
        assert "uillfeather" not in row.sanitised_text.lower() and "@" not in row.sanitised_text
    assert any("[email]" in r.sanitised_text for r in rows)


def test_empty_table(spark):
    assert personal_data.sanitise(spark.createDataFrame([], "doc_id long, text string")).collect() == []
