"""Conversation repair against a search through all edits."""

from __future__ import annotations

import random

import pytest

from variantlab.llm import conversations


def searched(turns):
    """Least cost, first audit in the alphabet and repaired turns, from all ways to edit ``turns``."""
    best = (float("inf"), "", None)

    def go(k, state, cost, audit, said):
        nonlocal best
        if cost > best[0] or len(audit) > 2 * len(turns) + 4:
            return
        if k == len(turns) and state in ("", "a"):
            best = min(best, (cost, audit, said))
        follow = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follow]
        if k < len(turns):
            role, text, fault = turns[k]
            go(k + 1, state, cost + 2, audit + "D", said)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role[:1] == follow or (role[:1] == "s" and state == ""):
                    go(k + 1, role[:1], cost + more, audit + "K", said + ((role, text),))
                go(k + 1, follow, cost + more + 1, audit + "R", said + ((name, text),))
        if audit[-2:] != "II":
            go(k, follow, cost + 5, audit + "I", said + ((name, ""),))

    go(0, "", 0, "", ())
    return best


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations, many of them damaged."""
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "So. ", "\xa0"]
    talks = [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 8))] for _ in range(300)]
    good = [("system", "Be kind."), *[("user", "Hi?"), ("assistant", "Hello!")]]
    return [*talks, good, good[1:], [("system", "Only this.")]]


def test_equals_search_through_all_edits(spark, talks):
    rows = [(c, k, role, text, "x") for c, turns in enumerate(talks) for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Audit string"))
    found = {r.conv_id: r for r in found.collect()}
    assert len(found) == len(talks)
    for c, turns in enumerate(talks):
        named = faults(turns)
        cost, audit, said = searched([(*turn, fault) for turn, fault in zip(turns, named)])
        row = found[c]
        assert (row.cost, row.audit, tuple(map(tuple, row.turns))) == (cost, audit, said), turns
        assert [row.blank, row.duplicate, row.truncated] == [named.count(n) for n in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs) and row.gaps == 0


def test_nulls_gaps_ties_and_long_conversations(spark):
    odd = [(1, None, "user", "First?"), (1, 7, "assistant", None), (1, 4, None, "Fine."), (1, 4, "user", "Twice."), (2, None, None, None)]
    long = [(3, k, "assistant" if k % 2 else "user", f"Turn {k}.") for k in range(30_000) if k != 777]
    rows = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(odd + long, "conv_id long, turn long, role string, text string")).collect()}
    assert (rows[1].gaps, rows[1].blank, rows[1].illegal, rows[1].audit, rows[1].cost) == (2, 1, 2, "KDRD", 5)
    assert rows[1].turns[1] == ("assistant", "Twice.")
    assert (rows[2].gaps, rows[2].audit, rows[2].turns) == (0, "D", [])
    assert (rows[3].gaps, rows[3].cost, len(rows[3].turns), rows[3].audit.count("D")) == (1, 2, 29_998, 1)


def test_empty_table(spark):
    assert conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
