"""Every job with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, rows_of_spark, rows_of_sql
from variantlab.plans import annotation, clinical, evidence, features, profile, somatic
from variantlab.plans.reference_sql import reference_sql

MODULES = (clinical, somatic, evidence, annotation, profile, features)
STATEMENTS = reference_sql()


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    got = rows_of_spark(job(name)(spark, root))
    want = rows_of_sql(duck(root), STATEMENTS[name])
    assert got == want, diff(got, want)


def test_every_statement_names_a_job():
    for name in STATEMENTS:
        assert callable(job(name))
