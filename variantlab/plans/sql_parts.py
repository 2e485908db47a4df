"""Building blocks for the jobs' SQL statements of expected results (DuckDB dialect).

Each statement restates what a job returns in plain SQL over the input tables,
independently of the Spark code, so tests can compare the two. These helpers spell the
shared rules (whitespace stripping, lenient numbers, the gene panel) once.
"""

from __future__ import annotations

from variantlab.functions.columns import WHITESPACE_CLASS
from variantlab.functions.vocab import PANEL

PANEL_LIST = "[" + ", ".join(f"'{g}'" for g in PANEL) + "]"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(?i:inf|infinity)$"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def number(x: str) -> str:
    """Lenient number: stripped text as a double when it looks like one, NaN as null."""
    s = strip(f"CAST({x} AS VARCHAR)")
    return (f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') "
            f"AND NOT isnan(try_cast({s} AS DOUBLE)) THEN try_cast({s} AS DOUBLE) END)")


def truncated(x: str) -> str:
    return f"try_cast(trunc({x}) AS BIGINT)"


def normalize_symbol(x: str) -> str:
    return "upper(" + strip(f"coalesce({x}, '')") + ")"


def flag(predicate: str) -> str:
    return f"(CASE WHEN {predicate} THEN 1 ELSE 0 END)"


# Every file record of every status-200 file-search page, with its page and position.
GDC_HITS_CTE = """hits AS (
  SELECT page, pos, json_extract(j, '$.data.hits[' || pos || ']') AS hit FROM (
    SELECT page, try_cast(body AS JSON) AS j,
      unnest(range(CAST(coalesce(json_array_length(try_cast(body AS JSON), '$.data.hits'), 0) AS BIGINT))) AS pos
    FROM gdc_file_pages WHERE status = 200)
)"""
