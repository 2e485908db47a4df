"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace removed by ``strip``: ASCII whitespace plus the Unicode spaces that Python's
# ``str.strip`` also removes (Spark's ``trim`` removes only the space character).
WHITESPACE_CLASS = (
    r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number with optional sign and exponent, or an infinity. Anything else
# (including Spark's type suffixes such as ``1d``) is not a number.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(?i:inf|infinity)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind; null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def normalize_symbol(c: Column | str) -> Column:
    """Null becomes the empty string, then strip and upper-case."""
    return F.upper(strip(F.coalesce(col_of(c), F.lit(""))))


def normalize_label(c: Column | str) -> Column:
    """Null becomes the empty string, then strip and lower-case."""
    return F.lower(strip(F.coalesce(col_of(c), F.lit(""))))


def tokens(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited text into stripped tokens (null text gives null)."""
    return F.transform(F.split(col_of(c), _literal_pattern(sep)), lambda t: strip(t))


def raw_tokens(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited text into unstripped tokens (null text gives null)."""
    return F.split(col_of(c), _literal_pattern(sep))


def join_sorted(values: Column, sep: str) -> Column:
    """Sort an array of texts by code point and join it; an empty array gives ''."""
    return F.array_join(F.array_sort(values), sep)


def distinct_joined(c: Column | str, sep: str) -> Column:
    """Aggregate: distinct non-null values, sorted by code point, joined by ``sep``."""
    return join_sorted(F.collect_set(col_of(c)), sep)


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def to_number(c: Column | str) -> Column:
    """Lenient number: the stripped text read as a double; junk, empty, NaN or null is null."""
    text = strip(col_of(c).cast("string"))
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value), value)


def truncate_to_long(c: Column) -> Column:
    """Truncate a double toward zero; non-finite or out-of-range values become null."""
    return c.try_cast("long")


def finite_or(c: Column, default: float = 0.0) -> Column:
    """Null, NaN and infinities become ``default``."""
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return F.when(bad, F.lit(default)).otherwise(d)


def flag(predicate: Column) -> Column:
    """A predicate as an int 0/1 flag; unknown (null) counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def contains_any(c: Column | str, phrases: Iterable[str], ignore_case: bool = True) -> Column:
    """True when the text contains any phrase; null text gives null."""
    text = F.lower(col_of(c)) if ignore_case else col_of(c)
    out = None
    for p in phrases:
        term = text.contains(p.lower() if ignore_case else p)
        out = term if out is None else (out | term)
    return out


def column_or(df: DataFrame, name: str, default: Column) -> Column:
    """The named column when the frame has it, else ``default``."""
    return F.col(name) if name in df.columns else default


def round6(c: Column) -> Column:
    return F.round(c, 6)
