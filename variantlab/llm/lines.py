"""Line deduplication across a corpus, by a deletion-neighbourhood join.

A line goes when an earlier line (in order of doc_id, then position) equals it or is within
one character edit of it. Equal lines are found by their hash.

For the rest, two lines within one edit agree on at least one half. So the region that may
hold the edit is narrowed: each line is keyed by either half, only keys that several lines
share stay, and long regions are halved again. The lines that remain emit every variant of
their region with one character deleted as a hashed key. Lines that meet in a key are
within one edit of each other by construction:

- same length: both lose the character at the same position and become equal;
- lengths that differ by one: the longer line loses a character and equals the shorter.

The earliest line of each key is therefore enough, no pairs are listed within a key, and
the edit distance of each find is verified on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.columns import BLANKS, stored

#: Regions up to this length emit their variants; longer ones are halved again first.
REGION = 256


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The comparable lines with their place and hash."""
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.length("line") >= min_chars)
        .select(F.struct("doc_id", "line_no").alias("place"), "line", F.xxhash64("line").alias("line_hash"))
    )


def _halves(key: Column, region: Column, size: Column, longer: int | Column, keys_only: bool = False) -> Column:
    """A region cut to its right and to its left half, each keyed by the half left out.

    ``longer`` is 1 where the line plays the longer partner of a pair, whose region has one
    character more than ``size``.
    """
    left, longer = F.shiftright(size, 1), F.lit(longer) if isinstance(longer, int) else longer
    part = lambda start, length: F.substring(region, start, length)
    cuts = [
        (F.xxhash64(key, F.lit(1), part(F.lit(1), left)), part(left + 1, size - left + longer), size - left),
        (F.xxhash64(key, F.lit(2), part(left + longer + 1, size - left)), part(F.lit(1), left + longer), left),
    ]
    rest = lambda region, size: [] if keys_only else [region.alias("region"), size.alias("size")]
    return F.array(*[F.struct(k.alias("key"), longer.alias("longer"), *rest(r, n)) for k, r, n in cuts])


def _first_halves(line: Column, keys_only: bool = False) -> Column:
    """The halves of a line in both roles, keyed also by the length of the shorter partner."""
    sizes = [(F.length(line) - longer, longer) for longer in (0, 1)]
    return F.concat(*[_halves(size, line, size, longer, keys_only) for size, longer in sizes])


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose key at least two different lines share, one of them as the shorter."""
    keys = (
        rows.groupBy("key")
        .agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"), F.min("longer").alias("longer"))
        .filter("low <> high and longer = 0")
        .select("key")
    )
    return rows.join(stored(keys, "line-keys"), "key", "left_semi")


def _variants(rows: DataFrame) -> DataFrame:
    """Hashed deletion variants; ``role`` says which others under the same key are partners."""
    region, at = F.col("region"), F.col("at")
    without = F.concat(F.substring(region, F.lit(1), at - 1), F.substring(region, at + 1, F.length(region)))
    positions = F.when(F.length(region) > 0, F.sequence(F.lit(1), F.length(region)))
    shorter = rows.filter("longer = 0")
    cut = lambda df: df.withColumn("at", F.explode(positions))
    return (
        cut(shorter).select("place", F.lit("same").alias("role"), F.xxhash64("key", "at", without).alias("variant"))
        .unionByName(cut(rows.filter("longer = 1")).select("place", F.lit("longer").alias("role"), F.xxhash64("key", without).alias("variant")))
        .unionByName(shorter.select("place", F.lit("shorter").alias("role"), F.xxhash64("key", "region").alias("variant")))
    )


def near_lines(texts: DataFrame) -> DataFrame:
    """``place`` of every line one edit away from an earlier one, among different lines.

    ``texts`` holds each different line once, with its earliest place and its hash.
    """
    halves = texts.select("place", "line_hash", F.explode(_first_halves(F.col("line"))).alias("half"))
    rows = halves.select("place", "line_hash", "half.*")
    while True:
        rows = stored(_shared(stored(rows, "line-regions")), "line-regions")
        if (rows.agg(F.max("size")).first()[0] or 0) <= REGION:
            break
        again = F.explode(_halves(F.col("key"), F.col("region"), F.col("size"), F.col("longer"))).alias("half")
        narrowed = rows.filter(F.col("size") > REGION).select("place", "line_hash", again).select("place", "line_hash", "half.*")
        rows = rows.filter(F.col("size") <= REGION).unionByName(narrowed)
    variants = stored(_variants(rows), "line-variants")
    earliest = (
        variants.groupBy("variant")
        .agg(*[F.min(F.when(F.col("role") == r, F.col("place"))).alias(r) for r in ("same", "shorter", "longer")], F.count("*").alias("n"))
        .filter("n > 1")
    )
    partner = F.when(F.col("role") == "same", F.col("same")).when(F.col("role") == "shorter", F.col("longer")).otherwise(F.col("shorter"))
    found = variants.join(earliest, "variant").select("place", partner.alias("earlier")).filter("earlier < place").distinct()
    return (
        found.join(texts.select("place", "line"), "place")
        .join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
        .filter(F.levenshtein("line", "earlier_line", 1).between(0, 1))
        .select("place")
    )


def repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one, exactly or within one edit.

    Lines under ``min_chars`` characters recur naturally and never count. Null texts have no
    lines, rows without a doc_id have no place in the order; both are left out. Rows that
    share a doc_id share their places, so a repeated row does not make its lines repeats.
    """
    lines = _lines(docs, min_chars)
    hashed = stored(lines.select("place", "line_hash", _first_halves(F.col("line"), keys_only=True).alias("halves")), "line-hashes")
    first = hashed.groupBy("line_hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    exact = hashed.join(stored(first, "line-firsts"), "line_hash").filter("place > first").select("place")
    candidates = stored(
        _shared(hashed.select("line_hash", F.explode("halves").alias("half")).select("line_hash", "half.*")).select("line_hash").distinct(),
        "line-candidates",
    )
    texts = lines.join(candidates, "line_hash", "left_semi").groupBy("line_hash").agg(F.min(F.struct("place", "line")).alias("at"))
    near = near_lines(stored(texts.select("at.*", "line_hash"), "line-texts"))
    return exact.unionByName(near).select("place.*").distinct()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """The documents without their repeated lines; those left without a word are dropped.

    Columns stay as they are, only ``text`` changes. Documents without a repeated line pass
    unchanged, null and empty texts too.
    """
    gone = repeated_lines(docs, min_chars).groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_list("line_no").alias("gone"))
    lines = F.split(F.col("doc.text"), "\n")
    left = F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")), lambda i: F.get(F.col("lines"), i)), "\n"
    )
    joined = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key")).join(gone, F.col("key") == F.col("in_doc"), "left")
    edited = joined.withColumn("lines", lines).withColumn("left", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(left))
    return edited.filter(F.col("gone").isNull() | (F.btrim("left", F.lit(BLANKS)) != "")).select(
        *[F.col("left").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    )
