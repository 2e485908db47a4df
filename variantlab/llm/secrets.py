"""Scanning texts for secrets, with a random forest that removes false positives.

Every long run of key characters is a candidate. Its features are its length and make-up, how often its
characters change kind, how much of it common words cover, the path it was found under and
the words next to it. The forest learns from labelled findings which candidates are secrets.

Everything runs in built-in column functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.columns import let, words

FEATURES = [
    "length", "digits", "capitals", "letters", "kind_changes", "vowel_changes", "distinct_chars",
    "dictionary", "test_path", "names_secret", "names_digest", "assigned",
    "secret_name", "digest_name",
]
NEIGHBOURS = 3
#: Characters ahead of a finding, in its own word, that count as its context.
INSIDE = 48
SECRET_NAMES = "token|secret|passw|pwd|api.?key|access.?key|credential|auth|private"
DIGEST_NAMES = "hash|sha-?[0-9]|md5|commit|checksum|digest|uuid|version"


def common_words(docs: DataFrame, most: int = 500) -> list[str]:
    """The most frequent words of 4 to 12 letters over all documents, lower case."""
    found = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counted = found.filter(F.length("word").between(4, 13)).groupBy("word").count()
    letters = F.lower(F.regexp_replace("word", r"\P{L}", ""))
    counted = counted.groupBy(letters.alias("word")).agg(F.sum("count").alias("n")).filter(F.length("word").between(4, 12))
    return [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def candidates(docs: DataFrame, path: str = "source", min_length: int = 16) -> DataFrame:
    """(doc_id, word_no, part_no, finding, before, after, path) of every long unbroken run.

    A word can hold several, as in minified JSON or a URL; ``part_no`` rises along the word.
    ``before`` and ``after`` hold up to three neighbouring words, and ``before`` also the text
    just ahead of the finding in its own word. Quotes and punctuation around a finding are
    cut off, and so is a name that "=" joins to it. Null texts have none; repeated rows each
    report theirs.
    """
    plain, joined, long = "[A-Za-z0-9+/_-]", "[A-Za-z0-9+/_=-]", f"{{{min_length}}}"
    core = joined + long
    # a part of a word ends where a long run does, or between a long run with "=" and another one
    ends = f"(?<={core})(?!{joined})|(?<={plain}{long}={{1,2}})(?={plain}{long})"
    near = lambda all_words, start, length: F.lower(F.array_join(F.slice(all_words, start, length), " "))

    def in_context(all_words: Column) -> Column:
        found = F.transform(all_words, lambda w, i: F.when((F.length(w) >= min_length) & F.regexp_like(w, F.lit(core)), F.struct(
            i.alias("word_no"), w.alias("word"),
            near(all_words, F.greatest(i - NEIGHBOURS + 1, F.lit(1)), F.least(i, F.lit(NEIGHBOURS))).alias("ahead"),
            near(all_words, i + 2, F.lit(NEIGHBOURS)).alias("after"),
        )))
        return F.filter(found, lambda f: f.isNotNull())

    with_parts = let(F.split("found.word", ends), lambda parts: F.transform(
        parts, lambda part, i: F.struct(part.alias("part"), F.when(i > 0, F.get(parts, i - 1)).alias("previous"))
    ))
    rows = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.explode(let(words(F.col("text")), in_context)).alias("found"))
    rows = rows.select("doc_id", "path", "found.word_no", "found.ahead", "found.after", F.posexplode(with_parts).alias("part_no", "at"))
    ending = lambda kind: F.regexp_substr("at.part", F.lit(kind))
    finding = F.coalesce(ending(f"{plain}{{{min_length},}}=*$"), ending(f"{joined}{{{min_length},}}$"))
    rows = rows.withColumn("finding", finding).filter("finding is not null")
    lead = F.left("at.part", F.length("at.part") - F.length("finding"))
    lead = F.when(F.regexp_like(lead, F.lit("[A-Za-z0-9]")), lead).otherwise(F.concat(F.coalesce("at.previous", F.lit("")), lead))
    lead = F.regexp_replace(F.lower(F.right(lead, F.lit(INSIDE))), "[\"'`(\\[{<]+$", "")
    before = F.concat_ws(" ", F.nullif("ahead", F.lit("")), F.nullif(lead, F.lit("")))
    return rows.select("doc_id", "word_no", "part_no", "path", "finding", before.alias("before"), "after")


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def named(names: str) -> str:
    """A pattern for contexts that end in one of ``names``, with or without "=" or ":"."""
    return f"({names})[a-z0-9_.-]*[\"'`]?\\s*[=:]*$"


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the forest's features."""
    x = F.col("finding")
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    around = F.concat_ws(" ", "before", "after")
    has = lambda text, pattern: F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False)).cast("double")
    return found.withColumns({
        "length": F.length(x).cast("double"),
        "digits": _share(x, "[0-9]"),
        "capitals": _share(x, "[A-Z]"),
        "letters": _share(x, "[A-Za-z]"),
        "kind_changes": _share(x, "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "vowel_changes": _share(F.lower(x), "(?<=[aeiou])(?=[b-df-hj-np-tv-z])|(?<=[b-df-hj-np-tv-z])(?=[aeiou])"),
        "distinct_chars": let(F.split(x, ""), lambda c: F.size(F.array_distinct(c)) / F.size(c)),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(x), known, "")) / F.length(x),
        "test_path": has(F.lower("path"), "test|example|sample|mock|fixture|doc"),
        "names_secret": has(around, SECRET_NAMES),
        "names_digest": has(around, DIGEST_NAMES),
        "assigned": has(F.col("before"), "[=:]$"),
        "secret_name": has(F.col("before"), named(SECRET_NAMES)),
        "digest_name": has(F.col("before"), named(DIGEST_NAMES)),
    })


def fit(labelled: DataFrame, dictionary: list[str], max_labelled: int = 20_000, seed: int = 7) -> PipelineModel:
    """Train the forest on ``labelled``: candidates with ``is_secret`` 0 or 1.

    At most about ``max_labelled`` findings of each label are used.
    """
    usable = labelled.filter(F.col("is_secret").isin(0, 1))
    counts = {r["is_secret"]: r["count"] for r in usable.groupBy("is_secret").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "word_no"), F.lit(1_000_000)) / 1e6
    rate = F.when(F.col("is_secret") == 1, max_labelled / counts.get(1, 1)).otherwise(max_labelled / counts.get(0, 1))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(describe(usable.filter(draw < rate), dictionary)).select("features", F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, labelCol="label").fit(rows)
    return PipelineModel([assembler, forest])


def scan(docs: DataFrame, model: PipelineModel, dictionary: list[str], path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` with the probability that it is a secret, and the verdict.

    The finding itself is given as a digest, so that the report leaks nothing.
    """
    scored = model.transform(describe(candidates(docs, path), dictionary))
    chance = vector_to_array("probability")[1]
    return scored.select(
        "doc_id", "word_no", "part_no", F.sha2("finding", 256).alias("finding_sha256"), F.length("finding").alias("n_chars"),
        chance.alias("probability"), (chance >= 0.5).alias("is_secret"),
    )
