"""Finding personal data in texts, and terms that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by their form. These
values are the protected entities. Masking them isn't enough if a name beside them says as
much: co-occurrence in the corpus tells how strongly a term reveals an entity. With n texts,
the disclosure of entity e by term t is their pointwise mutual information over the
information of e itself::

    log(n * n_te / (n_t * n_e)) / log(n / n_e)

It is 1 where t never occurs without e beside it, and 0 where both are independent. Terms above one threshold are
generalised to a class, those above a higher one removed.

A term must be seen beside the entity in several texts that aren't copies of each other. Near
copies mostly share the least hash of their words; no such family may hold more than half of
the texts that speak for a link.

All work is done by column expressions. The positions of a pattern's matches follow from the
lengths of the text around them, and patterns are written so that each character is tried a
few times at most, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.columns import let, stored

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "A-Za-z0-9._%+-"
#: Pattern of each kind, and a text that every match contains.
KINDS = {
    "email": (f"(?:(?<![{_LOCAL}])|\\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
TERM = r"[\p{L}\p{N}]+"
#: Characters on either side of an entity in which a term counts as beside it.
BESIDE = 60
#: Texts, at least, in which a term must stand beside an entity.
SUPPORT = 3
#: Disclosure from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95

_MATCH = "struct<start:int,end:int,value:string,before:string,after:string>"


def _matches(text: Column, pattern: Column) -> Column:
    """Start, end and value of every match, with the text between it and its neighbours."""

    def placed(hits: Column, gaps: Column) -> Column:
        def add(done: Column, k: Column) -> Column:
            hit, before = F.get(hits, k), F.get(gaps, k)
            start = done["at"] + F.length(before)
            match = F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("value"), before.alias("before"), F.get(gaps, k + 1).alias("after"))
            return F.struct((start + F.length(hit)).alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MATCH}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), none, add, lambda done: done["found"])

    found = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, placed(hits, F.split(text, pattern, -1))))
    return F.coalesce(found, F.array().cast(f"array<{_MATCH}>"))


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one: its numbers fit, its check digit is right."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.regexp_like(value, F.lit(f"^{_PART}(?:\\.{_PART}){{3}}$")),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def entities(text: Column) -> Column:
    """The personal data in a text, by kind and start: kind, start, end (exclusive), value and the text on both sides."""

    def of_kind(kind: str, pattern: str, part: str) -> Column:
        checked = F.filter(_matches(text, F.lit(pattern)), lambda m: _holds(kind, m["value"]))
        may_be = F.contains(text, F.lit(part)) if part else F.regexp_like(text, F.lit("[0-9][\\x20-]?[0-9]"))
        named = F.transform(checked, lambda m: m.withField("kind", F.lit(kind)))
        return F.when(may_be, named).otherwise(F.array().cast(f"array<{_MATCH[:-1]},kind:string>>"))

    return F.concat(*(of_kind(kind, *form) for kind, form in KINDS.items()))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _beside(match: Column) -> Column:
    """The whole terms near an entity."""
    before, after = F.right(match["before"], F.lit(BESIDE)), F.left(match["after"], F.lit(BESIDE))
    before = F.when(F.length(match["before"]) > BESIDE, F.regexp_replace(before, f"^{TERM}", "")).otherwise(before)
    after = F.when(F.length(match["after"]) > BESIDE, F.regexp_replace(after, f"{TERM}$", "")).otherwise(after)
    return _terms(F.concat(before, F.lit(" "), after))


def revealing_terms(docs: DataFrame, support: int = SUPPORT, least: float = GENERALISE) -> tuple[DataFrame, DataFrame]:
    """Terms with their highest disclosure of any entity, and the texts (by hash) that hold them.

    Texts that are equal count once. Numbers of texts are exact and cover all of ``docs``.
    """
    text_id = F.xxhash64("text").alias("text_id")
    texts = docs.select("text").filter("text is not null")
    n = texts.select(text_id).distinct().count()
    held = texts.withColumn("entity", F.explode(entities(F.col("text")))).select(
        text_id,
        F.xxhash64("entity.kind", F.lower("entity.value")).alias("entity"),
        F.array_min(F.transform(_terms(F.col("text")), lambda term: F.xxhash64(term))).alias("family"),
        _beside(F.col("entity")).alias("terms"),
    )
    held = stored(held, "held-entities")
    spread = held.select("entity", "text_id").distinct().groupBy("entity").agg(F.count("*").alias("n_e"))
    links = (
        held.select("entity", "text_id", "family", F.explode("terms").alias("term")).distinct()
        .groupBy("entity", "term", "family").agg(F.count("*").alias("n"))
        .groupBy("entity", "term").agg(F.sum("n").alias("n_te"), F.max("n").alias("copies"))
        .filter((F.col("n_te") >= support) & (2 * F.col("copies") <= F.col("n_te")))
    )
    links = stored(links.join(spread, "entity"), "term-links")
    holders = texts.select(text_id, F.explode(_terms(F.col("text"))).alias("term")).join(links.select("term").distinct(), "term").distinct()
    holders = stored(holders, "term-holders")
    disclosure = F.log(F.lit(n) * F.col("n_te") / (F.col("n_t") * F.col("n_e"))) / F.log(F.lit(n) / F.col("n_e"))
    terms = (
        links.join(holders.groupBy("term").agg(F.count("*").alias("n_t")), "term")
        .filter(F.col("n_e") < n)
        .groupBy("term").agg(F.max(disclosure).alias("disclosure"))
        .filter(F.col("disclosure") >= least)
    )
    return terms, holders


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each span's replacement; of overlapping spans, the first one's."""

    def add(done: Column, span: Column) -> Column:
        before = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(before, span["replacement"])).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], new).alias("text"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["replacement"])))
    return F.aggregate(in_order, none, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))


def sanitise(docs: DataFrame, support: int = SUPPORT, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """``docs`` with personal_data and sanitised_text added (replaced, if there are such columns).

    personal_data lists the spans by kind, in the order of ``KINDS`` and then ``term``, and by
    start: kind, start, end (exclusive, in characters) and replacement. Terms inside other
    spans aren't listed. A null text has no spans and stays null; repeated rows stay.
    """
    added = ("personal_data", "sanitised_text")
    kept = [c for c in docs.columns if c.lower() not in added]
    terms, holders = revealing_terms(docs, support, generalise)
    leaks = holders.join(terms, "term").groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("term", "disclosure"))).alias("leaks"))
    leaks = stored(leaks, "leaking-texts").withColumnRenamed("text_id", "leaking_id")

    def spans(text: Column, leaks: Column) -> Column:
        named = lambda kind, m, new: F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), new.alias("replacement"))
        base = F.transform(entities(text), lambda m: named(m["kind"], m, F.concat(F.lit("["), m["kind"], F.lit("]"))))

        def of_term(leak: Column) -> Column:
            whole = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), leak["term"], F.lit(r"(?![\p{L}\p{N}])"))
            general = F.when(F.regexp_like(leak["term"], F.lit(r"^\p{N}+$")), "[number]").otherwise("[word]")
            new = F.when(leak["disclosure"] >= remove, "").otherwise(general)
            return F.transform(_matches(text, whole), lambda m: named(F.lit("term"), m, new))

        def with_terms(base: Column) -> Column:
            apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            more = F.array_sort(F.filter(F.flatten(F.transform(leaks, of_term)), apart))
            return F.when(leaks.isNull(), base).otherwise(F.concat(base, more))

        return let(base, with_terms)

    joined = docs.select(*kept, F.xxhash64("text").alias("text_id")).join(leaks, F.col("text_id") == F.col("leaking_id"), "left")
    found = joined.select(*kept, spans(F.coalesce("text", F.lit("")), F.col("leaks")).alias("personal_data"))
    return found.withColumn("sanitised_text", F.when(F.size("personal_data") == 0, F.col("text")).otherwise(_replaced(F.col("text"), F.col("personal_data"))))
