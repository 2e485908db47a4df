"""Aligning the tokens that two tokenizers make of the same text.

Both token streams of a text cover the same bytes, so a token is known by the byte at which
it ends. Work goes by columns over many texts at once: the token lists are flattened, running
sums of their lengths give every token's end, and a full outer join of both streams on the
ends cuts the text at all of them. Each cut piece lies in one token of either stream, so it is
one link. Where both streams end together, a group closes.

Counts of linked id pairs are summed within tasks first and then by Spark. Texts are encoded
once: their ids and cuts are stored, and a second pass looks up the counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.llm.columns import end_to_end, stored
from variantlab.session import ship_package

#: Characters of text that are aligned together.
CHUNK = 500_000
#: Different id pairs of a task that are counted before they are handed on.
PAIRS = 1_000_000
#: Id pairs whose counts every task gets, the most frequent ones; those of all others are joined.
SHARED_PAIRS = 4_000_000

MARK = "▁"
#: The split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before other white space, or the mark that stands for a space in pieces.
WIDE = re.compile(f" \\s|{MARK}")
#: Texts without these are split alike by both libraries that read the byte-level vocabulary.
UNUSUAL = re.compile("[^\t\n\r -~¡-ɏ‐-‧€]|\\s{1000}")


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


class ByteTokens:
    """A byte-level BPE vocabulary, from the content of its JSON file."""

    def __init__(self, content: bytes):
        self.content = content
        described = json.loads(content)
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        added = {token["id"]: token["content"].encode() for token in described["added_tokens"]}
        found = {i: bytes(map(byte.__getitem__, token)) for token, i in described["model"]["vocab"].items() if i not in added}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks={b: i for i, b in found.items()}, special_tokens={})
        found |= added
        self.bytes = pa.array([found.get(i, b"") for i in range(max(found) + 1)], pa.large_binary())

    @cached_property
    def exact(self) -> tokenizers.Tokenizer:
        """The vocabulary's own library: slower and larger, so it is loaded for unusual texts only."""
        tokenizer = tokenizers.Tokenizer.from_str(self.content.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of a space and each text."""
        if not UNUSUAL.search("|".join(texts)):
            return [self.fast.encode_ordinary(f" {text}") for text in texts]
        exact = lambda text: self.exact.encode(text, add_special_tokens=False).ids
        return [(exact if UNUSUAL.search(text) else self.fast.encode_ordinary)(f" {text}") for text in texts]


class PieceTokens:
    """A SentencePiece vocabulary, from the content of its model file."""

    def __init__(self, content: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        found = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)]
        self.bytes = pa.array(found, pa.large_binary())
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the model has pieces that span words")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; the model itself puts a space before it."""
        return self.model.encode(texts, num_threads=1)


class Units:
    """The different words of several texts, so that each is encoded once.

    No token of either vocabulary spans a single space between words. Texts with other white
    space after a space, or with a space at an end, are units as a whole.
    """

    def __init__(self, texts: list[str]):
        whole = [bool(WIDE.search(t)) or t[:1] == " " or t[-1:] == " " for t in texts]
        words = pc.split_pattern(pa.array([None if w else t for w, t in zip(whole, texts)], pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        self.texts = [*coded.dictionary.to_numpy(zero_copy_only=False).tolist(), *(t for w, t in zip(whole, texts) if w)]
        self.rows = np.where(whole, 1, np.asarray(pc.fill_null(pc.list_value_length(words), 1)))
        self.order = np.empty(int(self.rows.sum()), np.int64)
        is_whole = np.repeat(np.array(whole, bool), self.rows)
        self.order[~is_whole] = np.asarray(coded.indices)
        self.order[is_whole] = np.arange(len(coded.dictionary), len(self.texts))

    def encode(self, tokens: ByteTokens | PieceTokens) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and their number for each text."""
        ids = tokens.encode(self.texts)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum()))
        lists = pa.LargeListArray.from_arrays(_offsets(counts), pa.array(flat)).take(pa.array(self.order))
        return np.asarray(lists.values), np.diff(np.asarray(lists.offsets)[_offsets(self.rows)])


@lru_cache(maxsize=2)
def _tokenizers(a: bytes, b: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both vocabularies of this worker process, loaded once."""
    return ByteTokens(a), PieceTokens(b)


def _faithful(ids: np.ndarray, counts: np.ndarray, names: pa.Array, texts: list[str]) -> np.ndarray:
    """Whether the bytes of each text's tokens are a space and the text."""
    taken = names.take(pa.array(ids))
    joined, bounds = end_to_end(taken), _offsets(pc.binary_length(taken))[_offsets(counts)]
    return np.array([joined[s:e] == b" " + t.encode() for s, e, t in zip(bounds, bounds[1:], texts)], bool)


def cut_at_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each piece between two ends of either stream: 1 if an A token ends with it, 2 if a B token does, or both."""
    a = pa.table({"end": a_ends, "a": np.ones(len(a_ends), np.uint8)})
    b = pa.table({"end": b_ends, "b": np.full(len(b_ends), 2, np.uint8)})
    cuts = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
    return np.asarray(pc.add(pc.fill_null(cuts["a"], 0), pc.fill_null(cuts["b"], 0)))


def linked_tokens(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the A and the B token in which each piece lies."""
    a, b = cuts & 1, cuts >> 1
    return np.cumsum(a, dtype=np.int64) - a, np.cumsum(b, dtype=np.int64) - b


def _encoded(texts: list[str | None], a: ByteTokens, b: PieceTokens) -> list[tuple[np.ndarray, np.ndarray]]:
    """A ids, B ids and cuts of all texts, each with its number for each text."""
    given = [text or "" for text in texts]
    units = Units(given)
    (a_ids, a_counts), (b_ids, b_counts) = units.encode(a), units.encode(b)
    kept = np.array([bool(t) for t in given], bool)
    kept &= _faithful(a_ids, a_counts, a.bytes, given) & _faithful(b_ids, b_counts, b.bytes, given)
    a_ids, b_ids = a_ids[np.repeat(kept, a_counts)], b_ids[np.repeat(kept, b_counts)]
    a_counts, b_counts = a_counts * kept, b_counts * kept
    # Both streams have the same bytes, so an end counted over all texts names the text as well.
    ends = [np.cumsum(np.asarray(pc.binary_length(t.bytes))[ids], dtype=np.int64) for t, ids in ((a, a_ids), (b, b_ids))]
    cuts = cut_at_ends(*ends)
    last = np.searchsorted(_offsets(cuts & 1), np.cumsum(a_counts))  # cuts up to the end of each text
    return [(a_ids, a_counts), (b_ids, b_counts), (cuts, np.diff(last, prepend=0))]


def _pair_counts(a_ids: np.ndarray, b_ids: np.ndarray, cuts: np.ndarray) -> pa.Table:
    a, b = linked_tokens(cuts)
    links = pa.table({"a": a_ids[a], "b": b_ids[b]})
    return links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "n"])


def _runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of neighbouring rows whose sizes add up to about ``most``."""
    start, size = 0, 0
    for k, n in enumerate(sizes.tolist()):
        size += n
        if size >= most or k == len(sizes) - 1:
            yield slice(start, k + 1)
            start, size = k + 1, 0


def _packed(values: np.ndarray, counts: np.ndarray, kind: type) -> pa.Array:
    """The values of each text as bytes."""
    bounds, data = (_offsets(counts) * np.dtype(kind).itemsize).tolist(), values.astype(kind).tobytes()
    return pa.array([data[s:e] for s, e in zip(bounds, bounds[1:])], pa.binary())


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.asarray(pc.binary_length(column)) // np.dtype(kind).itemsize


def _links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, tuple]]:
    """Batches of stored tokens in small runs, with the unpacked streams and the linked ids."""
    for batch in batches:
        for run in _runs(np.asarray(pc.binary_length(batch.column("cuts"))), CHUNK):
            part = batch.slice(run.start, run.stop - run.start)
            streams = [_unpacked(part.column(name), kind) for name, kind in (("a", np.int32), ("b", np.int32), ("cuts", np.uint8))]
            a, b = linked_tokens(streams[2][0])
            yield part, streams, (streams[0][0][a], streams[1][0][b])


class _Written:
    """Ids in decimal digits, followed by a comma, a bar, a semicolon or nothing."""

    def __init__(self, n_ids: int):
        self.n_ids = n_ids
        self.texts = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(n_ids)], pa.large_string())

    def groups(self, streams: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each text: the A and B ids of its groups in order."""
        (a_ids, a_counts), (b_ids, b_counts), (cuts, _) = streams
        closes = cuts == 3
        group = np.cumsum(closes) - closes
        a_ends, b_ends = (cuts & 1) == 1, cuts >> 1 == 1
        a_group, b_group, n = group[a_ends], group[b_ends], int(closes.sum())
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        b_mark = np.where(closes[b_ends], 2, 0)
        b_mark[(np.cumsum(b_counts) - 1)[b_counts > 0]] = 3
        order[np.arange(len(a_ids)) + _offsets(np.bincount(b_group, minlength=n))[a_group]] = a_ids + self.n_ids * closes[a_ends]
        order[np.arange(len(b_ids)) + _offsets(np.bincount(a_group, minlength=n))[b_group + 1]] = b_ids + self.n_ids * b_mark
        written = self.texts.take(pa.array(order))
        bounds = np.asarray(pa.LargeListArray.from_arrays(_offsets(a_counts + b_counts), written).offsets)
        ends = _offsets(np.asarray(pc.binary_length(written)))[bounds]
        return pa.LargeStringArray.from_buffers(len(a_counts), pa.py_buffer(ends), written.buffers()[2]).cast(pa.string())


def align(docs: DataFrame, a: bytes, b: bytes, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """The aligned tokens of every text, with how usual their links are in all texts.

    ``a`` is the content of a byte-level BPE file and encodes a space and the text; ``b`` is
    that of a SentencePiece model, which puts a space before the text itself. The columns of
    ``docs`` but the text are kept, and these are added (replaced, if there are such columns):

    - n_a, n_b, n_groups, n_links: tokens of each kind, groups and links of the text.
    - count_sum: the links' counts added up. A link's count says how many links of all texts
      have its two ids.
    - n_best: links whose count is the highest that their B id has.
    - token_groups: the ids by group, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have texts that either vocabulary can't give back
    byte by byte. Repeated rows count each. Counts of the ``shared_pairs`` most frequent id
    pairs go to every task; links of other pairs are joined with their counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = [(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("token_groups", T.StringType())]
    kept = [c for c in docs.columns if c.lower() not in {"text", *(n for n, _ in added)}]
    files = spark.sparkContext.broadcast((a, b))  # two vocabularies
    source = docs.select(F.struct(*kept).alias("doc") if kept else F.lit(None).cast("struct<none:int>").alias("doc"), F.monotonically_increasing_id().alias("row"), "text")
    doc_type = source.schema["doc"].dataType
    fields = [("doc", doc_type), ("row", T.LongType()), *((n, T.BinaryType()) for n in ("a", "b", "cuts"))]
    schema = T.StructType([T.StructField(n, kind) for n, kind in fields]).add("pairs", T.ArrayType(T._parse_datatype_string("a int, b int, n long")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
        counts, doc = [], None

        def merged() -> pa.Table:
            return pa.concat_tables(counts).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])

        def handed_on() -> pa.RecordBatch:
            pairs = merged().combine_chunks().to_struct_array().combine_chunks().cast(pair_type.value_type)
            lists = pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs)
            return pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in (doc, pa.int64(), *[pa.binary()] * 3)] + [lists], schema.names)

        for batch in batches:
            doc = batch.schema.field("doc").type
            for run in _runs(np.asarray(pc.fill_null(pc.utf8_length(batch.column("text")), 0)), CHUNK):
                part = batch.slice(run.start, run.stop - run.start)
                streams = _encoded(part.column("text").to_pylist(), *both)
                counts.append(_pair_counts(*(values for values, _ in streams)))
                packed = [_packed(*stream, kind) for stream, kind in zip(streams, (np.int32, np.int32, np.uint8))]
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("row"), *packed, pa.nulls(len(part), pair_type)], schema.names)
                if sum(map(len, counts)) > 2 * PAIRS:
                    counts = [merged()]
                    if len(counts[0]) > PAIRS:
                        yield handed_on()
                        counts = []
        if counts:
            yield handed_on()

    encoded = stored(source.mapInArrow(encode, schema), "token-streams")
    tokens = encoded.filter("pairs is null")
    counts = stored(encoded.filter("pairs is not null").select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("n")), "pair-counts")

    # The least power of two that no more than the shared pairs reach.
    sizes = dict(counts.groupBy(F.length(F.bin("n"))).count().collect())
    floor = next(k for k in range(65) if sum(n for bits, n in sizes.items() if bits > k) <= shared_pairs)
    best = counts.groupBy("b").agg(F.max("n").alias("best"))
    frequent = counts.filter(F.col("n") >= 1 << floor).select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("key"), "n").toArrow()
    keys, numbers = np.asarray(frequent["key"]), np.asarray(frequent["n"])
    order = np.argsort(keys)
    highest = best.toArrow()  # one row for each B id at most
    shared = spark.sparkContext.broadcast((keys[order], numbers[order], np.asarray(highest["b"]), np.asarray(highest["best"])))

    def counts_of(linked: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The count of each link's pair and whether it is shared."""
        keys, numbers, _, _ = shared.value
        wanted = (linked[0].astype(np.int64) << 32) + linked[1]
        if not len(keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[place] == wanted
        return np.where(found, numbers[place], 0), found

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        written = _Written(max(len(t.bytes) for t in both))
        highest = np.zeros(len(both[1].bytes), np.int64)
        highest[shared.value[2]] = shared.value[3]
        for part, streams, linked in _links_of(batches):
            n, found = counts_of(linked)
            bounds = _offsets(streams[2][1])
            total = lambda values: np.diff(_offsets(values)[bounds])
            columns = [streams[0][1], streams[1][1], total(streams[2][0] == 3), streams[2][1], total(found & (n == highest[linked[1]])), total(n)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), part.column("row"), *(pa.array(c, pa.int64()) for c in columns), written.groups(streams)],
                ["doc", "row", *(name for name, _ in added)],
            )

    measured = tokens.select("doc", "row", "a", "b", "cuts").mapInArrow(
        measure, T.StructType([T.StructField(n, kind) for n, kind in [*fields[:2], *added]])
    )
    if floor:  # some pairs are not shared

        def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, streams, linked in _links_of(batches):
                left = ~counts_of(linked)[1]
                rows = np.repeat(np.asarray(part.column("row")), streams[2][1])
                links = pa.table({"row": rows[left], "a": linked[0][left], "b": linked[1][left]})
                yield from links.group_by(["row", "a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["row", "a", "b", "links"]).to_batches()

        links = tokens.select("row", "a", "b", "cuts").mapInArrow(rare, "row long, a int, b int, links long")
        usual = F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)
        sums = links.join(counts, ["a", "b"]).join(best, "b").groupBy("row").agg(F.sum(usual).alias("more_best"), F.sum(F.col("n") * F.col("links")).alias("more"))
        measured = measured.join(sums, "row", "left").withColumns(
            {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
        )
    return measured.select(*[F.col("doc").getField(c).alias(c) for c in kept], *(name for name, _ in added))
