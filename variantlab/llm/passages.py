"""Removing passages that repeat across documents, by relative Lempel-Ziv parsing.

The reference is the whole corpus, cut into blocks at places that its content decides, so
that a passage is cut alike wherever it stands. Each distinct block is indexed with the
first document that holds it. A document is parsed against this index: blocks that an
earlier document holds join up to long factors. At a factor's boundary a block matches in
part only; there, each window of words is looked up on its own.

In detail, every window of ``length`` words belongs to its anchor, the run of ``ANCHOR``
words in it with the smallest hash, and a block is the range of neighbouring windows with
the same anchor. Windows are looked up singly in blocks whose anchor also occurs in another
block. The result is exact: a word goes exactly if a window over it also starts in a
document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.llm.columns import stored
from variantlab.llm.hashes import mixed, runs, word_hashes
from variantlab.session import ship_package

ANCHOR = 12
SPANS = "array<struct<begin:int,windows:int>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def blocks(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, block, begin, windows) arrays: hashes, first window and number of windows."""
    hashes = word_hashes(_words(text))
    windows = runs(hashes, length)
    if not len(windows):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.int32),) * 2
    size = min(ANCHOR, length)
    short = runs(hashes, size)
    at = np.arange(len(windows))
    for start in range(0, len(windows), 1 << 16):  # bounded memory for very long texts
        part = short[start : start + (1 << 16) + length - size]
        at[start : start + (1 << 16)] += np.lib.stride_tricks.sliding_window_view(part, length - size + 1).argmin(axis=1)
    begin = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.concatenate((begin, [len(windows)])))
    place = (np.arange(len(windows)) - np.repeat(begin, count)).astype(np.uint64)
    block = np.add.reduceat(mixed(windows + mixed(place)), begin)
    return short[at[begin]].view(np.int64), block.view(np.int64), begin.astype(np.int32), count.astype(np.int32)


def _per_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_list(F.struct("begin", "windows")).alias("spans"))


def repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, begin, windows): runs of windows that also start in an earlier document."""
    ship_package(docs.sparkSession)
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(text.as_py(), length) for text in batch.column("text")]
            ids = np.repeat(np.asarray(batch.column("doc_id")), [len(f[0]) for f in found])
            columns = [np.concatenate([f[k] for f in found]) for k in range(4)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0, np.int32)] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *columns)], ["doc_id", "anchor", "block", "begin", "windows"])

    rows = stored(texts.mapInArrow(cut, "doc_id long, anchor long, block long, begin int, windows int"), "passage-blocks")
    index = stored(rows.groupBy("anchor", "block").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "passage-index")
    whole = rows.join(index.filter("first < last").select("block", "first", F.col("anchor").alias("of")), "block").filter("anchor = of and doc_id > first")

    partial = index.groupBy("anchor").agg(F.min("block").alias("low"), F.max("block").alias("high")).filter("low < high").select("anchor")
    edges = index.join(partial, "anchor", "left_semi").select(F.col("first").alias("doc_id"), "block")
    edge_blocks = stored(edges.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("block").alias("wanted")), "passage-edges")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted")), strict=True):
                _, block, begin, count = blocks(text.as_py(), length)
                chosen = np.isin(block, np.asarray(wanted.values))
                at = np.flatnonzero(np.repeat(chosen, count))
                found = runs(word_hashes(_words(text.as_py())), length)[at].view(np.int64)
                arrays = [pa.array(np.full(len(at), doc.as_py(), np.int64)), pa.array(at.astype(np.int32)), pa.array(found)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "begin", "window"])

    single = texts.join(edge_blocks, F.col("doc_id") == F.col("in_doc")).select("doc_id", "text", "wanted")
    single = stored(single.mapInArrow(look_up, "doc_id long, begin int, window long"), "passage-windows")
    first = single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    found = single.join(first, "window").filter("doc_id > first").select("doc_id", "begin", F.lit(1).alias("windows"))
    return whole.select("doc_id", "begin", "windows").unionByName(found)


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated passages cut out; n_words and n_removed are added.

    A passage is ``length`` or more words that also stand, in this order, in a document with
    a smaller doc_id. In ``text`` the words that stay are joined by single spaces. Null texts
    stay null with no words, and rows with a null doc_id lose nothing. Columns that have the
    names of the added ones are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("n_words", "n_removed")])
    fields = [T.StructField(f.name, T.StringType()) if f.name == "text" else f for f in kept.schema.fields]
    fields += [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    spans = _per_document(repeated_windows(docs, length))
    packed = kept.select(F.struct("*").alias("doc"), "text", F.col("doc_id").alias("key")).join(spans, F.col("key") == F.col("in_doc"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = _words(text.as_py())
                covered = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    begin = np.asarray(found.values.field("begin"))
                    np.add.at(covered, begin, 1)
                    np.add.at(covered, begin + np.asarray(found.values.field("windows")) + length - 1, -1)
                stays = np.cumsum(covered)[: len(words)] == 0
                texts.append(None if text.as_py() is None else b" ".join(w for w, s in zip(words, stays) if s).decode())
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
            doc = batch.column("doc")
            columns = dict(zip(doc.type.names, doc.flatten(), strict=True))
            columns |= {"text": pa.array(texts, pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return packed.select("doc", "text", "spans").mapInArrow(cut, T.StructType(fields))
