"""Joining texts by the Jaccard similarity of their word shingles, with hashed blocks.

The shingles of a text are dealt into blocks by their hash. Texts of similar size (a band)
that reach the similarity have at most d unshared shingles. With more than d blocks, at
least one holds the same shingles in both texts: the hashes of the blocks are the join keys.

Texts that meet under a key form families. Within a family the similarity is computed on
the shingles themselves, in cells of bounded size, and only links that connect something
new are reported: a group of n copies yields about n links, not all its pairs. Texts with
equal sets count as one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.llm.columns import stored
from variantlab.llm.components import connected_components
from variantlab.llm.hashes import mixed, runs, word_hashes
from variantlab.session import ship_package

#: Texts of a family that one task compares with as many others.
CELL = 512
#: A block should hold this many shingles on average, or unrelated texts agree in it by chance.
FULL_BLOCK = 8
#: Up to so many blocks of a band all count, however few shingles they hold.
FEW_BLOCKS = 16
#: Keys per band where d + 1 blocks are many and not full. Two texts at the threshold agree in a
#: sixth of full blocks, so this many from several cuts miss them with a chance under 1e-6.
SPARE_KEYS = 96


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, A-Z in lower case; a shorter text is one shingle."""
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    return np.unique(runs(hashes, min(size, max(1, len(hashes)))))


def _cut(found: np.ndarray, blocks: int, name: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The key and the number of shingles of each block, in the cut called ``name``."""
    hashed = mixed(found ^ name)
    block = (hashed % np.uint64(blocks)).astype(np.int64)
    content = np.zeros(blocks, np.uint64)
    np.bitwise_xor.at(content, block, mixed(hashed))
    return mixed(mixed(content) + mixed(np.arange(blocks).astype(np.uint64) + name)), np.bincount(block, minlength=blocks)


def _common_keys(found: np.ndarray, unshared: int, name: np.uint64, again: int) -> list[np.ndarray]:
    """Keys of which sets with up to ``unshared`` unshared shingles always have one in common.

    Many texts agree in an almost empty block. Where there are many blocks, some are added, so
    that the sets also share a fuller one. A set with more light blocks than were added cuts
    itself anew for each of them, up to ``again`` times, in a cut that is called after the
    block: sets that share the block share a key of that cut. In the last cut, sets with empty
    blocks are also known by their smallest shingles: of ``unshared`` + 1, one is common to both.
    """
    added, least = (0, 1) if unshared < FEW_BLOCKS else (unshared // 8 + 1, 3)
    keys, counts = _cut(found, unshared + 1 + added, name)
    light = counts < least
    if not again:
        smallest = np.sort(mixed(found))[: unshared + 1] if not counts.all() else np.empty(0, np.uint64)
        return [keys[counts > 0], mixed(smallest ^ name)]
    if light.sum() <= added:
        return [keys[~light]]
    return [keys[~light], *(k for block in keys[light] for k in _common_keys(found, unshared, block, again - 1))]


def block_keys(found: np.ndarray, similarity: float) -> np.ndarray:
    """The join keys of a shingle set, for each of its size bands."""
    if not len(found):
        return np.empty(0, np.int64)
    ratio = 1.0001 / similarity
    place = math.log(len(found)) / math.log(ratio)
    first = math.floor(place / 2)
    keys = []
    for band in (first, first - 1) if place - 2 * first < 1 else (first,):
        most = math.ceil(ratio ** (2 * band + 3))
        unshared = math.floor(2 * most * (1 - similarity) / (1 + similarity) + 1e-9)
        if not unshared:  # only equal sets link, and these count as one already
            continue
        name = mixed(np.array([band + 2], np.uint64))[0]
        if unshared < max(FEW_BLOCKS, most // FULL_BLOCK):
            # at a low similarity most blocks are empty, and those of further cuts too
            keys += _common_keys(found, unshared, name, 2 if similarity >= 0.75 else 0)
            continue
        blocks = math.ceil(most / FULL_BLOCK)
        for k in range(math.ceil(SPARE_KEYS / blocks)):
            found_keys, counts = _cut(found, blocks, name + np.uint64(k))
            keys.append(found_keys[:SPARE_KEYS][counts[:SPARE_KEYS] >= min(4, blocks - 1)])
    return np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)


def links_between(sets: list[np.ndarray], split: int | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets into their components; with ``split``, only across it.

    A wide parity sketch rules out most pairs at once; the others are compared in full,
    unless they are already connected.
    """
    bits = np.zeros((len(sets), 4096), bool)
    for k, found in enumerate(sets):
        positions, counts = np.unique(mixed(found) >> np.uint64(52), return_counts=True)
        bits[k, positions.astype(np.int64)] = counts % 2 == 1
    words = np.packbits(bits, axis=1).view(np.uint64)
    sizes = np.array([len(s) for s in sets])
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    links = []
    for k in range(len(sets) if split is None else split):
        others = np.arange(k + 1 if split is None else split, len(sets))
        apart = np.bitwise_count(words[others] ^ words[k]).sum(axis=1, dtype=np.int64)
        # with s = |A| + |B| and unshared d, the shared share is (s - d) / (s + d)
        total = sizes[others] + sizes[k]
        for other in others[100 * (total - apart) >= percent * (total + apart)]:
            if root(k) != root(other):
                shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                    parent[root(k)] = root(other)
                    links.append((k, int(other)))
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when 100 * shared >= ``percent`` * all of their distinct shingles of
    ``size`` words. A component is named by its smallest doc_id. Null and blank texts have no
    shingles and link with nothing; repeated rows stay. Rows with a null doc_id are left out.
    """
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                names.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
                keys.append(block_keys(found, percent / 100))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            arrays = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(names, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_id", "keys"])

    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, keys array<long>"), "shingle-sets")

    # Both sides of the large joins grow with the corpus: they are merged at every size.
    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).filter("a < b")
    met = keyed.join(stored(shared.select("key", "a"), "shared-blocks").hint("merge"), "key").select("a", F.col("set_id").alias("b"))
    families = stored(connected_components(met), "families")

    linked = connected_components(_links(texts, sets, families, size, percent))
    names = sets.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    names = stored(names, "components")
    least = names.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).filter("n > 1")
    return names.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _links(texts: DataFrame, sets: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Verified links (a, b) between the different shingle sets of each family."""
    parts = families.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    first = sets.join(families, F.col("set_id") == F.col("node")).groupBy("component", "set_id").agg(F.min("doc_id").alias("first"))
    chosen = first.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (
        texts.join(stored(chosen, "family-members").hint("merge"), F.col("doc_id") == F.col("first"))
        .dropDuplicates(["set_id"])
        .withColumn("other", others)
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set_id", "text")
    )

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("part", "ascending"), ("set_id", "ascending")])
        ids, part = np.asarray(cell["set_id"]), np.asarray(cell["part"])
        split = None if part[0] == part[-1] else int(np.searchsorted(part, part[-1]))
        within = len(ids) and cell["low"][0].as_py() == cell["high"][0].as_py()
        found = links_between([shingles(t.as_py(), size) for t in cell["text"]], split, percent) if within or split else []
        return pa.table({"a": pa.array([int(ids[a]) for a, _ in found], pa.int64()), "b": pa.array([int(ids[b]) for _, b in found], pa.int64())})

    return cells.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def keep_one_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that join a component with a smaller doc_id.

    Rows with a null doc_id stay. Repeated rows of a doc_id count as one document and stay.
    """
    gone = near_duplicates(docs, size, percent).filter("component_id < doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")
