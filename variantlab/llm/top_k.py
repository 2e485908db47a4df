"""Exact top-k search by integer inner product, with ball trees over shards.

Vectors are dealt into shards of bounded size and queries into blocks of bounded size; each
pair of a shard and a block is one group of a co-grouped join. Within it the shard's
vectors form a ball tree. A node's inner products are at most q.c + |q| r, so the search
visits nodes by their upper bound and leaves a node to those queries only whose kth score so
far it can still reach. The kth scores start from a first search over a small sample of the
vectors, which all groups share.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from variantlab.llm.columns import stored
from variantlab.session import ship_package

LEAF = 64
RESULT = "query_id long, vec_id long, score long"


class Ball:
    """A node: centre and radius of its rows, and two children or, in a leaf, the rows."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.centre = own.mean(axis=0)
        self.radius = math.sqrt(((own - self.centre) ** 2).sum(axis=1).max())
        self.rows, self.children = rows, []
        if len(rows) > LEAF and self.radius > 0:
            axis = own.var(axis=0).argmax()
            order = rows[np.argsort(own[:, axis], kind="stable")]
            self.children = [Ball(points, order[: len(rows) // 2]), Ball(points, order[len(rows) // 2 :])]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; through floats where these hold every sum exactly."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return np.clip(queries.astype(object) @ vectors.T.astype(object), -(2**63), 2**63 - 1).astype(np.int64)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
    """Per query: (ids, scores) of up to k best rows that reach its ``floor``, ties to smaller ids."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
    floor = floor.astype(float)
    points, wanted = vectors.astype(float), queries.astype(float)
    norms = np.sqrt((wanted**2).sum(axis=1))

    def bound(node: Ball, active: np.ndarray) -> np.ndarray:
        reach = wanted[active] @ node.centre + norms[active] * node.radius
        return reach + 1e-9 * (np.abs(reach) + norms[active] * (node.radius + np.abs(node.centre).max()) + 1)

    def visit(node: Ball, active: np.ndarray) -> None:
        active = active[bound(node, active) >= floor[active]]
        if not len(active):
            return
        if node.children:
            for child in sorted(node.children, key=lambda c: -bound(c, active).mean()):
                visit(child, active)
            return
        for start in range(0, len(node.rows), 4096):  # equal vectors can make a large leaf
            rows = node.rows[start : start + 4096]
            scores = _products(queries[active], vectors[rows])
            for q, found in zip(active, scores, strict=True):
                fits = (found >= floor[q]) & (ids[rows] != query_ids[q])
                if fits.any():
                    all_ids = np.concatenate((best[q][0], ids[rows][fits]))
                    all_scores = np.concatenate((best[q][1], found[fits]))
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    best[q] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        floor[q] = max(floor[q], all_scores[order[-1]])

    if len(ids) and len(query_ids):
        visit(Ball(points, np.arange(len(ids))), np.arange(len(query_ids)))
    return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _cells(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """Search each (shard, block) group: ``left`` holds queries, ``right`` vectors."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        query_ids = np.asarray(queries["vec_id"])
        found = search(np.asarray(vectors["row_id"]), _matrix(vectors["row"]), query_ids, _matrix(queries["vector"]), np.asarray(queries["reached"]), k)
        return pa.table({
            "query_id": np.repeat(query_ids, [len(ids) for ids, _ in found]),
            "vec_id": np.concatenate([ids for ids, _ in found]),
            "score": np.concatenate([scores for _, scores in found]),
        })

    cell = ["size", "shard", "block"]
    # new names, since both sides come from one table and would be taken for each other
    right = right.select(*[F.col(c).alias(f"row_{c}") for c in cell], F.col("vec_id").alias("row_id"), F.col("vector").alias("row"))
    return left.groupBy(*cell).cogroup(right.groupBy(*[f"row_{c}" for c in cell])).applyInArrow(run, RESULT)


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 4000, block_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best other rows.

    Components count as floor(1024 * x). ``is_query`` selects the queries by vec_id. Rows with
    a null id, and vectors that are null, empty or hold a null or non-finite component, take no
    part. Only vectors of equal length are compared. Ties go to the smaller id.
    """
    ship_package(embeddings.sparkSession)
    x = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = stored(
        embeddings.filter(usable).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform(x, lambda v: F.floor(v.cast("double") * 1024)).alias("vector"),
            F.size(x).alias("size"),
        ),
        "top-k-vectors",
    )
    queries = rows.filter(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    shards, blocks = max(1, math.ceil(n_rows / shard_rows)), max(1, math.ceil(n_queries / block_rows))
    part = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = queries.withColumn("block", part("block", blocks))
    sample = rows.filter(part("sample", shards * 4) == 0).withColumn("shard", F.lit(0)).withColumn("block", each(blocks))
    first = _cells(queries.withColumn("shard", F.lit(0)).withColumn("reached", F.lit(-(2**63))), sample, k)
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("low")).filter(F.col("n") == k)
    started = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "size", "block", F.coalesce("low", F.lit(-(2**63))).alias("reached")
    )
    found = _cells(
        stored(started, "top-k-queries").withColumn("shard", each(shards)),
        rows.withColumn("shard", part("shard", shards)).withColumn("block", each(blocks)),
        k,
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
