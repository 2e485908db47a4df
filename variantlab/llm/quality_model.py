"""Quality classification with supervised subword embeddings.

Each hashed word, word pair and character trigram has a learned vector. A document is the
average of its vectors; a softmax layer turns it into the probability of good quality.
Vectors and layer are trained together by stochastic gradient descent in NumPy.

Training uses a sample of at most about ``max_labelled`` labelled documents, turned into
bucket counts on the executors; a document has at most 2**BITS buckets, so what reaches the
driver is bounded. Scoring covers every document: since averaging is linear, each bucket's
contribution to the two outputs is worked out once, and a text only adds up its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.llm.columns import stored
from variantlab.llm.grams import char_grams, code_points, sampled, word_grams
from variantlab.session import ship_package

BITS = 16
DIMENSIONS = 8


def buckets(text: str | None) -> np.ndarray:
    """Buckets of the words, word pairs and character trigrams of a whole text."""
    codes = code_points(text or "")
    return np.concatenate((word_grams(codes, BITS), char_grams(codes, 3, BITS)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1), strict=True):
            found, counts = np.unique(buckets(text.as_py()), return_counts=True)
            shares = (counts / max(1, counts.sum())).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.int32)]), pa.array([shares]), pa.array([label.as_py()], pa.int32())], ["bucket", "share", "label"])


def train(bags: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 4.0, seed: int = 5) -> np.ndarray:
    """Fit vectors and softmax layer; returns each bucket's contribution to log-odds, bias last."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), np.float32)
    bias = np.zeros(2, np.float32)
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            found, shares, label = bags[k]
            pace = rate * (1 - steps / total)
            steps += 1
            rows = vectors[found]
            hidden = shares @ rows
            scores = layer @ hidden + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = wrong @ layer
            layer -= 0.1 * pace * np.outer(wrong, hidden)
            bias -= 0.02 * pace * wrong
            # rare buckets would hardly move by their share alone, so it enters by its root
            vectors[found] = rows - pace * np.sqrt(shares)[:, None] * back * 0.1
    towards = layer[1] - layer[0]
    return np.concatenate((vectors @ towards, [bias[1] - bias[0]])).astype(np.float64)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000) -> np.ndarray:
    """Train on ``docs`` with a ``labels`` table of (doc_id, quality 0 or 1).

    Null labels are ignored, a document without a label takes no part, and repeated labels
    count repeatedly. Without any label every document later scores one half.
    """
    ship_package(docs.sparkSession)
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = stored(usable.filter(sampled(F.col("doc_id"), max_labelled / max(1, usable.count()))), "quality-labels")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
    rows = texts.mapInArrow(_bags, "bucket array<int>, share array<float>, label int").toArrow()
    bags = [
        (np.asarray(b.values), np.asarray(s.values), y.as_py())
        for b, s, y in zip(rows["bucket"], rows["share"], rows["label"], strict=True)
        if len(b.values)
    ]
    bags.sort(key=lambda bag: (len(bag[0]), bag[0].tobytes(), bag[2]))  # the same model however Spark deals out the rows
    return train(bags) if bags else np.zeros((1 << BITS) + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score`` added (replaced, if there is one): probability of quality 1.

    Null and empty texts score by the bias alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)  # (2**BITS + 1) numbers
    kept = docs.select(*[c for c in docs.columns if c.lower() != "score"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            found = (buckets(text.as_py()) for text in batch.column("text"))
            odds = np.array([table[b].mean() if len(b) else 0.0 for b in found]) + table[-1]
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500)))))

    return kept.mapInArrow(scored, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))
