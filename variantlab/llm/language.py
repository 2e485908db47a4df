"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weighted, hashed character n-grams of one to three characters. The
weights are learned by follow-the-regularised-leader with an elastic-net penalty, which
leaves most of them at exactly zero. A temperature, fitted on documents set aside from the
training sample, calibrates the probabilities.

Document frequencies cover all training texts. The regression itself is fitted on a sample
of about ``max_per_language`` documents of each language. The executors count their n-grams;
a document has at most 2**BITS different ones, so what reaches Spark's driver is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.llm.columns import stored
from variantlab.llm.grams import char_grams, code_points
from variantlab.session import ship_package

BITS = 15
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    codes = code_points(text.lower())
    return np.concatenate([char_grams(codes, n, BITS) for n in (1, 2, 3)])


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, one weight row per language, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights, of length 1 together, of a text's different n-grams."""
        values = np.log1p(counts) * self.idf[found]
        return values / max(1e-12, math.sqrt(values @ values))

    def scores(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.weights[:, found] @ self.features(found, counts)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; unknown, with 0, for texts without a letter."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        chance = _softmax(self.scores(*np.unique(grams(text), return_counts=True)) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max())
    return raised / raised.sum()


def follow_leader(
    model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, pace: float = 1.0, lasso: float = 0.02, ridge: float = 0.01
) -> None:
    """Fit the weights in place, one document (n-grams, counts, label) at a time, with per-weight step sizes."""
    pull, seen = np.zeros_like(model.weights), np.zeros_like(model.weights)
    prepared = [(found, model.features(found, counts), label) for found, counts, label in rows]

    def weights(found: np.ndarray) -> np.ndarray:
        z = pull[:, found]
        return np.where(np.abs(z) <= lasso, 0.0, (np.sign(z) * lasso - z) / ((1.0 + np.sqrt(seen[:, found])) / pace + ridge))

    for _ in range(epochs):
        for found, values, label in prepared:
            current = weights(found)
            wrong = _softmax(current @ values)
            wrong[label] -= 1
            slope = np.outer(wrong, values)
            old = seen[:, found]
            new = old + slope * slope
            pull[:, found] += slope - (np.sqrt(new) - np.sqrt(old)) / pace * current
            seen[:, found] = new
    model.weights = weights(np.arange(model.weights.shape[1]))


def calibrate(scores: list[np.ndarray], labels: list[int]) -> float:
    """The temperature with the least log loss, by ternary search over its logarithm."""

    def loss(log_t: float) -> float:
        return -sum(math.log(max(1e-300, _softmax(s / math.exp(log_t))[y])) for s, y in zip(scores, labels, strict=True))

    low, high = math.log(0.02), math.log(20)
    for _ in range(40 if scores else 0):
        third = (high - low) / 3
        low, high = (low, high - third) if loss(low + third) < loss(high - third) else (low + third, high)
    return math.exp((low + high) / 2) if scores else 1.0


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((1 << BITS) + 1, np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts[np.unique(grams(text.as_py()))] += 1
            counts[-1] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            found, counts = np.unique(grams(text.as_py()), return_counts=True)
            arrays = [pa.array([lang.as_py()], pa.string()), pa.array([found.astype(np.int32)]), pa.array([counts.astype(np.int32)])]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "found", "counts"])


def fit(docs: DataFrame, max_per_language: int = 1000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows with either null are ignored.

    Repeated rows count as often as they occur. Without any row, the model knows no language
    and every text is ``und``.
    """
    ship_package(docs.sparkSession)
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = known.select("text").mapInArrow(_document_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((1 << BITS) + 1)
    seen[np.asarray(counts["bucket"])] = np.asarray(counts["n"])
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    per_language = known.groupBy("lang").agg(F.count("*").alias("of_lang"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("language"), "doc_id", F.length("text")), 11) / float(1 << 53)
    chosen = known.join(stored(per_language, "language-counts"), "lang").filter(draw * F.col("of_lang") < max_per_language)
    # sorted, so that the model doesn't depend on how the rows are dealt out
    ordered = chosen.select("lang", "text").orderBy("lang", "text")
    rows = ordered.mapInArrow(_gram_counts, "lang string, found array<int>, counts array<int>").toArrow()
    of_row = rows["lang"].to_pylist()
    languages = sorted(set(of_row))
    model = LanguageModel(languages, idf, np.zeros((len(languages), 1 << BITS)))
    labelled = [
        (np.asarray(rows["found"][k].values), np.asarray(rows["counts"][k].values), languages.index(of_row[k]))
        for k in np.random.default_rng(3).permutation(len(of_row)).tolist()
    ]
    aside = len(labelled) // 5
    follow_leader(model, labelled[aside:])
    model.temperature = calibrate([model.scores(found, counts) for found, counts, _ in labelled[:aside]], [y for *_, y in labelled[:aside]])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score added (replaced, if there are such columns); repeated rows stay."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # languages x 2**BITS numbers
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("lang_pred", "score")])

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            batch = batch.append_column("lang_pred", pa.array([lang for lang, _ in found], pa.string()))
            yield batch.append_column("score", pa.array([chance for _, chance in found], pa.float64()))

    return kept.mapInArrow(identified, T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
