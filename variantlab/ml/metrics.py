"""Evaluation of binary predictions: counts, scores, exact ROC area, per-class report.

Input: a predictions frame with ``Actual`` (0/1), ``Predicted`` (0/1) and
``PathogenicProbability`` in [0, 1]. Every metric is an aggregate over it.

The exact ROC area needs, for each distinct score, the negatives scored below it. That is
a running sum in score order; to keep it distributed, distinct scores are bucketed at
approximate quantiles, the running sum is taken inside each bucket's window and shifted
by the negatives of all lower buckets (a table of one row per bucket).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.operators.ordering import one_row

AUC_BUCKETS = 4096
CLASS_NAMES = {0: "Not pathogenic", 1: "Pathogenic"}


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(pred: DataFrame) -> DataFrame:
    """One row: tp, fp, tn, fn and n."""
    a, p = F.col("Actual"), F.col("Predicted")
    return pred.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts per (Actual, Predicted), all four cells present."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "Actual int, Predicted int")
    counts = pred.groupBy(F.col("Actual").cast("int").alias("Actual"),
                          F.col("Predicted").cast("int").alias("Predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["Actual", "Predicted"], "left").select(
        "Actual", "Predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def roc_auc(pred: DataFrame, score: str = "PathogenicProbability", label: str = "Actual") -> DataFrame:
    """Exact area under the ROC curve, ties counting half; null with a single class.

    Rows are first reduced to one per distinct score. The distinct scores are cut into
    buckets of about equal size at approximate quantiles (edges from Spark's quantile
    sketch, placed by a binary search), so even scores crowded into a narrow range spread
    over many tasks; each bucket's window adds the negatives below a score within the
    bucket to the negatives of all lower buckets.
    """
    s = F.col(score).cast("double")
    per_score = pred.groupBy(s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    probs = [i / AUC_BUCKETS for i in range(1, AUC_BUCKETS)]
    edges = sorted({e for e in per_score.approxQuantile("_s", probs, 1.0 / (4 * AUC_BUCKETS)) if e is not None})
    splits = [-float("inf")] + edges + [float("inf")]
    if len(splits) < 3:
        splits = [-float("inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_bd", handleInvalid="keep").transform(per_score)
    per_score = bucketed.withColumn("_b", F.col("_bd").cast("long")).drop("_bd")
    below_in_bucket = F.coalesce(F.sum("_neg").over(
        Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bucket_neg = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bn"))
    offsets = bucket_neg.select("_b", F.coalesce(F.sum("_bn").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # One row per bucket (at most AUC_BUCKETS + 1), so the offsets are broadcast.
    ranked = per_score.withColumn("_below", below_in_bucket).join(F.broadcast(offsets), "_b")
    pairs = F.col("_pos") * (F.col("_off") + F.col("_below") + F.col("_neg") / F.lit(2.0))
    totals = ranked.agg(F.sum(pairs).alias("_w"), F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    return totals.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias("roc_auc")
    )


def binary_metrics(pred: DataFrame) -> DataFrame:
    """accuracy, precision/recall/F1 of the positive class (0 on a zero denominator), AUC, n."""
    c = confusion_counts(pred)
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    scores = c.select(
        _safe_div(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision_pathogenic"),
        recall.alias("recall_pathogenic"),
        "n",
    ).withColumn(
        "f1_pathogenic",
        _safe_div(F.lit(2.0) * F.col("precision_pathogenic") * F.col("recall_pathogenic"),
                  F.col("precision_pathogenic") + F.col("recall_pathogenic")),
    )
    return one_row(scores, roc_auc(pred)).select(
        "accuracy", "precision_pathogenic", "recall_pathogenic", "f1_pathogenic", "roc_auc",
        F.col("n").cast("long").alias("test_samples"),
    )


def classification_report(pred: DataFrame, digits: int = 4) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_counts(pred)
    p1, r1 = _safe_div(F.col("tp"), F.col("tp") + F.col("fp")), _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _safe_div(F.col("tn"), F.col("tn") + F.col("fn")), _safe_div(F.col("tn"), F.col("tn") + F.col("fp"))
    base = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"), (F.col("tp") + F.col("fn")).alias("s1"), "n",
        _safe_div(F.col("tp") + F.col("tn"), F.col("n")).alias("acc"),
    )
    base = base.withColumns({
        "f0": _safe_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
        "f1": _safe_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
    })

    def avg(a, b, weighted):
        if weighted:
            return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))
        return (F.col(a) + F.col(b)) / F.lit(2.0)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row(CLASS_NAMES[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row(CLASS_NAMES[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), F.col("n")),
        row("macro avg", avg("p0", "p1", False), avg("r0", "r1", False), avg("f0", "f1", False), F.col("n")),
        row("weighted avg", avg("p0", "p1", True), avg("r0", "r1", True), avg("f0", "f1", True), F.col("n")),
    )
    out = base.select(F.explode(rows).alias("_r")).select("_r.*")
    return out.select("label", *[F.round(F.col(c), digits).alias(c) for c in ("precision", "recall", "f1")], "support")
